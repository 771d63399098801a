"""Byte-level BPE encoding and decoding with a given vocabulary.

The bytes of a piece are read as Latin-1 characters, so that an Aho-Corasick
automaton over the vocabulary finds the longest token at every position in one
pass.  Encoding takes the longest token that goes with the one before it and
steps back where none does.  Two tokens go together if merging their joined
bytes by rank gives back the same two tokens; this is remembered for each pair.
A row of tokens in which all neighbours go together is the row that merging by
rank would give, so no merge is ever replayed on a whole piece.
"""

from __future__ import annotations

import base64
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import map_batches, read_table, row_texts

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CACHE_SIZE = 1_000_000


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Rank of each token, from lines of a token in base64 and its rank."""
    pairs = [line.split() for line in rank_lines.splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BytePairEncoder(dict):
    """Maps a piece of text to the ids of its tokens, as little-endian 32-bit integers."""

    def __init__(self, rank_lines: bytes, pattern: str = PIECES):
        super().__init__()
        self.ranks = read_ranks(rank_lines)
        self.split = regex.compile(pattern).findall
        self.together: dict[tuple[bytes, bytes], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), len(token))
        self.automaton.make_automaton()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECE_CACHE_SIZE:
            self.clear()
        ids = np.array([self.ranks[t] for t in self.encode_piece(piece.encode())], "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def encode_piece(self, piece: bytes) -> list[bytes]:
        if piece in self.ranks:
            return [piece]
        longest = [0] * (len(piece) + 1)
        for last, length in self.automaton.iter(piece.decode("latin-1")):
            start = last - length + 1
            if length > longest[start]:
                longest[start] = length
        dead_end = bytearray(len(piece) + 1)
        path: list[bytes] = []
        at, length = 0, longest[0]
        while at < len(piece):
            while length:
                token = piece[at:at + length]
                if token in self.ranks and not dead_end[at + length] and (
                        not path or self.go_together(path[-1], token)):
                    break
                length -= 1
            if length:
                path.append(token)
                at += length
                length = longest[at]
            else:
                dead_end[at] = 1
                length = len(path[-1]) - 1
                at -= len(path.pop())
        return path

    def go_together(self, left: bytes, right: bytes) -> bool:
        pair = (left, right)
        if pair not in self.together:
            if len(self.together) >= PIECE_CACHE_SIZE:
                self.together.clear()
            self.together[pair] = self.merge(left + right) == [left, right]
        return self.together[pair]

    def merge(self, data: bytes) -> list[bytes]:
        """Merge neighbours by lowest rank until none can be merged; for short inputs."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(parts[k] + parts[k + 1], 1 << 40), k) for k in range(len(parts) - 1))
            if rank == 1 << 40:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts


class _Encode:
    """Encodes the texts of whole rows, and turns the ids back into bytes if asked to.

    What it remembers is freed at the end of the task.
    """

    def __init__(self, rank_lines: Broadcast, pattern: str, text_col: str, decode: bool):
        self.rank_lines, self.pattern, self.text_col, self.decode = rank_lines, pattern, text_col, decode
        self.encoder, self.tokens = None, {}

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if self.encoder is None:
            self.encoder = BytePairEncoder(self.rank_lines.value, self.pattern)
            self.tokens = {rank: token for token, rank in self.encoder.ranks.items()}
        ids = [self.encoder.encode(t.decode()) for t in row_texts(batch, self.text_col)]
        out = {"row": batch.column("row"), "ids": pa.array(ids, pa.binary())}
        if self.decode:
            out["decoded"] = pa.array([token_bytes(i, self.tokens) for i in ids], pa.binary())
        return pa.record_batch(out)


def token_bytes(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that little-endian 32-bit token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = PIECES, text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """Return ``(row, ids)`` for every row of ``docs``.

    ``row`` is the whole input row as a struct; ``ids`` are the token ids of
    the text as little-endian unsigned 32-bit integers.  A null text is empty
    and has no ids.  ``decode`` adds ``decoded``, the bytes that the ids stand
    for.  ``rank_file`` lies on the machine that starts the job; its lines hold
    a token in base64 and its rank.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_file))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, ids binary{', decoded binary' if decode else ''}"
    return map_batches(rows, _Encode(ranks, pattern, text_col, decode), schema, rows=1000)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that stored ``ids`` of :func:`encode_texts` stand for."""
    lines = encoded.sparkSession.sparkContext.broadcast(_read(rank_file))
    tokens: dict[int, bytes] = {}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not tokens:
            tokens.update((rank, token) for token, rank in read_ranks(lines.value).items())
        decoded = [token_bytes(ids, tokens) for ids in batch.column("ids").to_pylist()]
        return pa.record_batch([batch.column("row"), batch.column("ids"), pa.array(decoded, pa.binary())],
                               names=["row", "ids", "decoded"])
    kind = encoded.schema["row"].dataType.simpleString()
    return map_batches(encoded, work, f"row {kind}, ids binary, decoded binary", rows=1000)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, default_rank_file(), decode=True).select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
