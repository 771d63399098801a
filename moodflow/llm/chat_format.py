"""Format chat turns made of typed content parts as training text.

A turn's content is a list of parts: text, images, audio clips and documents.
Each kind of part has its own visitor, which says what stands for the part in
the text.  Attachments become placeholders in the order of the parts; their
references are listed beside the text with the number of tokens that a model
will put in each one's place.

Control strings start with ``<|``.  In texts and roles every ``<`` is followed
by an added backslash, so neither can hold a control string, and taking the
backslash away gives back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1500

PART_TYPE = ("struct<kind: string, text: string, uri: string, width: int, height: int, "
             "seconds: double, pages: int>")
ATTACHMENT_TYPE = "struct<part: int, kind: string, uri: string, tokens: bigint>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def escape_role(role: Column) -> Column:
    """A role ends at the first line feed, so its own line feeds are written as ``<n``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<n"), F.lit("\n")))


def image_tokens(part: Column) -> Column:
    return F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)


def audio_tokens(part: Column) -> Column:
    return F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)


def document_tokens(part: Column) -> Column:
    return part["pages"].cast("bigint") * TOKENS_PER_PAGE


ATTACHMENTS = {"image": image_tokens, "audio": audio_tokens, "document": document_tokens}


def visit(part: Column, number: Column) -> Column:
    """What a part puts into the text, and its attachment (null for text)."""
    piece, attachment = escape(F.coalesce(part["text"], F.lit(""))), F.lit(None).cast(ATTACHMENT_TYPE)
    for kind, tokens in ATTACHMENTS.items():
        found = F.struct(number.cast("int").alias("part"), F.lit(kind).alias("kind"), part["uri"].alias("uri"),
                         F.greatest(F.coalesce(tokens(part), F.lit(1)), F.lit(1)).cast("bigint").alias("tokens"))
        piece = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(piece)
        attachment = F.when(part["kind"] == kind, found).otherwise(attachment)
    return F.struct(piece.alias("piece"), attachment.alias("attachment"))


def text_parts(text: Column) -> Column:
    """The content of a turn that is text alone."""
    fields = {"kind": F.lit("text"), "text": text}
    names = [field.split(":")[0].strip() for field in PART_TYPE[len("struct<"):-1].split(",")]
    return F.array(F.struct(*[fields.get(n, F.lit(None)).alias(n) for n in names]).cast(PART_TYPE))


def format_turns(turns: DataFrame, role_col: str = "role", content_col: str = "content") -> DataFrame:
    """Return ``(row, formatted, loss_start, loss_end, attachments)`` for every row of ``turns``.

    ``row`` is the whole input row as a struct, so no column name can clash.  The content column is an array of
    parts (``PART_TYPE``).  The texts of a conversation's turns in order, joined by nothing, are its training text.
    A model learns from the code points ``loss_start`` to ``loss_end`` (exclusive) of ``formatted``: the content of
    assistant turns, and nothing of other turns.  A part of an unknown kind stands for its text.  Null roles, texts
    and contents are empty; an attachment without a size takes one token.  An empty table gives an empty result.
    """
    visited = turns.select(
        F.struct(*[F.col(f"`{c}`") for c in turns.columns]).alias("row"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.transform(F.coalesce(F.col(content_col), F.array().cast(f"array<{PART_TYPE}>")), visit).alias("visited"))
    pieces = visited.select(
        "row", (F.col("role") == TRAINED_ROLE).alias("trained"),
        F.concat(F.lit(TURN_START), escape_role(F.col("role")), F.lit("\n")).alias("head"),
        F.array_join("visited.piece", "").alias("body"),
        F.filter("visited.attachment", lambda a: a.isNotNull()).alias("attachments"))
    start = F.char_length("head")
    return pieces.select(
        "row", F.concat("head", "body", F.lit(TURN_END)).alias("formatted"), start.alias("loss_start"),
        (start + F.when(F.col("trained"), F.char_length("body")).otherwise(0)).alias("loss_end"), "attachments")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read ``role``, ``text`` and the text under the loss mask, ``loss_text``, back from formatted turns."""
    whole = F.col("formatted")
    role = F.substring_index(F.substr(whole, F.lit(len(TURN_START) + 1)), "\n", 1)
    body_at = F.char_length(role) + len(TURN_START) + 2
    body = F.substr(whole, body_at, F.char_length(whole) - body_at - len(TURN_END) + 1)
    masked = F.substr(whole, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select("*", unescape_role(role).alias("role"), unescape(body).alias("text"),
                            unescape(masked).alias("loss_text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id, turn, role, text``) and digest what can be read back of each conversation.

    Turns go by number, those without a number first; turns with the same number by role, then text.  Formatting and
    reading work turn by turn.  Only the digests, which depend on all of a conversation in order, bring it together.
    """
    read = read_turns(format_turns(turns.withColumn("content", text_parts(F.col("text")))))
    ordered = (read.groupBy("row.conv_id")
               .agg(F.array_sort(F.collect_list(F.struct("row.turn", "role", "text", "loss_text"))).alias("turns"),
                    F.sum(F.char_length("loss_text")).cast("bigint").alias("loss_chars"),
                    F.sum(F.char_length("formatted")).cast("bigint").alias("formatted_chars")))
    line = F.lit("\n")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return ordered.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        "loss_chars", F.sha2(F.array_join("turns.loss_text", "").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
