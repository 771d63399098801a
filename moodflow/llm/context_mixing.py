"""Probability of texts, by online logistic mixing of bit predictors over the text.

A text is read letter by letter.  A letter is a few yes-or-no choices: its path in
a Huffman tree made for the letter before it, so that likely letters take few.
For each choice several predictors give an opinion: counts from all learned texts
after the last few letters, and after the word so far and the one before it; and
the letter that last followed the same letters in this text.  A set of weights,
selected by how well the longest context is known, adds them up in the logistic
domain.  Every text starts from equal weights and refines them as it is read, so
an opinion counts for more the better it did so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np

ORDERS = (3, 5)
TABLES = len(ORDERS) + 1
INPUTS = TABLES + 1
SLOT_BITS = range(16, 23)  # tables grow with the learned texts, up to what a task can hold beside its texts
MATCH = 5
KNOWN = (2, 6, 30)
LEVELS = len(KNOWN) + 1
RANGE = 8
STEPS = 62
LARGEST = 11  # no choice is taken for certain
PAD = 8
PIECE = 1 << 16  # longer texts are read in pieces, each with the letters before it
LEAD = 1 << 12
TURN = 256  # weights change after so many letters, then after twice as many, and so on
END = b"\n"
_FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int) -> np.ndarray:
    power = np.full(2 * (PIECE + LEAD + PAD), factor, np.uint64)
    power[0] = 1
    return np.multiply.accumulate(power)


_POWER, _INVERSE = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def join(words: list[bytes]) -> bytes:
    """The text that the model reads: words with a space between them, and the end mark."""
    return b" ".join(words) + END


def count_pairs(texts: list[bytes]) -> np.ndarray:
    """How often each letter follows each other one; a text begins after a zero."""
    data = np.frombuffer(b"\0" + b"\0".join(texts), np.uint8)
    return np.bincount(data[:-1] * np.int64(256) + data[1:], minlength=1 << 16)


class LetterCode:
    """The choices that make up each letter, given the letter before it.

    ``steps`` holds twice the number of the tree's node plus the choice made there.  Those of a pair of letters
    lie together, from ``start`` on, ``size`` of them.  Nodes with much below them have small numbers.
    ``slot_bits`` is the size of the tables that suits as many letters.
    """

    def __init__(self, pairs: np.ndarray):
        self.slot_bits = min(max(int(pairs.sum()).bit_length() - 1, SLOT_BITS[0]), SLOT_BITS[-1])
        pairs = pairs * 1024 + 1  # letters that never came also have a path
        above = np.zeros((256, 511), np.int64)  # nodes 0 (root) to 254, then the letters: twice the node above, plus the choice
        for tree, counts in zip(above, pairs.reshape(256, 256).tolist()):
            heap = [(n, 255 + k) for k, n in enumerate(counts)]
            heapify(heap)
            for node in range(254, -1, -1):
                n, one = heappop(heap)
                m, two = heap[0]
                tree[one], tree[two] = 2 * node, 2 * node + 1
                heapreplace(heap, (n + m, node))
        step = above[:, 255:]
        steps = [step.ravel()]
        while (step >= 2).any():
            # -1 once the root is passed
            step = np.where(step >= 2, np.take_along_axis(above, np.maximum(step, 0) >> 1, 1), -1)
            steps.append(step.ravel())
        path = np.stack(steps, axis=1)
        self.size = (path >= 0).sum(axis=1)
        self.start = np.cumsum(self.size) - self.size
        self.steps = path[path >= 0].astype(np.int16)
        # For a pair of letters and a node: -1 or 1 for the choice there, 0 if the path does not pass it.
        self.side = np.zeros(1 << 24, np.int8)
        self.side[np.repeat(np.arange(1 << 16), self.size) * 256 + (self.steps >> 1)] = (self.steps & 1) * 2 - 1


def pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes], list[int]]]:
    """Groups of pieces: the numbers of their texts, the pieces, and how many letters of each were read before.

    A group holds one piece of a text at most, and a text's pieces come in order.
    """
    for start in range(0, max(map(len, texts), default=0), PIECE):
        numbers, group, leads, size = [], [], [], 0
        for k, text in enumerate(texts):
            if start < len(text):
                lead = min(start, LEAD)
                piece = text[start - lead:start + PIECE]
                if group and size + len(piece) + PAD > PIECE:
                    yield np.array(numbers), group, leads
                    numbers, group, leads, size = [], [], [], 0
                numbers.append(k)
                leads.append(lead)
                group.append(piece)
                size += len(piece) + PAD
        if group:
            yield np.array(numbers), group, leads


class Letters:
    """The letters of some pieces, with the slot of every context, and the choices that make them up."""

    def __init__(self, code: LetterCode, group: list[bytes], leads: list[int]):
        pad = bytes(PAD)
        self.data = data = np.frombuffer(b"".join(x for piece in group for x in (pad, piece)), np.uint8)
        self.ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)) + PAD)
        self.begins = np.concatenate([[0], self.ends[:-1]]) + PAD + leads
        slots, context = [], np.zeros(len(data), np.uint32)
        for back in range(1, max(ORDERS) + 1):
            context[back:] = (context[back:] ^ data[:-back]) * np.uint32(0x01000193) + np.uint32(back)
            if back in ORDERS:
                slots.append(context * np.uint32(0x9E3779B1))
            if back == MATCH:
                self.same = slots[-1]
        # Hash of the letters from the start of the word before this one, as a difference of sums.
        total = np.zeros(len(data), np.uint64)
        np.cumsum(_POWER[:len(data) - 1] * (data[:-1] + np.uint64(1)), out=total[1:])
        fresh = np.ones(len(data), bool)
        fresh[1:] = (data[:-1] == 32) | (data[:-1] == 0)
        word = np.maximum.accumulate(np.where(fresh, np.arange(len(data)), 0))
        start = word.take(np.maximum(word - 1, 0))
        value = (total - total.take(start)) * _INVERSE.take(start) * np.uint64(0xD6E8FEB86659FD93)
        slots.append((value >> np.uint64(32)).astype(np.uint32))
        # What was read before, and the zeros between pieces, take no choices.
        pair = data.astype(np.int64)
        pair[1:] += data[:-1] * np.int64(256)
        size = code.size.take(pair)
        for end, begin in zip(np.concatenate([[0], self.ends[:-1]]), self.begins):
            size[end:begin] = 0
        self.first = np.concatenate([[0], np.cumsum(size)])
        self.letter = np.repeat(np.arange(len(data)), size)
        step = code.steps.take(np.arange(len(self.letter)) + (code.start.take(pair) - self.first[:-1]).take(self.letter))
        self.node, self.bit = (step >> 1).astype(np.int64), step & np.int16(1)
        self._slots = [(s >> np.uint32(32 - code.slot_bits)).astype(np.int64) for s in slots]

    def slots(self) -> Iterator[np.ndarray]:
        """For every table the slots of all choices."""
        for slot in self._slots:
            found = slot.take(self.letter)
            found ^= self.node
            yield found

    def expected(self) -> tuple[np.ndarray, np.ndarray]:
        """The letter that last followed the same letters in the text, and how often in a row that was right (0: none)."""
        key = (self.same >> np.uint32(16)).astype(np.uint16)
        order, begin = np.empty(len(key), np.int64), 0
        for end in self.ends.tolist():
            np.add(np.argsort(key[begin:end], kind="stable"), begin, out=order[begin:end])
            begin = end
        context, letters = self.same.take(order), self.data.take(order)
        known = np.zeros(len(key), np.int8)
        known[1:] = context[1:] == context[:-1]
        letter, run = np.empty(len(key), np.uint8), np.empty(len(key), np.int8)
        letter[order[1:]], letter[order[0]] = letters[:-1], 0
        run[order] = known
        # The zeros before a piece and its first letter follow nothing in the text.
        run[(np.concatenate([[0], self.ends[:-1]])[:, None] + np.arange(PAD + 1)).ravel()] = 0
        right = run & (letter == self.data)
        total = run.copy()
        for back in (1, 2, 3):
            total[back:] += right[:-back]
        return letter, total * run


def new_counts(code: LetterCode) -> np.ndarray:
    return np.zeros((TABLES, 2 << code.slot_bits), np.int32)


def count_choices(code: LetterCode, texts: list[bytes], counts: np.ndarray) -> None:
    """Add to ``counts`` how often each slot of each table saw a 0 and a 1."""
    for _, group, leads in pieces(texts):
        letters = Letters(code, group, leads)
        for table, slot in zip(counts, letters.slots()):
            slot *= 2
            slot += letters.bit
            np.add.at(table, slot, np.int32(1))


def pack_counts(counts: np.ndarray) -> np.ndarray:
    """For every pair of counts one byte: how well the slot is known (two bits), and the log of its odds in steps."""
    zero, one = counts.reshape(-1, 2).T
    odds = np.log((one + np.float32(0.4)) / (zero + np.float32(0.4)))
    step = np.rint((np.clip(odds, -RANGE, RANGE) + RANGE) * (STEPS / (2 * RANGE))).astype(np.uint8)
    return np.digitize(zero + one, KNOWN).astype(np.uint8) << np.uint8(6) | step


class MixingModel:
    """The packed counts of all learned texts, and the weights that every text starts from."""

    def __init__(self, code: LetterCode, tables: np.ndarray, start: float = 0.3, rate: float = 1.5):
        self.code, self.tables, self.rate = code, tables.reshape(TABLES, -1), rate
        self.weights = np.full((LEVELS, INPUTS), start, np.float32)

    def read(self, texts: list[bytes]) -> np.ndarray:
        """Natural log-probability of each text."""
        score = np.zeros(len(texts))
        weights = np.repeat(self.weights[None], len(texts), axis=0)
        for numbers, group, leads in pieces(texts):
            letters = Letters(self.code, group, leads)
            inputs, level = self._inputs(letters)
            gates = (level == np.arange(LEVELS, dtype=np.uint8)[:, None]).astype(np.float32)
            side, chance = letters.bit.astype(np.float32) * 2 - 1, np.empty(len(level), np.float32)
            for k, begin, end, lead in zip(numbers, letters.begins, letters.ends, leads):
                # A piece with letters before it goes on where the last one ended, with long turns.
                turn, goes_on = PIECE if lead else TURN, end - begin == PIECE
                while begin < end:
                    a, b = letters.first[begin], letters.first[min(begin + turn, end)]
                    x, gate = inputs[:, a:b], gates[:, a:b]
                    mixed = weights[k] @ x
                    mixed *= gate
                    chance[a:b] = found = 1 / (1 + np.exp(-side[a:b] * np.clip(mixed.sum(axis=0), -LARGEST, LARGEST)))
                    if begin + turn < end or goes_on:
                        weights[k] += self.rate * ((gate * (side[a:b] * (1 - found))) @ x.T) / (gate.sum(axis=1)[:, None] + 30)
                    begin, turn = begin + turn, 2 * turn
            score[numbers] += np.add.reduceat(np.log(chance), letters.first[letters.begins], dtype=np.float64)
        return score

    def _inputs(self, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
        """The opinions on every choice, and how well the longest context is known."""
        inputs = np.empty((INPUTS, len(letters.bit)), np.float32)
        for x, table, slot in zip(inputs, self.tables, letters.slots()):
            counts = table.take(slot)
            np.multiply(counts & np.uint8(63), np.float32(2 * RANGE / STEPS), out=x)
            x -= RANGE
        letter, run = letters.expected()
        path = letter * np.int64(256)
        path[1:] += letters.data[:-1] * np.int64(1 << 16)
        np.multiply(self.code.side.take(path.take(letters.letter) + letters.node), run.take(letters.letter), out=inputs[-1])
        return inputs, counts >> np.uint8(6)
