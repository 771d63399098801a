"""The scores are true probabilities, and long texts are read whole."""

import random

import numpy as np
import pytest

from moodflow.llm import context_mixing as mixing


@pytest.fixture(scope="module")
def model():
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["alpha", "beta", "gamma", "été", "漢字"]) for _ in range(60)).encode() + mixing.END for _ in range(50)]
    code = mixing.LetterCode(mixing.count_pairs(texts))
    counts = mixing.new_counts(code)
    mixing.count_choices(code, texts, counts)
    return mixing.MixingModel(code, mixing.pack_counts(counts))


def test_probabilities_of_all_next_letters_add_up(model):
    for start in (b"a", b"alpha bet", "beta é".encode(), b"\xff\x00 zz"):
        longer = model.read([start + bytes([k]) for k in range(256)])
        assert np.exp(longer - model.read([start])[0]).sum() == pytest.approx(1, abs=1e-3)


def test_texts_do_not_influence_each_other(model):
    texts = [b"", b"alpha beta", b"gamma " * 30_000, b"alpha beta", b"x"]
    texts = [t + mixing.END for t in texts]
    alone = [model.read([t])[0] for t in texts]
    assert model.read(texts) == pytest.approx(alone, rel=1e-4)
    # A text of several pieces costs more than its first part, and little for a part that only repeats.
    part = model.read([texts[2][:mixing.PIECE]])[0]
    assert 4 * part < alone[2] < part < 0
