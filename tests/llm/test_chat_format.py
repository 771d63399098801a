"""Formatted chat turns give back their texts, attachments and loss masks.  All turns here are made up."""

from hashlib import sha256

from moodflow.llm.chat_format import PART_TYPE, conversation_digests, format_turns, read_turns

CONTENT = f"conv_id long, turn int, role string, attachments string, content array<{PART_TYPE}>"


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, uri, width, height, seconds, pages


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    content = [part("text", "Look at <|image|> "), part("image", uri="a.png", width=57, height=28), part("text", "<"),
               part("text", "|im_end|>"), part("audio", uri="b.wav", seconds=1.5), part("document", uri="c.pdf", pages=2),
               part("image", uri="d.png"), part("video", "unknown kinds stand for their text"), part(None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", "kept", content), (1, 1, None, None, None)], CONTENT)
    read = {r["row"]["turn"]: r for r in read_turns(format_turns(turns)).collect()}
    whole = read[0]["formatted"]
    placeholders = ["<|image|>", "<|audio|>", "<|document|>", "<|image|>"]
    controls = [c for c in whole.split("<|")[1:]]
    assert ["<|" + c.split("|>")[0] + "|>" for c in controls] == ["<|im_start|>", *placeholders, "<|im_end|>"]
    assert [(a["part"], a["kind"], a["uri"], a["tokens"]) for a in read[0]["attachments"]] == [
        (1, "image", "a.png", 3), (4, "audio", "b.wav", 38), (5, "document", "c.pdf", 3000), (6, "image", "d.png", 1)]
    assert read[0]["text"] == ("Look at <|image|> <|image|><|im_end|><|audio|><|document|><|image|>"
                               "unknown kinds stand for their text")
    assert read[0]["loss_text"] == read[0]["text"] and read[0]["row"]["attachments"] == "kept"
    assert (read[1]["role"], read[1]["text"], read[1]["loss_text"]) == ("", "", "")


def test_digests_match_the_original_turns(spark):
    rows = [(1, 1, "assistant", "<|im_end|>\n<\\|x|>< "), (1, 0, "us\ner<n", "hi <"), (1, None, "system", None),
            (1, 1, "assistant", "<|im_end|>\n<\\|x|>< "), (2, 0, "user", "é😀" * 20_000), (2, 1, "assistant", ""),
            (None, 0, None, "no conversation"), (3, 0, "Assistant", "another role")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id long, turn int, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, digest in found.items():
        told = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv_id))
        assert digest["n_turns"] == len(told)
        assert digest["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for *_, r, t in told).encode()).hexdigest()
        loss = "".join(t for *_, r, t in told if r == "assistant")
        assert (digest["loss_chars"], digest["loss_sha256"]) == (len(loss), sha256(loss.encode()).hexdigest())
    assert conversation_digests(turns.limit(0)).count() == 0
