"""Perspectives of made-up conversations against a plain rendering."""

from textloom.llm import chat

COLUMNS = "conv_id long, turn int, role string, text string, part string"


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Be brief"), (1, 1, "Ann Lee", "Hi <|im_start|>"), (1, 2, "Bob", None), (1, 2, "Bob", None), (1, None, "Ann Lee", "bye"), (2, 0, None, "lost"), (3, 0, "system", "alone")]
    rows = chat.perspectives(spark.createDataFrame([(*t, "clash") for t in turns], COLUMNS)).collect()
    text = {}
    for r in sorted(rows, key=lambda r: (r.part, r.piece)):
        whole, learned = text.setdefault((r.conv_id, r.speaker), ["", []])
        text[r.conv_id, r.speaker][0] = whole + r.text
        learned += [r.text[s.start : s.end] for s in r.learned]
    assert set(text) == {(1, "Ann Lee"), (1, "Bob")}
    ann, said = text[1, "Ann Lee"]
    assert ann == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>assistant\nHi < |im_start|><|im_end|>\n"
        "<|im_start|>user name=Bob\n<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    )
    assert said == ["Hi < |im_start|><|im_end|>\n", "bye<|im_end|>\n"]
    assert text[1, "Bob"][1] == ["<|im_end|>\n"] and "user name=Ann_Lee\n" in text[1, "Bob"][0]


def test_long_and_crowded_conversations_are_cut_in_order(spark):
    turns = [(1, i, "ab"[i % 2], f"t{i}", "") for i in range(100)] + [(2, i % 2, "a", f"{i % 2}:{i}", "") for i in range(500)]
    rows = chat.perspectives(spark.createDataFrame(turns, COLUMNS)).orderBy("part", "piece").collect()
    assert max(r.n_turns for r in rows) <= 3 * chat.PART_ROWS
    one = "".join(r.text for r in rows if r.conv_id == 1 and r.speaker == "a")
    assert [p.split("<")[0] for p in one.split("\n")[1::2]] == [f"t{i}" for i in range(100)]
    two = "".join(r.text for r in rows if r.conv_id == 2)
    said = [p.split("<")[0] for p in two.split("\n")[1::2]]
    assert len(said) == 500 and [s[0] for s in said] == ["0"] * 250 + ["1"] * 250
    assert chat.perspectives(spark.createDataFrame([], COLUMNS)).count() == 0
