"""Measurements against direct definitions, and policies over the stored bits."""

from textloom.llm import quality

GOOD = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
TEXTS = [None, "", GOOD, GOOD.replace(" ", " | "), "to be or not " * 30, "a b c d a b c e\na b\na b", GOOD + "\n" + GOOD[:30]]


def plain(text):
    words = text.translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\f")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(inside)


def test_ledger_and_policies(spark, make_docs):
    stored = quality.ledger(make_docs(TEXTS))
    rows = {r.doc_id: r for r in stored.collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == plain(text or "")
    kept = {r.doc_id for r in stored.where(~quality.fails(quality.POLICIES["v1"])).collect()}
    assert kept == {2, 6}
    policy = quality.POLICIES["v1"]
    for r in quality.ablation(stored, policy).collect():
        left = tuple(rule for rule in policy if rule != r.rule)
        want = {i for i, row in rows.items() if not row.failed & quality.mask(left)}
        assert r.kept == len(want) and r.only_this == len(want - kept)
    assert quality.ledger(make_docs(TEXTS).limit(0)).count() == 0
