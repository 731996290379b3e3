"""Quality rules as a ledger of failure bits.

Every document is measured once.  Each rule then sets one bit if the document
fails it, and bits and measurements are stored together.  A policy is a mask
over the bits, so a new version of a policy, or the question what a single
rule costs, needs only bit operations on the ledger and never the texts again.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.arrow import map_texts

SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_upper_words long, n_shouts long"

# Each rule with the condition that fails it.  The position of a rule is its
# bit: append new rules, never reorder them.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "upper_case": "10 * n_upper_words > 3 * n_words",
    "shouting": "10 * n_shouts > n_words",
}

# Versions of the policy, by the rules that they apply.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measure(text: str) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one whole text.

    Words are runs without ASCII white space.  A repeated word lies in a window
    of three words that occurs at least twice in the text.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0  # covered: words up to this place are counted
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (
        len(words),
        len(b"".join(words).decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(w.isupper() and len(w) > 1 for w in words),
        data.count(b"!!"),
    )


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, measurements, failed): ``failed`` has the bit of every failed rule.

    A null or empty text has no words and fails the rule on few words.
    """
    measured = map_texts(docs, lambda texts: list(zip(*map(measure, texts))), MEASURES, key, text)
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a row of the ledger fails any of the given rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) != 0


def ablation(stored: DataFrame, policy: tuple[str, ...]) -> DataFrame:
    """(rule, kept, only_this): documents kept if ``rule`` is left out of the
    policy, and how many of them this rule alone rejects.

    Works on the counts of equal bit patterns, a small table for any ledger.
    """
    patterns = stored.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in policy]))
    each = patterns.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    only_this = F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0))
    kept = F.sum(F.when(F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0, F.col("n")).otherwise(0))
    return each.groupBy("rule").agg(kept.alias("kept"), only_this.alias("only_this"))
