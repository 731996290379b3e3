"""Chat transcripts from the perspective of every speaker.

A conversation between several speakers yields one training dialogue for each
of them: that speaker's turns become the assistant's, all others become named
users, and only the assistant's turns are marked as text to learn from.
System turns stay system turns.

A dialogue is cut into parts of a few turns, which put together in order are
the whole dialogue.  So a conversation of any length never has to fit into one
row.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.staging import staged

PART_TURNS = 32  # turn numbers that one part covers
PART_ROWS = 64  # turns from which on a part is split further
BEGIN, END = "<|im_start|>", "<|im_end|>"


def _turn(turn: Column, speaker: Column) -> Column:
    """A rendered turn as (head, body): the body is what the speaker writes."""
    name = F.regexp_replace(turn.role, r"[\s<>|]+", "_")
    who = (
        F.when(turn.role == speaker, F.lit("assistant"))
        .when(turn.role == "system", F.lit("system"))
        .when(turn.role.isNull(), F.lit("user"))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    # Marks inside a text are broken up, so that no text can pose as a turn.
    text = F.replace(F.coalesce(turn.text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.struct(
        F.concat(F.lit(BEGIN), who, F.lit("\n")).alias("head"),
        F.concat(text, F.lit(END + "\n")).alias("body"),
        F.coalesce(turn.role == speaker, F.lit(False)).alias("learn"),
    )


def _learned(turns: Column) -> Column:
    """(start, end) in code points of every body to learn from."""
    spans = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), spans.alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done.at + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["learn"], F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done.spans)


def perspectives(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, speaker, part, piece, n_turns, text, learned) from turns (key, turn, role, text).

    There is a dialogue for every distinct role of a conversation except
    ``system``; its parts follow each other by ``part``, then ``piece``.
    ``learned`` lists the stretches of ``text`` that a model should learn.

    Rows that are equal in all four columns count once.  Turns of the same
    number follow each other in a fixed order, turns without a number come
    last.  A turn without a role belongs to a user without a name, who gets no
    dialogue; a null text is empty.
    """
    last = F.lit((1 << 63) - 1)
    rows = turns.select(F.col(key).alias("conv"), F.coalesce(F.col("turn").cast("long"), last).alias("turn"), "role", "text").distinct()
    rows = rows.withColumn("part", F.floor(F.col("turn") / PART_TURNS).cast("long")).withColumn("tie", F.xxhash64("role", "text"))
    # Only parts with very many turns under few numbers are split, by ranges of the tie-breaking hash.
    crowded = rows.groupBy("conv", "part").agg(F.count("*").alias("n")).where(F.col("n") > PART_ROWS)
    crowded = staged(crowded.select(F.col("conv").alias("c"), F.col("part").alias("p"), F.ceil(F.col("n") / PART_ROWS).alias("pieces")), "chat")
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
    range_of = F.floor((F.col("tie") / F.lit(2.0**64) + 0.5) * F.coalesce("pieces", F.lit(1))).cast("long")
    # Within a split part turns are ordered by number first, so each number has its own run of pieces.
    piece = F.when(F.col("pieces").isNull(), F.lit(0)).otherwise((F.col("turn") % PART_TURNS) * F.col("pieces") + range_of)
    placed = rows.join(crowded, same, "left").withColumn("piece", piece.cast("long"))
    parts = placed.groupBy("conv", "part", "piece").agg(F.sort_array(F.collect_list(F.struct("turn", "tie", "role", "text"))).alias("turns"))
    speakers = rows.where("role != 'system'").select(F.col("conv").alias("c"), F.col("role").alias("speaker")).distinct()
    seen = parts.join(speakers, F.col("conv").eqNullSafe(F.col("c")))
    rendered = seen.withColumn("turns", F.transform("turns", lambda t: _turn(t, F.col("speaker"))))
    return rendered.select(
        F.col("conv").alias(key),
        "speaker",
        "part",
        "piece",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        _learned(F.col("turns")).alias("learned"),
    )
