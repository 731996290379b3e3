"""Finding sets that share most of their items, without comparing all pairs.

Two sets whose common items are more than half of all their items must share one
of the rarer half of each, so only sets that meet there are compared.  Items
that fill many sets (a notice that heads every file) hardly ever belong to the
rarer half.  Equal sets are compared once, as one class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import stored


def overlapping_pairs(sets: DataFrame, by: Sequence[str], name: str, items: str) -> DataFrame:
    """(by..., a, b, shared, similarity): pairs of ``name`` values, ``a < b``, whose
    sets of items have more than half of all their items in common.

    ``items`` is an array of distinct values (digests, to keep rows narrow).
    Empty sets are in no pair.  ``similarity`` is shared over all items.
    """
    digest = F.sha2(F.array_join(F.transform(F.sort_array(items), F.hex), ","), 256)
    named = sets.where(F.size(items) > 0).select(*by, F.col(name).alias("name"), F.col(items).alias("items"), digest.alias("class"))
    named = stored(named, "sets")
    classes = named.dropDuplicates([*by, "class"]).select(*by, "class", "items")
    entries = classes.select(*by, "class", F.size("items").alias("n"), F.explode("items").alias("item"))
    rarity = entries.groupBy(*by, "item").agg(F.count(F.lit(1)).alias("holders"))
    place = F.row_number().over(Window.partitionBy(*by, "class").orderBy("holders", "item"))
    rare_half = entries.join(rarity, [*by, "item"]).withColumn("place", place).where("2 * place <= n + 1 and holders > 1")

    left = rare_half.select(*by, "item", F.col("class").alias("class_a"), F.col("n").alias("n_a"))
    right = rare_half.select(*by, "item", F.col("class").alias("class_b"), F.col("n").alias("n_b"))
    near_sizes = "class_a < class_b and 2 * n_a > n_b and 2 * n_b > n_a"
    met = left.join(right, [*by, "item"]).where(near_sizes).select(*by, "class_a", "class_b").distinct()
    with_a = met.join(classes.select(*by, F.col("class").alias("class_a"), F.col("items").alias("items_a")), [*by, "class_a"])
    both = with_a.join(classes.select(*by, F.col("class").alias("class_b"), F.col("items").alias("items_b")), [*by, "class_b"])
    shared = F.size(F.array_intersect("items_a", "items_b"))
    compared = both.select(*by, "class_a", "class_b", shared.alias("shared"), (F.size("items_a") + F.size("items_b") - shared).alias("total"))
    equal = classes.select(*by, F.col("class").alias("class_a"), F.col("class").alias("class_b"), F.size("items").alias("shared"), F.size("items").alias("total"))
    linked = compared.where("2 * shared > total").unionByName(equal)

    members = named.select(*by, "class", "name")
    pairs = linked.join(members.withColumnsRenamed({"class": "class_a", "name": "x"}), [*by, "class_a"]).join(
        members.withColumnsRenamed({"class": "class_b", "name": "y"}), [*by, "class_b"]
    ).where("x < y or (class_a != class_b and x != y)")
    return pairs.select(
        *by, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.col("shared").cast("long").alias("shared"),
        (F.col("shared") / F.col("total")).alias("similarity"),
    )
