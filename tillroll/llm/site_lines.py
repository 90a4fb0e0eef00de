"""Removal of lines that many sites repeat, with Spark SQL functions alone.

A HyperLogLog sketch for each distinct line estimates how many sites have it. Where
the estimate is too close to the threshold to tell, sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 10
# Sketches are this many standard errors off in practically no case.
SURE_ERRORS = 4


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` keys that at least ``min_sites`` values of ``site`` have."""
    error = SURE_ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS))
    spread = lines.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= min_sites * (1 - error) - 1)
    spread = spread.checkpoint()
    sure = spread.where(F.col("sites") > min_sites * (1 + error) + 1).select("line")
    near = spread.where(F.col("sites") <= min_sites * (1 + error) + 1).select("line")
    counted = lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
    return sure.unionByName(counted.where(F.col("sites") >= min_sites).select("line"))


def copied_lines(found: DataFrame, min_neighbours: int) -> DataFrame:
    """The ``line`` keys that belong to a copied text, of distinct rows ``text_key``, ``line``, ``before``, ``after``.

    Boilerplate stands beside many different lines. A line of a copied text has the same
    neighbour in most texts, or few neighbours at all.
    """
    beside = found.select("line", F.posexplode(F.array("before", "after")).alias("side", "neighbour"))
    uses = beside.groupBy("line", "side", "neighbour").agg(F.count("*").alias("uses"))
    real = F.col("neighbour").isNotNull()
    lines = uses.groupBy("line").agg(
        F.max(F.when(real, F.col("uses"))).alias("most"),
        F.count_if(real).alias("neighbours"),
        (F.sum("uses") / 2).alias("texts"),
    )
    return lines.where((F.col("neighbours") < min_neighbours) | (F.col("most") * 2 > F.col("texts"))).select("line")


def remove_site_lines(docs: DataFrame, min_sites: int = 10, most_share: float = 0.5) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` different sources have.

    Takes ``text`` and ``source``; a null source counts as one site. Lines are compared
    without spaces around them, and blank lines stay. Adds ``removed_lines``, the number of
    lines taken out, and replaces a column of that name. A text stays whole if it is a copy of
    another rather than a text with boilerplate: if more than ``most_share`` of its characters
    are in such lines that stand beside the same lines elsewhere, or if it has no other lines.
    Every row is returned; null and empty texts stay as they are.
    """
    split = F.split("text", "\n")
    keyed = docs.withColumn("removed_lines", F.xxhash64("text"))
    keys = F.transform(F.filter(split, lambda line: F.trim(line) > ""), _key)
    no_key = F.array(F.lit(None).cast("long"))
    lines = keyed.select(
        F.col("removed_lines").alias("text_key"),
        F.coalesce("source", F.lit("")).alias("site"),
        F.inline(
            F.arrays_zip(
                keys.alias("line"),
                F.concat(no_key, keys).alias("before"),
                F.slice(keys, 2, F.greatest(F.size(keys), F.lit(0))).alias("after"),
            )
        ).alias("line", "before", "after"),
    ).where("line is not null")
    widespread = widespread_lines(lines.select("line", "site"), min_sites)
    # Dealt by text: a line that most texts have would otherwise end in one task.
    found = lines.drop("site").join(widespread, "line").repartition("text_key").distinct().checkpoint()
    copied = copied_lines(found, min_sites).withColumn("copied", F.col("line"))
    affected = (
        found.join(copied, "line", "left")
        .groupBy("text_key")
        .agg(F.collect_set("line").alias("lines"), F.collect_set("copied").alias("copied"))
        .select(F.struct("text_key", "lines", "copied").alias("removed_lines_found"))
    )
    joined = keyed.join(affected, F.col("removed_lines") == F.col("removed_lines_found.text_key"), "left")

    def without(listed: str) -> Column:
        return F.filter(split, lambda line: ~F.array_contains(F.col(f"removed_lines_found.{listed}"), _key(line)))

    left = without("lines")
    uncopied = F.char_length(F.array_join(without("copied"), "\n"))
    cleaned = F.exists(left, lambda line: F.trim(line) > "") & (uncopied >= F.char_length("text") * (1 - most_share))
    change = F.struct(F.array_join(left, "\n").alias("text"), (F.size(split) - F.size(left)).alias("n"))
    return (
        joined.withColumn("removed_lines_found", F.when(F.col("removed_lines_found").isNotNull() & cleaned, change))
        .withColumn("text", F.coalesce("removed_lines_found.text", "text"))
        .withColumn("removed_lines", F.coalesce("removed_lines_found.n", F.lit(0)))
        .drop("removed_lines_found")
    )
