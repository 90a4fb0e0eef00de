"""Groups of documents whose word shingles are nearly the same.

Every distinct shingle set keeps its smallest hash values as a bottom-k sketch.
Inverted lists of retained values propose pairs, the sketch of a pair's union
estimates its similarity, and the full sets confirm it. Exact copies share one
set and are never compared.

A set is listed only under its rarest retained values: two sets as similar as
asked for differ in few values, so they must share one of those. Common passages
therefore propose nothing. A list of any length is linked to its most typical
member first. Members that this leaves in different groups are then listed under the
rarest shingles of their full sets, which leaves few pairs to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import session
from tillroll.llm.words import shingle_set

SKETCH_SIZE = 64
# Listed values of a set if it or a similar one can be larger than its sketch. Of 64 retained values, 32 or more
# differ between two sets of similarity 0.8 in about one pair in 10 million.
LISTED_VALUES = 32
# A pair whose sketches estimate a similarity this many standard errors too low is not compared in full.
SURE_ERRORS = 6


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work area and read back, which ends their lineage."""
    path = session.new_work_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sketches(shingle_words: int, sketch_size: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(values) for values in sets],
                    "set_key": [xxhash.xxh3_128_digest(values.tobytes()) for values in sets],
                    "sketch": [values[:sketch_size].view(np.int64) for values in sets],
                }
            )

    return sketch


def _full_sets(shingle_words: int):
    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["doc_id"], "values": sets})

    return full


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of the links ``a``, ``b``; a component is its smallest node.

    Alternates between linking each node's larger neighbours and its smaller ones to
    its smallest neighbour, until nothing changes. Every round is checkpointed.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(lowest.where("u > m").select("u", F.col("m").alias("v"))).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.where("u > v").unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    grouped = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return grouped.unionByName(roots)


def _misses(n: Column, other: Column, min_percent: int) -> Column:
    """How many values of a set of size ``n`` a similar one of size ``other`` can lack."""
    return n - F.ceil((n + other) * (min_percent / (100.0 + min_percent)) - 1e-6)


def _rare_values(sets: DataFrame, listed: Column) -> DataFrame:
    """The rarest values of each set of ``values``, as far as other sets have them too.

    Returns ``node``, ``n``, ``alone`` (how many values no other set has) and ``listed``, the next
    rarest, up to the number given, in which those alone count too. Sets with none are left out.
    """
    values = sets.select("node", "n", F.size("values").alias("size"), F.explode("values").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    return (
        values.join(shared, "value")
        .groupBy("node", "n", "size")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("found"))
        .withColumn("alone", F.col("size") - F.size("found"))
        .withColumn("room", listed.cast("int") - F.col("alone"))
        .where("room > 0")
        .select("node", "n", "alone", F.expr("transform(slice(found, 1, greatest(room, 0)), x -> x.value)").alias("listed"))
    )


def near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    sketch_size: int = SKETCH_SIZE,
    listed_values: int = LISTED_VALUES,
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Takes ``doc_id`` (whole number) and ``text`` of ``docs`` and ignores other columns.
    Two documents are linked if their shingle sets' intersection is at least
    ``min_percent`` percent of their union. Returns, for every input row, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest linked doc_id, directly or through
    others) and ``kept`` (whether the document is the one that stands for its group).

    Texts that are null or hold no word have no shingles and are linked with nothing.
    Rows that repeat a doc_id count as one document. A row without a doc_id has no
    component and is kept. An empty table gives an empty result.
    """
    session.checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sets = _stored(
        texts.mapInPandas(
            _sketches(shingle_words, sketch_size),
            "doc_id long, n_shingles long, set_key binary, sketch array<long>",
        ),
        "shingle-sketches",
    )
    with_words = sets.where("n_shingles > 0 and doc_id is not null")
    classes = with_words.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    classes = classes.persist(StorageLevel.DISK_ONLY)
    nodes = (
        with_words.join(classes.hint("shuffle_hash"), "set_key")
        .where("doc_id = node")
        .select("node", F.col("n_shingles").alias("n"), "sketch")
    )

    links = _links(texts, nodes, min_percent, shingle_words, sketch_size, listed_values)
    groups = connected_components(links)
    members = classes.join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("class_component")
    )
    found = sets.join(members, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class_component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _links(
    texts: DataFrame, nodes: DataFrame, min_percent: int, shingle_words: int, sketch_size: int, listed_values: int
) -> DataFrame:
    """Confirmed links ``a``, ``b`` that connect all similar nodes, directly or through others."""
    whole = _misses(F.col("n"), F.col("n") * min_percent / 100, min_percent) + 1
    # Only where the sketch of every similar set is that whole set do the fewest values do.
    rarest = F.when(F.col("n") * 100 <= sketch_size * min_percent, whole).otherwise(F.lit(listed_values))
    lists = _stored(_rare_values(nodes.withColumnRenamed("sketch", "values"), rarest), "rare-values")
    sketches = _stored(nodes.join(lists.select("node"), "node", "left_semi").select("node", "sketch"), "candidates")

    entries = lists.select("node", "n", "alone", F.explode("listed").alias("value"))
    typical = entries.groupBy("value").agg(F.min(F.struct("alone", "node", "n")).alias("t"), F.count("*").alias("c"))
    to_typical = (
        entries.join(typical.where("c > 1"), "value")
        .where(F.col("node") != F.col("t.node"))
        .where(_sizes_fit(F.col("n"), F.col("t.n"), min_percent))
        .select(F.least("node", "t.node").alias("a"), F.greatest("node", "t.node").alias("b"))
        .distinct()
    )
    first = _confirmed(texts, sketches, to_typical, min_percent, shingle_words, sketch_size).checkpoint()

    groups = connected_components(first)
    grouped = lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = _in_open_lists(grouped).select("node", "n", "component").checkpoint()
    full = texts.join(unsettled.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").mapInPandas(
        _full_sets(shingle_words), "node long, values array<long>"
    )
    entries = (
        _rare_values(full.withColumn("n", F.size("values")), whole)
        .join(unsettled.select("node", "component"), "node")
        .select("node", "n", "component", "alone", F.posexplode("listed").alias("place", "value"))
        .withColumn("before", F.col("alone") + F.col("place"))
        .checkpoint()
    )
    x, y = ({name: F.col(f"{side}.{name}") for name in entries.columns} for side in "xy")
    across = (
        entries.alias("x")
        .join(
            entries.alias("y"),
            (x["value"] == y["value"])
            & (x["component"] < y["component"])
            & (x["before"] <= _misses(x["n"], y["n"], min_percent))
            & (y["before"] <= _misses(y["n"], x["n"], min_percent)),
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
        .join(to_typical, ["a", "b"], "left_anti")
    )
    second = _confirmed(texts, sketches, across, min_percent, shingle_words, sketch_size)
    return first.unionByName(second)


def _in_open_lists(grouped: DataFrame) -> DataFrame:
    """The nodes listed under a value that nodes of another component are listed under too."""
    entries = grouped.select("node", "component", F.explode("listed").alias("value"))
    spread = entries.groupBy("value").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    unsettled = entries.join(spread.where("lo < hi"), "value").select("node").distinct()
    return grouped.join(unsettled, "node", "left_semi")


def _sizes_fit(n: Column, m: Column, min_percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * min_percent


def _confirmed(
    texts: DataFrame, sketches: DataFrame, pairs: DataFrame, min_percent: int, shingle_words: int, sketch_size: int
) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough.

    Pairs whose union sketch estimates a similarity more than ``SURE_ERRORS`` standard
    errors below the threshold are left out before the full sets are fetched.
    """
    share = min_percent / 100
    least = share - SURE_ERRORS * math.sqrt(share * (1 - share) / sketch_size)
    likely = (
        pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("s")), "a")
        .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("t")), "b")
        .withColumn("lowest", F.slice(F.sort_array(F.array_union("s", "t")), 1, sketch_size))
        .withColumn("both", F.size(F.array_intersect("lowest", F.array_intersect("s", "t"))))
        .where(F.col("both") >= F.size("lowest") * least)
        .select("a", "b")
        .checkpoint()
    )
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    full = texts.join(wanted, "doc_id", "left_semi").mapInPandas(
        _full_sets(shingle_words), "node long, values array<long>"
    )
    common = F.size(F.array_intersect("s", "t"))
    return (
        likely.join(full.select(F.col("node").alias("a"), F.col("values").alias("s")), "a")
        .join(full.select(F.col("node").alias("b"), F.col("values").alias("t")), "b")
        .where(common * 100 >= (F.size("s") + F.size("t") - common) * min_percent)
        .select("a", "b")
    )
