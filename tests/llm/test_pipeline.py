"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

# Columns with the names of the operators' own results pass through unchanged.
DOCS = "doc_id long, text string, source string, n_chars long, quality string, leaks string, removed_lines string"


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(words))


def length(text: str | None) -> int | None:
    return None if text is None else len(text)


def table(spark, texts: list):
    rows = [(number, text, f"site{number}", length(text), "good", "none", "many") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def kept(stage, spark, docs, folder=None) -> dict:
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(row[4:] == ("good", "none", "many") and row.n_chars == length(row.text) for row in rows)
    return {row.doc_id: row.text for row in rows}


def test_short_and_repeating_texts_go(spark):
    docs = table(spark, [None, "", "too short", "again and again " * 40, *map(prose, range(20))])
    assert not kept(corpus_pipeline.good_documents, spark, docs).keys() & {0, 1, 2, 3}


def test_site_lines_go_from_their_documents(spark):
    own = [prose(number) for number in range(12)]
    docs = table(spark, [None, "", *[f"Read our newsletter\n{text}" for text in own]])
    assert kept(corpus_pipeline.without_site_lines, spark, docs) == dict(enumerate([None, "", *own]))


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, [prose(1), prose(1) + " end", prose(1), prose(2), "", None])
    other = table(spark, [prose(3)])
    texts = [row.text for row in corpus_pipeline.one_of_each_group(spark, docs.union(docs).union(other), "").collect()]
    # Two different texts share the first doc_id; each stays.
    assert len(texts) == 5 and {prose(2), prose(3), "", None} < set(texts)


def test_benchmark_passages_go(spark, scratch_dir):
    item = prose(5, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, [prose(1), f"{prose(2)} {item} {prose(3)}", None])
    assert kept(corpus_pipeline.without_benchmarks, spark, docs, scratch_dir) == {0: prose(1), 2: None}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_accept_an_empty_table(spark, scratch_dir, name, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert stage(spark, table(spark, ["gone"]).limit(0), scratch_dir).count() == 0, name
