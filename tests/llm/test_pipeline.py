"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from lakestar.llm.storage import stored
from lakestar.session import checkpoint_dir


def words(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=4)) for _ in range(count))


def test_a_passage_of_over_fifty_words_is_taken_out(spark, small_dir):
    shared = words(1, 51)  # 254 bytes
    rows = [(i, f"{words(10 + i, 80)} {shared} {words(20 + i, 80)}") for i in range(2)] + [(2, words(30, 200))]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "documents")
    found = {row.doc_id: row.text for row in corpus_pipeline.repeated_text(spark, docs, small_dir).collect()}
    assert found == {i: text.replace(f" {shared} ", "") for i, text in rows}


def test_copies_go_without_another_copy_of_the_table(spark, small_dir):
    rows = [(i % 7, words(i // 2, 60)) for i in range(40)] + [(None, words(0, 60)), (None, None), (3, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), "documents")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    kept = corpus_pipeline.near_duplicates(spark, docs, small_dir).collect()
    assert sorted(row.text or "" for row in kept) == sorted(["", "", *{text for _, text in rows if text}])
    written = [spark.read.parquet(str(path)).schema.simpleString() for path in set(folder.iterdir()) - before]
    assert written and not [schema for schema in written if "text:" in schema]
