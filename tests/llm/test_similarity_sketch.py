"""Sketches and near duplicates of small texts, compared with all pairs.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from lakestar.llm import similarity_sketch as sketch

SCHEMA = "doc_id long, text string, component string, size string, band string"
WORDS = [f"w{i}" for i in range(400)]


def made_up_texts() -> list[tuple]:
    chosen = random.Random(8)
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    for group, (copies, edits) in enumerate([(1, 0), (60, 4), (60, 12), (25, 8), (10, 1), (40, 20)]):
        base = [chosen.choice(WORDS) for _ in range((150, 200, 260, 80, 12, 3000)[group])]
        for _ in range(copies):
            words = list(base)
            for _ in range(chosen.randint(0, edits)):
                words[chosen.randrange(len(words))] = chosen.choice(WORDS)
            texts.append(" ".join(words) + " " * chosen.randint(0, 1))
    texts += [" ".join(chosen.choice(WORDS) for _ in range(60)) for _ in range(80)] + texts[:40]
    ids = list(range(len(texts)))
    chosen.shuffle(ids)
    return [(i, text, "clash", None, "x") for i, text in zip(ids, texts)]


def shingles(text: str | None, width: int = 4) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def expected(rows: list[tuple]) -> dict:
    sets = {row[0]: shingles(row[1]) for row in rows}
    group = {i: i for i in sets}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                first, second = sorted((top(a), top(b)))
                group[second] = first
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sketch.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {row[0]: tuple(row)[1:] for row in found} == expected(rows)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = "a text of more than four words"
    rows = [(None, text), (None, text), (5, text), (5, "quite another text with other words"), (7, text), (None, None)]
    docs = spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    found = sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in sketch.near_duplicates(docs).collect())
    assert found == [(0, 0, True), (0, 5, False), (0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert sketch.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_fill_every_place_and_estimate_likeness():
    chosen = np.random.default_rng(3)
    common, own, other = (chosen.integers(0, 2 ** 63, n, np.uint64) for n in (3000, 600, 400))
    sets = [np.concatenate([common, own]), np.concatenate([common, other]), common[:1], common[:3], common[:0]]
    found = sketch.sketches(sets, 1024)
    assert (found[:4] != 2 ** 64 - 1).all() and (found[4] == 2 ** 64 - 1).all()
    assert abs((found[0] == found[1]).mean() - 3000 / 4000) < 0.06
    one_by_one = np.concatenate([sketch.sketches([s], 1024) for s in sets])
    assert (found == one_by_one).all()
