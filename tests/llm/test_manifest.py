"""Hash trees over small tables, compared with trees built in plain Python.  All rows are made up."""

from __future__ import annotations

import hashlib
import string
import zlib

from pyspark.sql import functions as F

from lakestar.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    texts = (None if row[c] is None else str(row[c]) for c in COLUMNS)
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the digests before and after it at each level."""
    nodes, members = leaves, [[i] for i in range(len(leaves))]
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        nodes, members = ([digest(*(nodes[k] for k in run)) for run in runs],
                          [[i for k in run for i in members[k]] for run in runs])
    return nodes[0], paths


def expected(rows: list[dict]) -> dict:
    parts = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for part in parts:
        mine = sorted((r for r in rows if r["lang"] == part), key=lambda r: r["doc_id"])
        trees.append((mine, *tree([leaf(r) for r in mine])))
    root, above = tree([subroot for _, subroot, _ in trees])
    found = {}
    for (mine, subroot, paths), rest in zip(trees, above):
        for row, path in zip(mine, paths):
            changed = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"]:
                changed["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
            inner = leaf(changed)
            for before, after in path + rest:
                inner = digest(before, inner, after)
            proof = digest(*(side for step in path + rest for side in step))
            found[row["doc_id"]] = (leaf(row), subroot, root, proof, inner, inner == root)
    return found


def made_up_rows(count: int) -> list[dict]:
    langs = ["en"] * 5 + ["de", None, "émoji 😀", ""]
    rows = [{"doc_id": i * 7 % 1009, "source": None if i % 4 == 0 else "web", "lang": langs[i % len(langs)],
             "n_chars": None if i % 6 == 0 else i, "text": (None, "", "Ünïcode É A-Z", "plain", "LONG " * 300)[i % 5]}
            for i in range(count)]
    return [*rows, {"doc_id": 2000, "source": "x", "lang": "alone", "n_chars": 1, "text": "One of its kind"}]


def test_every_proof_equals_the_one_of_a_tree_built_in_python(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    for count in (700, 0):
        rows = made_up_rows(count)
        docs = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], schema).repartition(5)
        changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate(
            "text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
        docs = docs.withColumns({"digest": manifest.document_digest(), "copy": manifest.document_digest(changed)})
        back = manifest.folded(F.col("row.copy"), F.col("path"))
        proved = manifest.manifest(docs, "lang", "doc_id").select(
            "row.doc_id", "row.digest", "subroot", "root", manifest.proof_digest(F.col("path")), back, back == F.col("root"))
        found = {row[0]: tuple(row)[1:] for row in proved.collect()}
        assert found == expected(rows)
    assert not all(r[-1] for r in expected(made_up_rows(700)).values())


def test_repeated_and_null_rows_are_leaves_and_an_empty_table_has_none(spark):
    rows = spark.createDataFrame([(None, "a", "path"), (None, "a", "path"), (3, None, None)] * 4,
                                 "doc_id long, lang string, root string")
    rows = rows.withColumn("digest", manifest.row_digest({c: F.col(c) for c in rows.columns}))
    found = manifest.manifest(rows, "lang", "doc_id").collect()
    assert len(found) == 12 and len({r.root for r in found}) == 1 and len({r.subroot for r in found}) == 2
    assert manifest.manifest(rows.limit(0), "lang", "doc_id").count() == 0
