"""Language identification by compression.

A text compresses best after text in its own language.  Each language gets a
zstandard raw-content dictionary of sample texts; the language whose dictionary
makes the text smallest wins.  When the next language comes close the answer is
marked as not certain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.storage import documents, slices

LETTERS = re.compile(r"[^\W\d_]+")  # and some number signs, such as ½, which are no letters
UNDETERMINED = "und"


def words_only(text: str) -> bytes:
    """The text's words in lower case; marks and digits tell nothing of the language."""
    return " ".join(["", *filter(has_letter, LETTERS.findall(text.lower())), ""]).encode()


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def training_rows() -> Column:
    """Documents that may be learned from; the others measure held-out accuracy."""
    return F.expr("crc32(cast(doc_id as string)) % 4 <> 2")


def language_samples(docs: DataFrame, texts: int = 200, characters: int = 200_000) -> dict[str, bytes]:
    """Sample text by language: whole texts of up to ``texts`` documents and ``characters`` in all.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Only this sample is
    bounded; the choice by hashed id looks at every document.  A text that no
    longer fits is passed over.  Rows without language, id or text give nothing.
    """
    ids = docs.where("lang is not null and doc_id is not null and text is not null").select(
        "doc_id", "lang", F.length("text").alias("size")).where(F.col("size") <= characters)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    places = ids.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= texts)
    chosen, room = set(), {}
    for row in sorted(places.collect(), key=lambda row: row.place):
        if row.size <= room.setdefault(row.lang, characters):
            room[row.lang] -= row.size
            chosen.add((row.lang, row.doc_id, row.size))
    rows = docs.where(F.col("doc_id").isin(sorted({doc_id for _, doc_id, _ in chosen})) & F.col("lang").isNotNull()).where(
        F.length("text") <= characters).select("lang", "doc_id", "text").distinct().collect()
    rows = [row for row in rows if (row.lang, row.doc_id, len(row.text)) in chosen]
    samples: dict[str, list[str]] = {}
    for lang, _, text in sorted((r.lang, r.doc_id, r.text or "") for r in rows):
        samples.setdefault(lang, []).append(words_only(text))
    return {lang: b"".join(found) for lang, found in samples.items() if b"".join(found).strip()}


def with_language(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.01,
                  level: int = 3) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``certain`` for each row of ``docs``.

    Only ``text`` is looked at.  A null text, one without a letter, or any text
    while there are no samples is "und" with score 0.  Equal sizes give the
    alphabetically first language.  ``certain`` is false when the second
    language needs less than ``least_margin`` more bytes.  Rows are judged one
    by one, so repeated rows agree and an empty table stays empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang, sample in sorted(samples.items()):
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append((lang, zstandard.ZstdCompressor(dict_data=content, write_content_size=False)))

        def judge(text: str | None) -> tuple[str, float, bool]:
            if not coders or not text or not has_letter(text):
                return UNDETERMINED, 0.0, False
            data = words_only(text)
            sizes = sorted((len(coder.compress(data)), lang) for lang, coder in coders)
            if len(sizes) == 1:
                return sizes[0][1], 1.0, True
            (best, lang), (second, _) = sizes[:2]
            # A byte less speaks for the first language; each doubles its odds here.
            return lang, 1 / (1 + 2.0 ** -min(second - best, 60)), second - best >= least_margin * best

        for batch in slices(batches):
            found = list(zip(*map(judge, batch["text"].to_pylist())))
            yield pa.record_batch([batch["doc_id"], *map(pa.array, found)],
                                  ["doc_id", "lang_pred", "score", "certain"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, certain boolean")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    found = with_language(docs, language_samples(docs.where(training_rows())))
    return found.select("doc_id", (~training_rows()).alias("held_out"), "lang_pred", "score", "certain")
