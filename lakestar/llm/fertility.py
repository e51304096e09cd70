"""Quality rules from how a public vocabulary splits a text.

A vocabulary trained on ordinary text needs few tokens for ordinary words.
Markup, lists of symbols, shouting and copied words show in three measures:
characters per token, the share of tokens that stand for single bytes, and the
entropy of the tokens used.  Each language has its band for each measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.storage import documents, held, slices, vocabulary

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
BLOCK = 128
MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, evenness double")


@dataclass(frozen=True)
class Band:
    """What a kept text's measures must not leave."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float
    least_evenness: float


#: By the ``lang`` column.  Texts of other and null languages go by their main script.
BANDS = {
    "en": Band(1.2, 12, 0.2, 0.797),
    "de": Band(1.2, 12, 0.2, 0.795),
    "fr": Band(1.2, 12, 0.2, 0.787),
    "es": Band(1.2, 12, 0.2, 0.785),
}
LATIN_BAND = Band(1.2, 12, 0.2, 0.785)
#: For scripts of which the vocabulary has few pieces: only refuses extremes.
OTHER_BAND = Band(0.2, 12, 0.9, 0.6)


class WordTokens(dict):
    """Maps words (UTF-8) to their ids, packed; starts anew at ``limit`` words."""

    def __init__(self, path: str, limit: int = 500_000) -> None:
        super().__init__()
        self.limit = limit
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.model.encode(word.decode()), "<u2").tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i:i + count] |= repeated
    return int(covered.sum())


def evenness(ids: np.ndarray) -> float:
    """Mean entropy of a text's blocks of BLOCK tokens, as a share of the most possible.

    Blocks make long and short texts comparable.  The last block may overlap
    the one before it; a shorter text is one block.
    """
    size = min(len(ids), BLOCK)
    if size < 2:
        return 0.0
    whole = len(ids) // size * size
    blocks = np.concatenate([ids[:whole], ids[len(ids) - size if whole < len(ids) else len(ids):]])
    keys = np.repeat(np.arange(len(blocks) // size) << 32, size) | blocks
    shares = np.unique(keys, return_counts=True)[1] / size
    return float(-(shares * np.log2(shares)).sum() / (len(blocks) // size) / np.log2(size))


def measure(text: str | None, tokens: WordTokens) -> tuple:
    """The columns of MEASURES_SCHEMA for one text; a null text has no words."""
    data = (text or "").encode()
    words = data.split()  # for bytes, white space is the ASCII white space
    ids = np.frombuffer(b"".join(map(tokens.__getitem__, words)), "<u2")
    word_bytes = np.frombuffer(b"".join(words), np.uint8)
    chars = int(((word_bytes & 0xC0) != 0x80).sum())
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), chars, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(ids),
            chars / max(1, len(ids)), float(tokens.is_byte[ids].mean()) if len(ids) else 0.0,
            evenness(ids))


def with_measures(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with a struct ``measures`` for its ``text``, in one pass without a shuffle."""
    schema = docs.withColumn("measures", F.lit(None).cast(f"struct<{MEASURES_SCHEMA.replace(' ', ':').replace(',:', ',')}>")).schema
    names = [field.name for field in schema["measures"].dataType]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = held(WordTokens, model)
        for batch in slices(batches):
            found = [dict(zip(names, measure(text, tokens))) for text in batch["text"].to_pylist()]
            kind = pa.struct([(n, pa.float64() if i > 5 else pa.int64()) for i, n in enumerate(names)])
            yield pa.record_batch([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "measures"])

    return docs.mapInArrow(run, schema)


def mostly_latin(text: Column) -> Column:
    """Whether at least half of a text's letters are Latin; true without letters."""
    return F.regexp_count(text, F.lit(r"\p{IsLatin}")) >= F.regexp_count(text, F.lit(r"[\p{L}&&\P{IsLatin}]"))


def with_verdict(docs: DataFrame, model: str, bands: dict[str, Band] = BANDS,
                 latin: Band = LATIN_BAND, other: Band = OTHER_BAND) -> DataFrame:
    """``with_measures`` and the verdicts ``base_failed`` and ``kept``.

    ``docs`` has ``text`` and ``lang``.  ``base_failed``: fewer than 10 words,
    or more than a fifth of the words in repeated windows of five.  A null or
    empty text has no words and so fails.  ``kept``: the text didn't fail and
    its measures lie in its language's band, or in its main script's if ``lang``
    is null or has no band.  Each row is judged by itself, so
    repeated rows get the same verdict; an empty table stays empty.
    """
    measured = with_measures(docs, model)

    def inside(band: Band) -> Column:
        m = F.col("measures")
        return (m.chars_per_token.between(band.least_chars_per_token, band.most_chars_per_token)
                & (m.byte_share <= band.most_byte_share) & (m.evenness >= band.least_evenness))

    fits = F
    for lang, band in bands.items():
        fits = fits.when(F.col("lang") == lang, inside(band))
    fits = fits.when(mostly_latin(F.coalesce("text", F.lit(""))), inside(latin))
    failed = F.expr("measures.n_words < 10 or 100 * measures.n_repeat_words > 20 * measures.n_words")
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & fits.otherwise(inside(other)))


def keep_good(docs: DataFrame, model: str) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    # Other columns get plain names meanwhile, so that none clashes with a measure.
    names = {name: name if name in ("text", "lang") else f"column_{i}" for i, name in enumerate(docs.columns)}
    found = with_verdict(docs.toDF(*names.values()), model)
    return found.where("kept").select(*(F.col(short).alias(name) for name, short in names.items()))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, measures and verdict for every document."""
    judged = with_verdict(documents(spark, data_dir).select("doc_id", "text", "lang"),
                          vocabulary("piece_bpe_32k.model"))
    return judged.select(
        "doc_id", *(f"measures.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words")), "base_failed", "kept",
        *(f"measures.{n}" for n in ("n_tokens", "chars_per_token", "byte_share", "evenness")))
