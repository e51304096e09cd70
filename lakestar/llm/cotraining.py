"""Quality and toxicity scores from two classifiers that teach each other.

One classifier reads the text, the other what is known about the page: its
source, language and length.  Each labels the documents it is sure of for the
other, over some rounds.  Then their scores are calibrated on labelled
documents that neither learned from, and combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.storage import documents, held, slices, stored

SIZE = 1 << 18
MARKS = b"#*$%&|<>"
EDGES = b".,;:!?\"'()[]#*$%&|<>"


class WordFeatures(dict):
    """Maps words (UTF-8) to feature numbers, without case and outer punctuation."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.decode().lower().encode().strip(EDGES)) % SIZE
        return found


def named(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\x1f".join(map(str, ("", *parts)))) % SIZE


def text_features(text: str | None) -> np.ndarray:
    """Words that occur in a text, and how much of it is marks, capitals and repeated words."""
    data = (text or "").encode()
    words = data.split()
    found = np.unique(np.fromiter(map(held(WordFeatures).__getitem__, words), np.int64, len(words)))
    size = max(1, len(data))
    shares = ((size - len(data.translate(None, MARKS))) / size,
              (size - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
              1 - len(found) / max(1, len(words)))
    return np.unique(np.r_[found, [named(i, int(8 * share**0.5)) for i, share in enumerate(shares)]])


def page_features(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    return np.unique([named("source", source), named("lang", lang), named("length", len(text or "").bit_length())])


@dataclass
class Sets:
    """Feature sets of several rows, one after another.  No set is empty."""

    features: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, column: pa.Array | pa.ChunkedArray) -> Sets:
        parts = column.to_pylist()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        return cls(np.frombuffer(b"".join(parts), "<i4"), np.cumsum(sizes) - sizes)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts)), np.diff(np.r_[self.starts, len(self.features)]))


def feature_columns(batch: pa.RecordBatch) -> list[pa.Array]:
    """Both views' features of each row, as packed 32-bit numbers."""
    texts = batch["text"].to_pylist()
    pages = zip(batch["source"].to_pylist(), batch["lang"].to_pylist(), texts)
    return [pa.array([found.astype("<i4").tobytes() for found in view], pa.binary())
            for view in (map(text_features, texts), (page_features(*page) for page in pages))]


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def feature_counts(sets: Sets, truth: np.ndarray) -> np.ndarray:
    """Rows with each feature and, last, all rows: first those with truth 1, then those with 0."""
    owners = truth[sets.owners()]
    return np.concatenate([np.r_[np.bincount(sets.features[owners == t], minlength=SIZE), (truth == t).sum()]
                           for t in (1, 0)]).astype(float)


@dataclass
class Linear:
    """A logistic model over sets of features: the features it looks at, their weights and, last, the bias."""

    chosen: np.ndarray
    weights: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, before: Linear | None, keep: int = 400) -> Linear:
        """Looks at the features that tell most, with the weights they had ``before``."""
        (*_, yes), (*_, no) = counts.reshape(2, -1)
        seen_yes, seen_no = counts.reshape(2, -1)[:, :-1]
        share = (seen_yes + seen_no + 1) / (yes + no + 2)
        yes, no = max(1, yes), max(1, no)
        telling = np.abs(seen_yes / yes - seen_no / no) / np.sqrt(share * (1 - share) * (1 / yes + 1 / no))
        chosen = np.argsort(-telling, kind="stable")[:keep]
        return cls(chosen, np.r_[before.full()[chosen], before.weights[-1]] if before else np.zeros(len(chosen) + 1))

    def full(self) -> np.ndarray:
        weights = np.zeros(SIZE)
        weights[self.chosen] = self.weights[:-1]
        return weights

    def score(self, sets: Sets) -> np.ndarray:
        return np.add.reduceat(self.full()[sets.features], sets.starts) + self.weights[-1]

    def gain(self, sets: Sets, truth: np.ndarray, balance: np.ndarray) -> np.ndarray:
        """The log-likelihood of ``truth`` and its slope by each weight.  A row counts ``balance[truth]``."""
        score, weight = np.clip(self.score(sets), -30, 30), balance[truth]
        error = weight * (truth - chance(score))
        number = np.full(SIZE, len(self.chosen))
        number[self.chosen] = np.arange(len(self.chosen))
        slope = np.bincount(number[sets.features], error[sets.owners()], len(self.chosen) + 1)
        slope[-1] = error.sum()
        return np.r_[-weight @ np.logaddexp(0, np.where(truth == 1, -score, score)), slope]


@dataclass
class Judge:
    """Both views and how to combine them into one probability."""

    views: tuple[Linear, Linear]
    mix: np.ndarray

    def probability(self, text: Sets, page: Sets) -> np.ndarray:
        return chance(np.stack([self.views[0].score(text), self.views[1].score(page), np.ones(len(text.starts))], axis=1)
                      @ self.mix)


def climb(gain: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a greater ``gain``, which returns value and slope (limited-memory BFGS)."""
    value, slope = gain(at)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        way, parts = slope.copy(), []
        for moved, bent, product in reversed(past):
            parts.append(moved @ way / product)
            way -= parts[-1] * bent
        way *= past[-1][2] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1e-12, np.linalg.norm(slope))
        for (moved, bent, product), part in zip(past, reversed(parts)):
            way += (part - bent @ way / product) * moved
        length = 1.0
        new_value, new_slope = gain(at + way)
        while new_value < value + 1e-4 * length * (slope @ way) and length > 1e-3:
            length /= 4
            new_value, new_slope = gain(at + length * way)
        if new_value <= value:
            break
        moved, bent = length * way, slope - new_slope
        if moved @ bent > 1e-12:
            past.append((moved, bent, moved @ bent))
        at, value, slope = at + moved, new_value, new_slope
    return at


def summed(rows: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``work`` makes of all batches: in each task, then by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += work(batch)
        places = np.flatnonzero(total)
        yield pa.record_batch([pa.array(places), pa.array(total[places])], ["place", "value"])

    found = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    return total


def combined(views: tuple[Linear, Linear], sets: list[Sets], truth: np.ndarray) -> Judge:
    """Weighs the views by labelled rows that neither learned from."""
    scores = np.stack([*(m.score(s) for m, s in zip(views, sets)), np.ones(len(truth))], axis=1)[truth >= 0]
    truth, mix = truth[truth >= 0], np.array([1.0, 0.0, 0.0])
    for _ in range(25):  # Newton's method for a logistic model of three weights
        likely = chance(scores @ mix)
        slope = scores.T @ (truth - likely) - 0.1 * (mix - [1, 0, 0])
        curve = (scores * (likely * (1 - likely))[:, None]).T @ scores + 0.1 * np.eye(3)
        mix = mix + np.linalg.solve(curve, slope)
    return Judge(views, mix)


def teach(known: pa.Table, pool: DataFrame, targets: tuple[str, ...], rounds: int = 3,
          sure: float = 0.95) -> dict[str, Judge]:
    """Co-training of two views for each target.

    Both tables have the packed features ``words`` and ``page`` and the targets:
    1, 0 or, for unlabelled rows, -1.  ``known`` is held in memory, and every
    fourth row of it is kept for weighing the views.  Of ``pool`` all unlabelled
    rows take part in every round, and only sums over them leave the executors.
    """
    held = np.arange(known.num_rows) % 4 == 0
    learned, checked = known.filter(pa.array(~held)), known.filter(pa.array(held))
    tasks = [(target, view) for target in targets for view in range(2)]

    def views(rows: pa.RecordBatch | pa.Table) -> list[Sets]:
        return [Sets.read(rows["words"]), Sets.read(rows["page"])]

    learned_views = views(learned)
    learned_truth = [learned[target].to_numpy() for target, _ in tasks]

    def fit(teachers: list[Linear]) -> list[Linear]:
        """Models for all tasks, from labelled rows and what the other view's teacher is sure of."""
        def taught(batch: pa.RecordBatch) -> tuple[list[Sets], list[np.ndarray]]:
            sets, truth = views(batch), []
            for number, (target, view) in enumerate(tasks):
                likely = chance(teachers[number ^ 1].score(sets[1 - view]))
                told = np.where(np.maximum(likely, 1 - likely) >= sure, likely > 0.5, -1)
                truth.append(np.where(batch[target].to_numpy() < 0, told, -1))
            return sets, truth

        def total(work: Callable[[int, Sets, np.ndarray], np.ndarray]) -> np.ndarray:
            """One row of sums for each task."""
            def every(sets: list[Sets], truth: list[np.ndarray]) -> np.ndarray:
                return np.concatenate([work(i, sets[view], truth[i]) for i, (_, view) in enumerate(tasks)])

            found = every(learned_views, learned_truth)
            if teachers:
                found = found + summed(pool, lambda batch: every(*taught(batch)), len(found))
            return found.reshape(len(tasks), -1)

        counts = total(lambda _, sets, truth: feature_counts(sets, truth))
        # Both answers weigh the same; rows without one (-1) weigh nothing.
        balance = [np.array([0.5 / max(1, row[-1]), 0.5 / max(1, row[SIZE]), 0]) for row in counts]
        models = [Linear.start(row, before) for row, before in zip(counts, teachers or [None] * len(tasks))]

        def gain(weights: np.ndarray) -> tuple[float, np.ndarray]:
            now = [Linear(m.chosen, w) for m, w in zip(models, weights.reshape(len(tasks), -1))]
            found = total(lambda i, sets, truth: now[i].gain(sets, truth, balance[i]))
            return found[:, 0].sum() - 5e-5 * weights @ weights, found[:, 1:].ravel() - 1e-4 * weights

        best = climb(gain, np.concatenate([m.weights for m in models]))
        return [Linear(m.chosen, w) for m, w in zip(models, best.reshape(len(tasks), -1))]

    models = fit([])
    for _ in range(rounds):
        models = fit(models)
    return {target: combined((models[2 * i], models[2 * i + 1]), views(checked), checked[target].to_numpy())
            for i, target in enumerate(targets)}


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and both views' features, ``words`` and ``page``, for each row of ``docs``.

    ``docs`` has ``doc_id``, ``source``, ``lang`` and ``text``, which may all be
    null.  Each row is read by itself; an empty table stays empty.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch["doc_id"], *feature_columns(batch)], ["doc_id", "words", "page"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(features, "doc_id long, words binary, page binary")


def with_labels(features: DataFrame, labels: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """``features`` with the 0/1 columns ``targets`` of ``labels``, or -1 where there is none.

    Of repeated labels for one id, one counts.  Labels grow with the documents,
    so they are never broadcast.
    """
    labels = labels.select("doc_id", *targets).dropDuplicates(["doc_id"])
    return features.join(labels.hint("merge"), "doc_id", "left").select(
        "doc_id", "words", "page", *(F.coalesce(t, F.lit(-1)).cast("int").alias(t) for t in targets))


def learn(rows: DataFrame, targets: tuple[str, ...], most: int = 8000) -> dict[str, Judge]:
    """A judge for each of the ``targets``, from about ``most`` labelled and all unlabelled documents.

    ``rows`` comes from :func:`with_labels`, stored, as it is read many times.
    The labelled documents are those with the smallest hashed ids.  Without
    labels or rows, judges know nothing and give every document the same score.
    """
    labelled = rows.where(F.greatest(*targets, F.lit(-1)) >= 0)
    share = min(1.0, most / max(1, labelled.count()))
    known = labelled.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= share).toArrow()
    known = known.take(pc.sort_indices(known, [("doc_id", "ascending"), ("words", "ascending")]))
    return teach(known, rows.where(F.least(*targets, F.lit(1)) < 0).drop("doc_id"), targets)


def scored(features: DataFrame, judges: dict[str, Judge]) -> DataFrame:
    """``doc_id`` and each judge's probability for each row of :func:`with_features`."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, page = Sets.read(batch["words"]), Sets.read(batch["page"])
                yield pa.record_batch([batch["doc_id"], *(pa.array(j.probability(words, page)) for j in judges.values())],
                                      ["doc_id", *judges])

    return features.select("doc_id", "words", "page").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{name} double" for name in judges))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document; ``kept`` if it is good and not toxic."""
    targets = ("quality", "toxic")
    rows = stored(with_labels(with_features(documents(spark, data_dir)),
                              spark.read.parquet(f"{data_dir}/labels.parquet"), targets), "features")
    return scored(rows, learn(rows, targets)).withColumn("kept", F.expr("quality >= 0.5 and toxic < 0.5"))
