"""Finds personal data and secrets, by patterns and by a conditional random field.

Addresses, card and phone numbers have a fixed form, so patterns with their
checks find them.  Passwords, keys and tokens don't: a linear-chain conditional
random field labels them from the shapes of the words around, learned from a
small labelled table and decoded for many lines at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakestar.llm.storage import documents, slices

KINDS = ("email", "ip", "card", "phone")
DIGIT = re.compile("[0-9]")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits, since matches end with whole runs.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]

#: Invented lines to learn from.  Double braces mark what must not be read by others.
LABELLED_LINES = (
    'token = "{{9f8a6b5c4d3e2f1a0b9c8d7e6f5a4b3c2d1e0f9a}}"',
    'the build read token = "{{0c1d2e3f4a5b6c7d8e9f0a1b2c3d4e5f6a7b8c9d}}" before it ran',
    'et puis token = "{{ab12cd34ef56ab78cd90ef12ab34cd56ef78ab90}}" la suite du texte',
    'TOKEN = "{{4F5E6D7C8B9A0F1E2D3C4B5A6F7E8D9C0B1A2F3E}}"!! WAS!! LOUD!!',
    'token="{{77aa88bb99cc00dd11ee22ff33aa44bb55cc66dd}}"',
    'api_key = "{{k3J9xQ2mV7bN4tR8wZ1c}}" in the settings',
    "api_key: {{a8f5f167f44f4964e6c998dee827110c}}",
    "export SECRET={{wJ4lrXUt8nFEMI9K7MDENG2bPxRfiCY6}}",
    "secret = '{{d41d8cd98f00b204e9800998ecf8427e}}' # rotate it",
    "password = {{hunter2020}} for the old machine",
    "password: {{Tr0ub4dor3}} and nothing else",
    "My password is {{blue42horse}} since May",
    "Authorization: Bearer {{eyJ0eXAiOiJKV1QiLCJhbGciOi1}}",
    "key = {{5e884898da28047151d0e56f8dc62927}}",
    "password = {{correcthorse}}",
    "password = {{bluewhale}} for the old machine",
    "the note says password: {{opensesame}} and nothing else",
    'secret = "{{Swordfish}}" in the settings',
    "token = {{abcdefghijkl}}",
    "The password is wrong, so the key is of no use.",
    "It is a secret: nobody in town knows the way.",
    "The token is small and the password was long forgotten.",
    "The answer = the question, and the key to it is patience.",
    "He said: wait here. The name is \"Summer\" and the colour = green.",
    "Commit 3f2a9c1 fixed the parser in 2 files.",
    "Version 2.0 of the licence, released in 2004.",
    "Licensed under CC BY-NC 4.0.",
    "The 3rd house on 42nd street was sold for 250000 dollars in 1999.",
    "Order 4485275742308327 left the store on 2021-03-04.",
    "the numbers 9807915762804490 and 1234567812345678 were drawn",
    "Call +1 (212) 555-0147 or write to info7@mail.example.org today.",
    "Und.34@mail7.example.com schreibt an 192.168.10.4 noch heute",
    "The host 10.0.0.12 answered in 35 ms; 4 of 5 packets came back.",
    "Room B12 and room C3 are free at 9:30 or 14:45.",
    "x1 = 4, y2 = 17 and z3 = 20 solve it",
    "ISBN 9783161484100 has 13 digits, page 212 shows why.",
    "A token costs 5 cents, and the key to room 12 is lost.",
    "The password must have 8 letters; the secret is 100 years old.",
    "Ndle | erha12 | thonn | 161.17.88.162 | inre | onst 7",
    "erha*** 127.204.92.12&&& ingre$$$ 5927243074273351### was",
    "H2O and CO2 rose by 12.5% while MP3 players and A4 paper fell",
    "WORDS!! IN!! CAPITALS!! 5927243074273351!! AND!! 12!! MORE!!",
    "On 12 May 2020 we sold 300 cars (1,250 in all) at 19.99 each = fine",
)

WORD = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Places of the words whose shapes speak for a word's label.
AROUND = (-4, -3, -2, -1, 0, 1)
CUES = ("token", "key", "secret", "password", "bearer", "is")


def shape(word: str) -> str:
    """What a word looks like: its letters' case, or its mix of digits and its rough length."""
    if word.isdigit():
        return f"digits{min(len(word), 20) // 4}"
    if word.isalpha():
        low = word.lower()
        return low if low in CUES else "lower" if word.islower() else "upper" if word.isupper() else "title"
    return f"mixed{min(len(word), 32) // 8}" if word.isalnum() else word


class WordCodes(dict):
    """Maps words to the numbers of their shapes; starts anew at ``limit`` words."""

    def __init__(self, shapes: dict[str, int], limit: int = 200_000) -> None:
        super().__init__()
        self.shapes, self.limit = shapes, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = self.shapes.get(shape(word), 1)
        return found

    def __reduce__(self) -> tuple:
        return WordCodes, (self.shapes, self.limit)


class ShapeField:
    """The trained field: ``emit`` by place, shape and label, ``move`` by two labels."""

    LABELS = 2  # outside, secret

    def __init__(self, lines: tuple[str, ...] = LABELLED_LINES, rounds: int = 300,
                 penalty: float = 0.02) -> None:
        texts, labels = [], []
        for line in lines:
            parts = re.split(r"\{\{|\}\}", line)
            text, starts = "".join(parts), np.cumsum([0, *map(len, parts)])
            words = list(WORD.finditer(text))
            texts.append([m[0] for m in words])
            labels.append([int((np.searchsorted(starts, m.start(), "right") - 1) % 2) for m in words])
        self.shapes: dict[str, int] = {"": 0, "unseen": 1}
        for word in (w for words in texts for w in words):
            self.shapes.setdefault(shape(word), len(self.shapes))
        self.emit = np.zeros((len(AROUND), len(self.shapes), self.LABELS))
        self.move = np.zeros((self.LABELS, self.LABELS))
        self.known = WordCodes(self.shapes)
        self._train([self.codes(words) for words in texts], labels, rounds, penalty)

    def codes(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _around(self, codes: np.ndarray) -> np.ndarray:
        """Shape codes at each place around each word; 0 beyond the line."""
        wide = np.pad(codes, ((0, 0), (-AROUND[0], AROUND[-1])))
        return np.stack([wide[:, i:i + codes.shape[1]] for i in range(len(AROUND))], axis=-1)

    def _scores(self, around: np.ndarray) -> np.ndarray:
        return self.emit[np.arange(len(AROUND)), around].sum(axis=2)

    def _train(self, lines: list[np.ndarray], labels: list[list[int]], rounds: int, penalty: float) -> None:
        """Climb the penalised log-likelihood, with expected counts by forward and backward sums."""
        features = [self._around(codes[None])[0] for codes in lines]
        first, second = ([np.zeros_like(self.emit), np.zeros_like(self.move)] for _ in range(2))
        for step in range(1, rounds + 1):
            emit, move = -penalty * self.emit, -penalty * self.move
            for around, truth in zip(features, labels):
                score = self._scores(around[None])[0]
                n = len(truth)
                ahead, back = np.zeros((n, self.LABELS)), np.zeros((n, self.LABELS))
                ahead[0] = score[0]
                for i in range(1, n):
                    ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + self.move, axis=0) + score[i]
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp.reduce(self.move + score[i + 1] + back[i + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                gap = np.eye(self.LABELS)[truth] - np.exp(ahead + back - total)
                for place in range(len(AROUND)):
                    np.add.at(emit[place], around[:, place], gap)
                np.add.at(move, (truth[:-1], truth[1:]), 1)
                move -= np.exp(ahead[:-1, :, None] + self.move + (score + back)[1:, None] - total).sum(axis=0)
            for weights, slope, mean, square in zip((self.emit, self.move), (emit, move), first, second):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def decode(self, lines: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each line.

        A word whose own score for "outside" outweighs all that its neighbours'
        labels can add is outside on every best path.  So lines fall apart at
        such words, and only the stretches between them are searched.
        """
        gap = np.zeros(-AROUND[0], np.int64)
        codes = np.concatenate([part for line in lines for part in (gap, line)] + [gap])
        sizes = np.array([len(line) for line in lines], np.int64)
        starts = np.cumsum(sizes + len(gap)) - sizes
        inside = np.zeros(len(codes) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + sizes, -1)
        inside = np.cumsum(inside)[:-1] > 0
        scores = np.zeros((len(codes), self.LABELS))
        for place, emit in zip(AROUND, self.emit):
            scores += emit[np.roll(codes, -place)]
        most = max(0, *(self.move[:, 1] - self.move[:, 0])) + max(0, *(self.move[1] - self.move[0]))
        unsure = inside & (scores[:, 0] - scores[:, 1] <= most)
        near = unsure.copy()
        near[1:] |= unsure[:-1]
        near[:-1] |= unsure[1:]
        edges = np.flatnonzero(np.diff(np.pad((near & inside).astype(np.int8), 1))).reshape(-1, 2)
        labels = np.zeros(len(codes), np.int64)
        for (a, b), best in zip(edges.tolist(), self._search([scores[a:b] for a, b in edges.tolist()])):
            labels[a:b] = best
        return [labels[a:a + n] for a, n in zip(starts.tolist(), sizes.tolist())]

    def _search(self, lines: list[np.ndarray], most_words: int = 200_000) -> list[np.ndarray]:
        """The best labels by the words' scores (Viterbi), many lines of like length at a time."""
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(lines)
        order = sorted(range(len(lines)), key=lambda i: len(lines[i]))
        while order:
            longest = max(1, len(lines[order[-1]]))
            group = order[-max(1, most_words // longest):]
            del order[-len(group):]
            scores = np.zeros((len(group), longest, self.LABELS))
            for row, i in enumerate(group):
                scores[row, :len(lines[i])] = lines[i]
            inside = np.arange(longest) < np.array([len(lines[i]) for i in group])[:, None]
            came = np.zeros((longest, len(group), self.LABELS), np.int8)
            stay = np.arange(self.LABELS)
            best = scores[:, 0]
            for i in range(1, longest):
                paths = best[:, :, None] + self.move
                go = inside[:, i, None]
                came[i] = np.where(go, paths.argmax(axis=1), stay)
                best = np.where(go, paths.max(axis=1) + scores[:, i], best)
            labels = np.zeros((len(group), longest), np.int64)
            labels[:, -1] = best.argmax(axis=1)
            rows = np.arange(len(group))
            for i in range(longest - 1, 0, -1):
                labels[:, i - 1] = came[i, rows, labels[:, i]]
            for row, i in enumerate(group):
                found[i] = labels[row, :len(lines[i])]
        return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Addresses, card and phone numbers, by start and then kind; no kind overlaps itself."""
    found: list[tuple[int, int, int]] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at + 1) if start < at else None
        free = match.end() if match else at + 1
        if match:
            found.append((start, 0, free))
        at = text.find("@", free)
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p) < 4 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def secret_spans(texts: list[str], field: ShapeField) -> list[list[Span]]:
    """Secrets of each text, which is read line by line."""
    places, lines = [], []
    for number, text in enumerate(texts):
        start = 0
        for line in text.split("\n"):
            places.append((number, start, line))
            lines.append(field.codes(WORD.findall(line)))
            start += len(line) + 1
    found: list[list[Span]] = [[] for _ in texts]
    for (number, start, line), labels in zip(places, field.decode(lines)):
        if not labels.any():
            continue
        words = list(WORD.finditer(line))
        edges = np.flatnonzero(np.diff(np.pad(labels, 1)))
        found[number] += [(start + words[a].start(), start + words[b - 1].end(), "secret")
                          for a, b in edges.reshape(-1, 2).tolist()]
    return found


def all_spans(texts: list[str | None], field: ShapeField) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans and the secrets.  These may overlap: a key can hold a valid card number."""
    texts = [text or "" for text in texts]
    for text, secrets in zip(texts, secret_spans(texts, field)):
        yield pattern_spans(text), secrets


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def found_spans(docs: DataFrame, field: ShapeField | None = None) -> DataFrame:
    """Counts by kind and all spans (``kind:start:end`` in code points) of each text.

    ``docs`` has ``doc_id`` and ``text``.  A null or empty text has no spans.
    Rows are judged one by one; an empty table stays empty.
    """
    field = field or ShapeField()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for base, secrets in all_spans(batch["text"].to_pylist(), field):
                kinds = [kind for _, _, kind in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(written(base).encode()).hexdigest(),
                             written(sorted(base + secrets, key=lambda s: s[0])), len(secrets)))
            yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows))], [
                "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_secret"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
             "base_sha256 string, spans string, n_secret long")


def redacted(docs: DataFrame, field: ShapeField | None = None) -> DataFrame:
    """``docs`` with ``[EMAIL]``, ``[SECRET]`` and so on in place of what was found.

    Overlapping spans become one mark, named for the first.  All other columns,
    and null texts, stay as they are.
    """
    field = field or ShapeField()

    def clean(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        kept, end = [], 0
        for start, stop, kind in sorted(spans):
            if start >= end:
                kept += [text[end:start], f"[{kind.upper()}]"]
            end = max(end, stop)
        return "".join([*kept, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            new = [clean(text, base + more) for text, (base, more) in zip(texts, all_spans(texts, field))]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(new, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return found_spans(documents(spark, data_dir))
