"""Finds faults in conversations and the cheapest edits that restore their structure.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  What the edits cost depends only on the roles and
faults of the turns, one letter each: the conversation's signature.  Signatures
share suffixes, so all different ones form an automaton that is built from the
end.  A node stands for one suffix and knows, for each state of the grammar,
what it costs to finish from there and which edit comes first; the edits that
follow are those of the next node.  Signatures sorted by their reversed letters
visit each node once.

Turns reach Python as sorted streams.  A conversation is never held as a whole,
only its signature and its list of edits, a letter for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_NEW = (USER, USER, ASSISTANT, USER)  # after adding the turn that the state asks for
AFTER_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
              ("a", USER): ASSISTANT}
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal")


def turn_features(turns: DataFrame) -> DataFrame:
    """``turns`` with null roles and texts as one space, and a ``digest`` of both; other columns go."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    found = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return found.withColumn("digest", F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text")))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterable[tuple], names: list[str], types: list, most: int = 4096,
               most_chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of bounded size; the last column is the long one."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) == most or chars > most_chars:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def per_conversation(sorted_turns: DataFrame, summarise, columns: list[tuple[str, str]]) -> DataFrame:
    """Rows that ``summarise(conv_id, its rows)`` yields, read as a stream.

    ``sorted_turns`` has the rows of a conversation one after another.
    ``columns`` are the names and types that follow ``conv_id``.
    """
    kinds = {"long": pa.int64(), "string": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            rows = groupby(rows_of(chain([first], batches)), itemgetter(0))
            yield from in_batches((found for conversation, turns in rows for found in summarise(conversation, turns)),
                                  ["conv_id", *(name for name, _ in columns)],
                                  [first.column(0).type, *(kinds[kind] for _, kind in columns)])

    kind = sorted_turns.schema["conv_id"].dataType.simpleString()
    return sorted_turns.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in [("conv_id", kind), *columns]))


def signatures(turns: DataFrame) -> DataFrame:
    """Fault counts and ``signature`` of each conversation.

    The signature has ``x`` for a turn that must go (blank or repeated), else
    the role's initial (``o`` for others), as a capital if the text breaks off.
    """
    trimmed = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    small = turns.select(
        "conv_id", "turn", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "truncated").alias("fault"))
    # Both windows and the stream below need the turns of a conversation in one place; only these small columns go there.
    small = small.repartition("conv_id").selectExpr(
        "*", "row_number() over (partition by conv_id, digest order by turn) > 1 as repeated")
    small = small.sortWithinPartitions("conv_id", "turn", "initial", "digest", "repeated").select(
        "conv_id", "turn", "initial", "fault", "repeated")

    def summarised(conversation, rows: Iterator[tuple]) -> Iterator[tuple]:
        counts, letters = dict.fromkeys(REPORT, 0), bytearray()
        first = last = before = None
        different = 0
        for _, turn, initial, fault, repeated in rows:
            if turn is not None and turn != last:
                first, last, different = turn if first is None else first, turn, different + 1
            if repeated and fault != "blank":
                fault = "duplicate"
            if fault:
                counts[fault] += 1
            counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            letter = "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            letters += letter.encode()
        counts["gaps"] = last - first + 1 - different if different else 0
        yield conversation, *counts.values(), letters.decode()

    return per_conversation(small, summarised, [*((name, "long") for name in REPORT), ("signature", "string")])


def node(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Cost to finish and first edit for each state, before a turn ``letter``.

    ``after`` has the costs to finish behind that turn.  Of equally cheap edits
    the one with the least letter is taken; different edits never share one.
    """
    extra = TRUNCATED_COST if letter.isupper() else 0
    choices = []
    for state in range(4):
        found = {DELETE: COST[DELETE] + after[state]}
        if letter != "x":
            found[REROLE] = COST[REROLE] + extra + after[AFTER_NEW[state]]
            if (kept := AFTER_KEPT.get((letter.lower(), state))) is not None:
                found[KEEP] = COST[KEEP] + extra + after[kept]
        choices.append(found)
    costs = [min(found.values()) for found in choices]
    for _ in range(3):  # an inserted turn leads to another state before the same turn
        costs = [min(cost, COST[INSERT] + costs[AFTER_NEW[state]]) for state, cost in enumerate(costs)]
    for state, found in enumerate(choices):
        found[INSERT] = COST[INSERT] + costs[AFTER_NEW[state]]
    return tuple(costs), "".join(min(e for e, cost in found.items() if cost == costs[state])
                                 for state, found in enumerate(choices))


#: Behind the last turn: a system turn still needs a pair, a user turn its answer.
END = ((0, 2 * COST[INSERT], COST[INSERT], 0), (" ", INSERT, INSERT, " "))


def cheapest_edits(ordered: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Signature, cost and edits for signatures in the order of their reversed letters."""
    nodes, previous = [END], ""
    for signature in ordered:
        backwards = signature[::-1]
        common = len(commonprefix([backwards, previous]))
        del nodes[common + 1:]
        for letter in backwards[common:]:
            nodes.append(node(letter, nodes[-1][0]))
        previous, edits, state, at = backwards, [], START, len(backwards)
        while (edit := nodes[at][1][state]) != " ":
            edits.append(edit)
            if edit == KEEP:
                state = AFTER_KEPT[signature[len(backwards) - at].lower(), state]
            elif edit != DELETE:
                state = AFTER_NEW[state]
            at -= edit != INSERT
        yield signature, nodes[-1][0][START], "".join(edits)


def with_edits(conversations: DataFrame) -> DataFrame:
    """``conversations`` with ``cost`` and ``audit``, solved once for each different ``signature``."""
    names, types = ["signature", "cost", "audit"], [pa.string(), pa.int64(), pa.string()]
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    different = conversations.select("signature").distinct()
    solved = different.repartitionByRange(tasks, F.reverse("signature")).sortWithinPartitions(F.reverse("signature")).mapInArrow(
        lambda batches: in_batches(cheapest_edits(row[0] for row in rows_of(batches)), names, types),
        "signature string, cost long, audit string")
    return conversations.join(solved, "signature").drop("signature")


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits; ``turns`` are read one by one."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == KEEP:
            state = AFTER_KEPT[role[0], state]
        elif edit != DELETE:
            role, state = "assistant" if state == USER else "user", AFTER_NEW[state]
        if edit != DELETE:
            yield role, text


def _turns_with_edits(turns: DataFrame) -> DataFrame:
    """Streams of conversations: first a row with the edits as ``role`` and the ``report``, then the turns."""
    turns = turn_features(turns)
    found = with_edits(signatures(turns)).select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.col("audit").alias("role"), F.lit("").alias("text"),
        F.lit("").alias("digest"), F.array(*REPORT, "cost").alias("report"))
    rows = found.unionByName(turns.withColumn("report", F.lit(None).cast("array<long>"))).repartition("conv_id")
    return rows.sortWithinPartitions(
        "conv_id", F.col("report").isNull(), "turn", F.substring("role", 1, 1), "digest").select(
        "conv_id", "role", "text", "report")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of sound conversations: ``conv_id``, ``position`` from 1, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  They are read in
    the order of ``turn``, nulls first, ties by the role's initial and a digest.
    Blank turns, and turns whose role and text came before, are deleted; other
    edits are chosen by cost (see ``COST``).  A null role or text counts as one
    space, and null ids are one conversation.  An empty table gives no rows.
    """
    def repaired(conversation, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, audit, _, _ = next(rows)
        for position, (role, text) in enumerate(edited(audit, ((role, text) for _, role, text, _ in rows)), 1):
            yield conversation, position, role, text

    return per_conversation(_turns_with_edits(turns), repaired, [("position", "long"), ("role", "string"), ("text", "string")])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other.  ``audit`` has the initials of the edits in order
    (delete, insert, keep, rerole), ``cost`` their cost, and ``repaired_sha256``
    the digest of the lines ``role:text``.  Odd rows count as in :func:`repaired_turns`.
    """
    def reported(conversation, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, audit, _, report = next(rows)
        digest, between = hashlib.sha256(), ""
        for role, text in edited(audit, ((role, text) for _, role, text, _ in rows)):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conversation, *report, digest.hexdigest(), audit

    return per_conversation(_turns_with_edits(turns), reported, [
        *((name, "long") for name in (*REPORT, "cost")), ("repaired_sha256", "string"), ("audit", "string")])
