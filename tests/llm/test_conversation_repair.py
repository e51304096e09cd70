"""Repairs of small conversations, compared with a search over all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from lakestar.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, report string"
TEXTS = ("Hello there.", "Why?", "it breaks off", "", " \n\t", None, "Fine! ", "é…")
ROLES = ("user", "assistant", "system", "tool", None, "user", "assistant")


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest edits, the least in ASCII among these, by searching through all edits in order of cost."""
    queue = [(0, "", 0, "", ())]
    seen = set()
    while True:
        cost, audit, at, roles, kept = heapq.heappop(queue)
        if at == len(rows) and (not roles or len(roles.removeprefix("s")) % 2 == 0 and roles != "s"):
            return cost, audit, list(kept)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        wanted = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        new = {"u": "user", "a": "assistant"}[wanted[-1]]
        heapq.heappush(queue, (cost + 3, audit + "I", at, roles + new[0], (*kept, f"{new}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, kept))
            extra = 3 * (fault == "truncated")
            if fault not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + new[0], (*kept, f"{new}:{text}")))
                if role[:1] and role[0] in wanted:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role[0], (*kept, f"{role}:{text}")))


def expected(turns: list[tuple]) -> tuple:
    turns = sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0))
    counts, seen, rows = defaultdict(int), set(), []
    for _, _, role, text, *_ in turns:
        role, text = (" " if v is None else v for v in (role, text))
        end = text.rstrip(repair.SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        rows.append((role, text, fault))
    numbers = {r[1] for r in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = cheapest(rows)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, digest, audit


def made_up_turns() -> list[tuple]:
    chosen = random.Random(4)
    rows = [(conversation if conversation else None, turn * 2 if turn % 3 else None if turn == 0 else turn, chosen.choice(ROLES), chosen.choice(TEXTS), "clash")
            for conversation in range(300) for turn in range(chosen.randint(1, 9))]
    return rows + [(999, i, ("user", "assistant")[i % 2], f"Turn {i}.", "long") for i in range(5000)]


def test_edits_equal_those_of_a_search_through_all(spark):
    rows = made_up_turns()
    conversations = defaultdict(list)
    for row in rows:
        conversations[row[0]].append(row)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = {row[0]: tuple(row)[1:] for row in repair.repair_report(turns).collect()}
    assert found == {conversation: expected(turns) for conversation, turns in conversations.items()}
    lines = defaultdict(list)
    for row in repair.repaired_turns(turns).orderBy("conv_id", "position").collect():
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert all(hashlib.sha256("\n".join(lines[c]).encode()).hexdigest() == row[6] for c, row in found.items())


def test_ties_repeats_and_an_empty_table(spark):
    same = [(1, 0, "user", "Same.", None)] * 3
    turns = spark.createDataFrame([*same, (1, 0, "assistant", "Other.", None)], SCHEMA)
    row = repair.repair_report(turns).first()
    assert (row.duplicate, row.illegal, row.audit, row.cost) == (2, 2, "IKKDDI", 14)
    assert repair.repair_report(turns.limit(0)).count() == repair.repaired_turns(turns.limit(0)).count() == 0
