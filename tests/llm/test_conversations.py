"""Conversation repair against a search over all edits, on chat turns made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from lessonlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, codes int"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Faults, cost, edits and text by a search forward that keeps the best edits per role last said."""
    best, seen, faults = {"": (0, "", ())}, set(), [0, 0, 0]

    def offer(options, said, *option):
        if said not in options or option[:2] < options[said][:2]:
            options[said] = option
            return True
        return False

    def inserted(options):
        while any([offer(options, "a" if said == "u" else "u", cost + 5, audit + "I",
                         (*text, NAMES["a" if said == "u" else "u"] + ":"))
                   for said, (cost, audit, text) in list(options.items())]):
            pass
        return options

    for role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = 0 if not shown else 1 if (role, text) in seen else 2 if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        options = {}
        for said, (cost, audit, written) in inserted(best).items():
            offer(options, said, cost + 2, audit + "D", written)
            if fault in (0, 1):
                continue
            due, extra = "a" if said == "u" else "u", 5 if fault == 2 else 0
            if role[:1] == due or (role[:1] == "s" and not said):
                offer(options, role[0], cost + extra, audit + "K", (*written, f"{role}:{text}"))
            offer(options, due, cost + extra + 1, audit + "R", (*written, f"{NAMES[due]}:{text}"))
        best = options
    cost, audit, text = min((v for k, v in inserted(best).items() if k in ("", "a")), key=lambda v: v[:2])
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return *faults, illegal, cost, audit, hashlib.sha256("\n".join(text).encode()).hexdigest()


@pytest.mark.parametrize("batch", [3, 10_000])
def test_repairs_match_search(spark, batch):
    """Small Arrow batches cut conversations into many chunks; one conversation holds a third of all rows."""
    rng = random.Random(batch)
    rows = []
    for conv in range(40):
        for i in range(1500 if conv == 7 else rng.choice([1, 2, 5, 9, 40])):
            rows.append((conv, rng.choice([None, i, i, i, i // 2]),
                         rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                         rng.choice(["Yes.", "No", "", " \t", None, f"Why {i}?", f"Fine {i}.", f"well {i}", "Ünï.\xa0"]), "x", 1))
    rows += rows[:30] + [(None, 1, "user", "No conversation.", "x", 1)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r[0]: tuple(r)[1:] for r in conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    by_conversation = defaultdict(list)
    for conv, turn, role, text, *_ in rows[:-1]:
        role, text = (" " if value is None else value for value in (role, text))
        by_conversation[conv].append((turn is not None, turn or 0, role, hashlib.sha256(text.encode()).digest(), text))
    assert found.keys() == by_conversation.keys()
    for conv, turns in by_conversation.items():
        turns.sort()
        known = [turn for placed, turn, *_ in turns if placed]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        assert found[conv] == (gaps, *cheapest([(role, text) for *_, role, _, text in turns]))


def test_missing_turns_are_inserted_where_deleting_costs_more(monkeypatch, spark):
    monkeypatch.setattr(conversations, "INSERT", 1)
    monkeypatch.setattr(conversations, "END", (0, 2, 1, 0))
    conversations._row_edits.cache_clear()
    try:
        assert conversations._cheapest_edits(bytes([conversations.SYSTEM]), conversations.END, 0)[:2] == ("D", 0)
        assert conversations._cheapest_edits(bytes([conversations.USER]), conversations.END, 0)[:2] == ("K", 2)
        assert conversations._cheapest_edits(bytes([conversations.ASSISTANT]), conversations.END, 0)[0] == "IK"
    finally:
        conversations._row_edits.cache_clear()


def test_no_rows(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
