"""Find what is broken in conversations and repair each with the cheapest edits.

A sound conversation is empty, or has turns of user and assistant in pairs,
after at most one system turn.  Every row can be kept, given the role that is
due or deleted, and empty turns can be inserted.  The cheapest edits are a
shortest path over the role last said (Viterbi).  Conversations are cut into
chunks that are solved side by side, from the end of each to its start.  At
first every chunk takes its own end for the conversation's end; a chunk whose
successor turns out to start with other costs is solved again.  Costs that
differ only by a constant lead to the same edits, so few chunks need a second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
RETITLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5

# What was said last, which is also how a row's role is written down.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Costs at the end of a conversation by what was said last: a missing turn or pair is inserted.
END = (0, 2 * INSERT, INSERT, 0)

_ORDER = ("conv_id", "turn", "role", "digest")
_CHUNK = ("conv_id long, turn long, role string, digest binary, place long, codes binary, "
          "first_turn long, last_turn long, turns long")
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired_sha256 string")


def _due(last: int) -> int:
    return ASSISTANT if last == USER else USER


@cache
def _row_edits(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]:
    """Solve one row, given the costs after it by what was said last.

    Returns the costs before the row less their smallest, that smallest cost,
    and for each state the next edit with what it leaves said; of equally cheap
    edits the first in the alphabet.
    """
    fault, role = divmod(code, 4)
    options = []
    for last in range(4):
        edits = [(DELETE + after[last], "D", last)]
        if fault not in (BLANK, DUPLICATE):
            extra = CUT_SHORT if fault == TRUNCATED else 0
            if role == _due(last) or (role == SYSTEM and last == NOTHING):
                edits.append((extra + after[role], "K", role))
            edits.append((RETITLE + extra + after[_due(last)], "R", _due(last)))
        options.append(min(edits))
    best = options
    for _ in range(3):
        best = [min(options[last], (INSERT + best[_due(last)][0], "I", _due(last))) for last in range(4)]
    least = min(cost for cost, _, _ in best)
    return tuple(cost - least for cost, _, _ in best), least, tuple((edit, said) for _, edit, said in best)


def _costs_before(codes: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    for code in reversed(codes):
        after = _row_edits(code, after)[0]
    return after


def _cheapest_edits(codes: bytes, after: tuple[int, ...], last: int) -> tuple[str, int, int]:
    """The edits of a chunk that starts when ``last`` was said, what they leave said, and the chunk's share of the costs."""
    steps, total = [], 0
    for code in reversed(codes):
        after, constant, edits = _row_edits(code, after)
        steps.append(edits)
        total += constant
    audit = []
    for edits in reversed(steps):
        edit = "I"
        while edit == "I":
            edit, last = edits[last]
            audit.append(edit)
    return "".join(audit), last, total


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _chunk_costs(codes: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([None if c is None else list(_costs_before(c, tuple(map(int, a)))) for c, a in zip(codes, after)])


def _turns(rows: DataFrame) -> DataFrame:
    """Rows with their place in the order, null roles and texts as one space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return (rows.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                    F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                    F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")))


def _coded(turns: DataFrame) -> DataFrame:
    """Distinct rows with the number of their copies and a code of role and first fault."""
    said = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    rows = turns.groupBy(*_ORDER, fault.alias("fault")).agg(F.count("*").alias("copies"))
    # Rows without a turn come first.
    firsts = rows.groupBy("conv_id", "role", "digest").agg(
        F.max(F.col("turn").isNull()).alias("unplaced"), F.min("turn").alias("first_turn"))
    repeated = F.when(F.col("unplaced"), F.col("turn").isNotNull()).otherwise(F.col("turn") != F.col("first_turn"))
    role = F.position(F.substring("role", 1, 1), F.lit("sua"))
    return (rows.join(firsts, ["conv_id", "role", "digest"])
            .select(*_ORDER, "copies", F.when(F.col("role") == "", 0).otherwise(role).alias("said"),
                    F.when((F.col("fault") != BLANK) & repeated, DUPLICATE).otherwise(F.col("fault")).alias("fault")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and Arrow batch, with a byte per turn."""
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not len(batch):
            continue
        conv, copies, said, fault = (batch.column(c).to_numpy() for c in ("conv_id", "copies", "said", "fault"))
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        # Copies of a sound row are duplicates, copies of a blank one are blank.
        ends = np.cumsum(copies)
        codes = np.repeat(np.where(fault == BLANK, BLANK, DUPLICATE) * 4 + said, copies).astype(np.uint8)
        codes[ends - copies] = fault * 4 + said
        edges = np.append((ends - copies)[starts], len(codes))
        known = batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        turn = batch.column("turn").fill_null(0).to_numpy()
        new = known & np.concatenate([[True], (turn[1:] != turn[:-1]) | ~known[:-1]])
        new[starts] = known[starts]
        turns = np.add.reduceat(new.astype(np.int64), starts)
        wide = np.iinfo(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(starts)) for c in _ORDER]
            + [pa.array(place + np.arange(len(starts))),
               pa.array([codes[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
               pa.array(np.minimum.reduceat(np.where(known, turn, wide.max), starts), mask=turns == 0),
               pa.array(np.maximum.reduceat(np.where(known, turn, wide.min), starts), mask=turns == 0),
               pa.array(turns)],
            [*_ORDER, "place", "codes", "first_turn", "last_turn", "turns"])
        place += len(starts)


def _solved_chunks(coded: DataFrame) -> DataFrame:
    """Chunks of all conversations with the costs ``after`` each, right up to a constant."""
    end = F.array(*[F.lit(cost) for cost in END])
    chunks = (coded.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(_cut, _CHUNK)
              .withColumn("after", end).withColumn("before", _chunk_costs("codes", "after")).checkpoint())
    following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("place"))
    while True:
        chunks = chunks.withColumn("due", F.coalesce(following, end))
        changed = F.col("due") != F.col("after")
        if chunks.where(changed).isEmpty():
            return chunks.drop("due", "before")
        again = _chunk_costs(F.when(changed, F.col("codes")), "due")
        chunks = (chunks.withColumn("before", F.coalesce(again, "before")).withColumn("after", F.col("due"))
                  .drop("due").checkpoint())


class _Repair:
    """One conversation while its chunks and texts pass by in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.counts, self.illegal, self.cost = conv_id, [0] * 4, 0, 0
        self.first_turn = self.last_turn = self.said_before = None
        self.turns, self.last, self.written = 0, NOTHING, NOTHING
        self.audits, self.edits, self.text, self.started = [], iter(""), hashlib.sha256(), False

    def chunk(self, codes: bytes, after: list[int], first_turn, last_turn, turns: int) -> None:
        for fault in (BLANK, DUPLICATE, TRUNCATED):
            self.counts[fault] += sum(codes.count(fault * 4 + role) for role in range(4))
        said = [code % 4 for code in codes]
        pairs = zip(said if self.said_before is None else [self.said_before, *said],
                    said[1:] if self.said_before is None else said)
        self.illegal += sum(pair not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for pair in pairs)
        self.said_before = said[-1]
        if turns:
            self.turns += turns - (first_turn == self.last_turn)
            self.first_turn = first_turn if self.first_turn is None else self.first_turn
            self.last_turn = last_turn
        if not self.audits:
            self.cost = _costs_before(codes, tuple(after))[NOTHING]
        audit, self.last, cost = _cheapest_edits(codes, tuple(after), self.last)
        self.cost += cost
        self.audits.append(audit)
        self.edits = iter(audit)

    def write(self, role: str, text: str) -> None:
        self.text.update(f"{'\n' if self.started else ''}{role}:{text}".encode())
        self.started = True

    def insert(self) -> None:
        self.written = _due(self.written)
        self.write(NAMES[self.written], "")

    def turn(self, role: str, text: str) -> None:
        while (edit := next(self.edits)) == "I":
            self.insert()
        if edit == "K":
            self.written = "sua".index(role[0]) + 1
            self.write(role, text)
        elif edit == "R":
            self.written = _due(self.written)
            self.write(NAMES[self.written], text)

    def report(self) -> tuple:
        missing = END[self.last] // INSERT
        for _ in range(missing):
            self.insert()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, min(gaps, 2 ** 63 - 1), *self.counts[BLANK:], self.illegal, self.cost,
                "".join(self.audits) + "I" * missing, self.text.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of one partition; each chunk comes right before its texts."""
    names = [field.split()[0] for field in _REPORT.split(", ")]
    current = None
    for batch in batches:
        done = []
        columns = (batch.column(c).to_pylist() for c in (
            "conv_id", "role", "text", "codes", "after", "first_turn", "last_turn", "turns"))
        for conv_id, role, text, codes, *chunk in zip(*columns):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.report())
                current = _Repair(conv_id)
            if codes is None:
                current.turn(role, text)
            else:
                current.chunk(codes, *chunk)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in current.report()], names)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conversation in ``rows``.

    Rows are ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read.  They follow each other by turn, rows without one first, and within a
    turn by role and text digest.  Null roles and texts count as one space; rows
    without a ``conv_id`` are left out.  Returned per conversation:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: rows by first fault, ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits (Keep, Rerole, Delete, Insert) by initial, the first in the alphabet of equally cheap ones;
    * ``repaired_sha256``: of the repaired ``role:text`` rows, joined by line feeds.

    Edits are found in chunks wherever their rows lie.  Only the digest, which has to read a
    conversation in order, takes it through one task, row by row.
    """
    checkpoint_root(rows.sparkSession)
    turns = _turns(rows)
    chunks = _solved_chunks(_coded(turns))
    return (turns.unionByName(chunks, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions(*_ORDER, F.asc_nulls_last("place"))
            .mapInArrow(_repair, _REPORT))
