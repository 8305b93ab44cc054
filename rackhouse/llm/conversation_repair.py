"""Repairing conversations whose turns were lost, emptied, cut off, repeated or given the wrong role.

A sound conversation reads: perhaps a system turn, then user and assistant in turn. Its roles' initials form a string of
the grammar ``(s?(ua)+)?``. The cheapest repair is found by aligning the turns with the grammar's string of every length
that can still win, in a Wagner-Fischer table whose band (Ukkonen) follows from the cheapest repair so far. Each table
is traced from its start, which gives the edits as a string of initials: Keep, Rerole, Delete and Insert. Of equally
cheap repairs the least string wins.

Conversations of more than ``BLOCK_TURNS`` turns are aligned block by block, from every place in the grammar to every
other; what is carried on is the best repair up to each place. This is exact too, since equally cheap edits of the
same turns never begin one another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackhouse.session import cut_lineage

BLOCK_TURNS = 48
RETYPED, DELETED, INSERTED, CUT_OFF = 3, 4, 3, 3
NAMES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = ("su", "ua", "au")

# Places in the grammar: nothing said yet, after the system turn, an assistant due, a user due after whole pairs.
FRESH, OPENED, ASSISTANT_DUE, USER_DUE = range(4)
COMPLETE = (FRESH, USER_DUE)

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_AUDIT_SCHEMA = ("conv_id {}, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, "
                 "cost BIGINT, audit STRING")


class Turn(NamedTuple):
    """What an alignment knows of a turn."""

    initial: str
    doomed: bool
    cut_off: bool


def fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn: blank, duplicate (of a turn ``seen`` before) or truncated."""
    digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    visible = _VISIBLE.findall(text[-100:]) or _VISIBLE.findall(text)
    if not visible:
        return "blank"
    if repeated:
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"


def _grammar(place: int, length: int, system: bool) -> tuple[str, int]:
    """The grammar's string of one length from a place on, and the place after it."""
    if not length:
        return "", place
    first = "a" if place == ASSISTANT_DUE else "u"
    pair = first + ("u" if first == "a" else "a")
    roles = ("s" if system else "") + (pair * length)[:length - system]
    return roles, {"s": OPENED, "u": ASSISTANT_DUE, "a": USER_DUE}[roles[-1]]


def _turn_cost(turn: Turn, role: str) -> int | None:
    """Cost of having the turn stand for ``role``; None where that can't be."""
    if turn.doomed or (role == "s" and turn.initial != "s"):
        return None
    return (0 if turn.initial == role else RETYPED) + CUT_OFF * turn.cut_off


def align(turns: list[Turn], roles: str, limit: int | None = None) -> tuple[int, str] | None:
    """Cheapest edits that turn ``turns`` into ``roles``, the least string of those, if they cost at most ``limit``."""
    n, m = len(turns), len(roles)
    # a path through (i, j) deletes at least i - j turns, or inserts at least j - i
    back, ahead = (n, m) if limit is None else (limit // DELETED, limit // INSERTED)
    if n - m > back or m - n > ahead:
        return None
    far = 1 << 60
    table = [[far] * (m + 2) for _ in range(n + 2)]
    table[n][m] = 0
    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1]
        for j in range(min(m, i + ahead), max(0, i - back) - 1, -1):
            best = row[j]
            if i < n:
                best = min(best, below[j] + DELETED)
                if j < m and (cost := _turn_cost(turns[i], roles[j])) is not None:
                    best = min(best, below[j + 1] + cost)
            if j < m and roles[j] != "s":
                best = min(best, row[j + 1] + INSERTED)
            row[j] = best
    if table[0][0] >= far or (limit is not None and table[0][0] > limit):
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        left = table[i][j]
        cost = _turn_cost(turns[i], roles[j]) if i < n and j < m else None
        if i < n and table[i + 1][j] + DELETED == left:
            audit.append("D")
            i += 1
        elif j < m and roles[j] != "s" and table[i][j + 1] + INSERTED == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].initial == roles[j] else "R")
            assert cost is not None and table[i + 1][j + 1] + cost == left
            i, j = i + 1, j + 1
    return table[0][0], "".join(audit)


def _from_place(turns: list[Turn], place: int, last: bool) -> dict[int, tuple[int, str]]:
    """Best edits of the turns from one place in the grammar to each that they can lead to; only complete ones at the end."""
    best: dict[int, tuple[int, str]] = {}
    kept = sum(not t.doomed for t in turns)
    # lengths near the number of turns that can stay come first: they give the tightest limits
    for off in range(len(turns) + kept + 4):
        for length in {kept - off, kept + off}:
            for system in (False, True) if place == FRESH and length > 0 else (False,):
                if length < 0:
                    continue
                roles, end = _grammar(place, length, system)
                if last and end not in COMPLETE:
                    continue
                found = align(turns, roles, best[end][0] if end in best else None)
                if found and (end not in best or found < best[end]):
                    best[end] = found
    return best


class Repair:
    """The best repair so far to each place in the grammar; ``settled`` holds the edits on which all agree."""

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.open: dict[int, tuple[int, str]] = {FRESH: (0, "")}

    def add(self, turns: list[Turn], last: bool = False) -> None:
        ways: dict[int, tuple[int, str]] = {}
        for place, (cost, audit) in self.open.items():
            for end, (more, edits) in _from_place(turns, place, last).items():
                way = (cost + more, audit + edits)
                ways[end] = min(way, ways.get(end, way))
        shared = commonprefix([audit for _, audit in ways.values()])
        self.settled.append(shared)
        self.open = {end: (cost, audit[len(shared):]) for end, (cost, audit) in ways.items()}

    def result(self) -> tuple[int, str]:
        cost, audit = min(self.open[end] for end in COMPLETE if end in self.open)
        return cost, "".join([*self.settled, audit])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 1000)):
        yield _batch(chunk, names, types)


def _audit(conv_id, rows: Iterator[dict]) -> tuple:
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    numbers, lowest, highest, last_number, illegal, before = 0, None, None, None, 0, None
    seen: set[bytes] = set()
    repair, block = Repair(), []
    for row in rows:
        if (number := row["turn"]) is not None and number != last_number:
            numbers, lowest, highest, last_number = numbers + 1, number if lowest is None else lowest, number, number
        found = fault(row["role"], row["text"], seen)
        if found:
            counts[found] += 1
        initial = row["role"][:1]
        illegal += before is not None and before + initial not in SOUND_PAIRS
        before = initial
        if len(block) == BLOCK_TURNS:
            repair.add(block)
            block = []
        block.append(Turn(initial, found in ("blank", "duplicate"), found == "truncated"))
    repair.add(block, last=True)
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return conv_id, gaps, *counts.values(), illegal, *repair.result()


def _told(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def audits(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns`` (conv_id, turn, role, text) and the cheapest edits that mend them.

    Turns are read by number, those without one first, and ties by role and text. A null role or text reads as one
    space, and a null conv_id is a conversation of its own. A conversation streams through one task, which keeps a
    short digest of each of its texts to find repeated ones. Other columns play no part.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    conv_type = pa.string() if kind == "string" else pa.int64()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = (_audit(conv_id, rows) for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]))
        yield from _in_batches(done, names, [conv_type, *[pa.int64()] * 6, pa.string()])

    ordered = _told(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(each, _AUDIT_SCHEMA.format("string" if kind == "string" else "bigint"))


def edited(rows: Iterator[dict], audit: str) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` of every turn that the edits leave or add."""
    due = "u"
    for edit in audit:
        row = next(rows) if edit != "I" else None
        if edit == "D":
            continue
        role = row["role"] if edit == "K" else NAMES[due]
        due = "a" if role[:1] == "u" else "u"
        yield edit, role, row["text"] if row else ""


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The mended conversations, a row per turn: conv_id, turn (from 0), edit (K, R or I), role and text.

    ``found`` holds the conversations' ``audits``. Each conversation's edits travel once, as a row before its turns.
    The rows of a conversation stand together and in order.
    """
    kind = "string" if dict(found.dtypes)["conv_id"] == "string" else "bigint"
    types = [pa.string() if kind == "string" else pa.int64(), pa.int64(), *[pa.string()] * 3]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mended() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                edits = next(rows)["text"]
                for number, turn in enumerate(edited(rows, edits)):
                    yield conv_id, number, *turn

        yield from _in_batches(mended(), ["conv_id", "turn", "edit", "role", "text"], types)

    edits = found.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"))
    rows = edits.unionByName(_told(turns).withColumn("kind", F.lit(1)))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
    return ordered.mapInArrow(each, f"conv_id {kind}, turn BIGINT, edit STRING, role STRING, text STRING")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of each of ``conversations`` (conv_id, without repeats) and a digest of its repaired ``role:text`` lines.

    Conversations without turns have no faults, no edits and the digest of an empty text.
    """
    found = cut_lineage(audits(turns))
    mended = repaired(turns, found)
    kind = "string" if dict(found.dtypes)["conv_id"] == "string" else "bigint"
    types = [pa.string() if kind == "string" else pa.int64(), pa.string()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                digest = hashlib.sha256()
                for number, row in enumerate(rows):
                    digest.update(f"{chr(10) if number else ''}{row['role']}:{row['text']}".encode())
                yield conv_id, digest.hexdigest()

        yield from _in_batches(digests(), ["conv_id", "repaired_sha256"], types)

    digests = mended.mapInArrow(each, f"conv_id {kind}, repaired_sha256 STRING")
    own = conversations.select(F.col("conv_id").alias("conversation"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (own.join(found, own["conversation"].eqNullSafe(found["conv_id"]), "left").drop("conv_id")
            .join(digests, F.col("conversation").eqNullSafe(digests["conv_id"]), "left")
            .select(F.col("conversation").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
