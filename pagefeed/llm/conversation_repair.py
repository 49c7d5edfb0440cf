"""Repair of conversation structure by aligning turns with the alternating order of roles.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.  Its roles spell
one string for each length, so a broken conversation is aligned with the string of each length
that can still be the cheapest (Wagner and Fischer's table of edits).  Only cells near enough to the diagonal for
the best cost so far are filled (Ukkonen's band).  Of equally cheap edits, the alphabetically least audit is taken.

Long conversations are aligned in pieces, from every role that the turn before can have to every role that the last one
can have.  The cheapest chain of pieces is the cheapest repair of the whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagefeed.llm.storage import written

#: Cost of each edit, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Turns that are aligned at once.
PIECE = 64

#: Characters that are no content, and the ends of a finished text.
BLANKS, ENDS = r"\x20\x09-\x0D", ".!?"

ROLES = {"u": "user", "a": "assistant"}

SOLVED_SCHEMA = "id long, cost long, audit string, plan array<struct<place:int,role:string>>"

#: Roles so far: none, a system turn, a user turn last, an assistant turn last.  Each with the roles that can follow.
NOTHING, SYSTEM, USER, ASSISTANT = "-sua"
FOLLOWING = {NOTHING: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}

_NEVER = 1 << 40

#: Pieces that were aligned before in this process, as the same orders of roles come again and again.
_KNOWN: dict[tuple[str, str], dict[str, tuple[int, str]]] = {}
KNOWN_PIECES = 100_000


def _fit(turn: str, role: str) -> tuple[int, str]:
    """Cost and name of the edit that lets a turn stand for a role.

    A turn is the initial of its role, ``x`` for any other role, in upper case if truncated; ``d`` has to go.
    """
    if turn == "d" or (role == "s" and turn.lower() != "s"):
        return _NEVER, "-"
    kept = turn.lower() == role
    return (0 if kept else REROLE) + (TRUNCATED if turn.isupper() else 0), "K" if kept else "R"


FIT = {(turn, role): _fit(turn, role) for turn in "suaxSUAXd" for role in "sua"}


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cost and least audit of the cheapest edits that turn ``turns`` into ``target``, if they cost ``limit`` at most."""
    rows, columns = len(turns), len(target)
    rest = [[_NEVER] * (columns + 2) for _ in range(rows + 2)]
    rest[rows][columns] = 0
    for row in range(rows, -1, -1):
        for column in range(min(columns, row + limit // INSERT), max(0, row - limit // DELETE) - 1, -1):
            best = rest[row][column]
            if row < rows:
                best = min(best, rest[row + 1][column] + DELETE)
                if column < columns:
                    best = min(best, rest[row + 1][column + 1] + FIT[turns[row], target[column]][0])
            if column < columns and target[column] != "s":
                best = min(best, rest[row][column + 1] + INSERT)
            rest[row][column] = best
    if rest[0][0] > limit:
        return None
    row = column = 0
    audit = []
    while row < rows or column < columns:
        here = rest[row][column]
        if row < rows and rest[row + 1][column] + DELETE == here:
            audit.append("D")
            row += 1
        elif column < columns and target[column] != "s" and rest[row][column + 1] + INSERT == here:
            audit.append("I")
            column += 1
        else:
            audit.append(FIT[turns[row], target[column]][1])
            row, column = row + 1, column + 1
    return rest[0][0], "".join(audit)


def _targets(before: str, length: int) -> Iterator[str]:
    """Roles of the next ``length`` turns after a role: one string, or two at the beginning of a conversation."""
    for first in FOLLOWING[before] if length else [""]:
        pairs = "ua" * (length // 2 + 1)
        yield first + pairs[:length - 1] if first == "s" else (pairs if first != "a" else pairs[1:])[:length]


def align_piece(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """For each role that can come last, cost and audit of the cheapest way there from the role before the piece."""
    if (turns, before) in _KNOWN:
        return _KNOWN[turns, before]
    if len(_KNOWN) >= KNOWN_PIECES:
        _KNOWN.clear()
    best = _KNOWN[turns, before] = {}
    least = {length: (len(turns) - length) * DELETE if length <= len(turns) else (length - len(turns)) * INSERT
             for length in range(len(turns) * (INSERT + DELETE) // INSERT + 3)}
    for length in sorted(least, key=least.get):
        for target in _targets(before, length):
            last = target[-1:] or before
            limit = best[last][0] if last in best else len(turns) * DELETE + 2 * INSERT + TRUNCATED
            if least[length] <= limit and (found := align(turns, target, limit)):
                best[last] = min(found, best.get(last, found))
    return best


def align_conversation(pieces: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, given in pieces."""
    settled, ways = [], {NOTHING: (0, "")}
    for piece in pieces:
        reached: dict[str, tuple[int, str]] = {}
        for before, (cost, audit) in ways.items():
            for last, (more, edits) in align_piece(piece, before).items():
                way = cost + more, audit + edits
                reached[last] = min(way, reached.get(last, way))
        same = os.path.commonprefix([audit for _, audit in reached.values()])
        settled.append(same)
        ways = {last: (cost, audit[len(same):]) for last, (cost, audit) in reached.items()}
    cost, audit = min(ways[last] for last in (NOTHING, ASSISTANT) if last in ways)
    return cost, "".join(settled) + audit


def _plan(turns: str, audit: str) -> list[dict]:
    """For every turn of the repaired conversation, the place it had before (none if new) and its new role, if any."""
    plan, place, last = [], 0, NOTHING
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            last = "s" if edit == "K" and turns[place - 1] in "sS" else FOLLOWING[last][-1]
            plan.append({"place": None if edit == "I" else place, "role": None if edit == "K" else ROLES[last]})
    return plan


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plan = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        pieces = batch.column("pieces").to_pylist()
        found = [align_conversation(held) for held in pieces]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string()),
             pa.array([_plan("".join(held), audit) for held, (_, audit) in zip(pieces, found)], plan)],
            ["id", "cost", "audit", "plan"])


def _judged(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, its first fault and what the alignment has to know about it."""
    role, text = (F.coalesce(x, F.lit(" ")) for x in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    content = F.regexp_replace("text", f"[{BLANKS}]+$", "")
    fault = (F.when(content == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(content, -1, 1).isin(*ENDS), "truncated").otherwise(""))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return (rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).withColumn("code", code)
            .withColumns({"place": F.row_number().over(order), "before": F.lag(initial).over(order),
                          "new_turn": ~F.lag("turn").over(order).eqNullSafe(F.col("turn")) & F.col("turn").isNotNull()})
            .withColumn("illegal", F.col("before").isNotNull() & ~F.concat("before", initial).isin("su", "ua", "au"))
            .drop("copy", "before"))


def _total(condition: Column | str) -> Column:
    return F.coalesce(F.sum(F.expr(condition).cast("long") if isinstance(condition, str) else condition.cast("long")), F.lit(0))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit every conversation and repair it: ``(audits, repaired)``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  A null role or text counts as one
    blank, null turns come first, and turns with equal numbers are ordered by role and text.  ``audits`` has
    one row per conversation: missing turn numbers (``gaps``), turns by their first fault (``blank``, ``duplicate``,
    ``truncated``), neighbours whose roles cannot follow each other (``illegal``), and the edits as initials of
    Keep, Rerole, Delete and Insert with their ``cost``.  ``repaired`` has the turns that result, with ``place`` from 1;
    none for a conversation that loses all its turns.  Rows without ``conv_id`` are one conversation.

    One task holds a few bytes for each turn of a conversation, but never its texts, however long.
    """
    judged = written(_judged(turns), "judged-turns")
    piece = judged.groupBy("id", F.floor((F.col("place") - 1) / PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "").alias("codes"),
        *[_total(f"fault = '{fault}'").alias(fault) for fault in ("blank", "duplicate", "truncated")], _total("illegal").alias("illegal"),
        _total("new_turn").alias("turns"), F.min("turn").alias("first"), F.max("turn").alias("last"))
    counts = ["blank", "duplicate", "truncated", "illegal"]
    whole = written(piece.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("piece", "codes"))), lambda x: x["codes"]).alias("pieces"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(x).alias(x) for x in counts]), "conversations")
    solved = written(whole.select("id", "pieces").mapInArrow(_solve, SOLVED_SCHEMA), "repairs")
    audits = whole.join(solved.withColumnRenamed("id", "solved"), F.col("id").eqNullSafe(F.col("solved"))).select(
        F.col("id").alias("conv_id"), "gaps", *counts, "cost", "audit")
    planned = solved.select("id", F.posexplode("plan").alias("at", "edit")).select(
        F.col("id").alias("conv_id"), (F.col("at") + 1).alias("at"), F.col("edit.place").alias("from"), F.col("edit.role").alias("new_role"))
    repaired = planned.join(judged, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("from") == F.col("place")), "left").select(
        "conv_id", F.col("at").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return audits, repaired


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted lines conversation by conversation, with one batch in memory at a time."""
    current, state = None, None
    for batch in batches:
        done = []
        for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if state is None or key != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256(line.encode())
            else:
                state.update(b"\n" + line.encode())
        yield _digests(done)
    if state:
        yield _digests([(current, state.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.string())],
                                      ["digested", "repaired_sha256"])


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The audit of every conversation in ``ids`` and the hash of its repaired ``role:text`` lines.

    A conversation without turns has zeros, an empty audit and the hash of an empty text.
    """
    audits, repaired = repair(turns)
    lines = repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _digest, "digested long, repaired_sha256 string")
    every = ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    found = every.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("id").eqNullSafe(F.col("digested")), "left")
    return found.select(
        F.col("id").alias("conv_id"), *[F.coalesce(x, F.lit(0)).alias(x) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
