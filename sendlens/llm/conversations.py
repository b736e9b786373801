"""Repair conversations to well-formed training dialogues with the fewest, cheapest edits.

A well-formed conversation is empty or has an optional system turn and then pairs of a user
and an assistant turn. Turns can be kept, given another role, deleted, or inserted without
text. Blank and repeated turns must go; turns that break off may stay at a price.

Conversations are dealt to tasks whole, sorted by turn, and streamed. What matters of a turn
is one byte: its role and fault. When a conversation ends, a dynamic program goes back over
these bytes and notes the best edit for each of the four states the grammar can be in, one
byte a turn; a pass forward then follows the notes. The texts of a conversation that is still
open are held in memory up to ``HELD_BYTES`` and in a file of the task beyond that.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendlens.llm.arrow_text import text_bytes

HELD_BYTES = 32 << 20
SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = range(4)  # in the order of their initials
EDITS = b"DIKR"
DELETE_COST, OTHER_COST = 4, 3
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = [None, "blank", "duplicate", "truncated"]
ROLES = ["system", "user", "assistant"]
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the turn that must follow, by state
FOREVER = 1 << 20


def _follow(state: int, initial: int) -> int | None:
    """The state after a turn with this role initial (0 is any other role), if it may come here."""
    return initial if initial == NEXT[state] or (state == START and initial == SYSTEM) else None


@cache
def _settle(after: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], int, int]:
    """Cheapest edits from a turn on, for each state before it.

    ``after`` holds the costs from the next turn on. Returns the costs less their minimum, that
    minimum, and the first edit for each state, two bits each. Of equal costs the edit with the
    first initial wins; as every edit leads to one state only, that gives the least audit.
    """
    initial, fault = divmod(kind, 4)
    best = []
    for state in range(4):
        options = [(DELETE_COST + after[state], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            broken = OTHER_COST if fault == TRUNCATED else 0
            options.append((OTHER_COST + broken + after[NEXT[state]], REROLE))
            follows = _follow(state, initial)
            if follows is not None:
                options.append((broken + after[follows], KEEP))
        best.append(min(options))
    # An inserted turn leads to a state from which this turn is edited; two in a row lead back.
    user, assistant = best[USER], best[ASSISTANT]
    best[USER] = min(user, (OTHER_COST + assistant[0], INSERT))
    best[ASSISTANT] = min(assistant, (OTHER_COST + user[0], INSERT))
    for state in (START, SYSTEM):
        best[state] = min(best[state], (OTHER_COST + best[USER][0], INSERT))
    least = min(cost for cost, _ in best)
    moves = sum(edit << 2 * state for state, (_, edit) in enumerate(best))
    return tuple(min(cost - least, FOREVER) for cost, _ in best), least, moves


END = (0, 2 * OTHER_COST, OTHER_COST, 0)  # turns to insert after the last one, by state


@cache
def _play(state: int, moves: int, kind: int) -> tuple[bytes, bytes, int]:
    """Edits from a state up to and with this turn, the roles they give (0: as it was) and the next state."""
    edits, roles = bytearray(), bytearray()
    while True:
        edit = moves >> 2 * state & 3
        edits.append(edit)
        if edit in (INSERT, REROLE):
            state = NEXT[state]
            roles.append(state)
        else:
            roles.append(0)
            state = _follow(state, kind // 4) if edit == KEEP else state
        if edit != INSERT:
            return bytes(edits), bytes(roles), state


def repair_plan(kinds: bytes) -> tuple[bytes, bytes]:
    """Cheapest edits of a conversation, and the role state each one gives, from one byte a turn."""
    costs, notes = END, bytearray()
    for kind in reversed(kinds):
        costs, _, moves = _settle(costs, kind)
        notes.append(moves)
    notes.reverse()
    edits, roles, state = [], [], START
    for kind, moves in zip(kinds, notes):
        done, given, state = _play(state, moves, kind)
        edits.append(done)
        roles.append(given)
    last = {START: b"", ASSISTANT: b"", USER: bytes([ASSISTANT]), SYSTEM: bytes([USER, ASSISTANT])}[state]
    return b"".join(edits) + bytes([INSERT]) * len(last), b"".join(roles) + last


_short_plan = lru_cache(1 << 16)(repair_plan)


def _kinds(initials: np.ndarray, faults: np.ndarray, contents: np.ndarray) -> np.ndarray:
    """One byte a turn of one conversation, after marking turns whose role and text came before."""
    if len(set(contents.tolist())) < len(contents):
        _, first = np.unique(contents, return_index=True)
        again = np.ones(len(contents), bool)
        again[first] = False
        faults = np.where(again & (faults != BLANK), DUPLICATE, faults)
    return (initials * 4 + faults).astype(np.uint8)


def _edited(batch: pa.RecordBatch, kinds: np.ndarray, edits: np.ndarray, states: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """The turns of a batch after their edits; ``owner`` is a row of the same conversation for each edit."""
    own = edits != INSERT
    row = pa.array(np.cumsum(own) - 1, mask=~own)
    conv, turn, role, text, gap, illegal = (batch.column(i) for i in range(6))
    names = pa.array([None, *ROLES]).take(pa.array(states.astype(np.int64)))
    gone = pa.array(edits == DELETE)
    none = pa.scalar(None, pa.string())
    faults = pa.array(FAULTS, pa.string()).take(pc.fill_null(pa.array(kinds % 4).take(row), 0))
    return pa.RecordBatch.from_arrays([
        conv.take(pa.array(owner)), turn.take(row), pc.if_else(gone, none, pc.coalesce(names, role.take(row))),
        pc.if_else(gone, none, pc.fill_null(text.take(row), "")), pa.array(list(EDITS.decode())).take(pa.array(edits.astype(np.int64))),
        faults, pc.fill_null(gap.take(row), 0), pc.fill_null(illegal.take(row), 0),
    ], ["conv_id", "turn", "role", "text", "edit", "fault", "gap", "illegal"])


class _Open:
    """A conversation whose end has not been seen: what its turns are, and their rows in memory or a file."""

    def __init__(self):
        self.columns, self.rows, self.bytes, self.file = [], [], 0, None

    def add(self, batch: pa.RecordBatch) -> None:
        self.columns.append([batch.column(i).to_numpy(zero_copy_only=False) for i in (6, 7, 8)])
        self.rows.append(batch)
        self.bytes += batch.nbytes
        if self.bytes > HELD_BYTES:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, batch.schema)
            for held in self.rows:
                self.writer.write_batch(held)
            self.rows, self.bytes = [], 0

    def _all_rows(self) -> Iterator[pa.RecordBatch]:
        if self.file is not None:
            self.writer.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
            self.file.close()
        yield from self.rows

    def close(self) -> Iterator[pa.RecordBatch]:
        if not self.columns:
            return
        kinds = _kinds(*(np.concatenate(c) for c in zip(*self.columns)))
        edits, states = (np.frombuffer(b, np.uint8) for b in repair_plan(kinds.tobytes()))
        ends = np.append(0, np.flatnonzero(edits != INSERT) + 1)  # edits up to and with each turn
        ends[-1] = len(edits)
        at = 0
        for batch in self._all_rows():
            a, b = ends[at], ends[at + batch.num_rows]
            yield _edited(batch, kinds[at:at + batch.num_rows], edits[a:b], states[a:b], np.zeros(b - a, np.int64))
            at += batch.num_rows


def _runs(column: pa.Array) -> np.ndarray:
    """Bounds of the runs of equal values, from 0 to the length."""
    return np.append(0, pc.run_end_encode(column).run_ends.to_numpy()) if len(column) else np.zeros(1, np.int64)


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations that come one after another, each sorted by turn."""
    held, last = _Open(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = _runs(batch.column(0))
        if held.columns and batch.column(0)[0].as_py() == last:
            held.add(batch.slice(0, bounds[1]))
            bounds = bounds[1:]
        last = batch.column(0)[-1].as_py()
        if len(bounds) == 1:
            continue
        yield from held.close()
        held = _Open()
        held.add(batch.slice(bounds[-2]))
        start, whole = bounds[0], bounds[:-1] - bounds[0]
        if len(whole) > 1:
            part = batch.slice(start, whole[-1])
            columns = [part.column(i).to_numpy(zero_copy_only=False) for i in (6, 7, 8)]
            kinds = [_kinds(*(c[a:b] for c in columns)).tobytes() for a, b in zip(whole, whole[1:])]
            plans = [_short_plan(k) if len(k) <= 32 else repair_plan(k) for k in kinds]
            edits, states = (np.frombuffer(b"".join(p), np.uint8) for p in zip(*plans))
            owner = np.repeat(whole[:-1], [len(e) for e, _ in plans]).astype(np.int64)
            yield _edited(part, np.frombuffer(b"".join(kinds), np.uint8), edits, states, owner)
    yield from held.close()


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with its edit, in order, and the turns to insert.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Null texts are blank, null roles fit nowhere, null turns come first; turns with the same
    number follow by role and text. Returns ``conv_id, turn, role, text, edit, fault, gap,
    illegal``. ``edit`` is D, I, K or R (delete, insert, keep, change the role); deleted turns
    have null role and text, inserted ones an empty text and no turn. ``fault`` is the first of
    blank, duplicate and truncated that holds. ``gap`` counts the turn numbers missing before a
    turn, and ``illegal`` is 1 if its role may not follow the one before. The rows of a
    conversation lie together and in order in one partition.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(""))
    end = F.rtrim(text, F.lit(SPACE))
    fault = F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), NO_FAULT).otherwise(TRUNCATED)
    known = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

    def initial(of: Column) -> Column:
        code = F.lit(0)
        for letter, value in known.items():
            code = F.when(F.substring(of, 1, 1) == letter, value).otherwise(code)
        return code

    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before, now = F.lag("role").over(order), F.col("role")
    pair = F.concat(F.substring(before, 1, 1), F.substring(now, 1, 1))
    prepared = turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text")).repartition("conv_id").select(
        "conv_id", "turn", "role", "text",
        F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).cast("long").alias("gap"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("int").alias("illegal"),
        initial(now).cast("int").alias("initial"), fault.cast("int").alias("fault"), F.xxhash64("role", "text").alias("content"))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(
        "turn long, role string, text string, edit string, fault string, gap long, illegal int").fields])
    return prepared.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(_mend, schema)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its repaired turns; a long one is added up batch by batch."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    held = last = schema = None

    def rows(done) -> pa.RecordBatch:
        ids, sums, audits, texts = zip(*done)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, schema.field(0).type), *(pa.array(c, pa.int64()) for c in np.array(sums).T),
             pa.array([a.decode() for a in audits]), pa.array([t.hexdigest() for t in texts])],
            ["conv_id", *names, "audit", "repaired_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        schema, done = batch.schema, []
        conv, _, role, text, edit, fault, gap, illegal = batch.columns
        bounds = _runs(conv)
        edits = text_bytes(edit)[0]
        faults = [pc.fill_null(pc.equal(fault, name), False).to_numpy(zero_copy_only=False).astype(np.int64) for name in FAULTS[1:]]
        stays = edits != EDITS[DELETE]
        cost = np.where(stays, OTHER_COST * ((edits != EDITS[KEEP]) + faults[2]), DELETE_COST)
        sums = np.add.reduceat(np.stack([gap.to_numpy(), *faults, illegal.to_numpy().astype(np.int64), cost]), bounds[:-1], axis=1).T
        lines = pc.binary_join_element_wise(role, text, ":").filter(pa.array(stays)).to_pylist()
        line = np.append(0, np.cumsum(stays))[bounds]
        ids = conv.take(pa.array(bounds[:-1])).to_pylist()
        for i, ident in enumerate(ids):
            if held is None or ident != last:
                if held is not None:
                    done.append(held)
                held, last = [ident, np.zeros(len(names), np.int64), b"", hashlib.sha256()], ident
            said = "\n".join(lines[line[i]:line[i + 1]])
            if line[i] < line[i + 1]:
                held[3].update(("\n" + said if held[2].strip(b"D") else said).encode())
            held[1] = held[1] + sums[i]
            held[2] += edits[bounds[i]:bounds[i + 1]].tobytes()
        if done:
            yield rows(done)
    if held is not None:
        yield rows([held])


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text per conversation, from :func:`repair_turns`.

    Reads the turns as they lie, without a shuffle. ``audit`` has the initials of the edits in
    order; ``repaired_sha256`` is taken over the remaining turns as ``role:text`` lines.
    """
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string").fields])
    return repaired.mapInArrow(_summarise, schema)
