"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from sendlens.llm import conversations as conv

WELL_FORMED = re.compile(r"(s?(ua)+)?")
ROLE = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Edits by cost, then initials, the first complete and well-formed result winning: ``cost, audit, lines``."""
    seen, faults = set(), []
    for role, text in turns:
        blank, again = not text.strip(conv.SPACE), (role, text) in seen
        seen.add((role, text))
        faults.append("blank" if blank else "duplicate" if again else "" if text.rstrip(conv.SPACE)[-1] in ".!?" else "truncated")
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, lines = heapq.heappop(queue)
        said = "".join(r[0] for r, _ in lines)
        if at == len(turns) and WELL_FORMED.fullmatch(said):
            return cost, audit, lines, faults
        state = (at, said[-1:] if said else "", len(said) == 0)
        if state in done or not any(WELL_FORMED.fullmatch(said + rest) for rest in ("", "a", "ua")):
            continue
        done.add(state)
        for r in ROLE:
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*lines, (ROLE[r], ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, lines))
            if faults[at] in ("", "truncated"):
                more = 3 * bool(faults[at])
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*lines, (role, text))))
                for r in ROLE:
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, (*lines, (ROLE[r], text))))


def made_up(seed, most=7):
    pick = random.Random(seed)
    return [(pick.choice(["system", "user", "user", "assistant", "assistant", "tool"]), pick.choice(["Yes.", "no", " ", "Why?\n", "Well. ", "ok"]) + str(i) * pick.choice([0, 0]))
            for i in range(pick.randint(0, most))]


def summary(spark, talks):
    rows = [(i, n, r, t) for i, talk in enumerate(talks) for n, (r, t) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("gap", F.lit("clash"))
    return {r.conv_id: r for r in conv.summarise_repairs(conv.repair_turns(df)).collect()}


def check(found, talk):
    cost, audit, lines, faults = cheapest(talk)
    assert (found.cost, found.audit) == (cost, audit), talk
    assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    pairs = zip((r[0] for r, _ in talk), (r[0] for r, _ in talk[1:]))
    assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in pairs) and found.gaps == 0


def test_repairs_are_the_cheapest_of_all_edits(spark):
    talks = [made_up(i) for i in range(400)]
    found = summary(spark, talks)
    assert set(found) == {i for i, t in enumerate(talks) if t}
    for i, row in found.items():
        check(row, talks[i])


def test_long_conversations_cross_batches(spark):
    talks = [[(("user", "assistant")[n % 2], f"line {n}.") for n in range(5000)] + [("user", "end")], [("user", "Hi."), ("assistant", "Yes.")]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        found = summary(spark, talks)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[0].audit == "K" * 5000 + "D" and found[0].cost == 4 and found[1].audit == "KK"
    assert found[0].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in talks[0][:-1]).encode()).hexdigest()


def test_rows_beyond_the_held_bytes_go_through_a_file(monkeypatch):
    def batch(ids):
        n = len(ids)
        columns = [pa.array(ids), pa.array(range(n)), pa.array(["user"] * n), pa.array([f"{i}." for i in range(n)]), pa.array([0] * n),
                   pa.array([0] * n), pa.array([conv.USER] * n), pa.array([conv.NO_FAULT] * n), pa.array([id(ids) + i for i in range(n)])]
        return pa.RecordBatch.from_arrays(columns, list("abcdefghi"))

    batches = [batch([1, 1, 2]), batch([2] * 5), batch([2] * 4), batch([2, 3])]
    whole = pa.Table.from_batches(conv._mend(iter(batches)))
    monkeypatch.setattr(conv, "HELD_BYTES", 100)
    assert pa.Table.from_batches(conv._mend(iter(batches))).to_pylist() == whole.to_pylist()
    assert {r["conv_id"] for r in whole.to_pylist()} == {1, 2, 3}


def test_nulls_gaps_and_repeated_turn_numbers(spark):
    rows = [("a", None, "user", "Hi."), ("a", 3, "assistant", "Yes."), ("a", 7, "user", None), ("a", 7, None, "x."), ("a", 9, "user", "So?"),
            (None, 1, "user", "Hi."), (None, 2, "assistant", "Yo.")]
    df = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    found = {r.conv_id: r for r in conv.summarise_repairs(conv.repair_turns(df)).collect()}
    assert found["a"].gaps == 4 and found["a"].blank == 1 and found["a"].audit == "KKRDR" and found[None].audit == "KK"
    turns = conv.repair_turns(df.where("turn = 1"))
    assert [(r.turn, r.role, r.text, r.edit) for r in turns.collect()] == [(1, "user", "Hi.", "K"), (None, "assistant", "", "I")]
    assert conv.summarise_repairs(conv.repair_turns(df.where("false"))).count() == 0
