"""Removal of passages that repeat across documents, by level-wise doubling.

A passage counts as repeated if a window of 13 words also starts in a document
with a smaller id. Windows are tested level by level: first runs of half the
length, then, only around runs that two documents share, the doubled length.

At the first level a 13-word window is stood for by the smallest-numbered half
run in it. Equal windows have equal smallest runs, so no repeated window is
missed, and only about a quarter of the runs travel. At either level each batch
of documents settles its own repeats and sends one copy of a run per batch, so
a passage that most documents share is no hot key. Texts are shuffled once, by
document id, for both levels.

Runs are compared by 64-bit numbers; two different runs share one with a
probability of 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.arrow_text import slices, text_bytes
from sendlens.llm.tables import documents
from sendlens.llm.word_hashes import hashed_words, runs

WINDOW = 13
BUCKETS_PER_PARTITION = 4
SENT = "bucket int, settled boolean, ids binary, counts binary, runs binary"
FOUND = "id long, runs binary"


def _levels(words: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window of ``window`` words: its number, the smallest half run in it, and whether it lies in one text."""
    half = (window + 1) // 2
    full, whole = runs(words, texts, window)
    if not full.size:
        return full, full, whole
    parts, _ = runs(words, texts, half)
    least = parts[:len(full)]
    for shift in range(1, window - half + 1):
        least = np.minimum(least, parts[shift:shift + len(full)])
    return full, least, whole


def _blobs(bucket: int, settled: bool, ids: np.ndarray, values: np.ndarray) -> tuple:
    """One row for values that are ordered by id."""
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    counts = np.diff(np.append(starts, len(ids))).astype(np.int32)
    return bucket, settled, ids[starts].astype(np.int64).tobytes(), counts.tobytes(), values.tobytes()


def _send(ids: np.ndarray, values: np.ndarray, buckets: int, later_only: bool) -> Iterator[tuple]:
    """Settle what repeats inside the batch; ask the bucket of each other value about it once."""
    if not len(ids):
        return
    order = np.lexsort((ids, values))
    ids, values = ids[order], values[order]
    fresh = np.append(True, (values[1:] != values[:-1]) | (ids[1:] != ids[:-1]))
    ids, values = ids[fresh], values[fresh]
    first = np.append(True, values[1:] != values[:-1])
    known = ~first
    if not later_only:  # the first holder of a value shared inside the batch is settled too
        known = known | np.append(values[1:] == values[:-1], False)
    if known.any():
        back = np.lexsort((values[known], ids[known]))
        sure = ids[known][back]
        yield _blobs(int(values[0] % np.uint64(buckets)), True, sure, values[known][back])
    ids, values = ids[first], values[first]
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((ids, bucket))
    ids, values, bucket = ids[order], values[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    for at, end in zip(cuts, np.append(cuts[1:], len(ids))):
        yield _blobs(int(bucket[at]), False, ids[at:end], values[at:end])


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)


_SENT = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()), ("counts", pa.binary()), ("runs", pa.binary())])
_FOUND = pa.schema([("id", pa.int64()), ("runs", pa.binary())])


def _by_id(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    cuts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    ends = np.append(cuts[1:], len(ids))
    return _rows([(int(ids[a]), values[a:e].tobytes()) for a, e in zip(cuts, ends)], _FOUND)


def _settle(later_only: bool) -> Callable:
    """Tell each document which of its runs other documents hold too (or documents with smaller ids, if later_only)."""

    def answer(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([np.repeat(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["counts"], np.int32)) for r in rows])
        values = np.concatenate([np.frombuffer(r["runs"], np.uint64) for r in rows])
        order = np.argsort(values, kind="stable")
        ids, values = ids[order], values[order]
        cuts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        sizes = np.diff(np.append(cuts, len(ids)))
        low = np.repeat(np.minimum.reduceat(ids, cuts), sizes)
        hit = ids > low if later_only else np.repeat(np.maximum.reduceat(ids, cuts), sizes) > low
        if hit.any():
            yield _by_id(ids[hit], values[hit])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["settled"]:
                    ids = np.repeat(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int32))
                    yield _by_id(ids, np.frombuffer(row["runs"], np.uint64))
                    continue
                if held and row["bucket"] != bucket:
                    yield from answer(held)
                    held = []
                bucket = row["bucket"]
                held.append(row)
        if held:
            yield from answer(held)

    return run


def _shared(sent: DataFrame, later_only: bool) -> DataFrame:
    """Per document, the lists of its runs that are shared."""
    return (sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_settle(later_only), FOUND)
            .groupBy("id").agg(F.collect_list("runs").alias("runs")))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Words of each text that no repeated window covers, joined by one space.

    Returns ``key``, ``text``, ``n_words`` and ``n_removed``, one row per input row.
    A null or empty text has no words. Texts below ``window`` words stay whole. Rows
    that repeat an id count as one document, so they don't repeat each other; rows
    without an id stay whole.
    """
    buckets = BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def half_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(whole.column(0).is_valid())
            for batch in slices(whole, 1):
                words, texts = hashed_words(*text_bytes(batch.column(1)))
                _, least, inside = _levels(words, texts, window)
                ids = batch.column(0).to_numpy(zero_copy_only=False)[texts[:len(least)][inside]]
                if rows := list(_send(ids, least[inside], buckets, False)):
                    yield _rows(rows, _SENT)

    def full_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(whole.column(2).is_valid())
            for batch in slices(whole, 1):
                words, texts = hashed_words(*text_bytes(batch.column(1)))
                full, least, inside = _levels(words, texts, window)
                shared = np.unique(np.frombuffer(b"".join(b for r in batch.column(2).to_pylist() for b in r), np.uint64))
                inside &= np.isin(least, shared)
                ids = batch.column(0).to_numpy(zero_copy_only=False)[texts[:len(full)][inside]]
                if rows := list(_send(ids, full[inside], buckets, True)):
                    yield _rows(rows, _SENT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                kept, total, removed = [], [], []
                for value, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                    words = (value or "").encode().split()
                    total.append(len(words))
                    if found:
                        flat = np.frombuffer(value.encode(), np.uint8)
                        numbers, texts = hashed_words(flat, np.array([0, len(flat)]))
                        hit = np.isin(runs(numbers, texts, window)[0], np.frombuffer(b"".join(found), np.uint64))
                        change = np.zeros(len(words) + 1, np.int64)
                        change[:len(hit)] += hit
                        change[window:window + len(hit)] -= hit
                        stay = np.cumsum(change[:-1]) == 0
                        words = [w for w, s in zip(words, stay.tolist()) if s]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    ["id", "text", "n_words", "n_removed"])

    halves = _shared(docs.mapInArrow(half_runs, SENT), False)
    fulls = _shared(docs.join(halves, "id", "left").mapInArrow(full_runs, SENT), True)
    out = docs.join(fulls, "id", "left").mapInArrow(cut, "id long, text string, n_words long, n_removed long")
    return out.withColumnRenamed("id", key)


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that documents with smaller ids hold too.

    Returns doc_id, n_words, n_removed and kept_sha256, the digest of the kept words.
    """
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
