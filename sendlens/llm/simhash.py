"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Each text becomes a 64-bit fingerprint: bit by bit the majority over the hashes
of its word shingles. Two fingerprints link if they differ in few bits.

Equal fingerprints are merged first, so a group of exact copies is one entry.
The 64 bits are then cut into ``distance + 2`` segments. Two fingerprints within
the distance agree on at least two segments, so each entry is sent once for every
pair of segments, keyed by their bits, and every link shows up under some key.
Under a key the entries are sorted by Gray rank, in which neighbours differ in few
bits. Runs of them become leaves of an index whose nodes keep the bits that all
entries below share; a pair of nodes whose shared bits already differ too often is
dropped with everything below it. Each key reports a star (every linked entry with
the smallest document of its group) instead of all pairs, and the stars are joined
into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.components import smallest_reachable
from sendlens.llm.tables import documents, staged

SHINGLE = 4
DISTANCE = 4
SEED = 42
FANOUT = 16
SHORT = 48  # keys with fewer entries are compared directly


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority bits over the XXH64 hashes of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1]).tolist()
    width = min(shingle, len(words))
    ends = (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), "<u8", len(ends))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``key`` and the fingerprint of its text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "bits"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")) \
        .mapInArrow(run, "id long, bits long").withColumnRenamed("id", key)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each number in the reflected Gray sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``root`` always points at the first member of a group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _link_indexed(bits: np.ndarray, root: np.ndarray, distance: int) -> None:
    """Join everything within ``distance`` among entries in Gray order, by way of the index."""
    for lag in (1, 2, 3):  # most copies are neighbours; groups joined here are not compared again
        near = np.flatnonzero(np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= distance)
        _merge(root, near, near + lag)
    levels = [(bits, np.full(len(bits), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, shared = levels[-1]
        cuts = np.arange(0, len(pattern), FANOUT)
        both = np.bitwise_and.reduceat(pattern & shared, cuts)
        same = np.bitwise_and.reduceat(shared, cuts) & ~(np.bitwise_or.reduceat(pattern & shared, cuts) ^ both)
        levels.append((both & same, same))
    top = len(levels) - 1
    nodes = len(levels[top][0])
    a, b = np.triu_indices(nodes)
    stack = [(top, a, b)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > 1 << 18:  # bounded memory: take the pairs in parts
            half = len(a) // 2
            stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        pattern, shared = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            _merge(root, a, b)
            continue
        width = FANOUT ** level
        low, high = (f.reduceat(root, np.arange(0, len(root), width)) for f in (np.minimum, np.maximum))
        done = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        a, b = a[~done], b[~done]
        if a.size:
            below = len(levels[level - 1][0])
            step = np.arange(FANOUT)
            x = (a[:, None, None] * FANOUT + step[None, :, None] + 0 * step).ravel()
            y = (b[:, None, None] * FANOUT + step[None, None, :] + 0 * step[:, None]).ravel()
            fits = (x <= y) & (x < below) & (y < below)
            stack.append((level - 1, x[fits], y[fits]))


def link(key: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For entries ordered by key and Gray rank: the first entry each is linked to, by any number of steps, under its key."""
    root = np.arange(len(key))
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    short = np.repeat(sizes <= SHORT, sizes)
    for lag in range(1, int(min(sizes.max(), SHORT))):
        near = np.flatnonzero((key[lag:] == key[:-lag]) & short[lag:] & (np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= distance))
        _merge(root, near, near + lag)
    for at, size in zip(starts[sizes > SHORT], sizes[sizes > SHORT]):
        own = np.arange(size)
        _link_indexed(bits[at:at + size], own, distance)
        root[at:at + size] = own + at
    return root


def near_links(entries: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``u``, ``v``), u > v, that connect all entries within ``distance`` bits of each other.

    ``entries`` has distinct ``bits`` and the document ``first`` that stands for them.
    """
    parts = distance + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    pairs = [masks[i] | masks[j] for i in range(parts) for j in range(i)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keyed = entries.select(
        "first", "bits", F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def flush(table: pa.Table) -> pa.RecordBatch:
            key, first = table["key"].to_numpy(), table["first"].to_numpy()
            bits = table["bits"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(bits), key))
            key, first, bits = key[order], first[order], bits[order]
            root = link(key, bits, distance)
            least = first.copy()
            np.minimum.at(least, root, first)
            u, v = first, least[root]
            return pa.RecordBatch.from_arrays([pa.array(u[u > v]), pa.array(v[u > v])], ["u", "v"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= 1 << 19:
                table = pa.Table.from_batches(held)
                key = table["key"].to_numpy()
                whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
                if whole:
                    yield flush(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = len(key) - whole
        if size:
            yield flush(pa.Table.from_batches(held))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "u long, v long").distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """``key``, ``bits`` and ``component_id``, the smallest id reachable over links, for every row.

    Texts that are null or without words have fingerprint 0 and link like any other. Rows
    without an id keep a null component and link nothing.
    """
    prints = staged(fingerprints(df, key, text, shingle), "fingerprints")
    entries = staged(prints.where(F.col(key).isNotNull()).groupBy("bits").agg(F.min(key).alias("first")), "entries")
    groups = smallest_reachable(near_links(entries, distance))
    labels = staged(entries.join(groups, entries["first"] == groups["node"], "left")
                    .select("bits", F.coalesce("smallest", "first").alias("component_id")), "labels")
    return prints.join(labels, "bits", "left").select(
        key, "bits", F.when(F.col(key).isNotNull(), F.col("component_id")).alias("component_id"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (16 hex digits) and component_id."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id."""
    extra = near_duplicates(docs).where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    return docs.join(staged(extra, "duplicates"), "doc_id", "left_anti").select(*docs.columns)
