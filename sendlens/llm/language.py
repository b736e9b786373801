"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of zero to three bytes. A byte is
coded by the longest context that has seen it; every shorter step costs an
escape (method C: a context with n visits and d distinct successors gives a
seen successor c / (n + d) and the escape d / (n + d)). The counts are frozen
after training, so a text's code length under a language is a plain sum over
its bytes, and the language with the shortest code wins.

The trees are fitted on a bounded sample of labelled documents. All contexts
of all languages lie in one hash table per length, so scoring is a few array
look-ups per byte, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.arrow_text import slices, text_bytes
from sendlens.llm.tables import bounded_sample, documents, extended, id_bucket, set_aside

ORDER = 4  # longest gram: three bytes of context and the byte they predict
DOCS_PER_LANGUAGE = 3000
UNDETERMINED = "und"
HELD_OUT_OF = 4
HELD_OUT = 2


class KeyIndex:
    """Positions of 64-bit keys, found for whole arrays at once (open addressing)."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        self.bits = max(4, int(2 * len(keys) + 1).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        waiting, at = np.arange(len(keys)), self._first(self.keys)
        while waiting.size:
            free = waiting[self.slots[at[waiting]] < 0]
            self.slots[at[free]] = free
            waiting = waiting[self.slots[at[waiting]] != waiting]
            at[waiting] = (at[waiting] + 1) & ((1 << self.bits) - 1)

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        at = self._first(keys)
        found = self.slots[at]
        if not len(self.keys):
            return found
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while open_.size:
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
            found[open_] = self.slots[at[open_]]
            hit = found[open_]
            open_ = open_[(hit >= 0) & (self.keys[hit] != keys[open_])]
        return found


def grams(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte, it and the three bytes before it in the same text as one number (zeros before the start)."""
    wide = flat.astype(np.uint64)
    keys = wide.copy()
    for back in range(1, ORDER):
        keys[back:] |= wide[:-back or None][:max(0, len(wide) - back)] << np.uint64(8 * back)
    starts, ends = bounds[:-1], bounds[1:]
    for place in range(ORDER - 1):
        at = starts[starts + place < ends] + place
        keys[at] &= np.uint64((1 << 8 * (place + 1)) - 1)
    return keys


def suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * length) - 1)


class ContextTrees:
    """Frozen code lengths, in bits, of every gram seen in training under every language."""

    def __init__(self, languages: list[str], counts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``counts[n]``: for grams of n bytes, the key, the index of the language and the count."""
        self.languages = languages
        self.index: dict[int, KeyIndex] = {}
        self.bits: dict[int, np.ndarray] = {}
        self.contexts: dict[int, KeyIndex] = {}
        self.escapes: dict[int, np.ndarray] = {}
        for n in range(1, ORDER + 1):
            key, language, count = counts[n]
            keys, row = np.unique(key, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            seen[row, language] = count
            above, parent = np.unique(keys >> np.uint64(8), return_inverse=True)
            visits, distinct = np.zeros((2, len(above), len(languages)))
            np.add.at(visits, parent, seen)
            np.add.at(distinct, parent, seen > 0)
            total = np.maximum(visits + distinct, 1)
            self.contexts[n], self.escapes[n] = KeyIndex(above), -np.log2(np.where(distinct > 0, distinct, 1) / np.where(distinct > 0, total, 1))
            shorter = self.code_bits(suffix(keys, n - 1), n - 1)
            self.index[n] = KeyIndex(keys)
            self.bits[n] = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / total[parent]), self.escapes[n][parent] + shorter)

    def code_bits(self, keys: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Code length of the last byte of each gram after its context, one column per language."""
        if n == 0:
            return np.full((len(keys), len(self.languages)), 8.0)
        found = self.index[n].find(keys)
        out = self.bits[n][found] if len(self.bits[n]) else np.zeros((len(keys), len(self.languages)))
        new = np.flatnonzero(found < 0)
        if new.size:
            context = self.contexts[n].find(keys[new] >> np.uint64(8))
            escape = np.where(context[:, None] >= 0, self.escapes[n][context], 0.0) if len(self.escapes[n]) else 0.0
            out[new] = escape + self.code_bits(suffix(keys[new], n - 1), n - 1)
        return out


def _lowered(batch: pa.RecordBatch, text: int) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pc.utf8_lower(batch.column(text)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for language in pc.unique(whole.column(0)).to_pylist():
            rows = whole.filter(pc.equal(whole.column(0), language))
            for batch in slices(rows, 1):
                keys = grams(*_lowered(batch, 1))
                for n in range(1, ORDER + 1):
                    key, count = np.unique(suffix(keys, n), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(key), pa.string()), pa.array(np.full(len(key), n, np.int32)),
                         pa.array(key.astype(np.int64)), pa.array(count.astype(np.int64))],
                        ["language", "length", "gram", "seen"])


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          docs_per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees | None:
    """Fit the context trees on about ``docs_per_language`` documents of each label.

    Rows without a label or text are left out. Returns None if nothing is left.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(label).alias("label"), F.col(text).alias("t")) \
        .where(F.col("t").isNotNull())
    sample = bounded_sample(rows, "k", "label", docs_per_language).select("label", "t")
    counts = (sample.mapInArrow(_count_grams, "language string, length int, gram long, seen long")
              .groupBy("language", "length", "gram").agg(F.sum("seen").alias("seen")).toArrow())
    if not counts.num_rows:
        return None
    languages = sorted(pc.unique(counts["language"]).to_pylist())
    column = pc.index_in(counts["language"], pa.array(languages, pa.string())).to_numpy()
    length, gram, seen = (counts[c].to_numpy() for c in ("length", "gram", "seen"))
    return ContextTrees(languages, {n: (gram[length == n].astype(np.uint64), column[length == n], seen[length == n])
                                    for n in range(1, ORDER + 1)})


def _code_lengths(flat: np.ndarray, bounds: np.ndarray, trees: ContextTrees, step: int = 1 << 19) -> np.ndarray:
    """Total bits of each text under each language, ``step`` bytes at a time."""
    totals = np.zeros((len(bounds) - 1, len(trees.languages)))
    keys = grams(flat, bounds)
    for at in range(0, len(flat), step):
        bits = trees.code_bits(keys[at:at + step])
        first = int(np.searchsorted(bounds, at, side="right")) - 1
        last = int(np.searchsorted(bounds, min(at + step, len(flat)), side="left"))
        rows = np.arange(first, last)
        rows = rows[bounds[rows + 1] > np.maximum(bounds[rows], at)]
        totals[rows] += np.add.reduceat(bits, np.maximum(bounds[rows] - at, 0))
    return totals


def identify(df: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row; columns of these names are replaced.

    ``score`` is the weight of the winning language when each is weighted by two
    to the power of minus its code length. Texts that are null or hold no letter
    get ``und`` with score 0 and a null ``bits_per_byte``, as does every text if
    there are no trees. Equal code lengths go to the alphabetically first language.
    """
    kept = df.drop("lang_pred", "score", "bits_per_byte")
    place = [c.lower() for c in kept.columns].index(text.lower())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, place):
                said = pc.fill_null(pc.match_substring_regex(batch.column(place), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names = np.full(batch.num_rows, UNDETERMINED, object)
                weight, rate = np.zeros(batch.num_rows), np.full(batch.num_rows, np.nan)
                if trees is not None and said.any():
                    flat, bounds = _lowered(batch, place)
                    bits = _code_lengths(flat, bounds, trees)
                    best = bits.argmin(axis=1)
                    least = bits.min(axis=1)
                    names[said] = np.array(trees.languages, object)[best[said]]
                    weight[said] = (1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1))[said]
                    rate[said] = (least / np.maximum(np.diff(bounds), 1))[said]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(weight), pa.array(rate, from_pandas=True)],
                    [*batch.schema.names, "lang_pred", "score", "bits_per_byte"])

    return kept.mapInArrow(score, extended(kept, "lang_pred string, score double, bits_per_byte double"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter.

    Returns doc_id, held_out, lang_pred, score and bits_per_byte.
    """
    docs = documents(spark, folder)
    trees = train(docs.where(id_bucket("doc_id", HELD_OUT_OF) != HELD_OUT))
    return identify(docs.select("doc_id", (id_bucket("doc_id", HELD_OUT_OF) == HELD_OUT).alias("held_out"), "text"), trees) \
        .select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with a missing ``lang`` filled in; those without any letters go.

    The trees are learned from the documents' own ``lang`` where it is known. If no document
    has one, there is nothing to learn from, and every text with a letter stays as it is.
    """
    trees = train(docs)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    free, own = set_aside(docs, "lang_pred", "score", "bits_per_byte")
    own["lang"] = F.coalesce("lang", "lang_pred").alias("lang")
    return identify(free, trees).where(F.col("lang_pred") != UNDETERMINED).select(*own.values())
