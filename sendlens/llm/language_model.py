"""Score texts by a hierarchical Pitman-Yor model of words in context and their spelling.

Every word has a restaurant for the words that follow it. A word seen there c times sits at t
tables, and each table is a customer of the one restaurant of all words. So a word is predicted
from the word before it as far as that pair was seen, and else from all text. The parent of all
words is a model of spelling, which every table there asks for one word. Spelling has a restaurant for each
context of up to three letters, and all contexts that end alike share a parent, down to the
empty one. So frequent words are predicted from their counts, and new ones by their letters.

Gibbs sampling finds the numbers of tables. Given one gamma variable per restaurant, the
tables of different words are independent, so words are seated in parallel by Spark, while
the spelling model stays small: letters count by five bits in a context, which bounds it by
32768 contexts and 257 symbols. The predictions of several samples are averaged.

The tables of words and of pairs grow with the corpus and are never gathered. To score, each slice
of documents asks for the words and pairs it holds, and the answers meet its texts in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendlens.llm.arrow_text import slices, text_bytes
from sendlens.llm.tables import documents, dropped, id_bucket, passing
from sendlens.llm.word_hashes import hashed_words, mixed, runs

DEPTH, LETTERS, SYMBOLS = 3, 32, 257  # letters in a context, classes of letters, bytes and the end of a word
WORD_END = 256
TEXT_END = np.uint64(0x5EED)  # the number of the token that ends a text; it is spelled as the empty word
STRENGTH, LETTER_DISCOUNT = 1.0, 0.5
BURN_IN, SAMPLES = 2, 3
EXACT = 60  # up to this count the number of tables is drawn from its exact distribution
SLICE_ROWS = 8192
RANGE_BYTES = 16 << 20  # text for each range of pair numbers: one task counts about two million pairs
HELD_OUT_OF, HELD_OUT = 7, 2


# ---- seating ------------------------------------------------------------------

@cache
def stirling(discount: float, most: int = EXACT) -> np.ndarray:
    """Logarithm of the weight of all ways to seat c customers at t tables, by c and t."""
    out = np.full((most + 1, most + 1), -np.inf)
    out[1, 1] = 0.0
    tables = np.arange(1, most + 1)
    for c in range(1, most):
        with np.errstate(divide="ignore"):
            out[c + 1, 1:] = np.logaddexp(out[c, :-1], np.log(np.maximum(c - discount * tables, 0)) + out[c, 1:])
    return out


def seat(counts: np.ndarray, pull: np.ndarray, discount: float, chance: np.ndarray | None = None) -> np.ndarray:
    """Tables of dishes with these counts: drawn by ``chance`` (uniform numbers), or expected without it.

    t tables weigh ``exp(pull * t)`` times the ways to seat the customers. Beyond ``EXACT`` customers
    the rest is seated in strides, at the rate at which the next customer opens a table.
    """
    ways, tables = stirling(discount), np.ones(len(counts))
    capped = np.minimum(counts, EXACT)
    for c in np.unique(capped[capped > 1]):
        rows = np.flatnonzero(capped == c)
        n = np.arange(1, c + 1)
        weight = ways[c, 1:c + 1] + pull[rows, None] * n
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        tables[rows] = weight @ n if chance is None else np.minimum(c, 1 + (np.cumsum(weight, axis=1) < chance[rows, None]).sum(axis=1))
    rows, seated = np.flatnonzero(counts > EXACT), float(EXACT)
    while rows.size:
        stride = np.minimum(seated * 0.05, counts[rows] - seated)
        opening = np.exp(pull[rows])
        tables[rows] += stride * opening / (opening + seated - discount * tables[rows])
        seated *= 1.05
        rows = rows[counts[rows] > seated]
    return tables if chance is None else np.floor(tables + np.where(counts > EXACT, chance, 0))


# ---- spelling -----------------------------------------------------------------

def spelled(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each letter in its context, for words given as bytes, and where each word starts.

    Every word has one letter more than bytes: its end.
    """
    lengths = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(lengths))
    ends = starts + lengths
    inside = np.ones(len(flat) + len(lengths), bool)
    inside[ends] = False
    symbols = np.full(len(inside), WORD_END, np.int32)
    symbols[inside] = flat
    context, earlier = np.zeros(len(symbols), np.int32), np.where(inside, symbols % LETTERS, 0).astype(np.int32)
    for back in range(1, DEPTH + 1):  # a letter counts until its word ends
        earlier = np.append(np.int32(0), earlier[:-1])
        earlier[starts] = 0
        context += earlier * np.int32(LETTERS ** (back - 1))
    return context * SYMBOLS + symbols, starts


def expanded(sample: list[tuple]) -> list[np.ndarray]:
    """Probability of every letter in every context, by length of the context, from one sample.

    A sample holds, per length, each context's share for its parent, and the letters seen with
    their own shares: it is as small as what was seen.
    """
    levels = [np.full((1, SYMBOLS), 1.0 / SYMBOLS)]
    for depth, (fallback, grams, own) in enumerate(sample):
        shorter = levels[-1][np.arange(LETTERS ** depth) % len(levels[-1])]
        level = fallback[:, None] * shorter
        level.ravel()[grams] += own
        levels.append(level)
    return levels[1:]


class Spelling:
    """Restaurants of letter contexts, seated anew by every :meth:`sample`."""

    def __init__(self):
        self.levels = [np.full((LETTERS ** depth, SYMBOLS), 1.0 / SYMBOLS) for depth in range(DEPTH + 1)]
        self.pull = [np.ones(LETTERS ** depth) for depth in range(DEPTH + 1)]

    def sample(self, grams: np.ndarray, customers: np.ndarray, chance: np.random.Generator) -> list[tuple]:
        """Seat the letters that were asked for, from long contexts to short ones."""
        out, d = [], LETTER_DISCOUNT
        for depth in range(DEPTH, -1, -1):
            context, symbol = np.divmod(grams, SYMBOLS)
            parent = self.levels[depth - 1][context % LETTERS ** (depth - 1), symbol] if depth else np.full(len(grams), 1.0 / SYMBOLS)
            tables = seat(customers, np.log(d * self.pull[depth][context] * parent), d, chance.random(len(grams)))
            total = np.bincount(context, tables, LETTERS ** depth)
            self.pull[depth] = chance.gamma(STRENGTH / d + total)
            everyone = STRENGTH + np.bincount(context, customers, LETTERS ** depth)
            own = (customers - d * tables) / everyone[context]
            out.append((((STRENGTH + d * total) / everyone).astype(np.float32), grams.astype(np.int32), own.astype(np.float32)))
            if depth:  # every table is a customer of the shorter context
                grams, back = np.unique(context % LETTERS ** (depth - 1) * SYMBOLS + symbol, return_inverse=True)
                customers = np.bincount(back, tables, len(grams)).astype(np.int64)
        self.levels = expanded(out[::-1])
        return out[::-1]


def spelling_scores(words: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of each word's spelling, with the letters it is made of and their starts."""
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    flat = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    grams, starts = spelled(flat, bounds - bounds[0])
    return np.add.reduceat(letters[grams], starts).astype(float), grams, starts


# ---- the words of the corpus ------------------------------------------------------

def tokens(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, the number of every token and its text; each text ends with a token of its own."""
    flat = np.where((flat >= 65) & (flat <= 90), flat + 32, flat).astype(np.uint8)
    found, text = hashed_words(flat, bounds)
    texts = len(bounds) - 1
    return flat, np.append(found, np.full(texts, TEXT_END)), np.append(text, np.arange(texts))


def pairs_of(found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each of :func:`tokens`, and a number for the two; a text begins after an end."""
    order = np.argsort(text, kind="stable")  # each text's words, then its end
    before = np.full(len(found), TEXT_END)
    before[order[1:]] = found[order[:-1]]
    return before, runs(np.stack([before, found], axis=1).ravel(), np.zeros(2 * len(found), np.int8), 2)[0][::2]


def _word_bytes(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word, in the order of :func:`hashed_words`."""
    inside = ~((flat == 32) | ((flat >= 9) & (flat <= 13)))
    opening, closing = inside.copy(), inside.copy()
    opening[1:] &= ~inside[:-1]
    closing[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(flat))]
    opening[edges] = inside[edges]
    closing[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opening), np.flatnonzero(closing) + 1


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts (slice, learn, text) in pieces of one slice: its number, the marks, the bytes and their bounds."""
    for whole in batches:
        for batch in slices(whole, 2):
            keys, learn = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            flat, bounds = text_bytes(batch.column(2))
            cuts = np.append(np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys))
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield int(keys[a]), learn[a:b], flat[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]


def _merged(held: list[tuple]) -> tuple:
    """One row for each number, from parts of (numbers, counts, further columns)."""
    ids, counts, *more = (np.concatenate(column) for column in zip(*held))
    ids, first, back = np.unique(ids, return_index=True, return_inverse=True)
    return ids, np.bincount(back, counts, len(ids)).astype(np.int64), *(column[first] for column in more)


def _gathered(parts: Iterator[tuple]) -> tuple:
    """:func:`_merged` over parts that come one by one."""
    held = []
    for part in parts:
        held.append(part)
        if len(held) > 8:
            held = [_merged(held)]
    return _merged(held)


def _binary(flat: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes at these places as an Arrow column."""
    bounds = np.append(0, np.cumsum(lengths))
    data = flat[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], lengths)]
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _words_of_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of every slice (slice, learn, text), each with its count in texts to learn from."""
    for key, pieces in groupby(_pieces(batches), itemgetter(0)):
        data = []

        def words(piece: tuple) -> tuple:
            _, learn, flat, bounds = piece
            lower, ids, text = tokens(flat, bounds)
            begin, end = (np.append(edge, np.zeros(len(learn), np.int64)) for edge in _word_bytes(lower, bounds))  # the end of a text has no bytes
            distinct, first, back = np.unique(ids, return_index=True, return_inverse=True)
            before = sum(map(len, data))
            data.append(lower)
            return distinct, np.bincount(back, learn[text], len(distinct)), begin[first] + before, (end - begin)[first]

        ids, counts, begin, lengths = _gathered(map(words, pieces))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), key)), pa.array(ids.view(np.int64)), pa.array(counts),
                                          _binary(np.concatenate(data), begin, lengths)], ["slice", "id", "n", "word"])


# ---- the pairs of the corpus ------------------------------------------------------
#
# Nearly every token makes a pair of its own, so pairs travel as sorted arrays of numbers. Slices ask
# for counts by ranges of these numbers, and are answered in the order in which they asked.

def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of values as lists."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists."""
    return np.concatenate([chunk.flatten().to_numpy() for chunk in lists.chunks] or [np.zeros(0, np.int64)])


def _ask_for_pairs(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct pairs of every slice (slice, learn, text) with their counts in texts to learn from, by range."""
    def pairs(piece: tuple) -> tuple:
        _, learn, flat, bounds = piece
        _, found, text = tokens(flat, bounds)
        distinct, back = np.unique(pairs_of(found, text)[1], return_inverse=True)
        return distinct, np.bincount(back, learn[text], len(distinct))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, pieces in groupby(_pieces(batches), itemgetter(0)):
            distinct, counts = _gathered(map(pairs, pieces))
            in_range = np.bincount((((distinct >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64), minlength=ranges)
            used = np.flatnonzero(in_range)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), key)), _lists(distinct.view(np.int64), in_range[used]),
                                              _lists(counts, in_range[used])], ["range", "slice", "pairs", "counts"])
    return run


def _count_pairs(asked: pa.Table) -> pa.Table:
    """Counts over all slices, for one range: negative but for the first that asks, so that each pair can be told once."""
    _, first, back = np.unique(_flat(asked.column("pairs")), return_index=True, return_inverse=True)
    total = np.bincount(back, _flat(asked.column("counts"))).astype(np.int64)
    counts = -total[back]
    counts[first] = total
    lengths = pc.list_value_length(asked.column("pairs")).to_numpy()
    return pa.table({"range": asked.column("range"), "slice": asked.column("slice"), "counts": _lists(counts, lengths)})


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted numbers without repeats."""
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])] if len(numbers) else numbers


class SliceTokens:
    """The tokens of one slice of texts, with ``counts`` for its distinct pairs in order."""

    def __init__(self, texts: list[pa.RecordBatch], at: int, counts: np.ndarray):
        self.found, self.counts, held = [], counts, []
        for batch in texts:
            _, found, text = tokens(*text_bytes(batch.column(at)))
            self.found.append((found, text.astype(np.int32)))
            held.append(_distinct(pairs_of(found, text)[1]))
        self.pairs = _distinct(np.concatenate(held)) if held else np.zeros(0, np.uint64)
        if len(self.pairs) != len(counts):
            raise ValueError("the texts changed between two reads; store them before scoring")

    def __iter__(self) -> Iterator[tuple[np.ndarray, ...]]:
        """For each batch its distinct pairs, their places in ``counts``, contexts and words; then each token's pair among them and text."""
        for found, text in self.found:
            before, pair = pairs_of(found, text)
            distinct, first, back = np.unique(pair, return_index=True, return_inverse=True)
            yield distinct, np.searchsorted(self.pairs, distinct), before[first], found[first], back, text


def _counts_in_order(answers: pa.Table) -> np.ndarray:
    """Answers of :func:`_count_pairs` to one slice, in the order of its pairs."""
    return _flat(answers.take(np.argsort(answers.column("range").to_numpy())).column("counts"))


def _tell_pairs(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Pairs seen twice or more that this slice is to tell, and for each word (no pair) how many seen once end or begin with it."""
    batches = [piece for whole in texts.combine_chunks().to_batches() for piece in slices(whole, 1)]
    held, often, ends, begins = SliceTokens(batches, 1, _counts_in_order(answers)), [], [], []
    for pair, place, context, word, *_ in held:
        n = held.counts[place]
        held.counts[place] = 0  # told
        often.append([column[n > 1].view(np.int64) for column in (pair, context, word, n)])
        ends.append(word[n == 1])
        begins.append(context[n == 1])
    ids, back = np.unique(np.concatenate(ends + begins or [np.zeros(0, np.uint64)]), return_inverse=True)
    after, before = (np.bincount(part, minlength=len(ids)) for part in np.split(back, 2))
    names = ["pair", "context", "id", "n"]
    once = pa.table({"id": ids.view(np.int64), "n": after, "before": before})
    told = pa.concat_tables([once, *(pa.table(dict(zip(names, columns))) for columns in often)], promote_options="default")
    return (told if often else told.append_column("pair", once["id"]).append_column("context", once["id"])).select([*names, "before"])


# ---- fitting ------------------------------------------------------------------------

class WordModel:
    """What predicts any word: samples of the spelling model, and the sums of the word restaurant."""

    def __init__(self, customers: int, types: int, discount: float):
        self.customers, self.types, self.discount = customers, types, discount
        self.samples: list[list[tuple]] = []
        self.pull, self.tables, self.familiar = 1.0, 0.0, 0.0

    def letters(self) -> np.ndarray:
        """Log-probability of every letter in every full context, averaged over the samples."""
        if not self.samples:
            return np.full(LETTERS ** DEPTH * SYMBOLS, -np.log(SYMBOLS), np.float32)
        return np.log(sum(expanded(s)[DEPTH] for s in self.samples) / len(self.samples)).astype(np.float32).ravel()

    def seat(self, counts: np.ndarray, likely: np.ndarray, chance: np.ndarray | None = None) -> np.ndarray:
        """Tables of words with these counts and log-probabilities of their spelling."""
        return seat(counts, np.log(self.discount * self.pull) + likely, self.discount, chance)

    @property
    def newcomers(self) -> float:
        """Logarithm of the share of tokens that the spelling model predicts."""
        return np.log((STRENGTH + self.discount * self.tables) / (STRENGTH + self.customers))


def _seat_words(words: DataFrame, model: WordModel, sweep: int | None) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Seat every word by the model: letters asked for at all tables with their numbers, the number of
    tables, and the probability of spelling any of these words.

    Draws follow from the word and the sweep, so a task that runs again seats its words alike.
    """
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, letters = shared.value, shared.value.letters()
        asked, total, familiar = np.zeros(LETTERS ** DEPTH * SYMBOLS), 0.0, 0.0
        for batch in batches:
            if batch.num_rows:
                likely, grams, starts = spelling_scores(batch.column(1), letters)
                chance = None if sweep is None else (mixed(batch.column(0).to_numpy().view(np.uint64) + np.uint64(sweep)) >> np.uint64(11)) / 2.0 ** 53
                tables = now.seat(batch.column(2).to_numpy(), likely, chance)
                np.add.at(asked, grams, np.repeat(tables, np.diff(np.append(starts, len(grams)))))
                total += tables.sum()
                familiar += np.exp(likely).sum()
        seen = np.flatnonzero(asked)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-2, -1])), pa.array(np.append(asked[seen], [total, familiar]))], ["gram", "n"])

    # At most one row for each letter in each context, however many words there are.
    found = words.select("id", "word", "n").mapInArrow(run, "gram long, n double").groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram").toArrow()
    shared.destroy()
    grams, n = (found.column(i).to_numpy() for i in range(2))
    return grams[2:], n[2:], float(n[0]), float(n[1])


def fit(words: DataFrame, burn_in: int = BURN_IN, samples: int = SAMPLES, seed: int = 7) -> WordModel:
    """Fit the model on a table of distinct words: ``id``, ``word`` (bytes) and ``n``, its count in the corpus."""
    words = words.where("n > 0")
    once, twice = F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))
    customers, types, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), once, twice).first()
    model = WordModel(customers, types, _discount(once, twice))
    if not types:
        return model
    chance, spelling, drawn = np.random.default_rng(seed), Spelling(), []
    for sweep in range(burn_in + samples):
        grams, asked, tables, _ = _seat_words(words, model, sweep)
        drawn.append(spelling.sample(grams, np.rint(asked).astype(np.int64), chance))
        model.samples, model.pull = drawn[-1:], chance.gamma(STRENGTH / model.discount + tables)
    model.samples = drawn[burn_in:]
    model.pull = STRENGTH / model.discount + tables
    # The expected number of tables under the averages: with it the probabilities of all words add up to one.
    *_, model.tables, model.familiar = _seat_words(words, model, None)
    return model


def predict_words(words: DataFrame, model: WordModel) -> DataFrame:
    """``id, n, score, spelled``: log10 of the probability of each word.

    For words not seen (n = 0) ``score`` is that of meeting any unseen word, and ``spelled``
    that of this very word.
    """
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, letters = shared.value, shared.value.letters()
        unseen = now.newcomers + np.log(max(1e-9, 1 - now.familiar))
        for batch in batches:
            if batch.num_rows:
                n = batch.column(2).to_numpy()
                likely, *_ = spelling_scores(batch.column(1), letters)
                own = np.where(n > 0, n - now.discount * now.seat(np.maximum(n, 1), likely), 0.0) / (STRENGTH + now.customers)
                with np.errstate(divide="ignore"):
                    spelled = np.logaddexp(np.log(own), now.newcomers + likely)
                scores = [pa.array(x / np.log(10)) for x in (np.where(n > 0, spelled, unseen), spelled)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *scores], ["id", "n", "score", "spelled"])

    return words.select("id", "word", "n").mapInArrow(run, "id long, n long, score double, spelled double")


def _discount(once: int, twice: int) -> float:
    """The discount that counts of ones and twos suggest."""
    return min(0.95, max(0.05, once / (once + 2 * twice) if once else 0.5))


def _contexts(pairs: DataFrame, once: DataFrame) -> DataFrame:
    """Customers and tables of every context."""
    every = pairs.select("context", "n", "tables").union(once.where("before > 0").select("id", "before", "before"))
    return every.groupBy("context").agg(F.sum("n").alias("guests"), F.sum("tables").alias("tables"))


def _asked_words(words: DataFrame, pairs: DataFrame, once: DataFrame) -> DataFrame:
    """The restaurant of all words: its customers are the tables of the pairs."""
    asked = pairs.select("id", "tables").union(once.select("id", "after")).groupBy("id").agg(F.sum("tables").alias("n"))
    return passing(words.select("id", "word").join(asked, "id", "left").fillna(0, ["n"]), "asked-of-all")


def pair_discount(pairs: DataFrame, once: DataFrame) -> float:
    """The discount of the restaurants of words in context."""
    ones, twos = pairs.agg(F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
    return _discount(ones + once.agg(F.coalesce(F.sum("after"), F.lit(0))).first()[0], twos)


def seat_pairs(pair: np.ndarray, counts: np.ndarray, tables: np.ndarray, likely: np.ndarray, discount: float) -> np.ndarray:
    """Tables of pairs, given the tables of their contexts and log10 of the probability of their words.

    The draw follows from the pair, so it is the same wherever it is made.
    """
    chance = (mixed(pair.view(np.uint64) + np.uint64(1)) >> np.uint64(11)) / 2.0 ** 53
    pull = np.log(discount * (STRENGTH / discount + tables)) + likely.astype(float) * np.log(10)
    return seat(counts, pull, discount, chance) if len(pair) else np.zeros(0)


def fit_pairs(words: DataFrame, pairs: DataFrame, once: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit words in context on ``words`` (id, word) and ``pairs`` (pair, context, id, n: seen that often).

    Pairs seen once always have one table. They may be left out of ``pairs`` and given as totals:
    ``once`` tells how many of them end (``after``) and begin (``before``) with a word ``id``.

    Every pair begins at one table. The restaurant of all words is fitted to these tables; by its
    predictions the pairs are seated anew, and it is fitted again. Returns the predictions of
    :func:`predict_words` with ``back``, the share of what follows a word that is left to them, and
    with what the pairs were seated by (``likely``, ``tables``), and ``pair, own``: what a pair adds
    to the share of its second word.
    """
    return _fit_pairs(words, pairs, once)[:2]


def _fit_pairs(words: DataFrame, pairs: DataFrame, once: DataFrame | None) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """:func:`fit_pairs`, with the passing tables that its results read."""
    if once is None:
        once = words.where("false").select("id", F.lit(0).cast("long").alias("after"), F.lit(0).cast("long").alias("before"))
    d = pair_discount(pairs, once)
    first = pairs.withColumn("tables", F.lit(1).cast("long"))
    everyone = _asked_words(words, first, once)
    likely = predict_words(everyone, fit(everyone)).select("id", F.col("score").cast("float").alias("likely"))
    tables = _contexts(first, once).select(F.col("context").alias("id"), "tables")
    guides = passing(likely.join(tables, "id", "left").fillna(0, ["tables"]), "guides")
    dropped(everyone)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, context, word, n, likely, tables = (c.to_numpy() for c in batch.columns)
            seated = seat_pairs(pair, n, tables, likely, d).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (pair, context, word, n, seated)], ["pair", "context", "id", "n", "tables"])

    # One join at a time, so that the disk holds one shuffle of the pairs.
    guided = passing(pairs.join(guides.select("id", "likely"), "id").select("pair", "context", "id", "n", "likely"), "guided-pairs")
    seated = passing(guided.join(guides.select(F.col("id").alias("context"), "tables"), "context").select("pair", "context", "id", "n", "likely", "tables")
                     .mapInArrow(run, "pair long, context long, id long, n long, tables long"), "seated-pairs")
    dropped(guided)
    everyone = _asked_words(words, seated, once)
    contexts = _contexts(seated, once)
    back = contexts.select(F.col("context").alias("id"), ((STRENGTH + d * F.col("tables")) / (STRENGTH + F.col("guests"))).alias("back"))
    found = predict_words(everyone, fit(everyone)).drop("n").join(back, "id", "left").fillna(1.0, ["back"]).join(guides, "id")
    own = seated.join(contexts.select("context", "guests"), "context").select("pair", ((F.col("n") - d * F.col("tables")) / (STRENGTH + F.col("guests"))).alias("own"))
    return found, own, [guides, seated, everyone]


# ---- scoring ------------------------------------------------------------------------

def score_texts(docs: DataFrame, learn: str = "learn", text: str = "text") -> DataFrame:
    """Learn from the texts marked by the boolean column ``learn`` and score all texts.

    ``docs`` must come from stored files: it is read several times, and its rows are told apart by
    their place. Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in texts to
    learn from), ``train_tokens``, ``base_score`` (counts of words plus one) and ``score``, both
    log10 probabilities of the text in which all words not seen are one, and ``spelled_score``,
    in which they are spelled; columns with these names are replaced. Null texts are empty, and
    a null mark means not to learn from a text. Without texts to learn from every word is unseen.
    """
    added = "n_tokens long, n_known long, train_tokens long, base_score double, score double, spelled_score double"
    kept = docs.drop(*StructType.fromDDL(added).fieldNames())
    place = F.floor(F.monotonically_increasing_id() / SLICE_ROWS)
    sliced = kept.select(place.alias("slice"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(text, F.lit("")).alias("text"))
    spelled = passing(sliced.mapInArrow(_words_of_slices, "slice long, id long, n long, word binary"), "spelled-words")
    words = passing(spelled.groupBy("id").agg(F.first("word").alias("word"), F.sum("n").alias("n")), "words")
    asked = passing(spelled.select("slice", "id"), "asked-words")
    dropped(spelled)

    size = kept.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    counts = passing(sliced.mapInArrow(_ask_for_pairs(1 + size // RANGE_BYTES), "range long, slice long, pairs array<long>, counts array<long>")
                     .groupBy("range").applyInArrow(_count_pairs, "range long, slice long, counts array<long>"), "counts")
    told = passing(sliced.select("slice", "text").groupBy("slice").cogroup(counts.groupBy("slice"))
                   .applyInArrow(_tell_pairs, "pair long, context long, id long, n long, before long"), "told-pairs")
    pairs = told.where("pair IS NOT NULL").drop("before")
    once = passing(told.where("pair IS NULL").groupBy("id").agg(F.sum("n").alias("after"), F.sum("before").alias("before")), "pairs-seen-once")
    discount = pair_discount(pairs, once)
    found, _, fitted = _fit_pairs(words, pairs, once)
    unseen = F.when(F.col("n") == 0, F.col("score"))  # else the score is that of the spelled word
    found = passing(words.select("id", "n").join(found, "id").select(
        "id", "n", "tables", "likely", *(c.cast("float").alias(name) for name, c in [("back", F.col("back")), ("spelled", F.col("spelled")), ("unseen", unseen)])), "found")
    total, types = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    dropped(told, once, words, *fitted)
    answers = passing(asked.join(found, "id"), "answers")
    dropped(asked, found)
    answers = answers.withColumns({"range": F.lit(None).cast("long"), "counts": F.lit(None).cast("array<long>")}).unionByName(counts, allowMissingColumns=True)
    base = np.log10(total + types + 1)
    at, names = kept.columns.index(text), StructType.fromDDL(added).fieldNames()

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        batches = [piece for whole in texts.drop_columns("_slice").combine_chunks().to_batches() for piece in slices(whole, at)]
        is_word = pc.is_valid(known.column("id"))
        held, known = SliceTokens(batches, at, np.abs(_counts_in_order(known.filter(pc.invert(is_word))))), known.filter(is_word)
        known = known.take(np.argsort(known.column("id").to_numpy().view(np.uint64)))
        ids, seen = known.column("id").to_numpy().view(np.uint64), known.column("n").to_numpy()
        back, spelled, likely, tables = (known.column(c).to_numpy() for c in ("back", "spelled", "likely", "tables"))
        scores = [pc.coalesce(known.column("unseen"), known.column("spelled")).to_numpy(), spelled]
        out = []
        for batch, (pair, place, before, found, pair_of, owner) in zip(batches, held):
            context, word, n = np.searchsorted(ids, before), np.searchsorted(ids, found), held.counts[place]
            own = np.where(n > 0, n - discount * seat_pairs(pair, n, tables[context], likely[word], discount), 0.0) / (STRENGTH + seen[context])
            with np.errstate(divide="ignore"):
                own, left = np.log(own), np.log(back[context].astype(float))
            # The score of a token is that of its pair, so each pair is worked out once.
            values = [np.ones(len(word)), seen[word] > 0, np.log10(seen[word] + 1.0) - base]
            values += [np.logaddexp(own, left + score[word].astype(float) * np.log(10)) / np.log(10) for score in scores]
            sums = [np.bincount(owner, v[pair_of], batch.num_rows) for v in values]
            columns = [pa.array(s.astype(np.int64)) for s in sums[:2]] + [pa.array(np.full(batch.num_rows, total))] + [pa.array(s) for s in sums[2:]]
            out.append(pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names]))
        return pa.Table.from_batches(out, out[0].schema if out else None)

    schema = StructType([*kept.schema.fields, *StructType.fromDDL(added).fields])
    return kept.withColumn("_slice", place).groupBy("_slice").cogroup(answers.groupBy("slice")).applyInArrow(run, schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by a model learned outside the held-out seventh."""
    held_out = id_bucket("doc_id", HELD_OUT_OF) == HELD_OUT
    docs = documents(spark, folder).select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "spelled_score")
