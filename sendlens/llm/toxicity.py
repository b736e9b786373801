"""Toxicity scores from maximum-scoring segments.

A word's score is the log-odds that a document holding it is toxic, against the base
rate. The odds carry a Dirichlet prior in two steps: a word leans on all words with the
same beginning, and those lean on the base rate. Every word also pays a small fixed cost,
so neutral text sums to less than nothing. One linear scan then finds all maximal
segments with a positive sum, the passages that stand out.

How large a sum arises by chance in clean text of some length follows an extreme-value
law. Each segment counts by how far it exceeds that, and a logistic curve turns a
document's total into a probability. Word scores, the law and the curve are fitted on a
bounded sample of labelled documents; the curve sees only documents whose words were
scored by the other half of the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.tables import bounded_sample, documents, extended, id_bucket, staged

DOCS_PER_CLASS = 10_000
STEM = 5  # letters that words with the same beginning share
PRIOR = 4.0  # documents that each prior step counts for
LEAST_DOCS = 3  # toxic documents that must hold a word or beginning before it gets a score
LEAST_ODDS = 1.0
SURE = 1.5  # standard errors
UNLIKELY = 0.05
COST = 0.1
HELD_OUT_OF = 3
HELD_OUT = 1
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")


class WordScores(dict):
    """Score of every word; words never seen in training go by their beginning."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        super().__init__(words)
        self.stems = stems

    def __missing__(self, word: str) -> float:
        return self.stems.get(word[:STEM], -COST)

    def __reduce__(self):
        return WordScores, (dict(self), self.stems)


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), left to right, in linear time."""
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last segment with a smaller sum before
    total = 0.0
    for at, score in enumerate(scores):
        if score > 0:
            start, before = at, total
            after = total + score
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= before:
                    j = found[j][4]
                if j < 0 or found[j][3] >= after:
                    found.append((start, at + 1, before, after, j))
                    break
                start, before = found[j][0], found[j][2]
                del found[j:]
        total += score
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, extreme-value law (rate, scale) and logistic curve (slope, offset)."""

    scores: WordScores
    rate: float
    scale: float
    slope: float = 1.0
    offset: float = -1.0

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant passages: first character, end, and surprise over what chance gives in a text this long."""
        found = list(_WORD.finditer(text or ""))
        level = log(self.scale * max(1, len(found)))
        return [(found[a].start(), found[b - 1].end(), self.rate * s - level)
                for a, b, s in segments([self.scores[m[0].lower()] for m in found]) if self.rate * s > level]

    def surprise(self, text: str | None) -> float:
        words = _WORD.findall((text or "").lower())
        scores = list(map(self.scores.__getitem__, words))
        if not scores or max(scores) <= 0:
            return 0.0
        level = log(self.scale * len(words))
        return log1p(sum(max(0.0, self.rate * s - level) for _, _, s in segments(scores)))

    def probability(self, text: str | None) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * self.surprise(text) + self.offset))))


def _word_scores(counts: list, toxic: str, clean: str) -> tuple[WordScores, float]:
    """Scores from document counts, and the rate of the extreme-value law under clean text."""
    all_toxic, all_clean = (next((r[c] for r in counts if r["kind"] == "all"), 0) for c in (toxic, clean))
    base = (all_toxic + 1) / (all_toxic + all_clean + 2)

    def score(row: dict, prior: float) -> float:
        """Log-odds of a token; neutral unless they are well above the base rate and above their own error."""
        bad, good = row[toxic] + PRIOR * prior, row[clean] + PRIOR * (1 - prior)
        odds = log(bad / good) - log(base / (1 - base))
        return (odds if odds >= max(LEAST_ODDS, SURE * (1 / (row[toxic] + 0.5) + 1 / (row[clean] + 0.5)) ** 0.5) else 0.0) - COST

    share = {r["token"]: (r[toxic] + PRIOR * base) / (r[toxic] + r[clean] + PRIOR) for r in counts if r["kind"] == "stem"}
    stems = {r["token"]: score(r, base) for r in counts if r["kind"] == "stem"}
    words = {r["token"]: score(r, share.get(r["token"][:STEM], base)) for r in counts if r["kind"] == "word"}
    seen = [(r[clean] / max(1, all_clean), words[r["token"]]) for r in counts if r["kind"] == "word" and r[clean]]
    rest = 1 - sum(p for p, _ in seen)
    low, high = 1e-3, 5.0
    for _ in range(50):  # the rate at which the mean of exp(rate * score) over clean words is one
        rate = (low + high) / 2
        mean = sum(p * exp(min(500.0, rate * s)) for p, s in seen) + rest * exp(-rate * COST)
        low, high = (low, rate) if mean > 1 else (rate, high)
    return WordScores(words, stems), min(low, 1.0)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          docs_per_class: int = DOCS_PER_CLASS) -> ToxicityModel:
    """Fit a model on labelled documents (label 1 or 0), about ``docs_per_class`` of each.

    ``labelled`` may hold more columns. Rows with a null label are left out. Without examples of both
    labels every document scores below one half.
    """
    rows = labelled.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(label).alias("y"))
    sample = staged(bounded_sample(rows, "k", "y", docs_per_class).withColumn("half", id_bucket("k", 1009) % 2), "labelled")
    tokens = sample.select("y", "half", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("t"), F.lit(r"\p{L}+"), F.lit(0)))).alias("token"))
    sums = [F.sum(F.when((F.col("y") == y) & (F.col("half") == h), 1).otherwise(0)).alias(f"{n}{h}") for y, n in ((1, "toxic"), (0, "clean")) for h in (0, 1)]
    words = staged(tokens.groupBy("token").agg(*sums), "word-counts")
    names = ["toxic0", "toxic1", "clean0", "clean1"]
    add = [F.sum(n).alias(n) for n in names]
    common = F.col("toxic0") + F.col("toxic1") >= LEAST_DOCS
    stems = words.groupBy(F.substring("token", 1, STEM).alias("token")).agg(*add)
    counts = [r.asDict() for r in words.where(common).withColumn("kind", F.lit("word"))
              .unionByName(stems.where(common).withColumn("kind", F.lit("stem")))
              .unionByName(words.agg(*add).withColumns({"token": F.lit(""), "kind": F.lit("all")}).fillna(0)).collect()]
    for r in counts:
        r |= {"toxic": r["toxic0"] + r["toxic1"], "clean": r["clean0"] + r["clean1"]}
    halves = [ToxicityModel(*_word_scores(counts, f"toxic{1 - h}", f"clean{1 - h}"), 1.0) for h in (0, 1)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for y, half, value in zip(*(c.to_pylist() for c in batch.columns)):
                model, found = halves[half], _WORD.findall(value.lower())
                sums = [model.rate * s for _, _, s in segments([model.scores[w] for w in found])]
                out.append((y, max(1, len(found)), sums))
            y, n, sums = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(y, pa.int32()), pa.array(n, pa.int64()), pa.array(sums, pa.list_(pa.float64()))], ["y", "n", "sums"])

    seen = sample.select(F.col("y").cast("int"), F.col("half").cast("int"), "t").mapInArrow(measure, "y int, n long, sums array<double>").collect()
    clean = [r["n"] * exp(-max(r["sums"], default=0.0)) for r in seen if not r["y"]]
    scale = len(clean) / sum(clean) if clean else 1.0
    x = np.array([log1p(sum(max(0.0, s - log(scale * r["n"])) for s in r["sums"])) for r in seen])
    y = np.array([r["y"] for r in seen], float)
    scores, rate = _word_scores(counts, "toxic", "clean")
    if not y.size or y.min() == y.max():
        return ToxicityModel(scores, rate, scale)
    slope, offset = _logistic(x, y)
    # Wrong labels flatten the curve: leave out those the first fit finds very unlikely.
    trusted = 1 / (1 + np.exp(-(2 * y - 1) * (slope * x + offset))) > UNLIKELY
    return ToxicityModel(scores, rate, scale, *_logistic(x[trusted], y[trusted]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of the logistic curve of y over x."""
    columns, weight = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ weight, -30, 30)))
        slope = columns.T @ (y - p) - ridge * weight
        weight += np.linalg.solve((columns * (p * (1 - p))[:, None]).T @ columns + ridge * np.eye(2), slope)
    return float(weight[0]), float(weight[1])


def score_texts(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic; a column of that name is replaced.

    Null texts score like empty ones: the lowest score the curve gives.
    """
    kept = df.drop("score")
    place = [c.lower() for c in kept.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.probability(t.as_py()) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return kept.mapInArrow(run, extended(kept, "score double"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(id_bucket("doc_id", HELD_OUT_OF) != HELD_OUT)
    chosen = bounded_sample(labels, "doc_id", "toxic", DOCS_PER_CLASS)
    # The sample is bounded by DOCS_PER_CLASS, so its ids go to the texts and not the texts to them.
    model = train(docs.join(F.broadcast(chosen), "doc_id"))
    return score_texts(docs, model).select(
        "doc_id", (id_bucket("doc_id", HELD_OUT_OF) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
