"""The language model against direct counts, all seatings of a few customers, and held-out text."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendlens.llm import language_model as lm
from sendlens.llm.tables import staged

TEXTS = ["the cat sat on the mat", "The dog sat", None, "", "  \n ", "the end\x0bof it", "a" * 3000, "the cat sat on the mat", "Été là-bas", "new words only here"]


def frame(spark, texts, learn=lambda i: True):
    rows = [(i, t, learn(i), "clash") for i, t in enumerate(texts)]
    return staged(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, n_known string"), "texts")


def words_of(text):
    out = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        out = out.replace(space, " ")
    return [w for w in out.split(" ") if w] + [None]


def seatings(n, discount):
    """Weight of each number of tables over all ways to seat n customers, one by one."""
    states = Counter({(): 1.0})
    for _ in range(n):
        after = Counter()
        for tables, weight in states.items():
            after[tables + (1,)] += weight
            for i, c in enumerate(tables):
                after[tables[:i] + (c + 1,) + tables[i + 1:]] += weight * (c - discount)
        states = after
    out = Counter()
    for tables, weight in states.items():
        out[len(tables)] += weight
    return out


def test_tables_follow_the_distribution_of_all_seatings():
    for n, pull in [(2, 0.3), (5, 2.0), (7, 0.01)]:
        weights = {t: w * pull ** t for t, w in seatings(n, 0.6).items()}
        total = sum(weights.values())
        counts, log_pull = np.full(4000, n), np.full(4000, math.log(pull))
        assert lm.seat(counts, log_pull, 0.6)[0] == pytest.approx(sum(t * w for t, w in weights.items()) / total)
        drawn = Counter(lm.seat(counts, log_pull, 0.6, (np.arange(4000) + 0.5) / 4000).astype(int).tolist())
        assert all(abs(drawn[t] / 4000 - w / total) < 0.001 for t, w in weights.items())
    many = lm.seat(np.array([1, 60, 61, 10_000, 10_000_000]), np.zeros(5), 0.5)
    assert many[0] == 1 and (np.diff(many) > 0).all()


def test_counts_and_base_scores_equal_direct_ones(spark):
    learn = lambda i: i % 3 != 1
    found = lm.score_texts(frame(spark, TEXTS, learn)).orderBy("doc_id").collect()
    counts = Counter(w for i, t in enumerate(TEXTS) if learn(i) for w in words_of(t))
    total = sum(counts.values())
    for row, text in zip(found, TEXTS, strict=True):
        said = words_of(text)
        assert (row.text, row.n_tokens, row.n_known, row.train_tokens) == (text, len(said), sum(counts[w] > 0 for w in said), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in said))
        assert -math.inf < row.spelled_score <= 0 and -math.inf < row.score <= 0
    assert found[0].score == found[7].score


def test_probabilities_of_all_words_add_up_to_one(spark):
    seen = Counter(w for t in TEXTS for w in words_of(t) if w)
    rows = [(i, w.encode(), n) for i, (w, n) in enumerate(seen.items())] + [(99, b"", len(TEXTS)), (100, b"unseen", 0)]
    words = spark.createDataFrame(rows, "id long, word binary, n long")
    scores = {r.id: r for r in lm.predict_words(words, lm.fit(words)).collect()}
    assert sum(10 ** r.score for r in scores.values()) == pytest.approx(1, abs=1e-4)
    assert scores[100].spelled < scores[100].score


def test_words_are_predicted_from_the_word_before(spark):
    texts = ["red fox runs", "blue sky shines"] * 20 + ["red fox runs", "red sky runs", "runs fox red"]
    found = lm.score_texts(frame(spark, texts, lambda i: i < 40)).orderBy("doc_id").collect()
    seen, mixed_up, reversed_ = (r.score for r in found[40:])
    assert seen > mixed_up > reversed_ and found[40].base_score == pytest.approx(found[42].base_score)


def test_what_follows_a_word_adds_up_to_one(spark):
    follow = Counter((a, b) for t in TEXTS for w in [[""] + [x or "" for x in words_of(t)]] for a, b in zip(w, w[1:]))
    ids = {w: i for i, w in enumerate(sorted({w for pair in follow for w in pair}))}
    words = staged(spark.createDataFrame([(i, w.encode()) for w, i in ids.items()], "id long, word binary"), "words")
    pairs = staged(spark.createDataFrame([(k, ids[a], ids[b], n) for k, ((a, b), n) in enumerate(follow.items())],
                                         "pair long, context long, id long, n long"), "pairs")
    found, own = lm.fit_pairs(words, pairs)
    back = {r.id: r.back for r in found.collect()}
    added = {r.context: r.own for r in own.join(pairs, "pair").groupBy("context").agg(F.sum("own").alias("own")).collect()}
    assert set(back) == set(added) == set(ids.values())
    assert all(back[i] + added[i] == pytest.approx(1) for i in back)


def test_held_out_texts_are_likelier_than_by_counts_plus_one(spark):
    pick = random.Random(3)
    parts = "an the or in re on at ti er ly ou".split()
    texts = [" ".join(pick.choice(parts) + pick.choice(["", pick.choice(parts) + pick.choice(parts)]) for _ in range(150)) for _ in range(60)]
    found = lm.score_texts(frame(spark, texts, lambda i: i % 4 > 0)).where("NOT learn")
    means = found.agg(F.avg("score"), F.avg("base_score")).first()
    assert means[0] > means[1]


def test_tables_kept_for_scoring_stay_small(spark):
    pick = random.Random(5)
    parts = "an the or in re on at ti er ly ou".split()
    texts = [" ".join(pick.choice(parts) + pick.choice(parts) + pick.choice(parts) for _ in range(400)) for _ in range(500)]
    docs = frame(spark, texts)
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")) / "sendlens"
    before = set(root.iterdir())
    lm.score_texts(docs)
    kept = sum(f.stat().st_size for folder in set(root.iterdir()) - before for f in folder.rglob("*") if f.is_file())
    assert kept < sum(map(len, texts))


def test_nothing_to_learn_from_or_to_score(spark):
    assert lm.score_texts(frame(spark, [])).count() == 0
    row = lm.score_texts(frame(spark, ["some words"], lambda i: None)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score == 0 and row.spelled_score < 0
