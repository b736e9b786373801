"""Text operators against brute force, on small made-up texts."""

import datetime as dt
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("sendlens.llm")

from pyspark.sql import functions as F

from sendlens.llm import fingerprints, language, mixing, packing, passages, personal_data, quality_rules, simhash, toxicity, url_lists
from sendlens.llm.tables import staged, stored_place

WORDS = "sun moon river stone light cloud forest bread winter summer garden window paper silver".split()
ODD = [None, "", " \n\t ", "x", "é" * 50, "word " * 3000, "same text twice", "same text twice", "!!! ???"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly"]) for _ in range(n))


def docs(spark, texts, lang=None, source="a"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_language_is_told_from_few_words_and_odd_texts_are_defined(spark):
    german, english = "der schnelle fuchs springt über den faulen hund und schläft ", "the quick fox jumps over the lazy dog and sleeps "
    rows = [(i, (german if i % 2 else english) * 3, "de" if i % 2 else "en", None, 0) for i in range(20)]
    trees = language.train(spark.createDataFrame(rows, DOCS))
    asked = docs(spark, ["der hund schläft", "the dog sleeps", *ODD]).withColumn("score", F.lit("clash"))
    found = [(r.lang_pred, r.score) for r in language.identify(asked, trees).orderBy("doc_id").collect()]
    assert [f[0] for f in found[:2]] == ["de", "en"] and all(0 <= s <= 1 for _, s in found)
    assert [f[0] for f in found[2:5]] == ["und"] * 3 and found[-1][0] == "und"
    assert language.train(docs(spark, ["no label"])) is None
    assert {r.lang_pred for r in language.identify(asked, None).collect()} == {"und"}
    assert language.keep_identified(docs(spark, ["der hund", None, "..."], "de")).count() == 1


def test_unlabelled_documents_with_letters_are_kept(spark):
    kept = language.keep_identified(docs(spark, ["der hund", "the dog", None, "", "...", "12 собака"]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]


def test_missing_languages_are_filled_in(spark):
    texts = ["der hund schläft", "der fuchs springt über den hund", "the dog sleeps", "the fox jumps over the dog", "der hund", "the dog", "..."]
    rows = spark.createDataFrame([(i, t, lang, None, 0) for i, (t, lang) in enumerate(zip(texts, ["de", "de", "en", "en", None, None, "en"]))], DOCS)
    kept = language.keep_identified(rows.withColumn("score", F.lit("own"))).orderBy("doc_id").collect()
    assert [(r.lang, r.score) for r in kept] == [(x, "own") for x in ("de", "de", "en", "en", "de", "en")]


def test_code_lengths_are_those_of_a_direct_count(spark):
    trees = language.train(docs(spark, ["abab", "abac"], "x"))
    flat = np.frombuffer(b"ab", np.uint8)
    bits = trees.code_bits(language.grams(flat, np.array([0, 2])))[:, 0]
    # "a" opens both texts: seen 2 of 2 + 1; "b" always follows it there: 2 of 2 + 1.
    assert bits == pytest.approx([np.log2(3 / 2)] * 2)


def test_fingerprints_follow_likeness(spark):
    texts = [prose(1, 300), prose(1, 300), prose(1, 200) + " " + prose(2, 100), prose(3, 300), *ODD]
    rows = docs(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p")).orderBy("doc_id").collect()
    prints = [r.p for r in rows]
    assert prints[0] == prints[1] and prints[4] == prints[5] == prints[6] == []
    pair = spark.createDataFrame([(prints[0], prints[2], prints[3], [])], "a array<long>, b array<long>, c array<long>, e array<long>")
    near = pair.select(*[fingerprints.likeness(F.col("a"), F.col(x)) for x in "abce"], fingerprints.likeness(F.col("e"), F.col("e"))).first()
    assert near[0] == near[4] == 1 and near[1] > 0.3 > near[2] and near[3] == 0


def test_small_edits_and_moved_halves_show_in_long_texts(spark):
    words = prose(7, 17000).split()
    texts = [" ".join(words), " ".join(words[8500:] + words[:8500])]
    texts += [" ".join(words[:at] + prose(at, 10).split() + words[at + 10:]) for at in range(100, 16900, 400)]
    rows = docs(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    first = rows.where("doc_id = 0").select(F.col("p").alias("first"))
    near = [r[0] for r in rows.join(F.broadcast(first)).orderBy("doc_id").select(fingerprints.likeness(F.col("first"), F.col("p"))).collect()]
    assert near[0] == 1 and 0.3 < near[1] < 0.7 and all(0.99 < n < 1 for n in near[2:])


def test_likeness_matches_its_definition(spark):
    pick = random.Random(5)
    pairs = [([pick.randrange(30) for _ in range(pick.randrange(25))], [pick.randrange(30) for _ in range(pick.randrange(25))]) for _ in range(60)]
    pairs += [(a, a[3:] + a[:3]) for a, _ in pairs]
    found = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a array<int>, b array<int>") \
        .select("i", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).orderBy("i").collect()
    for (a, b), row in zip(pairs, found):
        shifts = sorted(b.index(x) - a.index(x) for x in {*a} & {*b})
        close = [s for s in shifts if abs(s - shifts[len(shifts) // 2]) * fingerprints.DRIFT <= max(len(a), len(b))]
        assert row.near == pytest.approx(len(close) / len({*a, *b}) if a or b else 1)


@pytest.mark.parametrize("ids", [[5], [1, 2], [*range(0, 400, 3), 10**12, -7]])
def test_next_row_by_descending_key(spark, ids):
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "k long, t string")
    found = {r.k: r.next_t for r in fingerprints.with_next(rows, "k", ["t"]).collect()}
    order = sorted(ids, reverse=True)
    assert found == {k: str(n) for k, n in zip(order, order[1:] + order[:1])}


@pytest.mark.parametrize("weights", [
    {"a": 0.47, "b": 0.31, "c": 0.2, "d": 0.02, None: 0.0}, {"a": 0.50049, "b": 0.29953, "c": 0.19998}, {"only": 3.0},
    {"large": 0.9} | {f"small {i}": 0.1 / 300 for i in range(300)}, {f"equal {i}": 1.0 for i in range(1500)}])
def test_mix_is_less_than_a_block_off_the_target_weights_at_every_slot(spark, weights):
    rows = spark.createDataFrame(list(weights.items()), "source string, weight double")
    period = mixing.schedule(rows).orderBy("slot").collect()
    assert [r.slot for r in period] == list(range(period[0].slots))
    names = {s: i for i, s in enumerate(weights)}
    target, given = np.array([*weights.values()]) / sum(weights.values()), np.zeros(len(names))
    size = mixing.PERIOD / len(period)  # text of an average slot, in blocks
    for t, row in enumerate(period * 20, 1):
        given[names[row.source]] += row.share / row.blocks
        assert row.share / row.blocks <= 1 and np.abs(given - target * size * t).max() < 1 + 1e-5


def test_documents_come_in_the_order_of_the_schedule(spark):
    sizes = {"a": 6000, "b": 3000, "c": 1000}
    rows = spark.createDataFrame([(f"{s}{i}", s) for s, n in sizes.items() for i in range(n)], "doc_id string, source string")
    weights = spark.createDataFrame([("a", 0.6), ("b", 0.3), ("c", 0.1)], "source string, weight double")
    order = mixing.mixed(rows, weights, size=F.lit(10), block=50).orderBy("mix_slot", "mix_place").collect()
    given = dict.fromkeys(sizes, 0)
    for n, row in enumerate(order, 1):  # several periods of 1024 blocks of five documents
        given[row.source] += 1
        assert all(abs(given[s] - n * sizes[s] / 10000) < 2 * 5 for s in sizes)


def test_mixing_keeps_every_row(spark):
    rows = docs(spark, [*ODD, *[prose(i, 30) for i in range(60)]]).withColumn("source", F.when(F.col("doc_id") % 3 != 0, "hot").when(F.col("doc_id") % 2 == 0, "b"))
    clashing = {c: F.lit(1) for c in ("block", "s", "h", "total", "turn", "share", "slot", "slots")}
    placed = mixing.mixed(rows.withColumns(clashing), block=500)
    assert placed.count() == rows.count() == placed.select("mix_slot", "mix_place", "source").distinct().count()
    assert mixing.mixed(rows.limit(0)).count() == 0
    assert mixing.in_mixed_order(rows).columns == rows.columns


PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and total % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    texts = [*ODD, "é a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 and 300.1.1.1 0001.02.3.255", "card 4111 1111-1111 1111, 4111111111111112",
             "+1 (603) 555-8791 +12 +49 30 1234567890123456", "a@b.de+1 603 555 8791", "9" * 5000, "call 603-555-8791", "x@@y.z a.@-.- ."]
    found = personal_data.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        want = sorted((m.start(), i, m.end()) for i, (k, p) in enumerate(PERSONAL.items()) for m in re.finditer(p, text or "") if valid(k, m[0]))
        assert [(s.start, s.kind, s.end) for s in row.personal if s.strict] == want, text
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs(spark, [None, "to a@b.de, now", "plain"]).withColumn("personal", F.lit(r"own"))).where("personal = 'own'").collect()}
    assert masked == {0: None, 1: "to [EMAIL], now", 2: "plain"}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, "a  b\n\n c", "end <|endoftext|>  of <|endoftext|", *[prose(i, 5 * i) for i in range(40)]]
    rows = packing.pack(packing.token_pieces(docs(spark, texts), packing.vocabulary(), most=256), tokens=256, most_documents=3).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 256 for r in own[1:])
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        bins.setdefault(r.sequence_id, []).append(r)
    for held in bins.values():
        assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
        assert sum(r.length for r in held) <= 256 and len(held) <= 3


def test_packed_sequences_follow_the_mix(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 64)
    rows = docs(spark, [prose(i, 400) for i in range(1200)]).withColumn("source", F.when(F.col("doc_id") < 900, "large").otherwise("small"))
    place = {r.doc_id: i for i, r in enumerate(mixing.mixed(rows).orderBy("mix_slot", "mix_place", "doc_id").select("doc_id").collect())}
    packed = packing.packed_sequences(staged(mixing.in_mixed_order(rows), "mix"), stored_place()).select("doc_id", "sequence_id", "offset").orderBy("sequence_id", "offset").collect()
    assert len(packed) == len(place)
    assert max(abs(i - place[r.doc_id]) for i, r in enumerate(packed)) < 64


def test_repeated_passages_match_brute_force(spark):
    shared = prose(99, 30)
    texts = [*ODD, *[prose(i, 20) + ("\n" if i % 2 else "  ") + (shared if i % 3 else prose(50 + i, 9)) + " " + prose(i % 4, 14) for i in range(30)]]
    found = {r.doc_id: r for r in passages.remove_repeats(docs(spark, texts)).collect()}
    seen = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_near_duplicates_match_brute_force(spark):
    texts = [*ODD, *[prose(i % 5, 200) + " " + WORDS[i % 14] * (i % 3) for i in range(40)]]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_index_finds_every_link_in_a_crowded_key():
    pick = np.random.default_rng(1)
    centres = pick.integers(0, 1 << 63, 40, np.uint64)
    bits = np.unique(np.concatenate([c ^ (np.uint64(1) << pick.integers(0, 64, 60).astype(np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 60).astype(np.uint64)) for c in centres]))
    bits = bits[np.argsort(simhash.gray_rank(bits))]
    root, want = simhash.link(np.zeros(len(bits), np.int64), bits, 4), np.arange(len(bits))
    a, b = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= 4, 1))
    simhash._merge(want, a, b)
    assert (root == want).all()


def test_segments_match_their_definition():
    pick = random.Random(3)
    for _ in range(200):
        scores = [pick.choice([-2.0, -1.0, -0.5, 1.0, 2.0]) for _ in range(12)]

        def best(a, b):  # the definition: take the best run, then do the same on both sides
            runs = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            top = max(((s, n, f, i, j) for s, n, f, i, j in runs if s > 0), default=None)
            return [] if top is None else best(a, top[3]) + [top[0]] + best(top[4], b)

        assert sorted(s for *_, s in toxicity.segments(scores)) == pytest.approx(sorted(best(0, 12)))


def test_toxic_words_are_learned_and_held_out_texts_judged(spark):
    rows = [(i, prose(i, 60) + (" vile rotten " * 2 if i % 2 else ""), i % 2) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scored = toxicity.score_texts(docs(spark, [prose(900, 50) + " vile rotten vile", prose(901, 50), *ODD]), model).orderBy("doc_id").collect()
    assert scored[0].score >= 0.7 and all(0 <= r.score < 0.7 for r in scored[1:])
    empty = toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert empty.probability("anything") < 0.5


def test_quality_measurements_match_brute_force(spark):
    texts = [*ODD, "a b c d e f g h " * 3 + "tail", "x\nx\n\n \nx\ny", "| # $ <b> |", *[prose(i, 40) + "\n" + prose(i, 12) for i in range(5)]]
    found = quality_rules.ledger(docs(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(runs)
        inside = {j for k, r in enumerate(runs) if times[r] > 1 for j in range(k, k + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    table = quality_rules.ledger(docs(spark, texts))
    few = next(r for r in quality_rules.ablations(table).collect() if r.rule == "few_words")
    assert few.failed == sum(r.n_words < 20 for r in found)


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    entries = spark.createDataFrame([
        ("spam", "bad.example", "add", day(2)), ("spam", "bad.example", "add", day(3)), ("spam", "bad.example", "remove", day(5)),
        ("spam", "bad.example", "add", day(8)), ("ads", "ok.example/promo/", "add", day(1)), (None, "ok.example", "add", day(1)),
        ("spam", "https://Full.example:443/a/", "add", day(1)), ("spam", "deep.example/1/2/3/4/5", "add", day(1))],
        "list string, pattern string, action string, effective_at timestamp")
    captures = [("http://www.bad.example/x", 1, False), ("http://www.bad.example/x", 2, True), ("https://BAD.example:80/", 4, True),
                ("http://bad.example", 5, False), ("http://bad.example", 9, True), ("http://bad.example", 9, True), ("http://notbad.example", 9, False),
                ("http://ok.example/promo/1?q", 3, True), ("http://ok.example/promotion", 3, False), (None, 3, False),
                ("http://full.example/a/b", 3, True), ("http://full.example/b", 3, False),
                ("http://deep.example/1/2//3/4/5/6", 3, True), ("http://deep.example/1/2/3/4", 3, False)]
    rows = spark.createDataFrame([(i, u, day(d), "clash", "own") for i, (u, d, _) in enumerate(captures)], "id int, url string, fetched_at timestamp, lists string, u string")
    found = url_lists.judge_captures(rows, url_lists.validity_intervals(entries)).orderBy("id").collect()
    assert [r.blocked for r in found] == [c[2] for c in captures]
