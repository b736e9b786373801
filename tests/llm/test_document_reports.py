"""Reports over a documents table, held against plain Python over whole texts. All texts and personal data are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

pytest.importorskip("sendlens.llm")

import xxhash

from sendlens.llm import fingerprints, packing, passages, personal_data, quality_rules, simhash

PICK = random.Random(7)
WORDS = "Sun moon RIVER stone light cloud forest bread winter summer garden window paper silver".split()
PASSAGE = " ".join(PICK.choice(WORDS) for _ in range(20))


def prose(n):
    return " ".join(PICK.choice(WORDS) + PICK.choice(["", "s", "ly"]) for _ in range(n))


LONG = prose(3000)
TEXTS = [None, "", " \n\t ", "x", "é😀" * 30, LONG, "same text twice", "same text twice", f"{prose(30)} {PASSAGE} {prose(9)}", f"{PASSAGE}\n{prose(40)}",
         LONG.replace("Sun", "Moon", 1), "line one\nline one\n\n# | $ <b>", f"{PASSAGE} {PASSAGE}", "a b c\x1fd\x0be f",
         "mail a.b@example.com, c@d.e.f or x@y; 10.0.0.1 10.0.0.999 +1 (555) 010-9999 +12", "card 4111 1111 1111 1111, not 4111 1111 1111 1112"]
DOCS = {i * 3 + 1: t or "" for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    rows = [(i * 3 + 1, t, "en", "a", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == DOCS.keys()
    return rows


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edited_texts(spark, folder):
    found = by_id(fingerprints.fingerprint_documents(spark, folder))
    order = sorted(DOCS, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        cut = len(DOCS[i]) // 3
        edited = DOCS[i][:len(DOCS[i]) - cut] + DOCS[following][:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(DOCS[i]), digest(edited))
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
        assert (found[i].fingerprint == found[i].edited_fingerprint) >= (edited == DOCS[i])


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text):
    """Spans of the strict forms as (start, place of the kind, kind, end)."""
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15)}
    return sorted((m.start(), at, kind, m.end()) for at, (kind, (form, holds)) in enumerate(forms.items())
                  for m in re.finditer(form, text) if holds(m[0], re.sub("[^0-9]", "", m[0])))


def test_personal_data(spark, folder):
    found = by_id(personal_data.report_personal_data(spark, folder))
    for i, text in DOCS.items():
        spans = personal_spans(text)
        listed = [f"{kind}:{a}:{b}" for a, _, kind, b in spans]
        count = Counter(kind for _, _, kind, _ in spans)
        r = found[i]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == digest(",".join(listed)) and set(listed) <= set(r.spans.split(","))
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found.values()) == 5


def test_packed_pieces(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == DOCS.keys()
    for i, text in DOCS.items():
        ids, at = encoder.encode(text, add_special_tokens=False).ids + [0], 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(part)) and (n == 0 or at + r.length == len(ids) or r.length == 2048)
            at += r.length
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // 2048)
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048


def test_repeated_passages(spark, folder):
    found = by_id(passages.deduplicate_passages(spark, folder))
    seen = set()
    for i in sorted(DOCS):
        w = words(DOCS[i])
        windows = [tuple(w[at:at + 13]) for at in range(len(w) - 12)]
        removed = {at + k for at, window in enumerate(windows) if window in seen for k in range(13)}
        seen.update(windows)
        kept = " ".join(x for at, x in enumerate(w) if at not in removed)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(w), len(removed), digest(kept))
    assert sum(r.n_removed > 0 for r in found.values()) >= 3


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for i, text in DOCS.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(w[at:at + 4]) for at in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in DOCS}
    for _ in DOCS:
        group = {i: min(group[j] for j in DOCS if (prints[i] ^ prints[j]).bit_count() <= 4) for i in DOCS}
    found = by_id(simhash.group_near_duplicates(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in DOCS}


def test_quality_base(spark, folder):
    found = by_id(quality_rules.judge_quality(spark, folder))
    for i, text in DOCS.items():
        w, lines = words(text), [line for line in text.split("\n") if words(line)]
        runs = [tuple(w[at:at + 8]) for at in range(len(w) - 7)]
        often = Counter(runs)
        repeated = len({at + k for at, run in enumerate(runs) if often[run] > 1 for k in range(8)})
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(w) < 20 or 100 * repeated > 30 * len(w)) and not (r.base_failed and r.kept)
