"""Finding personal data by weak supervision.

Candidates are found by patterns. Several cheap labelers then vote on each: does the
strict form hold, do known values (country domains, card issuers, address ranges) fit,
does the text around it speak for it, and is it written as people write such things.
No labeler is right always and no labelled examples are needed: expectation-maximisation
over how often the labelers agree estimates how reliable each one is. Its soft labels
train the final classifier, a table of log-odds for votes and features of a span.

Strictly valid addresses, card and phone numbers are always reported. The classifier
decides about looser forms. The model rests on counts of vote patterns, of which there
are a few hundred at most, so fitting it costs one pass whatever the number of texts.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.expressions import let
from sendlens.llm.tables import documents, set_aside

KINDS = ("email", "ip", "card", "phone")

# Strict forms. Possessive parts keep long runs of one character class linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser forms of the same things, judged by the classifier alone.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9A-Za-z+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])",
}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
# Words that announce each kind, in the languages of the corpus.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|correo|courriel|contact|kontakt|contacto)\b",
    "ip": r"(?i)\b(?:ip|host|server|servidor|serveur|address|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|tarjeta|carte|karte|kreditkarte)\b",
    "phone": r"(?i)\b(?:tel|phone|call|fax|mobile|telefon|telefono|teléfono|téléphone|llame|appelez|anruf)\b",
}
# Values that are known to be in use: frequent top-level domains, public address ranges, card issuers, calling codes.
KNOWN = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|it|nl|at|ch)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]\.|23[0-9]\.|24[0-9]\.|25[0-5]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+ ?(?:1|33|34|39|41|43|44|49)|\(?[2-9])",
}
# How people write them: whole and evenly grouped.
USUAL = {
    "email": r"^[A-Za-z0-9].*$",
    "ip": r"^[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
    "card": r"^(?:[0-9]{14,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})$",
    "phone": r"^\+?[0-9]{0,3} ?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}$",
}
VOTES = 4  # strict form, known value, context, usual writing
FEATURES = 2  # stands alone; stands beside other digits or symbols
ACCEPT = 0.95
NEAR = 32  # characters before a span that count as its context


def _strict(kind: str, found: Column) -> Column:
    """Whether a match of the strict form passes the checks on its numbers."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15)


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches of a pattern as (kind, start, end, strict, bits); positions count characters, the end is exclusive."""
    kept = "struct<kind:int,start:int,end:int,strict:boolean,bits:int>"

    def span(before: Column, found: Column, after: Column, start: Column) -> Column:
        valid = _strict(kind, found) if strict else F.lit(False)
        alone = before.rlike(r"(?:^|\s)$") & after.rlike(r"^(?:$|[\s.,;:!?)])")
        crowded = before.rlike(r"[0-9A-Za-z\"=#]\s?$")
        judged = [valid, found.rlike(KNOWN[kind]), F.substring(before, -NEAR, NEAR).rlike(CONTEXT[kind]), found.rlike(USUAL[kind]), alone, crowded]
        bits = sum((F.when(v, 1 << i).otherwise(0) for i, v in enumerate(judged)), F.lit(0))
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), (start + F.length(found)).alias("end"),
                        valid.alias("strict"), bits.alias("bits")).cast(kept)

    def placed(found: Column) -> Column:
        def fold(rest: Column) -> Column:
            start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kept}>").alias("spans"))

            def step(state: Column, i: Column) -> Column:
                at = state["at"] + F.length(F.get(rest, i))
                return F.struct((at + F.length(F.get(found, i))).alias("at"), F.concat(
                    state["spans"], F.array(span(F.get(rest, i), F.get(found, i), F.get(rest, i + 1), at))).alias("spans"))

            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda state: state["spans"])

        return F.when(F.size(found) == 0, F.array().cast(f"array<{kept}>")).otherwise(let(F.split(text, pattern, -1), fold))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def candidates(text: Column) -> Column:
    """All candidate spans of a text; none for null.

    A pattern is tried only on texts that hold the characters it can't do without; most hold none of them.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,strict:boolean,bits:int>>")
    at_sign = text.contains("at)") | text.contains("at]")

    def found(needs: Column, kind: str, patterns: dict[str, str]) -> Column:
        return F.when(needs, _matches(text, kind, patterns[kind], patterns is STRICT)).otherwise(none)

    numbers = F.concat(found(text.rlike(r"[0-9]\.[0-9]"), "ip", STRICT), found(F.lit(True), "card", STRICT),
                       found(text.contains("+"), "phone", STRICT), found(text.rlike("[0-9]{3}[ .-][0-9]{4}"), "phone", LOOSE))
    return F.concat(found(text.contains("@"), "email", STRICT), found(at_sign, "email", LOOSE),
                    F.when(text.rlike("[0-9]"), numbers).otherwise(none))


def fit(df: DataFrame, text: str = "text", steps: int = 100) -> dict[int, list[int]]:
    """For each kind, the patterns of votes and features that the final classifier accepts.

    Without any candidate the answer is empty, and strict forms are all that is found.
    """
    counts: dict[int, dict[int, int]] = {}
    spans = df.select(F.explode(candidates(F.col(text))).alias("s"))
    for kind, bits, count in spans.groupBy("s.kind", "s.bits").count().collect():
        counts.setdefault(kind, {})[bits] = count
    accepted = {}
    for kind, seen in counts.items():
        truth = _estimate(seen, steps)
        weight = _classifier(seen, truth)
        accepted[kind] = sorted(b for b in range(1 << (VOTES + FEATURES)) if weight(b) >= ACCEPT)
    return accepted


def _estimate(seen: dict[int, int], steps: int) -> dict[int, float]:
    """Probability that spans with each vote pattern are real, by expectation-maximisation over the labelers' reliabilities."""
    real = {b: 0.05 + 0.9 * (2 * (b & 1) + bin(b >> 1 & 7).count("1")) / 5 for b in seen}
    for _ in range(steps):
        total = sum(seen.values())
        mass = sum(n * real[b] for b, n in seen.items())
        hit, false = ([(sum(n * (real[b] if yes else 1 - real[b]) for b, n in seen.items() if b >> v & 1) + prior)
                       / ((mass if yes else total - mass) + 2) for v in range(VOTES)] for yes, prior in ((True, 1.5), (False, 0.5)))
        for b in seen:
            odds = log((mass + 1) / (total - mass + 1))
            odds += sum(log(hit[v] / false[v]) if b >> v & 1 else log((1 - hit[v]) / (1 - false[v])) for v in range(VOTES))
            real[b] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return real


def _classifier(seen: dict[int, int], truth: dict[int, float]):
    """Probability of any pattern of votes and features, from log-odds trained on the soft labels."""
    yes = sum(n * truth[b] for b, n in seen.items()) + 1
    no = sum(n * (1 - truth[b]) for b, n in seen.items()) + 1
    table = []
    for v in range(VOTES + FEATURES):
        on_yes = (sum(n * truth[b] for b, n in seen.items() if b >> v & 1) + 0.5) / yes
        on_no = (sum(n * (1 - truth[b]) for b, n in seen.items() if b >> v & 1) + 0.5) / no
        on_yes, on_no = min(on_yes, 0.999), min(on_no, 0.999)
        table.append((log((1 - on_yes) / (1 - on_no)), log(on_yes / on_no)))
    return lambda b: 1 / (1 + exp(-max(-30.0, min(30.0, log(yes / no) + sum(t[b >> v & 1] for v, t in enumerate(table))))))


def personal_spans(text: Column, accepted: dict[int, list[int]]) -> Column:
    """Spans of personal data by start, then kind: strict ones, and accepted looser ones that touch no strict one."""
    def accept(s: Column) -> Column:
        out = s["strict"]
        for kind, bits in accepted.items():
            if bits:
                out = out | ((s["kind"] == kind) & s["bits"].isin(bits))
        return out

    def settled(found: Column) -> Column:
        strict = F.filter(found, lambda s: s["strict"])
        free = lambda s: ~F.exists(strict, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
        chosen = F.filter(found, lambda s: s["strict"] | (accept(s) & free(s)))
        return F.sort_array(F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["strict"].alias("strict"))))

    return let(candidates(text), settled)


def find_personal_data(df: DataFrame, text: str = "text", accepted: dict[int, list[int]] | None = None) -> DataFrame:
    """Add ``personal``: an array of (start, kind, end, strict) for every text; empty for null. ``kind`` indexes KINDS."""
    accepted = fit(df, text) if accepted is None else accepted
    return df.withColumn("personal", personal_spans(F.col(text), accepted))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.get(names, s["kind"]))).otherwise(state["out"]).alias("out"))

    whole = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(text.isNull() | (F.size(spans) == 0), text).otherwise(whole)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All documents with personal data masked and ``n_chars`` counted anew where a text changed."""
    free, own = set_aside(docs, "personal")
    found = find_personal_data(free)
    changed = found.withColumn("text", masked(F.col("text"), F.col("personal")))
    return changed.withColumn("n_chars", F.when(F.size("personal") > 0, F.length("text")).otherwise(F.col("n_chars"))
                              .cast(docs.schema["n_chars"].dataType)).select(*own.values())


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    Returns doc_id, n_email, n_ip, n_card and n_phone (strict forms), base_sha256 (digest of
    the list of strict spans) and spans (all of them, as kind:start:end).
    """
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    strict = found.withColumn("strict", F.filter("personal", lambda s: s["strict"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return strict.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))
