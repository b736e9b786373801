"""Text quality rules kept as a ledger of failure bits.

Every text is measured once and every rule judged once. The ledger stores the
measurements and one bit per failed rule. A policy is a set of rules with a version;
applying or comparing policies, and finding out what each rule removes by itself, is
arithmetic on the stored bits and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.expressions import let, words
from sendlens.llm.tables import documents

REPEAT_WINDOW = 8

# Rules in the order of their bits; new ones go to the end. Each says when a text fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
    "short_words": "word_chars < 2 * n_words",
}

# Rules that each policy version applies.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words", "short_words"),
}
CURRENT = 2


def mask(version: int = CURRENT) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[version])


def _repeated(hashes: Column, window: int) -> Column:
    """Number of words inside windows of ``window`` words that the text holds more than once."""

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            (a["words"] + F.least(F.lit(window), p - a["last"])).alias("words"), p.alias("last")), lambda a: a["words"])

    def places(numbers: Column) -> Column:
        def repeated(e: Column, i: Column, s: Column) -> Column:
            return (e["x"] == F.get(s, i + 1)["x"]) | ((i > 0) & (e["x"] == F.get(s, F.greatest(i - 1, F.lit(0)))["x"]))

        ordered = F.sort_array(F.transform(numbers, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        found = let(ordered, lambda s: F.filter(s, lambda e, i: F.coalesce(repeated(e, i, s), F.lit(False))))
        return F.sort_array(F.transform(found, lambda e: e["i"]))

    def count(numbers: Column) -> Column:
        return F.when(F.size(F.array_distinct(numbers)) == F.size(numbers), 0).otherwise(covered(places(numbers)))

    # Elements are fetched one by one: slice() copies its whole array at every call.
    numbers = F.transform(hashes, lambda x, i: F.when(i <= F.size(hashes) - window, F.xxhash64(
        x, *[F.get(hashes, i + j) for j in range(1, window)])))
    return let(F.array_compact(numbers), count)


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words; columns of these names are replaced.

    A null text measures like an empty one: zero everywhere. Lines without a word don't count.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return df.withColumns({
        "__words": let(words(F.col(text)), lambda all_words: F.struct(
            F.size(all_words).cast("long").alias("n"), F.length(F.array_join(all_words, "")).cast("long").alias("chars"),
            let(F.transform(all_words, lambda w: F.xxhash64(w)), lambda h: _repeated(h, REPEAT_WINDOW)).cast("long").alias("repeated"))),
        "__lines": let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))}) \
        .withColumns({
            "n_words": F.col("__words.n"),
            "word_chars": F.col("__words.chars"),
            "n_symbols": F.size(F.regexp_extract_all(value, F.lit("[#*$%&|<>]"), F.lit(0))).cast("long"),
            "n_lines": F.col("__lines.n"),
            "n_dup_lines": F.col("__lines.n") - F.col("__lines.distinct"),
            "n_repeat_words": F.col("__words.repeated")}).drop("__words", "__lines")


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """The measurements and ``failures``, one bit for each rule of RULES that the text fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return measured(df, text).withColumn("failures", total)


def passes(version: int = CURRENT) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(version))) == 0


def ablations(entries: DataFrame, version: int = CURRENT) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only this rule removes.

    The ledger is first counted by failure bits, of which there are at most two to the number of rules.
    """
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(version))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if r in POLICIES[version]])
    return counts.select("*", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality ledger of every document with the verdicts of the first and the current policy.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and failures.
    """
    return ledger(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"), (passes(1) & passes()).alias("kept"), "failures")
