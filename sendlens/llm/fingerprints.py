"""Document fingerprints from closed syncmers.

A text is cut into pieces of up to three characters that start at word starts. Of all
runs of nine pieces, those are anchors whose smallest inner run of two pieces lies at
the run's first or last place. Whether a run is an anchor depends on the run alone,
so an edit changes the anchors next to it and no others. Of any seven runs in a row at
least one is an anchor, so an edit of a few words shows in texts of any length.

The fingerprint is the list of all anchors in the order of the text. Two fingerprints
are matched by place: the usual shift between the places of common anchors is taken as
the offset of the texts, and common anchors far from it count as different.

Everything runs in Spark's own functions. Comparing each document with the next one
by id moves every text once: bucket limits are ids of the table, and the document at
a limit is also sent to the bucket above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sendlens.llm.expressions import let
from sendlens.llm.tables import documents

PIECE = r"[^\x20\x09-\x0D]{1,3}"
RUN = 9
INNER = 2
DRIFT = 8  # matching places may be off by one part in so many of the longer fingerprint


def anchors(text: Column, run: int = RUN, inner: int = INNER) -> Column:
    """Numbers of all closed syncmers of a text, in its order; a text below ``run`` pieces is one anchor, one without pieces has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    last = run - inner  # place of the last inner run

    # Elements are fetched one by one: slice() copies its whole array at every call.
    def chosen(h: Column, g: Column) -> Column:
        def number(first: Column, i: Column) -> Column:
            at_edge = F.least(first, F.get(g, i + last)) <= F.least(*[F.get(g, i + j) for j in range(1, last)])
            rest = [F.get(g, i + j) for j in range(inner, last + 1, inner)] + [F.get(h, i + j) for j in range(run - run % inner, run)]
            return F.when((i <= F.size(h) - run) & at_edge, F.hash(first, *rest))

        return F.array_compact(F.transform(g, number))

    def of(h: Column) -> Column:
        inner_runs = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, inner)]))
        return F.when(F.size(h) >= run, let(inner_runs, lambda g: chosen(h, g))) \
            .when(F.size(h) > 0, F.array(F.hash(h))).otherwise(F.array().cast("array<int>"))

    return let(F.transform(pieces, lambda p: F.xxhash64(p)), of)


def fingerprint(text: Column) -> Column:
    """All anchors in the order of the text; empty for null and for texts without characters."""
    return anchors(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two fingerprints that both have at matching places, 0 to 1.

    An anchor that repeats in a text counts once, at its first place. Two empty fingerprints are alike.
    """
    # Sorted by anchor; the first place in ``a`` comes right before the first place in ``b``.
    places = F.sort_array(F.concat(
        F.transform(a, lambda x, i: F.struct(x.alias("anchor"), F.lit(0).alias("side"), (-i).alias("at"))),
        F.transform(b, lambda x, i: F.struct(x.alias("anchor"), F.lit(1).alias("side"), i.alias("at")))))

    def compared(p: Column) -> Column:
        def shift(x: Column, i: Column) -> Column:
            last = F.get(p, i - 1)
            return F.when((last["anchor"] == x["anchor"]) & (last["side"] < x["side"]), x["at"] + last["at"])

        different = F.size(F.filter(p, lambda x, i: (i == 0) | (F.get(p, i - 1)["anchor"] != x["anchor"])))
        return let(F.sort_array(F.array_compact(F.transform(p, shift))), lambda shifts: matching(shifts) / different)

    def matching(shifts: Column) -> Column:
        usual = F.get(shifts, F.floor(F.size(shifts) / 2).cast("int"))
        return let(usual, lambda u: F.size(F.filter(shifts, lambda x: F.abs(x - u) * DRIFT <= F.greatest(F.size(a), F.size(b)))))

    return F.when(F.size(a) + F.size(b) == 0, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(let(places, compared))


def as_text(prints: Column) -> Column:
    """A fingerprint as hex digits, 8 for each anchor."""
    return F.array_join(F.transform(prints, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; after the smallest comes the largest.

    Keys must be distinct whole numbers and not null. The only row of a table is its own next one.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(key, at, 20 * buckets), F.max(key)).first()
    limits = sorted({*(found[0] or []), *([found[1]] if found[1] is not None else [])})
    step = max(1, int(len(limits) ** 0.5))  # two short searches instead of one long one
    groups = [limits[i:i + step] for i in range(0, len(limits), step)] or [[0]]
    longs = lambda xs: "array(" + ",".join(f"{x}L" for x in xs) + ")"
    tops, all_groups = longs(g[-1] for g in groups), "array(" + ",".join(longs(g) for g in groups) + ")"
    group = F.expr(f"size(filter({tops}, x -> x < `{key}`))")
    inside = let(F.expr(all_groups)[F.least(group, F.lit(len(groups) - 1))], lambda g: F.size(F.filter(g, lambda x: x < F.col(key))))
    own = group * step + inside
    # A bucket's largest key is a limit; that row follows the smallest row of the bucket above.
    is_limit = let(F.expr(all_groups)[F.least(group, F.lit(len(groups) - 1))], lambda g: F.array_contains(g, F.col(key)))
    above = F.when(own == len(limits) - 1, 0).otherwise(own + 1)
    dealt = df.withColumn("__b", F.explode(F.when(is_limit, F.array(
        F.struct(own.alias("bucket"), F.lit(False).alias("guest")), F.struct(above.alias("bucket"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(own.alias("bucket"), F.lit(False).alias("guest"))))))
    order = Window.partitionBy("__b.bucket").orderBy(F.col("__b.guest"), F.col(key).desc())
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not __b.guest").drop("__b")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare.

    The edited form has the last third of the characters replaced by as many from the start
    of the next document (by descending id). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("prints", fingerprint(F.col("text"))), "doc_id", ["text", "prints"])
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = pairs.select("doc_id", "prints", "next_prints", F.length("text").cast("long").alias("n_chars"), F.concat(
        F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"))
    return edited.withColumn("edited_prints", fingerprint(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), as_text(F.col("prints")).alias("fingerprint"),
        as_text(F.col("edited_prints")).alias("edited_fingerprint"), likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"))
