"""Mixing sources to target weights by Pfair scheduling.

Time is cut into periods. In a period every source gives the same amount of text, its
weight times the period, cut into equal blocks no larger than BLOCK. The j-th of a
source's b blocks is released at (j - 1) / b of the period and due at j / b; every slot
takes the released block with the earliest deadline. At any slot each source is then
less than one block away from its share. As amounts are exact and not rounded to whole
blocks, nothing adds up from period to period.

All periods have the same order of blocks, so the schedule is made once and its size
depends on the number of sources alone. The place of a document follows from the amount
of text before it in its source. Those running totals are taken over hashed shards, so a
source that holds most documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sendlens.llm.tables import documents, staged

BLOCK = 1 << 16  # characters
PERIOD = 1024  # blocks of text in a period
SMALLEST = 2.0 ** -30  # share of a source without a weight
SHARDS = 64  # of the sources with one block a period
TEMPER = 0.7


def tempered_weights(sizes: DataFrame, temper: float = TEMPER) -> DataFrame:
    """Target weights (``source``, ``weight``) that grow as the power ``temper`` of a source's size."""
    return sizes.select("source", F.pow(F.col("size"), F.lit(temper)).alias("weight"))


def schedule(weights: DataFrame) -> DataFrame:
    """The order of blocks in every period: ``source``, ``turn``, ``slot``, ``share``, ``blocks`` and ``slots``.

    ``weights`` has one row per source with its ``weight``; null, negative and zero weights count as
    the smallest share. ``share`` is the text a source gives in a period, in units of full blocks, and
    ``blocks`` the number of turns it gives it in. A period has ``slots`` slots, one for each turn.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    total = weights.agg(F.sum(weight)).first()[0] or 1.0
    shares = staged(weights.select("source", (F.greatest(weight / total, F.lit(SMALLEST)) * PERIOD).alias("share"))
                    .withColumn("blocks", F.ceil("share")), "shares")
    slots = shares.agg(F.sum("blocks")).first()[0] or 0
    # done[i]: blocks of source i placed so far. Released: done * slots / blocks. Deadline: (done + 1) * slots / blocks, rounded up.
    # A block released before the next free slot could take that slot; if none is, the first one released comes next.
    step = f"""
        transform(array(array_min(transform(s, (x, i) -> if(state.done[i] < x.blocks, named_struct(
            'slot', greatest(state.free, (state.done[i] * {slots}L) div x.blocks),
            'deadline', ((state.done[i] + 1) * {slots}L + x.blocks - 1) div x.blocks, 'i', i), null)))),
            next -> named_struct(
                'done', transform(state.done, (d, i) -> if(i = next.i, d + 1, d)), 'free', next.slot + 1,
                'turns', concat(state.turns, array(named_struct('i', next.i, 'turn', state.done[next.i], 'slot', next.slot)))))[0]"""
    # Sources with several blocks a period: fewer than PERIOD of them, with fewer than twice as many blocks.
    often = shares.where("blocks > 1").agg(F.array_sort(F.collect_list(F.struct("source", "share", "blocks"))).alias("s")).where("size(s) > 0") \
        .select("s", F.explode(F.expr(f"""
            aggregate(sequence(1L, aggregate(s, 0L, (n, x) -> n + x.blocks)), named_struct('done', array_repeat(0L, size(s)), 'free', 0L,
                'turns', array_repeat(named_struct('i', 0, 'turn', 0L, 'slot', 0L), 0)), (state, k) -> {step}, state -> state.turns)""")).alias("t")) \
        .select(F.expr("s[t.i]").alias("x"), "t.turn", "t.slot").select("x.source", "turn", "slot", "x.share", "x.blocks")
    often = staged(often, "often")
    # The others may come at any time, so they take the slots left over, in the order of a hash.
    taken = often.agg(F.array_sort(F.collect_list("slot")).alias("at")).first()["at"]
    free_before = F.lit([slot - i for i, slot in enumerate(taken)]) if taken else F.array().cast("array<bigint>")
    once = shares.where("blocks = 1").withColumn("h", F.xxhash64("source")).withColumn("shard", F.pmod("h", F.lit(SHARDS)))
    ahead = once.groupBy("shard").count().withColumn(
        "ahead", F.coalesce(F.sum("count").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("shard").orderBy("h", "source")) - 1
    once = once.join(ahead, "shard").withColumn("rank", rank) \
        .withColumn("slot", F.col("rank") + F.size(F.filter(free_before, lambda free: free <= F.col("rank"))))
    return often.unionByName(once.select("source", F.lit(0).cast("long").alias("turn"), "slot", "share", "blocks")) \
        .withColumn("slots", F.lit(slots).cast("long"))


def mixed(df: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", source: str = "source",
          size: Column | None = None, block: int = BLOCK) -> DataFrame:
    """Add the place of every row in the mix: ``block``, ``mix_slot`` and ``mix_place``.

    ``block`` counts the blocks of a source, and ``mix_place`` its characters before the row. Sorting by
    slot and place gives the mixed order. Every row is kept. Slots of a source that has run out stay
    empty, so the others go on in proportion to their weights. ``size`` defaults to the length of the
    text; empty rows count as one character. Rows without a source are a source of their own. A document
    longer than a block also uses up the slots of the blocks it covers. Columns of the added names are
    replaced.
    """
    size = F.coalesce(size if size is not None else F.length("text"), F.lit(0))
    shards = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.drop("block", "mix_slot", "mix_place")
    sized = df.withColumns({
        "__source": F.col(source), "__size": F.greatest(size, F.lit(1)).cast("long"),
        "__order": F.xxhash64(F.col(key).cast("string"), F.lit("mix"))}).withColumn("__shard", F.pmod("__order", F.lit(shards))) \
        .drop("block", "mix_slot", "mix_place")
    totals = staged(sized.groupBy("__source", "__shard").agg(F.sum("__size").alias("total")), "shards")
    sizes = totals.groupBy(F.col("__source").alias("source")).agg(F.sum("total").alias("size"))
    weights = (tempered_weights(sizes) if weights is None else weights).select(F.col("source").alias("s"), "weight")
    turns = staged(schedule(sizes.join(weights, F.col("source").eqNullSafe(F.col("s")), "left").select("source", "weight")), "schedule")
    before = Window.partitionBy("__source").orderBy("__shard").rowsBetween(Window.unboundedPreceding, -1)
    shares = turns.where("turn = 0").select(F.col("source").alias("__s"), F.col("share").alias("__share"), F.col("blocks").alias("__blocks"))
    offsets = totals.withColumn("__ahead", F.coalesce(F.sum("total").over(before), F.lit(0))) \
        .join(shares, F.col("__source").eqNullSafe(F.col("__s"))) \
        .select("__s", F.col("__shard").alias("__h"), "__ahead", "__share", "__blocks")
    running = Window.partitionBy("__source", "__shard").orderBy("__order", key).rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("__at", F.coalesce(F.sum("__size").over(running), F.lit(0))) \
        .join(offsets, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__shard") == F.col("__h"))) \
        .withColumn("__at", F.col("__at") + F.col("__ahead")) \
        .withColumn("__periods", F.col("__at") / (F.col("__share") * block)) \
        .withColumn("__period", F.floor("__periods")) \
        .withColumn("__turn", F.least(F.floor((F.col("__periods") - F.col("__period")) * F.col("__blocks")), F.col("__blocks") - 1))
    slots = turns.select(F.col("source").alias("__s2"), F.col("turn").alias("__t"), F.col("slot").alias("__slot"), F.col("slots").alias("__slots"))
    return placed.join(slots, F.col("__source").eqNullSafe(F.col("__s2")) & (F.col("__turn") == F.col("__t"))).select(
        *[F.col(f"`{c}`") for c in kept.columns], F.expr("__period * __blocks + __turn").alias("block"),
        F.expr("__period * __slots + __slot").alias("mix_slot"), F.col("__at").alias("mix_place"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix whose weights are the tempered sizes of the sources.

    Returns doc_id, source, block, mix_slot and mix_place.
    """
    docs = documents(spark, folder).select("doc_id", "source", F.length("text").alias("size"))
    return mixed(docs, size=F.col("size")).select("doc_id", "source", "block", "mix_slot", "mix_place")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All documents, ordered so that every stretch holds the sources by their target weights."""
    return mixed(docs).orderBy("mix_slot", "mix_place", "doc_id").select(*docs.columns)
