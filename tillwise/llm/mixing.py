"""Mixing sources to target weights in blocks of equal numbers of words.

The mix is as large as all sources together. Sources share it by weight, but none is repeated
more than ``max_repeats`` times; what it cannot fill goes to the others by weight. Targets
become integer numbers of blocks by Sainte-Laguë apportionment: the next block always goes to
the highest quotient of target / (2 blocks + 1). Each source is dealt into shards by a seeded
hash, and its blocks are apportioned to them the same way, so that every shard can choose its
blocks alone, whatever the size of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.text import count_words
from tillwise.session import checkpoint_dir

# Blocks are counted, never built, so small ones cost nothing and keep rounding small.
BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000


def apportion(claims: DataFrame, group: list[str], votes: str, seats: str, key: str) -> DataFrame:
    """Sainte-Laguë: share ``seats`` of each group among its rows in proportion to ``votes``.

    Adds the column ``won``. ``claims`` holds one row per claimant (never per document), with
    its group's number of seats on each; ``key`` settles equal quotients. At the divisor
    votes / (seats - claimants / 2) no claimant holds too many seats, and at votes /
    (seats + claimants / 2) none too few, so only the few seats between are ranked.
    """
    everyone = Window.partitionBy(*group)
    total, half = F.sum(votes).over(everyone), F.count(F.lit(1)).over(everyone) / 2

    def rounded(places: Column) -> Column:
        share = F.col(votes) * F.greatest(places, F.lit(0)) / F.greatest(total, F.lit(1e-300))
        return F.floor(share + 0.5)

    # One seat less and one more keep both bounds safe from rounding.
    low = F.greatest(rounded(F.col(seats) - half) - 1, F.lit(0))
    high = F.when(F.col(votes) > 0, rounded(F.col(seats) + half) + 1).otherwise(low)
    quotient = F.col(votes) / (2 * F.col("_seat") - 1)
    # The row of seat _low stands for the certain seats; those above it compete.
    competing = F.col("_seat") > F.col("_low")
    rank = F.row_number().over(
        Window.partitionBy(*group, competing).orderBy(quotient.desc(), F.col(key).asc_nulls_last())
    )
    return (
        claims.withColumn("_low", low).withColumn("_high", high)
        .withColumn("_open", F.col(seats) - F.sum("_low").over(everyone))
        .withColumn("_seat", F.explode(F.sequence("_low", "_high")))
        .withColumn("_won", competing & (rank <= F.col("_open")))
        .groupBy(*claims.columns).agg((F.max("_low") + F.count_if("_won")).alias("won"))
    )


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int = 3) -> DataFrame:
    """Target of each source (``source``, ``source_size``): adds ``target``.

    Sources by code point, null last, take the ``weights`` in turn. Targets are shares by
    weight, held at ``max_repeats`` times the source's size. A source is held exactly if its
    size for its weight is so small that the sources after it, in the order of that ratio,
    would give it more; so one ordered pass finds every held source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*map(F.lit, map(float, weights))), turn)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_ratio = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, everyone = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    unheld = F.when(~F.col("_held"), F.col("_weight"))
    shared = F.sum("source_size").over(everyone) - F.coalesce(
        F.sum(F.when(F.col("_held"), F.col("_limit"))).over(everyone), F.lit(0.0)
    )
    return (
        sizes.withColumn("_weight", weight).withColumn("_limit", limit)
        .withColumn("_held", F.col("_limit") <= left / open_weight * F.col("_weight"))
        .withColumn("target", F.when(F.col("_held"), F.col("_limit")).otherwise(
            shared * F.col("_weight") / F.sum(unheld).over(everyone)))
        .select("source", F.row_number().over(by_name).alias("source_id"), "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 0,
    block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document of ``docs`` (``doc_id``, ``text``, ``source``): doc_id,
    source, size (words), source_size, target (of its source) and taken. Within a shard the
    documents stand in seeded order and are cut into blocks; the mix takes whole passes over
    the shard, then a run of blocks from a seeded start. So ``taken`` is a multiple of the size
    for all but the two documents at the ends of the run, and never above ``max_repeats``
    times the size. Null or blank texts have size 0 and take part with 0 words; a null source
    is a source of its own; repeated rows count each; an empty table gives no rows. Reruns on
    the same rows agree.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        count_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_draw"),
    ).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = F.sum("target").over(Window.partitionBy())
    targets = source_targets(sizes, weights, max_repeats).select(
        "*", F.lit(0).alias("_all"), F.round(everything / block_words).alias("_blocks")
    )
    # One row per source: small, but joined without a hint so that Spark checks its size.
    sources = apportion(targets, ["_all"], "target", "_blocks", "source_id").select(
        F.col("source").alias("_source"), "source_id", "source_size", "target",
        F.col("won").alias("_blocks"),
        F.ceil(F.greatest("source_size", F.lit(1)) / shard_words).alias("_shards"),
    ).checkpoint()
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_shard", F.pmod("_draw", "_shards")
    )
    shards = dealt.groupBy("source_id", "_shard", "_blocks").agg(F.sum("size").alias("_words"))
    quota = F.least(F.col("won") * block_words, F.col("_words") * max_repeats)
    quotas = apportion(shards, ["source_id"], "_words", "_blocks", "_shard").select(
        "source_id", "_shard", "_words", quota.alias("_quota")
    )
    line = Window.partitionBy("source_id", "_shard").orderBy("_draw", "doc_id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    # The run of blocks begins at _from and may wrap round the end of the shard.
    words = F.greatest(F.col("_words"), F.lit(1))
    passes, rest = F.floor(F.col("_quota") / words), F.col("_quota") % words
    start = F.pmod(F.xxhash64(F.lit(seed), "source_id", "_shard"), F.ceil(words / block_words)) * block_words
    placed = (
        dealt.join(quotas, ["source_id", "_shard"]).withColumn("_end", end).withColumn("_begin", F.col("_end") - F.col("size"))
        .withColumn("_passes", passes).withColumn("_from", start)
        .withColumn("_to", F.col("_from") + rest)
    )

    def overlap(shift: Column) -> Column:
        return F.greatest(
            F.least(F.col("_end") + shift, F.col("_to")) - F.greatest(F.col("_begin") + shift, F.col("_from")),
            F.lit(0),
        )

    taken = F.col("_passes") * F.col("size") + overlap(F.lit(0)) + overlap(words)
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )
