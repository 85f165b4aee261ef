"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's target
repetition rate: the source's target share of all characters, divided by its present
share.  The number is read off the Poisson distribution at a point that a hash of the
document and the seed gives, so a rerun or a repeated task draws the same.  The copies
are then dealt over all partitions and sorted by another hash: a shuffle of the whole
corpus.

Cases: a null source is a source of its own.  A null or empty text counts as one
character.  Equal rows draw the same number.  Sources without a target weight, or with
weight 0, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardwatch.sources.tables import read_table

SEED = 17
# Target share of a source: its present share to this power, made to sum to 1.
SMOOTHING = 0.7
BROADCAST_SOURCES = 100_000
SALTS = 64


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, chars)"""
    return docs.groupBy("source").agg(
        F.sum(F.greatest(F.coalesce(F.char_length("text"), F.lit(0)), F.lit(1))).alias("chars"))


def smoothed_weights(sizes: DataFrame, power: float = SMOOTHING) -> DataFrame:
    """(source, weight): small sources gain share, large ones lose some, in their order."""
    return sizes.select("source", F.pow("chars", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """(source, rate) such that the mixture is expected to be as long as the corpus."""
    both = sizes.join(weights.where("weight > 0").withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source")))
    total = both.agg(F.sum("chars").alias("_chars"), F.sum("weight").alias("_weight"))
    return both.crossJoin(F.broadcast(total)).select(
        "source", (F.col("weight") / F.col("_weight") * F.col("_chars") / F.col("chars")).alias("rate"))


def poisson(rate: Column, point: Column) -> Column:
    """The smallest k whose cumulative Poisson probability at ``rate`` reaches ``point`` (0 to 1).

    Probabilities are summed from their logarithms, as exp(-rate) is 0 for large rates.
    The sum ends far beyond the largest k that 53-bit points can reach.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.lit(0).alias("k"))

    def step(at: Column, k: Column) -> Column:
        log_p = at["log_p"] + F.log(rate / k)
        return F.struct(log_p.alias("log_p"), (at["sum"] + F.exp(log_p)).alias("sum"),
                        (at["k"] + F.when(at["sum"] < point, 1).otherwise(0)).alias("k"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda at: at["k"])


def mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """The shuffled mixture: the columns of ``docs`` and ``copy`` (from 1).

    ``weights`` (source, weight) defaults to ``smoothed_weights``.
    """
    sizes = source_sizes(docs)
    rates = repetition_rates(sizes, smoothed_weights(sizes) if weights is None else weights).select(
        F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    same = docs.source.eqNullSafe(F.col("_source"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rated = docs.join(F.broadcast(rates), same)
    else:  # a large source is spread over many tasks
        rates = rates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rated = docs.join(rates, same & (F.pmod(key, F.lit(SALTS)) == F.col("_salt")))
    point = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    return (rated.withColumn("_count", poisson(F.col("_rate"), point)).where("_count > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
            .withColumn("_place", F.xxhash64(key, "copy"))
            .repartition("_place").sortWithinPartitions("_place")
            .select(*docs.columns, "copy"))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """The corpus with smoothed source weights, shuffled."""
    return mixed(read_table(spark, data_dir, "documents"))
