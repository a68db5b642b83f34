"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Of all document rates that meet the targets, those are
taken that depart least, in relative entropy, from "each document once".  A departure costs a
document its own size plus the mean size of its source, so that the rates are exponential tilts,
``rate = exp(tilt * size / (size + mean size))``: longer documents give or take more of what a
source must change, but none is favoured without bound.  The tilts solve a convex dual with one
constraint per source; each Newton step sums words and slope over all documents.  The rates are then
rounded into whole copies, without randomness: from long to short documents, so that shorter ones
make up for the words that longer ones take too many or too few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from toxtrend.session import broadcast_if_small

# Documents per block within which copies are rounded; a large source has many blocks.
BLOCK_ROWS = 10_000

# A tilt is settled once its source is this near its target; rounding makes up for the rest.
NEAR = 1e-5

# About five Newton steps are usual; where nearly every document is at the largest rate, halving the interval takes more.
NEWTON_STEPS = 50

# Sums of words at fractional rates are exact decimals, so that they don't depend on the order of rows.
WORDS = "decimal(28,6)"

# What rounding needs of each row, besides its source.
HELPERS = ("mix_block", "size", "mix_rate", "mix_words", "mix_due")


def source_targets(sizes: DataFrame, weights=(5, 2, 1), most: float = 3.0) -> DataFrame:
    """Target words of each source, from one row per source (``source``, ``source_size``, ``source_rows``).

    Sources in code point order, NULL last, take the weights in turn and share the total by
    them.  A target stops at ``most`` times the source's size; the excess goes to the other
    sources by weight.  Filling the sources in order of ``limit / weight`` finds who is limited
    in one pass: a source is limited if the level still to be shared reaches its limit.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    filled = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everyone = Window.partitionBy()
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("most_words", F.col("source_size") * F.lit(float(most)))
              .withColumn("full_at", F.col("most_words") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everyone))
              .withColumn("used", F.sum("most_words").over(filled.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("sharing", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("limited", F.col("full_at") <= (F.col("total") - F.coalesce("used", F.lit(0.0))) / F.col("sharing")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("limited"), F.col("most_words"))).over(everyone), F.lit(0.0))
    share = left / F.sum(F.when(~F.col("limited"), F.col("weight"))).over(everyone)
    return ranked.select("source", "source_size", F.when(F.col("limited"), F.col("most_words"))
                         .otherwise(share * F.col("weight")).alias("target"), "source_rows")


def _rate(tilt: Column, size: Column, mean: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(tilt * size / (size + mean)))


def source_tilts(docs: DataFrame, targets: DataFrame, folder: str, most: float = 3.0) -> DataFrame:
    """The tilt of each source that has words: ``source`` and ``tilt``, from ``source_targets``.

    Documents of one source and size have the same rate, so they are counted once and each step
    goes over these counts.  The step is taken on the logarithm of the words, where the sum of
    exponentials is nearly straight.  It stays in an interval that holds the solution: with the tilt
    at either end, even a document of one word has a rate at or beyond the one that the source needs.
    """
    spark = docs.sparkSession
    docs.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/lengths")
    lengths = spark.read.parquet(f"{folder}/lengths").withColumnRenamed("source", "of")
    mean, need = F.col("source_size") / F.col("source_rows"), F.col("target") / F.col("source_size")
    low, high = (F.log(f(need, F.lit(1.0))) * (mean + 1) for f in (F.least, F.greatest))
    (targets.where("source_size > 0").select("source", "target", mean.alias("mean"), low.alias("low"), high.alias("high"),
                                             F.when(need >= most, high).otherwise(0.0).alias("tilt"), F.lit(False).alias("settled"))
     .write.parquet(f"{folder}/tilts-0"))
    state = ("source", "target", "mean", "low", "high", "tilt", "settled")
    for step in range(1, NEWTON_STEPS + 1):
        tilts = spark.read.parquet(f"{folder}/tilts-{step - 1}")
        rate, words = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most), F.col("size") * F.col("rows")
        slope = F.when(rate < most, words * rate * F.col("size") / (F.col("size") + F.col("mean"))).otherwise(0.0)
        summed = (lengths.join(broadcast_if_small(tilts), F.expr("source <=> of")).groupBy(*state)
                  .agg(F.sum((words * rate).cast(WORDS)).cast("double").alias("words"), F.sum(slope.cast(WORDS)).cast("double").alias("slope")))
        gap = F.log(F.col("words") / F.col("target"))
        below = F.col("words") < F.col("target")
        moved = summed.withColumn("settled", F.abs(F.col("words") / F.col("target") - 1) <= NEAR).select(
            "source", "target", "mean", F.when(below, F.col("tilt")).otherwise(F.col("low")).alias("low"),
            F.when(below, F.col("high")).otherwise(F.col("tilt")).alias("high"),
            "tilt", F.try_divide(gap * F.col("words"), "slope").alias("change"), "settled")
        newton = F.col("tilt") - F.col("change")
        following = F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        moved.withColumn("tilt", F.when(F.col("settled"), F.col("tilt")).otherwise(following)).select(*state).write.parquet(f"{folder}/tilts-{step}")
        if spark.read.parquet(f"{folder}/tilts-{step}").where("NOT settled").isEmpty():
            break
    return spark.read.parquet(f"{folder}/tilts-{step}").select("source", "tilt")


def _whole_copies(most: float):
    """Choose the copies of documents that come block by block, long ones first."""
    choices = range(math.ceil(most) + 1)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, owed, due, rest = None, 0.0, 0.0, 0
        for rows in batches:
            copies = []
            for source, number, size, rate, words, block_due in zip(*(rows.column(c).to_pylist() for c in ("source", *HELPERS))):
                if (source, number) != block:
                    block, owed, due, rest = (source, number), block_due, block_due, words
                if not size:
                    copies.append(int(rate > 0))
                    continue
                rest -= size
                due -= rate * size
                # What is owed afterwards must be within reach of the rest, and is best what the rates give them.
                after = [owed - n * size for n in choices]
                best = min(choices, key=lambda n: (max(0.0, -after[n], after[n] - most * rest), abs(after[n] - due)))
                owed = after[best]
                copies.append(best)
            kept = rows.drop_columns([c for c in HELPERS if c != "size"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(copies, pa.int64())], [*kept.schema.names, "copies"])
    return chosen


def _with_copies(dealt: DataFrame, most: float) -> DataFrame:
    """``dealt`` with ``copies`` in place of its columns mix_block and mix_rate."""
    words = (dealt.groupBy(F.col("source").alias("in_source"), F.col("mix_block").alias("in_block"))
             .agg(F.coalesce(F.sum("size"), F.lit(0)).alias("mix_words"),
                  F.coalesce(F.sum((F.col("size") * F.col("mix_rate")).cast(WORDS)).cast("double"), F.lit(0.0)).alias("mix_due")))
    rows = (dealt.join(broadcast_if_small(words), F.expr("source <=> in_source AND mix_block = in_block")).drop("in_source", "in_block")
            .repartition("source", "mix_block").sortWithinPartitions("source", "mix_block", F.desc("size"), F.xxhash64("doc_id"), "doc_id"))
    schema = StructType([f for f in rows.schema if f.name == "size" or f.name not in HELPERS]).add("copies", LongType())
    return rows.mapInArrow(_whole_copies(most), schema)


def mix_sources(docs: DataFrame, folder: str, weights=(5, 2, 1), most: float = 3.0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies`` (how often to take each document).

    ``docs`` needs ``doc_id``, ``source`` and ``size``, its number of words.  Within a source,
    documents are dealt into blocks by a hash, and each block meets its share of the target to
    within about its shortest document, if its documents allow it.  Documents that are long even for
    a block come first, in a block of their own, and the others make up for what these take too much or
    too little.  No block grows with the source.

    Documents without words keep one copy, which adds no words; a source of only such has target 0.
    NULL is a source of its own.  Repeated rows are separate documents.  Columns of ``docs``
    named like a result or starting with ``mix_`` are replaced or left out.  ``folder`` (shared) gets the steps
    towards the tilts.
    """
    docs = docs.drop("source_size", "target", "copies", *(c for c in docs.columns if c.startswith("mix_")))
    by_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(by_source, weights, most)
    tilts = source_tilts(docs, targets, folder, most).select(F.col("source").alias("tilted"), F.col("tilt").alias("mix_tilt"))
    sources = (targets.join(broadcast_if_small(tilts), F.expr("source <=> tilted"), "left")
               .select(F.col("source").alias("mix_source"), "source_size", "target", "mix_tilt", (F.col("source_size") / F.col("source_rows")).alias("mix_mean"),
                       F.ceil(F.col("source_rows") / BLOCK_ROWS).alias("mix_blocks")))
    # At most BLOCK_ROWS documents can have more than this share of a source's words.
    is_long = (F.col("mix_blocks") > 1) & (F.col("size") > F.col("source_size") / BLOCK_ROWS)
    rate = F.when(F.col("mix_tilt").isNull(), 1.0).otherwise(_rate(F.col("mix_tilt"), F.col("size"), F.col("mix_mean"), most))
    dealt = (docs.join(broadcast_if_small(sources), F.expr("source <=> mix_source")).withColumn("mix_rate", rate)
             .withColumn("mix_block", F.when(is_long, -1).otherwise(F.pmod(F.xxhash64("doc_id", "size"), "mix_blocks")))
             .drop("mix_source", "mix_blocks", "mix_tilt", "mix_mean"))
    long = _with_copies(dealt.where("mix_block = -1").select("doc_id", "source", "size", "mix_block", "mix_rate", F.col("mix_rate").alias("rate")), most)
    taken = long.groupBy(F.col("source").alias("mix_long_source")).agg(
        F.sum((F.col("size") * F.col("rate")).cast(WORDS)).cast("double").alias("mix_long_due"), F.sum(F.col("size") * F.col("copies")).alias("mix_long_taken"))
    left = F.try_divide(F.col("target") - F.col("mix_long_taken"), F.col("target") - F.col("mix_long_due"))
    correction = F.greatest(F.lit(0.0), F.coalesce(F.when(F.col("mix_block") >= 0, left), F.lit(1.0)))
    return _with_copies(dealt.join(broadcast_if_small(taken), F.expr("source <=> mix_long_source"), "left")
                        .withColumn("mix_rate", F.col("mix_rate") * correction).drop("mix_long_source", "mix_long_due", "mix_long_taken"), most)
