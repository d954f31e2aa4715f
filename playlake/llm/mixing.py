"""Mixtures of sources by weight: each source gives its exact share of words, in random order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import scratch_root

WEIGHTS = (5, 2, 1)
_BLANK, _WORD = "[\\\\x20\\\\x09-\\\\x0D]", "[^\\\\x20\\\\x09-\\\\x0D]"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and ``\\x09-\\x0D``; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, total_share: float, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """``sizes(source, source_size, ...)``, one row for each source, with its ``target``.

    Sources in code-point order, null last, take the weights in turn and share ``total_share`` of
    all sizes by them. No target exceeds ``most_epochs`` times its source's size; what is left
    over goes to the others by weight, until all fit or every source is full.
    """
    # Water filling: sources fill up in the order of size over weight, so running sums show
    # which of them are full at the level that uses up the total.
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight.cast("double"))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    rows = rows.withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    # The first source that isn't full has the level of all that aren't.
    level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    return rows.withColumn("target", target).drop("weight", "limit", "level", "full")


def mix(
    docs: DataFrame, total_share: float = 1.5, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = 2, seed: int = 0
) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with what a mixture takes of every document.

    Adds ``size`` (words), ``source_size`` and ``target`` (see ``source_targets``), and
    ``taken``: words that the mixture takes, repeats counted. Each source gives all its documents
    as many times as its target allows, and then documents in the order of a random key, a hash of
    the doc_id, up to the exact budget; the one at the border gives its first words only. Null and
    empty texts have size 0 and give nothing. The same documents give the same mixture again.

    The random keys are cut into ranges, with the ranges' sums added up for each source, so that
    no task sorts a whole source. Documents with equal or no doc_ids are ordered by a hash of their
    text. Columns that are named like one of those added, or start with ``_mix_``, are replaced.
    """
    scratch_root(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "taken", *(c for c in docs.columns if c.startswith("_mix_")))
    ranges = max(1, math.isqrt(docs.count()))
    sized = docs.withColumns(
        {
            "size": word_count(F.col("text")),
            "_mix_text": F.xxhash64("text"),
            "_mix_group": F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")),
        }
    )
    sized = sized.withColumn("_mix_key", F.xxhash64(F.lit(seed), F.coalesce("doc_id", "_mix_text")))
    sized = sized.withColumn("_mix_range", F.floor(F.col("_mix_key") / F.lit(2.0**64 / ranges)))
    keys = ["_mix_group", "_mix_range"]

    sums = sized.groupBy("source", *keys).agg(F.sum("size").alias("sum"))
    by_source = Window.partitionBy("_mix_group")
    before = F.sum("sum").over(by_source.orderBy("_mix_range").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(
        "source", *keys, F.coalesce(before, F.lit(0)).alias("_mix_before"), F.sum("sum").over(by_source).alias("source_size")
    ).checkpoint()
    sizes = sums.groupBy("_mix_group").agg(F.first("source").alias("source"), F.first("source_size").alias("source_size"))
    targets = source_targets(sizes, total_share, weights, most_epochs).drop("source")
    parts = sums.drop("source", "source_size").join(targets, "_mix_group")

    within = Window.partitionBy(*keys).orderBy("_mix_key", "doc_id", "_mix_text")
    upto = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = sized.withColumn("_mix_upto", upto).join(parts, keys)
    size, target = F.col("size"), F.col("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    budget = F.round(target - epochs * F.col("source_size"))
    partly = F.greatest(F.lit(0), F.least(size, budget - F.col("_mix_before") - F.col("_mix_upto") + size))
    taken = (epochs * size + partly).cast("long").alias("taken")
    return rows.select(*docs.columns, "size", "source_size", "target", taken)


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mixture (see ``mix``), each as often as it takes them.

    A document at the border of its source's budget ends after the words that the mixture takes.
    Null and empty texts are never taken. Other columns come back as they are, whatever their names.
    """
    taken = mix(docs.select("doc_id", "text", "source", F.struct("*").dropFields("text").alias("row")), **options)
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rows = taken.select("*", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("_mix_copy", "_mix_none"))
    words = F.col("taken") - F.col("_mix_copy") * F.col("size")
    first_words = F.expr(f"regexp_extract(text, concat('^(?:{_BLANK}*+{_WORD}++){{', _mix_words, '}}+'), 0)")
    text = F.when(words >= F.col("size"), F.col("text")).otherwise(first_words)
    rows = rows.withColumn("_mix_words", words)
    return rows.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
