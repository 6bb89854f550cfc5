"""Mixing sources to target weights by weighted sampling without replacement.

Sources get token budgets in proportion to their weights.  A budget is spent
in complete passes over the source first, and the rest on a weighted sample:
every document draws an exponential key whose rate is its quality weight, and
the documents with the smallest keys are taken until the budget is reached.
The draws are hashes, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.ordered import range_segments


def n_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit("([^ \\x09-\\x0D]+)"), F.lit(1))),
                      F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Default quality weight, from 0.2 to 1: the share of letters and spaces, squared."""
    rest = F.try_divide(F.length(F.regexp_replace(text, "[\\p{L} ]+", "")), F.length(text))
    return F.greatest(F.lit(0.2), F.pow(1 - F.coalesce(rest, F.lit(0.0)), F.lit(2.0)))


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3),
                   max_epochs: int = 3) -> dict[str | None, float]:
    """Token budget of each source, from the number of its tokens.

    Sources in code point order, NULL last, take the weights in turn and share
    the sum of all sizes.  A budget ends at ``max_epochs`` times the source's
    size; what it leaves goes to the others by weight.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + (
        [None] if None in sizes else [])
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, total = set(names), float(sum(sizes.values()))
    while left:
        share = (total - sum(targets.values())) / sum(weight[s] for s in left)
        full = {s for s in left if share * weight[s] >= max_epochs * sizes[s]}
        targets |= ({s: float(max_epochs * sizes[s]) for s in full} if full
                    else {s: share * weight[s] for s in left})
        left = left - full if full else set()
    return targets


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3,
                quality: Column | None = None, seed: int = 7) -> DataFrame:
    """How often every row is taken: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words), ``copies`` and ``taken`` (words).

    ``quality`` is a positive weight for each document.  The sample ends with
    the document whose middle passes the budget, so a source misses its target
    by half a document at most.  Documents without words are never part of a
    sample.  Repeated rows are drawn together but taken one by one.  The number of sources must
    be small enough for the driver; their names and sizes alone go there.
    """
    spark = documents.sparkSession
    weight = quality_weight(F.col("text")) if quality is None else quality
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = documents.select("doc_id", "source", n_words(F.col("text")).alias("size"),
                            (-F.log(uniform) / weight).alias("_key")).checkpoint()
    sizes = {r["source"]: r["size"]
             for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, max_epochs)
    plan = spark.createDataFrame(
        [(name, sizes[name], targets[name]) for name in sizes],
        "_name string, source_size long, target double")
    same = F.col("source").eqNullSafe(F.col("_name"))
    # Even ranges of keys: a source's ranges are summed first, then each is sorted by itself.
    rows = range_segments(rows, ["source", "_key", "doc_id"], seg_col="_range").checkpoint()
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    before = ranges.select(
        F.col("source").alias("_source"), F.col("_range").alias("_at"),
        (F.sum("_sum").over(Window.partitionBy("source").orderBy("_range")) - F.col("_sum"))
        .alias("_before"))
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("_upto", F.sum("size").over(within))
              .join(before, F.col("source").eqNullSafe(F.col("_source"))
                    & (F.col("_range") == F.col("_at")))
              .join(F.broadcast(plan), same))
    epochs = F.when(F.col("source_size") > 0, F.least(
        F.lit(max_epochs), F.floor(F.col("target") / F.col("source_size")))).otherwise(0)
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    more = (F.col("size") > 0) & (F.col("epochs") < max_epochs) & (
        middle <= F.col("target") - F.col("epochs") * F.col("source_size"))
    return (placed.withColumn("epochs", epochs.cast("long"))
            .withColumn("copies", F.col("epochs") + more.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
