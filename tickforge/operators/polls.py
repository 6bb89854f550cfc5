"""Which answers a poll of the ticker endpoint gets, and which coins stay without one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def succeeded() -> Column:
    """Status 200 and a body that is JSON."""
    return F.coalesce((F.col("status") == 200) & F.expr("try_parse_json(body) is not null"),
                      F.lit(False))


def recorded_answers(responses: DataFrame, coins: Sequence[str], retries: int) -> DataFrame:
    """The answers that the polls in ``responses`` get if the recorded ones answer them.

    Within a poll, the n-th fetch of a coin gets the n-th response recorded for
    it, by ``response_id``.  A coin is fetched again until it succeeds, at most
    ``retries`` times; later responses and those of other coins are never fetched.
    Adds ``attempt``, counted from 1.
    """
    fetches = Window.partitionBy("poll_id", "coin_id").orderBy("response_id")
    before = fetches.rowsBetween(Window.unboundedPreceding, -1)
    return (responses.where(F.col("coin_id").isin(list(coins)))
            .withColumn("_done", succeeded())
            .withColumns({"attempt": F.row_number().over(fetches),
                          "_over": F.coalesce(F.max("_done").over(before), F.lit(False))})
            .where(~F.col("_over") & (F.col("attempt") <= retries + 1))
            .drop("_done", "_over"))


def coins_without_answer(answers: DataFrame, coins: Sequence[str]) -> DataFrame:
    """Per poll, the coins that never succeeded, with their fetches and last status.

    ``attempts`` is 0 and ``status`` NULL where no answer came at all.
    """
    asked = answers.select("poll_id").distinct().select(
        "poll_id", F.explode(F.lit(list(coins)).cast("array<string>")).alias("coin_id"))
    got = answers.groupBy("poll_id", "coin_id").agg(
        F.max(succeeded()).alias("_done"), F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "response_id").alias("status"))
    return (asked.join(got, ["poll_id", "coin_id"], "left")
            .where(~F.coalesce("_done", F.lit(False)))
            .select("poll_id", "coin_id", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    "status"))
