"""Forecasts of daily request volumes by exponential smoothing with a weekly season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.functions import dates

WEEK = 7


def volume_forecast(
    cleaned: DataFrame, block_days: int = 28, least_history: int = 56, level_gain: float = 0.2, season_gain: float = 0.1
) -> DataFrame:
    """Requests per issue category and day beside their forecast, for past blocks of days and the next one.

    Days are cut into blocks, counted back from the latest. Each block is
    forecast from all days before it and nothing later, so that past errors show
    what to expect of the next block, whose ``requests`` are null. Only daily
    counts are put into arrays, one per category.
    """
    day = F.unix_date(dates.civil_date("creation_timestamp")).alias("day")
    counts = cleaned.groupBy("issue_category", day).agg(F.count(F.lit(1)).alias("requests"))
    everywhere = Window.partitionBy(F.lit(0))  # one row per category
    series = counts.groupBy("issue_category").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "requests"))).alias("counts"), F.min("day").alias("first"), F.max("day").alias("last")
    ).withColumns({"first": F.min("first").over(everywhere), "last": F.max("last").over(everywhere)})
    daily = F.transform(F.sequence("first", "last"), lambda d: F.coalesce(F.try_element_at("counts", d), F.lit(0)))
    series = series.select("issue_category", "first", daily.alias("daily")).withColumn("days", F.size("daily"))
    starts = series.where(F.col("days") >= least_history).withColumn(
        "start", F.explode(F.sequence(F.col("days"), F.lit(least_history), F.lit(-block_days)))
    )

    def smooth(state, at):
        weekday = at % WEEK
        error = F.get("daily", at) - state["level"] - F.get(state["season"], weekday)
        season = F.transform(state["season"], lambda s, i: F.when(i == weekday, s + season_gain * error).otherwise(s))
        return F.struct((state["level"] + level_gain * error).alias("level"), season.alias("season"))

    first_week = F.slice("daily", 1, WEEK)
    level = F.aggregate(first_week, F.lit(0).cast("bigint"), lambda a, b: a + b) / F.lit(float(WEEK))
    begun = starts.withColumn("level", level)
    begun = begun.withColumn("state", F.struct("level", F.transform(first_week, lambda c: c - F.col("level")).alias("season")))
    fitted = begun.withColumn("state", F.aggregate(F.sequence(F.lit(WEEK), F.col("start") - 1), F.col("state"), smooth))
    ahead = fitted.withColumn("at", F.explode(F.sequence(F.col("start"), F.col("start") + block_days - 1)))
    predicted = F.col("state.level") + F.get("state.season", F.col("at") % WEEK)
    return ahead.select(
        "issue_category", F.date_from_unix_date(F.col("first") + F.col("at")).alias("day"),
        F.get("daily", F.col("at")).alias("requests"), F.greatest(predicted, F.lit(0.0)).alias("predicted_requests"),
    )
