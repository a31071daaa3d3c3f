"""A daily table for failure forecasts: what was known of a vehicle at the end of a day, and what came after.

Readings, logs and maintenance are first reduced to one row per vehicle and day, so
the series that follow have at most one row per day of a vehicle's life, however
many readings it sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra import config
from telemetra.operators.history import is_failure

HORIZON_DAYS = 30


def vehicle_day_features(readings: DataFrame, logs: DataFrame, history: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per vehicle and day with readings.

    All columns look back from the day, but for the label: whether the vehicle fails in the
    ``horizon`` days after it.  Where the maintenance history ends before the horizon
    and shows no failure, the future is unknown and the label is null.
    """
    key = ["vehicle_id", "day"]
    condition = readings.groupBy("vehicle_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"), *[F.avg(c).alias(f"avg_{c}") for c in config.READING_NUMERIC]
    )
    distance = F.coalesce(F.col("speed") * F.col("duration_seconds") / 3600.0, F.lit(0.0))
    use = logs.groupBy("vehicle_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("log_count"), F.sum(distance).alias("distance_km")
    )
    service = history.groupBy("vehicle_id", F.to_date("date").alias("day")).agg(
        F.count_if(is_failure()).alias("failures"), F.lit(True).alias("serviced")
    )
    last_day = history.agg(F.max(F.to_date("date")).alias("last_day"))

    days = condition.join(service, key, "full").withColumn("number", F.datediff("day", F.lit("1970-01-01").cast("date")))
    series = Window.partitionBy("vehicle_id").orderBy("number")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    known = days.withColumns({
        "last_service": F.max(F.when(F.col("serviced"), F.col("number"))).over(so_far),
        "failure_count": F.coalesce(F.sum("failures").over(so_far), F.lit(0)),
        "coming": F.coalesce(F.sum("failures").over(series.rangeBetween(1, horizon)), F.lit(0)),
    }).filter("reading_count is not null")
    covered = F.date_add("day", horizon) <= F.col("last_day")
    return known.join(use, key, "left").crossJoin(F.broadcast(last_day)).select(
        "vehicle_id", F.col("day").alias("reading_date"), "reading_count", *[f"avg_{c}" for c in config.READING_NUMERIC],
        F.coalesce("log_count", F.lit(0)).alias("log_count"), F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
        (F.col("number") - F.col("last_service")).cast("bigint").alias("days_since_last_maintenance"), "failure_count",
        F.when(F.col("coming") > 0, 1).when(covered, 0).alias(f"fails_within_{horizon}_days"),
    )
