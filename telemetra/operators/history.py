"""Maintenance history and operating-log summaries per vehicle.

All summaries are group-bys with partial aggregation; ordered statistics use
``max_by``/``min_by`` or a window per vehicle over its (few) maintenance rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra import config
from telemetra.functions.columns import add_fractional_days, ntz_literal, rul_category, whole_days
from telemetra.operators import series



def is_failure():
    """A record is a failure unless its type is 'unknown' (null or empty in the source)."""
    return F.col("failure_type") != "unknown"


def _gaps(history: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each record with the whole days since the vehicle's previous record (date order).

    The previous record comes from a chunked series with a one-row halo, so a
    vehicle's history is not gathered into one task.
    """
    numbered = series.number_rows(history, ["vehicle_id"], ["date", "record_id"], F.date_trunc("month", "date"), "_row")
    rows = series.with_chunks(numbered, "_row", 1, chunk_rows)
    w = series.chunk_window(["vehicle_id"], "_row")
    with_gap = rows.withColumn("_gap", whole_days(F.lag("date").over(w), F.col("date")))
    return series.drop_halo(with_gap).drop("_row")


def asset_history(history: DataFrame) -> DataFrame:
    """Count, total cost and downtime, last date and mean whole-day gap (0 with one record)."""
    return _gaps(history).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("repair_cost").alias("total_cost"),
        F.sum("downtime_hours").alias("total_downtime"),
        F.max("date").alias("last_date"),
        F.coalesce(F.avg("_gap"), F.lit(0.0)).alias("avg_gap_days"),
    )


def next_maintenance_date(history: DataFrame) -> DataFrame:
    """Last date plus the mean gap in fractional days; null when that gap is 0."""
    h = asset_history(history)
    return h.select(
        "vehicle_id",
        "last_date",
        "avg_gap_days",
        F.when(F.col("avg_gap_days") != 0, add_fractional_days("last_date", "avg_gap_days")).alias("next_date"),
    )


def failure_timeline(history: DataFrame) -> DataFrame:
    """Date-ordered (date, failure_type, severity, repair_cost) of each vehicle's failures."""
    f = history.filter(is_failure())
    return f.groupBy("vehicle_id").agg(
        F.transform(
            F.sort_array(
                F.collect_list(F.struct("date", "record_id", "failure_type", "severity", "repair_cost"))
            ),
            lambda e: F.struct(
                e["date"].alias("date"),
                e["failure_type"].alias("failure_type"),
                e["severity"].alias("severity"),
                e["repair_cost"].alias("repair_cost"),
            ),
        ).alias("failures")
    )


def failure_probability(history: DataFrame, failure_types=config.FAILURE_TYPES) -> DataFrame:
    """Share of each known failure type among a vehicle's failures (0 without failures)."""
    per = history.groupBy("vehicle_id").agg(
        F.count_if(is_failure()).alias("_all"),
        *[F.count_if(F.col("failure_type") == t).alias(f"_n_{t}") for t in failure_types],
    )
    return per.select(
        "vehicle_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("failure_type"),
                        F.when(F.col("_all") > 0, F.col(f"_n_{t}") / F.col("_all"))
                        .otherwise(F.lit(0.0))
                        .alias("probability"),
                    )
                    for t in failure_types
                ]
            )
        ),
    )


def common_failures(history: DataFrame, top: int = 5) -> DataFrame:
    """Each vehicle's most frequent failure types; ties by earliest failure, then name."""
    counts = history.filter(is_failure()).groupBy("vehicle_id", "failure_type").agg(
        F.count(F.lit(1)).alias("failure_count"), F.min("date").alias("_first")
    )
    w = Window.partitionBy("vehicle_id").orderBy(F.col("failure_count").desc(), "_first", "failure_type")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("vehicle_id", "rank", "failure_type", "failure_count")
    )


def maintenance_features(
    history: DataFrame, failure_types=config.FAILURE_TYPES, chunk_rows: int = series.DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Running gap, count, mean gap, cost and failure counts per record, plus the critical flag.

    Records are numbered per vehicle (date, record_id) and cut into chunks; a
    one-row halo gives each chunk its previous record, running sums inside a
    chunk are completed by the totals of earlier chunks (a prefix sum over the
    small per-chunk table), so no vehicle's history has to sit in one task.
    """
    key = ["vehicle_id"]
    numbered = series.number_rows(history, key, ["date", "record_id"], F.date_trunc("month", "date"), "_row")
    rows = series.with_chunks(numbered, "_row", 1, chunk_rows)
    w = series.chunk_window(key, "_row")
    gap = F.coalesce(whole_days(F.lag("date").over(w), F.col("date")), F.lit(0)).cast("bigint")
    prev_cost = F.lag("repair_cost").over(w)
    trend = (
        F.when(prev_cost.isNull(), F.lit(0.0))
        .when((prev_cost == 0) & (F.col("repair_cost") == 0), F.lit(0.0))
        .otherwise(F.try_divide(F.col("repair_cost"), prev_cost) - 1.0)
    )
    with_prev = rows.select("*", gap.alias("days_since_last_maintenance"), trend.alias("cost_trend"))
    own = series.drop_halo(with_prev)
    counted = {"_gap": F.col("days_since_last_maintenance").cast("double"), "_cost": F.col("repair_cost")}
    counted.update({f"_n_{t}": (F.col("failure_type") == t).cast("bigint") for t in failure_types})
    chunk = F.floor((F.col("_row") - 1) / chunk_rows)
    tagged = own.withColumn("_chunk", chunk).select("*", *[v.alias(k) for k, v in counted.items()])
    totals = tagged.groupBy("vehicle_id", "_chunk").agg(*[F.sum(k).alias(k) for k in counted])
    before = Window.partitionBy("vehicle_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        F.col("vehicle_id").alias("_v"), F.col("_chunk").alias("_c"),
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_carry{k}") for k in counted],
    )
    joined = tagged.join(carry, (F.col("vehicle_id") == F.col("_v")) & (F.col("_chunk") == F.col("_c")))
    running = Window.partitionBy("vehicle_id", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    total = {k: F.sum(k).over(running) + F.col(f"_carry{k}") for k in counted}
    critical = history.groupBy("vehicle_id").agg(
        F.max(F.when(F.col("severity") == "critical", 1).otherwise(0)).cast("int").alias("had_critical_failure")
    )
    out = joined.select(
        *history.columns,
        "days_since_last_maintenance",
        F.col("_row").cast("int").alias("maintenance_count"),
        (total["_gap"] / F.col("_row")).alias("avg_days_between_maintenance"),
        total["_cost"].alias("cumulative_repair_cost"),
        (total["_cost"] / F.col("_row")).alias("avg_repair_cost"),
        "cost_trend",
        *[total[f"_n_{t}"].cast("bigint").alias(f"failure_{t}_count") for t in failure_types],
    )
    return out.join(critical, "vehicle_id")


# ---------------------------------------------------------------- operating logs

def trip_summary(logs: DataFrame) -> DataFrame:
    """One trip per vehicle and Monday-start week, from its first to last timestamp."""
    week = F.date_trunc("week", F.col("timestamp"))
    w = Window.partitionBy("vehicle_id", "_week").orderBy("timestamp", F.col("speed").asc_nulls_first())
    prev = F.lag("speed").over(w)
    s = F.col("speed")
    rows = logs.withColumn("_week", week).withColumn(
        "_harsh",
        (s.isNotNull() & prev.isNotNull() & (s != 0) & (prev != 0) & (F.abs(s - prev) > 30)).cast("int"),
    )
    dist = F.coalesce(s * F.col("duration_seconds") / 3600.0, F.lit(0.0))
    agg = rows.groupBy("vehicle_id", "_week").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.sum(dist).alias("total_distance"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0.0)).alias("total_duration"),
        F.coalesce(F.max("speed"), F.lit(0.0)).alias("max_speed"),
        F.coalesce(F.sum("fuel_consumption"), F.lit(0.0)).alias("fuel_used"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "idle", F.col("duration_seconds"))), F.lit(0.0)).alias(
            "idle_time"
        ),
        F.count_if(s.isNotNull() & (s < 5) & (s != 0)).alias("stops_count"),
        F.coalesce(F.sum("_harsh"), F.lit(0)).cast("bigint").alias("harsh_events"),
        F.count_if(s == 0).alias("count_zero_speed"),
    )
    hours = F.col("total_duration") / 3600.0
    return agg.select(
        F.concat(F.lit("TRIP-"), F.col("vehicle_id"), F.lit("-"), F.date_format("start_time", "yyyyMMddHHmmss")).alias(
            "trip_id"
        ),
        "vehicle_id",
        "start_time",
        "end_time",
        "total_distance",
        "total_duration",
        F.when(F.col("total_duration") > 0, F.col("total_distance") / hours).otherwise(F.lit(0.0)).alias(
            "average_speed"
        ),
        "max_speed",
        "fuel_used",
        "idle_time",
        "stops_count",
        "harsh_events",
        "count_zero_speed",
        F.lit(0.0).alias("route_efficiency"),
    )


def usage_statistics(logs: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Distance, fuel, hours and event mix over ``[as_of - days, as_of]``."""
    start = as_of - timedelta(days=days)
    window = logs.filter(
        (F.col("timestamp") >= ntz_literal(start)) & (F.col("timestamp") <= ntz_literal(as_of))
    )
    dist = F.coalesce(F.col("speed") * F.col("duration_seconds") / 3600.0, F.lit(0.0))
    per_event = window.groupBy("vehicle_id", "event_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(dist).alias("_dist"),
        F.sum(F.coalesce(F.col("fuel_consumption"), F.lit(0.0))).alias("_fuel"),
        F.sum("duration_seconds").alias("_secs"),
    )
    return per_event.groupBy("vehicle_id").agg(
        F.lit(days).cast("int").alias("period_days"),
        F.sum("_dist").alias("total_distance_km"),
        F.sum("_fuel").alias("total_fuel_liters"),
        (F.sum("_secs") / 3600.0).alias("total_operating_hours"),
        (F.sum("_dist") / F.lit(float(days))).alias("average_daily_distance"),
        F.map_from_entries(F.collect_list(F.struct(F.col("event_type"), F.col("_n")))).alias("event_counts"),
        F.sum("_n").cast("bigint").alias("log_entries_count"),
    )


def operational_features(logs: DataFrame, event_types=config.EVENT_TYPES) -> DataFrame:
    """Per vehicle-day event counts and speed/duration statistics on every row, and fuel efficiency."""
    day = logs.withColumn("log_date", F.to_date("timestamp"))
    daily = day.groupBy("vehicle_id", "log_date").agg(
        *[F.count_if(F.col("event_type") == t).alias(f"event_count_{t}") for t in event_types],
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
        F.stddev_samp("speed").alias("speed_std"),
        F.sum("duration_seconds").alias("total_duration"),
    )
    joined = day.join(daily, ["vehicle_id", "log_date"], "left")
    return joined.withColumn("fuel_efficiency", F.try_divide(F.col("fuel_consumption"), F.col("speed") + 1.0))


def next_failure_dates(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each reading's earliest failure date of the same vehicle at or after its timestamp.

    Readings and failures form one timeline per vehicle.  Scanning it from the
    end with a running minimum gives the next failure; the scan runs per
    ``(vehicle, hour)`` bucket, and a small table of per-bucket minimums (a
    suffix minimum over later buckets) carries the answer across buckets, so
    no vehicle's readings meet in one task and no reading-by-failure pairs
    are formed.
    """
    fails = history.filter(is_failure()).select("vehicle_id", F.col("date").alias("_t"), F.lit(1).alias("_f"))
    reads = readings.select("vehicle_id", F.col("timestamp").alias("_t"), F.lit(0).alias("_f"), "ingest_seq")
    events = reads.unionByName(fails, allowMissingColumns=True).withColumn("_b", F.date_trunc("hour", "_t"))
    # descending scan: at equal times failures come first, so a failure at the reading's time counts
    inside = Window.partitionBy("vehicle_id", "_b").orderBy(F.col("_t").desc(), F.col("_f").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = events.withColumn("_local", F.min(F.when(F.col("_f") == 1, F.col("_t"))).over(inside))
    # one small row per (vehicle, hour) with readings or failures: the earliest failure of strictly later hours
    buckets = events.groupBy("vehicle_id", "_b").agg(F.min(F.when(F.col("_f") == 1, F.col("_t"))).alias("_m"))
    later = Window.partitionBy("vehicle_id").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nxt = buckets.select("vehicle_id", "_b", F.min("_m").over(later).alias("_after"))
    mine = local.filter(F.col("_f") == 0).join(nxt, ["vehicle_id", "_b"], "left")
    return mine.select("ingest_seq", F.coalesce("_local", "_after").alias("next_failure_date"))


def label_calendar_rul(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Days from each reading to its vehicle's next failure at or after it, and the category."""
    nxt = next_failure_dates(readings, history)
    out = readings.join(nxt, "ingest_seq")
    days = F.greatest(whole_days("timestamp", "next_failure_date"), F.lit(0)).cast("bigint")
    return out.withColumn("rul_days", days).withColumn("rul_category", rul_category(F.col("rul_days")))


def failure_training_set(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each maintenance record joined to its vehicle's mean sensor values (inner join)."""
    avgs = readings.groupBy("vehicle_id").agg(*[F.avg(c).alias(f"avg_{c}") for c in config.READING_NUMERIC])
    return history.select("record_id", "vehicle_id", "failure_type", "severity").join(avgs, "vehicle_id").select(
        "record_id", "vehicle_id", "failure_type", "severity", *config.AVG_FEATURES
    )


def split_ordered(readings: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The first ``floor(fraction * N)`` rows in (vehicle_id, timestamp, ingest_seq) order train.

    Positions come from per-vehicle row numbers plus each vehicle's offset (a
    prefix sum over the small table of vehicle sizes), never from one global
    window over all rows.
    """
    from telemetra.operators.readings import numbered

    rows = numbered(readings, "_row")
    sizes = readings.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    # ids with the same first characters share a bucket
    offsets = series.sums_before(sizes, "_n", "vehicle_id", F.substring("vehicle_id", 1, 9), "_off", "_total")
    pos = rows.join(offsets.drop("_n"), "vehicle_id").withColumn("_pos", F.col("_off") + F.col("_row"))
    return pos.withColumn(
        "split",
        F.when(F.col("_pos") <= F.floor(F.col("_total") * F.lit(fraction)), F.lit("train")).otherwise(
            F.lit("validation")
        ),
    ).drop("_row", "_off", "_total", "_pos")


def slice_by_time(
    logs: DataFrame,
    records: DataFrame,
    vehicle_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One vehicle's logs (by timestamp) and records (by date) within optional inclusive bounds.

    The filters are plain predicates, pushed down to the Parquet scans.
    """

    def cut(df: DataFrame, ts: str) -> DataFrame:
        cond = (F.col("vehicle_id") == vehicle_id) & F.col(ts).isNotNull()
        if start is not None:
            cond = cond & (F.col(ts) >= ntz_literal(start))
        if end is not None:
            cond = cond & (F.col(ts) <= ntz_literal(end))
        return df.filter(cond)

    return cut(logs, "timestamp"), cut(records, "date")
