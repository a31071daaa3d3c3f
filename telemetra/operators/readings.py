"""Per-vehicle reading series: rates, rolling statistics, windows and recency.

Series order is ``(timestamp, ingest_seq)`` within ``vehicle_id``.  Frame
windows run on chunks of each vehicle's series (see ``series``) so a vehicle
that dominates the table still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra import config
from telemetra.functions.sensors import interaction_columns, time_feature_columns, tire_columns
from telemetra.operators import series

KEY = ["vehicle_id"]
ORDER = ["timestamp", "ingest_seq"]
# rows per chunk handed to one vectorised task (plus a halo of the largest frame)
CHUNK_ROWS_VECTORISED = 100_000


def numbered(readings: DataFrame, name: str = "row_no") -> DataFrame:
    """Readings with their 1-based position in the vehicle's series."""
    return series.number_rows(readings, KEY, ORDER, series.day_bucket("timestamp"), name)


def rate_of_change(
    readings: DataFrame,
    sensors: Sequence[str] = config.ROC_SENSORS,
    chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``c_roc`` (row difference, 0 at the start or beside a null) and ``c_acceleration``."""
    rows = series.with_chunks(numbered(readings, "_row"), "_row", 2, chunk_rows)
    return series.drop_halo(rows.select("*", *roc_columns(sensors))).drop("_row")


def roc_columns(sensors: Sequence[str] = config.ROC_SENSORS) -> list:
    """Rate and acceleration columns over the chunk window (needs ``_row`` and a halo of 2)."""
    w = series.chunk_window(KEY, "_row")
    extra = []
    first = F.col("_row") == 1
    for c in sensors:
        v = F.col(c).cast("double")
        prev1 = F.lag(v, 1).over(w)
        prev2 = F.lag(v, 2).over(w)
        roc = F.when(first, F.lit(0.0)).otherwise(F.coalesce(v - prev1, F.lit(0.0)))
        prev_roc = F.when(F.col("_row") <= 2, F.lit(0.0)).otherwise(F.coalesce(prev1 - prev2, F.lit(0.0)))
        acc = F.when(first, F.lit(0.0)).otherwise(roc - prev_roc)
        extra += [roc.alias(f"{c}_roc"), acc.alias(f"{c}_acceleration")]
    return extra


def rolling_shape_stats(
    readings: DataFrame,
    sensors: Sequence[str] = config.SHAPE_SENSORS,
    sizes: Sequence[int] = config.ROLLING_SIZES,
    chunk_rows: int = CHUNK_ROWS_VECTORISED,
) -> DataFrame:
    """Bias-corrected rolling skewness and population excess kurtosis over the last n rows.

    Returns ``ingest_seq`` and the statistics; join back on ``ingest_seq`` for
    other columns.
    """
    return chunk_frame_stats(readings, shape=(sensors, sizes), chunk_rows=chunk_rows)



def rolling_stats(
    readings: DataFrame,
    sensors: Sequence[str] = config.ROLLING_SENSORS,
    sizes: Sequence[int] = config.ROLLING_SIZES,
    chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add rolling mean, sample std, min and max over the last n rows of each sensor."""
    rows = series.with_chunks(numbered(readings, "_row"), "_row", max(sizes) - 1, chunk_rows)
    return series.drop_halo(rows.select("*", *rolling_columns(sensors, sizes))).drop("_row")


def rolling_columns(sensors: Sequence[str] = config.ROLLING_SENSORS, sizes: Sequence[int] = config.ROLLING_SIZES) -> list:
    extra = []
    for c in sensors:
        for n in sizes:
            f = series.trailing(n, KEY, "_row")
            extra += [
                F.avg(c).over(f).alias(f"{c}_rolling_mean_{n}"),
                F.stddev_samp(c).over(f).alias(f"{c}_rolling_std_{n}"),
                F.min(c).over(f).alias(f"{c}_rolling_min_{n}"),
                F.max(c).over(f).alias(f"{c}_rolling_max_{n}"),
            ]
    return extra



def chunk_frame_stats(
    readings: DataFrame,
    shape: tuple[Sequence[str], Sequence[int]] | None = None,
    moments: tuple[Sequence[str], Sequence[int]] | None = None,
    chunk_rows: int = CHUNK_ROWS_VECTORISED,
    rates: Sequence[str] = (),
    keep: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Trailing-frame statistics per reading, computed chunk by chunk with NumPy, after the columns to ``keep``.

    Rows are numbered and chunked as for the window operators (each group is
    one vehicle's chunk of at most ``chunk_rows`` rows plus its halo), then
    every group is handed to ``applyInArrow`` once; the statistics of all
    sensors and frame sizes come out of one pass over the group.  Kept columns
    pass through it unchanged: the statistics are many times as wide as a
    reading, so joining them back would shuffle far more than the table holds.
    """
    from telemetra.operators import frames

    shape = shape or ((), ())
    moments = moments or ((), ())
    sizes = list(shape[1]) + list(moments[1]) + ([3] if rates else [])
    sensors = sorted(set(shape[0]) | set(moments[0]) | set(rates))
    rows = series.with_chunks(numbered(readings, "_row"), "_row", max(sizes) - 1, chunk_rows)
    cols = []
    for c in shape[0]:
        for n in shape[1]:
            cols += [f"{c}_skew_{n}", f"{c}_kurt_{n}"]
    for c in moments[0]:
        for n in moments[1]:
            cols += [f"{c}_rolling_{k}_{n}" for k in ("mean", "std", "min", "max")]
    for c in rates:
        cols += [f"{c}_roc", f"{c}_acceleration"]
    schema = T.StructType([*readings.select(*keep).schema.fields, *[T.StructField(c, T.DoubleType()) for c in cols]])

    def compute(table):
        import numpy as np
        import pyarrow as pa

        table = table.sort_by("_row")
        own = ~table["_series_halo"].to_numpy()
        kept = table.filter(pa.array(own))
        values = {c: table[f"_x_{c}"].to_numpy() for c in sensors}
        out = {}
        for c in shape[0]:
            for n in shape[1]:
                out[f"{c}_skew_{n}"], out[f"{c}_kurt_{n}"] = frames.shape_stats(values[c], n)
        for c in moments[0]:
            for n in moments[1]:
                for k, v in zip(("mean", "std", "min", "max"), frames.moment_stats(values[c], n)):
                    out[f"{c}_rolling_{k}_{n}"] = v
        row = table["_row"].to_numpy()
        for c in rates:
            x = values[c]
            prev1 = np.concatenate([[np.nan], x[:-1]])
            prev2 = np.concatenate([[np.nan, np.nan], x[:-2]])[: len(x)]
            roc = np.where(row == 1, 0.0, np.nan_to_num(x - prev1, nan=0.0))
            prev_roc = np.where(row <= 2, 0.0, np.nan_to_num(prev1 - prev2, nan=0.0))
            out[f"{c}_roc"] = roc
            out[f"{c}_acceleration"] = np.where(row == 1, 0.0, roc - prev_roc)
        # a missing statistic is null, not NaN
        found = [pa.array(out[c][own], pa.float64(), from_pandas=True) for c in cols]
        return pa.table([*[kept[f"_k{i}"] for i in range(len(keep))], *found], [*keep, *cols])

    inputs = rows.select(
        F.col("vehicle_id").alias("_vehicle"), "_series_chunk", "_series_halo", "_row",
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)], *[F.col(c).cast("double").alias(f"_x_{c}") for c in sensors],
    )
    return inputs.groupBy("_vehicle", "_series_chunk").applyInArrow(compute, schema)


def sensor_features(clean: DataFrame) -> DataFrame:
    """Cleaned readings with calendar, rolling, rate, interaction, tire and shape features.

    ``clean`` is a stored table with an ``ingest_seq``, which orders equal timestamps; the
    rolling, rate and shape statistics come from one chunked pass per vehicle series, which
    the readings pass through.
    """
    stats = chunk_frame_stats(
        clean,
        shape=(config.SHAPE_SENSORS, config.ROLLING_SIZES),
        moments=(config.ROLLING_SENSORS, config.ROLLING_SIZES),
        rates=config.ROC_SENSORS,
        keep=["ingest_seq", *[c for c in clean.columns if c != "ingest_seq"]],
    )
    return stats.select("*", *time_feature_columns(), *interaction_columns(), *tire_columns())


def daily_mileage(readings: DataFrame) -> DataFrame:
    """Last minus first mileage of each vehicle's day (order: timestamp, ingest_seq)."""
    ok = readings.filter(F.col("mileage").isNotNull() & ~F.isnan("mileage"))
    order = F.struct("timestamp", "ingest_seq")
    return ok.groupBy("vehicle_id", F.to_date("timestamp").alias("reading_date")).agg(
        (F.max_by("mileage", order) - F.min_by("mileage", order)).alias("daily_mileage"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def zscore_anomaly_labels(
    readings: DataFrame, sensors: Sequence[str] = config.ZSCORE_SENSORS, threshold: float = 3.0
) -> DataFrame:
    """``max_z`` over the sensors' table-wide z-scores (sample std + 1e-8), flag and score."""
    stats = readings.agg(
        *[F.avg(c).alias(f"m_{c}") for c in sensors], *[F.stddev_samp(c).alias(f"s_{c}") for c in sensors]
    ).first()
    zs = []
    for c in sensors:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            zs.append(F.lit(None).cast("double"))
            continue
        zs.append(F.abs(F.col(c) - F.lit(m)) / F.lit((s or 0.0) + 1e-8))
    max_z = F.greatest(*zs) if len(zs) > 1 else zs[0]
    return readings.withColumn("max_z", max_z).withColumn(
        "is_anomaly", F.when(F.col("max_z") > threshold, 1).otherwise(0).cast("int")
    ).withColumn("anomaly_score", F.col("max_z") / threshold)


def recent_by_arrival(readings: DataFrame, count: int = 100, name: str = "recent_pos") -> DataFrame:
    """Each vehicle's ``count`` latest arrivals (largest ingest_seq), newest at position 1.

    The limit is applied per map partition before the shuffle (group limit),
    so a hot vehicle sends at most ``count`` rows per partition.
    """
    if count > 1000:
        raise ValueError("at most 1000 recent readings are kept per vehicle")
    w = Window.partitionBy("vehicle_id").orderBy(F.col("ingest_seq").desc())
    return readings.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= count)


def page_by_arrival(readings: DataFrame, vehicle_id: str, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of a vehicle's readings in arrival order, with the vehicle's total count."""
    mine = readings.filter(F.col("vehicle_id") == vehicle_id)
    pos = series.number_rows(mine, KEY, ["ingest_seq"], series.block_bucket("ingest_seq", 1 << 20), "_pos")
    total = mine.agg(F.count(F.lit(1)).alias("total_count"))
    page = pos.filter((F.col("_pos") > offset) & (F.col("_pos") <= offset + limit))
    return page.crossJoin(F.broadcast(total)).withColumn("position", (F.col("_pos") - 1).cast("bigint")).drop("_pos")


def _steps(features: Sequence[str]):
    return F.array(*[F.col(c).cast("double") for c in features])


def latest_sequence(
    readings: DataFrame, length: int = 10, features: Sequence[str] = config.SEQUENCE_FEATURES
) -> DataFrame:
    """Each vehicle's last ``length`` readings, oldest first; shorter histories are skipped."""
    w = Window.partitionBy("vehicle_id").orderBy(F.col("timestamp").desc(), F.col("ingest_seq").desc())
    top = readings.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= length)
    grouped = top.groupBy("vehicle_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_r").alias("r"), _steps(features).alias("x"))), False).alias(
            "_s"
        ),
        F.min_by("ingest_seq", "_r").alias("last_ingest_seq"),
    )
    return grouped.filter(F.size("_s") == length).select(
        "vehicle_id", "last_ingest_seq", F.transform("_s", lambda e: e["x"]).alias("sequence")
    )


def sliding_sequences(
    readings: DataFrame,
    length: int = 10,
    stride: int = 5,
    features: Sequence[str] = config.SEQUENCE_FEATURES,
    keep: Sequence[str] = (),
    chunk_rows: int = CHUNK_ROWS_VECTORISED,
) -> DataFrame:
    """Full windows of ``length`` rows ending at rows r >= length with (r - length) % stride == 0.

    Windows are read off chunks of each vehicle's series, so a long series
    spreads across tasks and only the rows at a chunk's end are sent twice.
    Columns to ``keep`` have the values of the window's last row.
    """
    rows = numbered(readings, "_row").select("vehicle_id", "ingest_seq", "_row", *keep, _steps(features).alias("_x"))
    chunks = series.with_chunks(rows, "_row", length - 1, max(chunk_rows, length))
    w = series.chunk_window(KEY, "_row")
    earlier = [F.lag("_x", back).over(w) for back in range(length - 1, 0, -1)]
    windows = series.drop_halo(chunks.withColumn("sequence", F.array(*earlier, "_x")))
    return windows.filter((F.col("_row") >= length) & ((F.col("_row") - length) % stride == 0)).select(
        "vehicle_id", F.col("_row").alias("end_row"), F.col("ingest_seq").alias("end_ingest_seq"), *keep, "sequence"
    )


def latest_window_features(readings: DataFrame, window: int = 10) -> DataFrame:
    """One scoring row per vehicle: its last reading, and mean and sample deviation of its last ``window`` readings."""
    latest = Window.partitionBy("vehicle_id").orderBy(F.col("timestamp").desc(), F.col("ingest_seq").desc())
    recent = readings.withColumn("_pos", F.row_number().over(latest)).filter(F.col("_pos") <= window)
    columns = [c for c in config.READING_NUMERIC if c in readings.columns]

    def last(c: str) -> Column:
        return F.max(F.when(F.col("_pos") == 1, F.col(c)))

    def spread(c: str) -> Column:
        return F.when(F.count(F.lit(1)) == 1, F.lit(0.0)).when(F.count(c) > 1, F.stddev_samp(c))

    return recent.groupBy("vehicle_id").agg(
        last("ingest_seq").alias("last_ingest_seq"), last("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).cast("int").alias("window_rows"), *[last(c).cast("double").alias(c) for c in columns],
        *[f for c in columns for f in (F.avg(c).alias(f"{c}_roll_mean"), spread(c).alias(f"{c}_roll_std"))],
    )


def days_since_maintenance(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each reading's last maintenance date of the same vehicle, and the whole days since.

    Readings and maintenance dates meet per vehicle and day; a small table with one
    row per vehicle and day of maintenance carries earlier dates forward, so that no
    task holds all readings of one vehicle.
    """
    dates = history.filter("vehicle_id is not null and date is not null").select("vehicle_id", F.col("date").alias("at")).distinct()
    events = readings.select("vehicle_id", F.col("timestamp").alias("at"), "ingest_seq").unionByName(dates, allowMissingColumns=True)
    events = events.withColumns({"day": F.to_date("at"), "serviced": F.when(F.col("ingest_seq").isNull(), F.col("at"))})
    days = events.groupBy("vehicle_id", "day").agg(F.max("serviced").alias("last"))
    before = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("vehicle_id", "day", F.max("last").over(before).alias("earlier"))
    so_far = Window.partitionBy("vehicle_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("same_day", F.max("serviced").over(so_far)).filter("ingest_seq is not null")
    last = F.coalesce("same_day", "earlier")
    elapsed = F.timestamp_diff("MICROSECOND", last, F.col("at"))
    return placed.join(earlier, ["vehicle_id", "day"]).select(
        "ingest_seq", "vehicle_id", last.alias("last_maintenance_date"), F.floor(elapsed / 86_400_000_000).cast("bigint").alias("days_since_maintenance")
    )
