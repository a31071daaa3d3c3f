"""Cleaning of landed readings and operating logs.

All statistics (medians, quartiles, means) are computed as distributed
aggregations and applied back as literals, so the per-row work stays inside
generated code and nothing grows on the driver with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra import config
from telemetra.functions.columns import in_range, nan_to_null
from telemetra.operators.quantiles import exact_quantiles
from telemetra.workspace import cut_lineage

ARRIVAL_COLUMNS = ["received_at", "ingest_seq"]


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by null in double columns (all of them by default)."""
    cols = set(columns if columns is not None else _double_columns(df))
    return df.select(*[nan_to_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_redelivered(readings: DataFrame) -> DataFrame:
    """Keep the first arrival (smallest ingest_seq) of every group of redelivered copies.

    Copies agree on every column but ``received_at`` and ``ingest_seq``; nulls
    and NaNs compare equal.  The aggregation is partial on the map side, so a
    hot vehicle's copies collapse before the shuffle, and the shuffle key is the
    whole reading rather than the vehicle.
    """
    data = [c for c in readings.columns if c not in ARRIVAL_COLUMNS]
    # Two fixed-width aggregates, unlike one over a struct, let Spark aggregate by hashing instead of sorting.
    return readings.groupBy(*data).agg(
        F.min_by("received_at", "ingest_seq").alias("received_at"), F.min("ingest_seq").alias("ingest_seq")
    )


def series_readings(readings: DataFrame) -> DataFrame:
    """Readings ready for per-vehicle series work: copies removed, NaN read as null."""
    return nan_as_null(drop_redelivered(readings))


def median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the middle pair for even counts) of non-null values."""
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[c][0.5] for c in columns}


def impute_median(df: DataFrame, columns: Sequence[str] = config.READING_NUMERIC) -> tuple[DataFrame, dict]:
    """Fill nulls and NaNs with each column's table-wide median; integer columns truncate it.

    Returns the filled frame and the medians used.
    """
    clean = nan_as_null(df, [c for c in columns if c in _double_columns(df)])
    medians = median_values(clean, columns)
    types = dict(clean.dtypes)
    out = []
    for c in clean.columns:
        m = medians.get(c) if c in columns else None
        if c in columns and m is not None:
            fill = F.lit(m).cast(types[c]) if types[c] in ("int", "bigint") else F.lit(float(m))
            out.append(F.coalesce(F.col(c), fill).alias(c))
        else:
            out.append(F.col(c))
    return clean.select(*out), medians


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value (smallest on a tie), 'Unknown' if all null."""
    counts = (
        df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("value"))
                                     for c in columns])))
        .filter(F.col("value").isNotNull())
        .groupBy("col", "value")
        .count()
    )
    # one row per column: the top value by (count desc, value asc); a small aggregate
    modes = counts.groupBy("col").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("mode")
    )
    row = modes.select(F.map_from_entries(F.collect_list(F.struct("col", "mode"))).alias("m"))
    joined = df.crossJoin(F.broadcast(row))  # one row, always
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.coalesce(F.col(c), F.col("m")[c], F.lit("Unknown")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def iqr_fences(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5
) -> dict[str, tuple[float, float] | None]:
    """Exact Tukey fences ``[Q1 - f*IQR, Q3 + f*IQR]`` per column."""
    q = exact_quantiles(df, columns, [0.25, 0.75])
    fences = {}
    for c in columns:
        q1, q3 = q[c][0.25], q[c][0.75]
        if q1 is None:
            fences[c] = None
        else:
            iqr = q3 - q1
            fences[c] = (q1 - factor * iqr, q3 + factor * iqr)
    return fences


def cap_columns(df: DataFrame, fences: Mapping[str, tuple[float, float] | None]) -> DataFrame:
    """Cap values to their fences; nulls stay null and no row is dropped."""
    out = []
    for c in df.columns:
        f = fences.get(c)
        if f is None:
            out.append(F.col(c))
        else:
            v = F.col(c)
            out.append(F.when(v < f[0], F.lit(f[0])).when(v > f[1], F.lit(f[1])).otherwise(v).alias(c))
    return df.select(*out)


def cap_outliers_iqr(df: DataFrame, columns: Sequence[str] = config.IQR_COLUMNS, factor: float = 1.5) -> DataFrame:
    clean = nan_as_null(df, [c for c in columns if c in _double_columns(df)])
    return cap_columns(clean, iqr_fences(clean, columns, factor))


def filter_outliers_zscore(
    df: DataFrame, columns: Sequence[str] = config.READING_NUMERIC, threshold: float = 1.5
) -> DataFrame:
    """Drop rows with ``|z| >= threshold``, one column after another.

    Each column's mean and population std are taken over the rows the earlier
    columns kept; a null value is kept, and a column with zero or undefined
    spread removes nothing.  Returns rows with their original values (NaN kept).
    """
    # NaN becomes null in the working copies only; the output keeps the stored values
    work = df.select("*", *[nan_to_null(F.col(c).cast("double")).alias(f"_z_{c}") for c in columns])
    kept = work
    for c in columns:
        z = f"_z_{c}"
        stats = kept.agg(F.avg(z).alias("m"), F.stddev_pop(z).alias("s")).first()
        m, s = stats["m"], stats["s"]
        if s is None or s == 0 or m is None:
            continue
        kept = kept.filter(F.col(z).isNull() | (F.abs(F.col(z) - F.lit(m)) / F.lit(s) < threshold))
    return kept.select(*df.columns)


def filter_ranges(df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Keep rows whose checked columns all lie in their inclusive ranges; null or NaN fails.

    ``ranges`` replaces the defaults per column; a side given as None is open.
    """
    rules = dict(config.VALID_RANGES)
    if ranges:
        rules.update(ranges)
    cond = F.lit(True)
    for c, (lo, hi) in rules.items():
        if c in df.columns:
            cond = cond & in_range(c, lo, hi)
    return df.filter(cond)


def validate_readings(df: DataFrame, checks: Sequence[str] = config.READING_CHECKS) -> DataFrame:
    """Per row ``is_valid`` and ``reason``: the first failing check's column, null when valid."""
    reason: Column | None = None
    for c in checks:
        lo, hi = config.VALID_RANGES[c]
        fail = ~in_range(c, lo, hi)
        reason = F.when(fail, F.lit(c)) if reason is None else reason.when(fail, F.lit(c))
    reason = reason.otherwise(F.lit(None).cast("string"))
    return df.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def clean_operational_logs(logs: DataFrame) -> DataFrame:
    """Drop rows without a timestamp, keep exact duplicates once, label null event types 'unknown'."""
    return (
        logs.filter(F.col("timestamp").isNotNull())
        .dropDuplicates()
        .withColumn("event_type", F.coalesce(F.col("event_type"), F.lit("unknown")))
    )


def clean_sensor_readings(
    readings: DataFrame, factor: float = 1.5, arrivals: bool = False
) -> tuple[DataFrame, list[tuple[str, int]], dict[str, int]]:
    """The full reading cleaning chain, returning rows, removals per step and imputed counts.

    Order: NaN to null and a default tire list; exact copies removed; medians
    imputed; non-rpm columns capped at Tukey fences; out-of-range rows dropped.
    With ``arrivals`` every row keeps the smallest ``ingest_seq`` of its copies.
    """
    data = readings.select(*config.READING_COLUMNS, *["ingest_seq"] * arrivals)
    coerced = nan_as_null(data).withColumn(
        "tire_pressure",
        F.coalesce(F.col("tire_pressure"), F.array(*[F.lit(v) for v in config.DEFAULT_TIRE_PRESSURE])),
    )
    # several statistics passes follow: materialise the distinct rows once in the checkpoint folder
    distinct = coerced.groupBy(*config.READING_COLUMNS).agg(F.min("ingest_seq").alias("ingest_seq")) if arrivals else coerced.dropDuplicates()
    deduped = cut_lineage(distinct)
    stats = deduped.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in config.READING_NUMERIC],
    )
    before = coerced.count()
    srow = stats.first()
    imputed, _ = impute_median(deduped, config.READING_NUMERIC)
    capped = cap_columns(imputed, iqr_fences(imputed, config.IQR_COLUMNS, factor))
    kept = filter_ranges(capped)
    after = kept.count()
    steps = [
        ("rows_before", before),
        ("duplicates_removed", before - srow["rows"]),
        ("out_of_range_removed", srow["rows"] - after),
        ("rows_after", after),
    ]
    imputed_counts = {c: srow[f"null_{c}"] for c in config.READING_NUMERIC}
    return kept, steps, imputed_counts
