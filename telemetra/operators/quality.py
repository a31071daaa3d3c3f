"""Data quality checks as one aggregation per table, reported in long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra import config


def _missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def check_nulls(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts in double columns)."""
    row = df.agg(*[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                           for i, c in enumerate(df.columns)]))
    )


def check_ranges(df: DataFrame, ranges=None) -> DataFrame:
    """Out-of-range counts per checked column; null and NaN pass."""
    rules = ranges or config.VALID_RANGES
    cols = [c for c in rules if c in df.columns]
    exprs = []
    for i, c in enumerate(cols):
        lo, hi = rules[c]
        v = F.col(c).cast("double")
        exprs.append(F.count_if(v.isNotNull() & ~F.isnan(v) & ((v < lo) | (v > hi))).alias(f"n{i}"))
    row = df.agg(*exprs)
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(float(rules[c][0])).alias("min_value"),
                                    F.lit(float(rules[c][1])).alias("max_value"), F.col(f"n{i}").alias("violations"))
                           for i, c in enumerate(cols)]))
    )


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows minus distinct key values (null counts as a value), as a one-row frame."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
    )


def check_unique(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    out = None
    for name, df, key in tables:
        part = duplicate_rows(df, key).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "duplicate_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def validation_report(df: DataFrame, required=config.READING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Checks with pass/fail and detail counts, and a one-row summary with the pass rate."""
    missing = [c for c in required if c not in df.columns]
    present = [c for c in required if c in df.columns]
    ranged = [c for c in config.VALID_RANGES if c in df.columns]
    exprs = [F.count(F.lit(1)).alias("_rows")]
    exprs += [F.count_if(_missing(df, c)).alias(f"_null_{c}") for c in present]
    for c in ranged:
        lo, hi = config.VALID_RANGES[c]
        v = F.col(c).cast("double")
        exprs.append(F.count_if(v.isNotNull() & ~F.isnan(v) & ((v < lo) | (v > hi))).alias(f"_rng_{c}"))
    row = df.agg(*exprs)
    dup = duplicate_rows(df, ["vehicle_id", "timestamp"]) if not missing else None
    checks = [
        F.struct(F.lit("schema").alias("check_name"), F.lit(len(missing) == 0).alias("passed"),
                 F.lit(len(missing)).cast("bigint").alias("detail_count")),
        F.struct(F.lit("not_empty").alias("check_name"), (F.col("_rows") > 0).alias("passed"),
                 F.col("_rows").cast("bigint").alias("detail_count")),
    ]
    checks += [F.struct(F.lit(f"nulls_{c}").alias("check_name"), (F.col(f"_null_{c}") == 0).alias("passed"),
                        F.col(f"_null_{c}").cast("bigint").alias("detail_count")) for c in present]
    checks += [F.struct(F.lit(f"range_{c}").alias("check_name"), (F.col(f"_rng_{c}") == 0).alias("passed"),
                        F.col(f"_rng_{c}").cast("bigint").alias("detail_count")) for c in ranged]
    if dup is not None:
        row = row.crossJoin(dup)
        checks.append(F.struct(F.lit("unique").alias("check_name"), (F.col("duplicate_rows") == 0).alias("passed"),
                               F.col("duplicate_rows").alias("detail_count")))
    result = row.select(F.inline(F.array(*checks)))
    summary = result.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if("passed").alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
    ).withColumn("pass_rate", F.when(F.col("total_checks") > 0, F.col("passed") / F.col("total_checks")).otherwise(0.0))
    return result, summary


def dataset_summary(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows, distinct vehicles, time span and distinct dates per table."""
    out = None
    for name, df, ts in tables:
        part = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("vehicle_id").alias("vehicle_count"),
            F.min(ts).alias("first_time"),
            F.max(ts).alias("last_time"),
            F.countDistinct(F.to_date(ts)).alias("days_covered"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
