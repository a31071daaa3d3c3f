"""Fleet telemetry jobs over readings, operating logs and maintenance records.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs whose
purpose includes landing a table write it below the session's checkpoint
folder and return the table as read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import config
from telemetra.functions.sensors import interaction_columns, time_feature_columns, tire_columns
from telemetra.operators import cleaning, forecast, history, quality, readings as rd, scaling
from telemetra.sources.maintenance import normalise_records
from telemetra.workspace import read_table, run_path

READING_OUT = ["ingest_seq", *config.READING_COLUMNS]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with redelivered copies removed and NaN read as null."""
    return cleaning.series_readings(_readings(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_records(read_table(spark, data_dir, "maintenance_records"))[0]


def _clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_operational_logs(read_table(spark, data_dir, "operational_logs"))


# ---------------------------------------------------------------- cleaning and quality

def drop_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_redelivered(_readings(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    filled, _ = cleaning.impute_median(_readings(spark, data_dir), config.READING_NUMERIC)
    return filled.select("ingest_seq", *config.READING_NUMERIC)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "maintenance_records")
    return cleaning.impute_mode(records, ["severity", "failure_type", "workshop_id"]).select(
        "record_id", "severity", "failure_type", "workshop_id"
    )


def cap_outliers_iqr(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    capped = cleaning.cap_outliers_iqr(_readings(spark, data_dir), config.IQR_COLUMNS, factor)
    return capped.select("ingest_seq", *config.IQR_COLUMNS)


def approx_outlier_caps(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Sketch quartiles and fences per column in one pass (rank error at most n/10000)."""
    from telemetra.operators.quantiles import approx_quantiles

    clean = cleaning.nan_as_null(_readings(spark, data_dir), config.IQR_COLUMNS)
    q = approx_quantiles(clean, config.IQR_COLUMNS, [0.25, 0.75])
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(
        "column_name", "n", q1.alias("q1"), q3.alias("q3"),
        (q1 - factor * (q3 - q1)).alias("lower"), (q3 + factor * (q3 - q1)).alias("upper"),
    )


def filter_outliers_zscore(spark: SparkSession, data_dir: str, threshold: float = 1.5) -> DataFrame:
    kept = cleaning.filter_outliers_zscore(_readings(spark, data_dir), config.READING_NUMERIC, threshold)
    return kept.select(*READING_OUT)


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_ranges(_readings(spark, data_dir)).select(*READING_OUT)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_readings(_readings(spark, data_dir)).select("ingest_seq", "vehicle_id", "is_valid", "reason")


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_nulls(_readings(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ranges(_readings(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(
        [
            ("sensor_readings", _readings(spark, data_dir), ["vehicle_id", "timestamp"]),
            ("maintenance_records", read_table(spark, data_dir, "maintenance_records"), ["record_id"]),
            ("asset_registry_changes", read_table(spark, data_dir, "asset_registry_changes"), ["change_id"]),
        ]
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check; the summary (total, passed, failed, pass rate) is written beside it."""
    checks, summary = quality.validation_report(_readings(spark, data_dir))
    summary.write.json(run_path(spark, "validation_summary"))
    return checks


def clean_operational_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_logs(spark, data_dir).select(*config.LOG_COLUMNS)


def sensor_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings, write the cleaned table and its step report, return the table."""
    kept, steps, imputed = cleaning.clean_sensor_readings(_readings(spark, data_dir))
    path = run_path(spark, "clean_readings")
    kept.write.parquet(f"{path}/readings")
    report = [(name, int(v)) for name, v in steps] + [(f"imputed_{c}", int(v)) for c, v in imputed.items()]
    spark.createDataFrame(report, "step string, rows bigint").coalesce(1).write.json(f"{path}/report")
    return spark.read.parquet(f"{path}/readings").select(*config.READING_COLUMNS)


def maintenance_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise workshop records, quarantine rejects, write the history table."""
    good, rejects = normalise_records(read_table(spark, data_dir, "maintenance_records"))
    path = run_path(spark, "maintenance_history")
    good.write.parquet(f"{path}/history")
    rejects.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/history").select(*config.MAINTENANCE_COLUMNS)


# ---------------------------------------------------------------- per-reading features

def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).select("ingest_seq", *time_feature_columns())


def sensor_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).select("ingest_seq", *interaction_columns())


def tire_pressure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).select("ingest_seq", *tire_columns())


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rd.rate_of_change(_series(spark, data_dir))
    return out.select("ingest_seq", *[f"{c}_{k}" for c in config.ROC_SENSORS for k in ("roc", "acceleration")])


def rolling_shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rd.rolling_shape_stats(_series(spark, data_dir))
    return out.select(
        "ingest_seq",
        *[f"{c}_{k}_{n}" for c in config.SHAPE_SENSORS for n in config.ROLLING_SIZES for k in ("skew", "kurt")],
    )


def zscore_anomaly_labels(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    out = rd.zscore_anomaly_labels(_series(spark, data_dir), threshold=threshold)
    return out.select("ingest_seq", "max_z", "is_anomaly", "anomaly_score")


def sensor_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with calendar, rolling, rate, interaction, tire and shape features.

    Equal timestamps of one vehicle are in order of first arrival.
    """
    kept, _, _ = cleaning.clean_sensor_readings(_readings(spark, data_dir), arrivals=True)
    path = run_path(spark, "sensor_features")
    kept.write.parquet(f"{path}/clean")
    # The features are ten times as large as the readings; whoever asks for them decides where to store them.
    return rd.sensor_features(spark.read.parquet(f"{path}/clean")).drop("ingest_seq")


def operational_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    out = history.operational_features(_clean_logs(spark, data_dir))
    return out.select(
        *config.LOG_COLUMNS, "log_date", *[f"event_count_{t}" for t in config.EVENT_TYPES],
        "avg_speed", "max_speed", "min_speed", "speed_std", "total_duration", "fuel_efficiency",
    )


def maintenance_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    out = history.maintenance_features(_history(spark, data_dir))
    return out.select(
        *config.MAINTENANCE_COLUMNS, "days_since_last_maintenance", "maintenance_count",
        "avg_days_between_maintenance", "cumulative_repair_cost", "avg_repair_cost", "cost_trend",
        *[f"failure_{t}_count" for t in config.FAILURE_TYPES], "had_critical_failure",
    )


# ---------------------------------------------------------------- summaries and lookups

def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.trip_summary(_clean_logs(spark, data_dir))


def usage_statistics(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 6, 1), days: int = 30) -> DataFrame:
    return history.usage_statistics(_clean_logs(spark, data_dir), as_of, days)


def asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.asset_history(_history(spark, data_dir))


def failure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.failure_timeline(_history(spark, data_dir))


def next_maintenance_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.next_maintenance_date(_history(spark, data_dir))


def failure_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.failure_probability(_history(spark, data_dir))


def common_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.common_failures(_history(spark, data_dir))


def daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.daily_mileage(_readings(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_summary(
        [
            ("sensor_readings", _readings(spark, data_dir), "timestamp"),
            ("operational_logs", read_table(spark, data_dir, "operational_logs"), "timestamp"),
            ("maintenance_records", read_table(spark, data_dir, "maintenance_records"), "date"),
        ]
    )


def common_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    sensors = _readings(spark, data_dir).select("vehicle_id")
    records = _history(spark, data_dir).select("vehicle_id")
    return sensors.intersect(records).filter(F.col("vehicle_id").isNotNull())


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("reading_count"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )


def slice_by_time(
    spark: SparkSession,
    data_dir: str,
    vehicle_id: str = "VEH-0000042",
    start: datetime | None = datetime(2025, 4, 1),
    end: datetime | None = datetime(2025, 4, 30, 23, 59, 59),
) -> DataFrame:
    """One vehicle's logs between optional inclusive bounds; the records slice is the second output."""
    logs, records = history.slice_by_time(
        read_table(spark, data_dir, "operational_logs"), read_table(spark, data_dir, "maintenance_records"),
        vehicle_id, start, end,
    )
    records.write.parquet(run_path(spark, "maintenance_slice"))
    return logs.select(*config.LOG_COLUMNS)


def label_calendar_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    out = history.label_calendar_rul(_series(spark, data_dir), _history(spark, data_dir))
    return out.select("ingest_seq", "vehicle_id", "next_failure_date", "rul_days", "rul_category")


def failure_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.failure_training_set(_series(spark, data_dir), _history(spark, data_dir))


def split_ordered(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    return history.split_ordered(_series(spark, data_dir), fraction).select("ingest_seq", "split")


def recent_readings(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    return rd.recent_by_arrival(_readings(spark, data_dir), count).select("vehicle_id", "ingest_seq", "timestamp", "recent_pos")


def page_readings(
    spark: SparkSession, data_dir: str, vehicle_id: str = "VEH-0000042", offset: int = 200, limit: int = 100
) -> DataFrame:
    page = rd.page_by_arrival(_readings(spark, data_dir), vehicle_id, offset, limit)
    return page.select("ingest_seq", "position", "timestamp", "total_count")


def latest_sequence(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    return rd.latest_sequence(_series(spark, data_dir), length)


def sliding_sequences(spark: SparkSession, data_dir: str, length: int = 10, stride: int = 5) -> DataFrame:
    return rd.sliding_sequences(_series(spark, data_dir), length, stride)


def scale_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise sliding windows per feature position; the statistics are stored as a table."""
    from telemetra.operators.features import apply_sequence_scaling, fit_sequence_scaling

    windows = rd.sliding_sequences(_series(spark, data_dir)).cache()
    stats = fit_sequence_scaling(windows, len(config.SEQUENCE_FEATURES))
    spark.createDataFrame(
        [(f, i, m, s) for i, (f, (m, s)) in enumerate(zip(config.SEQUENCE_FEATURES, stats))],
        "feature string, position int, mean double, std double",
    ).coalesce(1).write.parquet(run_path(spark, "sequence_scaling"))
    return apply_sequence_scaling(windows, stats).select("vehicle_id", "end_row", "sequence")


# ---------------------------------------------------------------- encoders on operating logs

def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "operational_logs")
    cols = ["weather_condition", "road_condition"]
    cats = scaling.fit_categories(logs, cols)
    cats.coalesce(1).write.parquet(run_path(spark, "onehot_categories"))
    return scaling.apply_onehot(logs.select("vehicle_id", "timestamp", *cols), cats, cols)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "operational_logs")
    codes = scaling.fit_label_codes(logs, "event_type")
    return scaling.apply_label_codes(logs.select("vehicle_id", "event_type"), codes, "event_type")


def encode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "operational_logs")
    path = run_path(spark, "driver_frequencies")
    scaling.fit_frequencies(logs, "driver_id").write.parquet(path)
    return scaling.apply_frequencies(logs.select("vehicle_id", "driver_id"), spark.read.parquet(path), "driver_id")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after reading cleaning, rows removed per step and values imputed per column."""
    _, steps, imputed = cleaning.clean_sensor_readings(_readings(spark, data_dir))
    rows = [(name, int(v)) for name, v in steps] + [(f"imputed_{c}", int(v)) for c, v in imputed.items()]
    return spark.createDataFrame(rows, "step string, rows bigint")


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one scaling-and-encoding transform on the operating logs, store it, reload it and apply it.

    Identifiers and the time are kept as they are; the nested location is not a feature.
    """
    logs = read_table(spark, data_dir, "operational_logs").drop("location")
    keep = ["vehicle_id", "timestamp"]
    tables = scaling.fit_preprocessing(logs, ["event_type", "weather_condition", "road_condition"], exclude=keep)
    path = scaling.save_preprocessing(tables, run_path(spark, "preprocessing"))
    return scaling.apply_preprocessing(logs, scaling.load_preprocessing(spark, path))


def latest_window_features(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Each vehicle's last reading with the mean and spread of its last ten, as scoring input."""
    return rd.latest_window_features(_series(spark, data_dir), window)


def days_since_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole days from each reading back to its vehicle's last maintenance."""
    return rd.days_since_maintenance(_readings(spark, data_dir), _history(spark, data_dir))


def vehicle_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's condition, use and history up to every day it reported, and whether it fails in the next 30 days."""
    logs = cleaning.nan_as_null(_clean_logs(spark, data_dir))
    return forecast.vehicle_day_features(_series(spark, data_dir), logs, _history(spark, data_dir))
