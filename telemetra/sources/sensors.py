"""Sensor readings from CSV exports and from raw JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import config
from telemetra.functions.columns import in_range, json_object, nan_to_null

#: How a number may be written in a payload, quoted or not.
NUMBER_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

NUMERIC = [c for c in config.READING_NUMERIC if c != "rpm"]
TIMESTAMP_PATTERNS = ["yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"]


def parse_timestamp(text: Column) -> Column:
    """ISO text with 'T' or a space and an optional fraction; an impossible date gives null."""
    t = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in TIMESTAMP_PATTERNS]).cast("timestamp_ntz")


def read_sensor_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reading exports with a header into the typed reading table; returns ``(rows, rejects)``.

    Every field is read as text and typed here: numbers (NaN as null), rpm as
    an int, the timestamp parsed, the tire list parsed from JSON or
    single-quoted text (unparseable text gives four 32.0 values, an empty
    field null).  Rows whose ingest_seq, vehicle_id or timestamp do not parse
    are rejected.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    tire_text = F.col("tire_pressure")
    tires = F.from_json(tire_text, "array<double>", {"allowSingleQuotes": "true"})
    default = F.array(*[F.lit(v) for v in config.DEFAULT_TIRE_PRESSURE])
    typed = raw.select(
        F.col("ingest_seq").try_cast("bigint").alias("ingest_seq"),
        F.col("vehicle_id"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        *[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in NUMERIC if c in ("engine_temp", "vibration_level", "oil_pressure")],
        F.col("rpm").try_cast("double").cast("int").alias("rpm"),
        *[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in ("mileage", "battery_voltage", "brake_wear")],
        F.when(tire_text.isNull() | (F.trim(tire_text) == ""), F.lit(None).cast("array<double>"))
        .when(tires.isNotNull(), tires).otherwise(default).alias("tire_pressure"),
        *[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in ("ambient_temp", "load_weight")],
        raw["timestamp"].alias("_ts_text"),
    )
    bad = F.col("ingest_seq").isNull() | F.col("vehicle_id").isNull() | F.col("timestamp").isNull()
    rejects = typed.filter(bad).select("ingest_seq", "vehicle_id", F.col("_ts_text").alias("timestamp_text"),
                                       F.lit("required field does not parse").alias("reason"))
    return typed.filter(~bad).drop("_ts_text"), rejects


PAYLOAD_KEYS = config.READING_COLUMNS


def decode_sensor_payloads(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode JSON reading payloads; adds the typed reading columns and ``reason`` (null when valid).

    All twelve keys must be present and non-null; numbers may arrive as
    numeric strings; rpm is truncated toward zero; the timestamp must be a
    real time; the tire list must be an array of numbers; six sensors are
    range-checked.  Works unchanged on a stream.
    """
    body = F.col(payload)
    obj = json_object(body, "map<string,string>")
    keys = F.map_keys(obj)
    tire_raw = F.try_element_at(obj, F.lit("tire_pressure"))
    tires = F.from_json(tire_raw, "array<double>")
    tire_ok = tires.isNotNull() & F.forall(
        F.from_json(tire_raw, "array<string>"), lambda s: s.try_cast("double").isNotNull()
    ) & F.trim(tire_raw).startswith("[")

    def num(k: str) -> Column:
        raw = F.try_element_at(obj, F.lit(k))
        return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))

    cols = {
        "vehicle_id": F.try_element_at(obj, F.lit("vehicle_id")),
        "timestamp": parse_timestamp(F.regexp_replace(F.try_element_at(obj, F.lit("timestamp")), r"(\.[0-9]{6})[0-9]+", "$1")),
        **{c: num(c) for c in config.READING_NUMERIC if c != "rpm"},
        "rpm": F.when(F.abs(num("rpm")) < 2147483648.0, num("rpm").cast("int")),
        "tire_pressure": F.when(tire_ok, tires),
    }
    present = F.forall(F.array(*[F.lit(k) for k in PAYLOAD_KEYS]), lambda k: F.array_contains(keys, k))
    decoded = messages.select("*", obj.alias("_obj"), *[v.alias(k) for k, v in cols.items()])
    reason = F.when(F.col("_obj").isNull(), F.lit("not a JSON object")).when(~present, F.lit("missing key"))
    for k in PAYLOAD_KEYS:
        raw_null = F.try_element_at(F.col("_obj"), F.lit(k)).isNull()
        reason = reason.when(raw_null, F.lit(f"null {k}"))
    for k in PAYLOAD_KEYS:
        reason = reason.when(F.col(k).isNull(), F.lit(f"invalid {k}"))
    for k in config.READING_CHECKS:
        lo, hi = config.VALID_RANGES[k]
        reason = reason.when(~in_range(k, lo, hi), F.lit(f"out of range {k}"))
    return decoded.withColumn("reason", reason).drop("_obj")
