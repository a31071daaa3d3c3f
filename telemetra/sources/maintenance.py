"""Workshop maintenance records from Parquet, CSV, JSON or a database, normalised one way.

Every reader ends in ``normalise_records``: rows missing a vehicle or a date
are set aside with a reason, defaults are applied, the parts text becomes a
list, and exact copies are kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import config
from telemetra.sources.blocks import json_records

RAW_SCHEMA = (
    "record_id string, vehicle_id string, date string, maintenance_type string, failure_type string, "
    "severity string, parts_replaced string, repair_cost string, downtime_hours string, technician_id string, "
    "workshop_id string, root_cause string, action_taken string, notes string, next_maintenance_date string"
)


def parse_parts_list(text: Column) -> Column:
    """Parts text to a list: a JSON array (single or double quotes) gives its elements;
    other non-blank text is split on commas and trimmed, empty pieces dropped; blank gives []."""
    trimmed = F.trim(text)
    as_json = F.from_json(trimmed, "array<string>", {"allowSingleQuotes": "true"})
    pieces = F.filter(F.transform(F.split(trimmed, ","), lambda p: F.trim(p)), lambda p: p != "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull() | (trimmed == ""), empty)
        .when(trimmed.startswith("[") & as_json.isNotNull(), as_json)
        .otherwise(pieces)
    )


def _parts(c: Column, dtype: str) -> Column:
    if dtype.startswith("array"):
        return F.coalesce(F.transform(c, lambda x: x.cast("string")), F.array().cast("array<string>"))
    return parse_parts_list(c.cast("string"))


def _ts(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return c.cast("timestamp_ntz")
    return F.coalesce(
        F.try_to_timestamp(c.cast("string"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(c.cast("string"), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(c.cast("string"), F.lit("yyyy-MM-dd")),
    ).cast("timestamp_ntz")


def _num(c: Column, dtype: str) -> Column:
    if dtype in ("double", "float", "int", "bigint") or dtype.startswith("decimal"):
        return c.cast("double")
    return c.cast("string").try_cast("double")


def normalise_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the history rules; returns ``(records, rejects)``.

    Absent columns read as null.  Rejected rows (null or blank vehicle, null
    date) carry a ``reason``.
    """
    types = dict(raw.dtypes)

    def col(name: str) -> tuple[Column, str]:
        if name in types:
            return F.col(name), types[name]
        return F.lit(None).cast("string"), "string"

    typed = []
    for name in config.MAINTENANCE_COLUMNS:
        c, t = col(name)
        if name in ("date", "next_maintenance_date"):
            typed.append(_ts(c, t).alias(name))
        elif name in ("repair_cost", "downtime_hours"):
            typed.append(_num(c, t).alias(name))
        elif name == "parts_replaced":
            typed.append(c.alias("_parts_raw") if t.startswith("array") else c.cast("string").alias("_parts_raw"))
        else:
            typed.append(c.cast("string").alias(name))
    df = raw.select(*typed)
    reason = (
        F.when(F.col("vehicle_id").isNull() | (F.trim("vehicle_id") == ""), F.lit("missing vehicle_id"))
        .when(F.col("date").isNull(), F.lit("missing date"))
    )
    flagged = df.withColumn("reason", reason)
    rejects = flagged.filter(F.col("reason").isNotNull())
    parts_type = types.get("parts_replaced", "string")
    good = (
        flagged.filter(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates()
        .select(
            *[
                (
                    F.when((F.col(n).isNull()) | (F.col(n) == ""), F.lit("unknown")).otherwise(F.col(n)).alias(n)
                    if n == "failure_type"
                    else F.coalesce(F.col(n), F.lit("low")).alias(n)
                    if n == "severity"
                    else F.coalesce(F.col(n), F.lit(0.0)).alias(n)
                    if n in ("repair_cost", "downtime_hours")
                    else _parts(F.col("_parts_raw"), parts_type).alias(n)
                    if n == "parts_replaced"
                    else F.col(n)
                )
                for n in config.MAINTENANCE_COLUMNS
            ]
        )
    )
    return good, rejects


def history_from_table(records: DataFrame) -> DataFrame:
    """The normalised history of a records table already in Spark."""
    return normalise_records(records)[0]


def read_maintenance_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from CSV exports with a header; every field read as text."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def read_maintenance_json(spark: SparkSession, path: str, layout: str = "auto") -> DataFrame:
    """Raw records from JSON exports: a top-level array, a ``{"records": [...]}`` envelope
    or JSON Lines.

    ``layout="lines"`` reads JSON Lines with Spark's own line reader.  ``"auto"`` takes all
    three forms, cutting the text between records, so that several tasks read one large file.
    """
    if layout == "lines":
        return spark.read.schema(RAW_SCHEMA).json(path)
    records = json_records(spark, path, "records")
    return records.select(F.from_json("record", f"struct<{_struct_fields(RAW_SCHEMA)}>").alias("_r")).select("_r.*")


def _struct_fields(schema: str) -> str:
    return ", ".join(f"{p.strip().split(' ')[0]}: {p.strip().split(' ')[1]}" for p in schema.split(","))


def read_maintenance_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Raw records from a SQL query, read in parallel ranges of a numeric column."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
