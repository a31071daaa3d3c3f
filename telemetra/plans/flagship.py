"""The flagship job: each test engine's latest rolling state and urgency from its labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import config
from telemetra.functions.columns import clip, cycle_urgency
from telemetra.operators import cycles as ops
from telemetra.workspace import read_table


def engine_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test unit: its last cycle's 51 features, its true remaining life and urgency band."""
    c = read_table(spark, data_dir, "engine_cycles")
    test = ops.rolling_features(ops.drop_flat_sensors(c.filter(F.col("subset") == "test")))
    truth = ops.attach_rul_truth(c.filter(F.col("subset") == "test"), read_table(spark, data_dir, "engine_truth"))
    last = ops.last_rows(test).join(truth.select("unit_number", "rul"), "unit_number")
    clipped = clip(F.col("rul"), 0, config.RUL_CLIP)
    return last.select(
        "unit_number", "time_in_cycles", *config.MODEL_FEATURES, "rul",
        cycle_urgency(clipped).alias("urgency"),
    )
