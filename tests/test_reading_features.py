"""Scoring rows and maintenance ages of readings, on small made-up series."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from telemetra.operators.readings import days_since_maintenance, latest_window_features, sensor_features


def at(day, hour=0):
    return datetime(2025, 3, day, hour)


def test_latest_window(spark):
    rows = [("a", at(i), i, float(i), None) for i in range(1, 13)] + [("b", at(1), 50, None, 5)]
    df = spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp_ntz, ingest_seq bigint, engine_temp double, rpm int")
    got = {r["vehicle_id"]: r for r in latest_window_features(df).collect()}
    assert got["a"]["last_ingest_seq"] == 12 and got["a"]["window_rows"] == 10 and got["a"]["engine_temp_roll_mean"] == 7.5
    assert got["a"]["engine_temp_roll_std"] == pytest.approx(3.0276503541) and got["a"]["rpm_roll_std"] is None
    assert got["b"]["engine_temp"] is None and got["b"]["engine_temp_roll_std"] == 0.0 and got["b"]["rpm"] == 5.0


def test_days_since_maintenance(spark):
    readings = spark.createDataFrame(
        [(1, "a", at(1)), (2, "a", at(5, 12)), (3, "a", at(5, 13)), (4, "a", at(7, 12)), (5, "A", at(9)), (5, "a", at(7, 12))],
        "ingest_seq bigint, vehicle_id string, timestamp timestamp_ntz",
    )
    history = spark.createDataFrame([("a", at(2)), ("a", at(5, 13)), ("a", at(5, 13)), ("a", at(20)), (None, at(1))], "vehicle_id string, date timestamp_ntz")
    got = sorted(tuple(r) for r in days_since_maintenance(readings, history).collect() if r["vehicle_id"] == "a")
    late = (at(5, 13), 1)
    assert [(r[0], r[2], r[3]) for r in got] == [(1, None, None), (2, at(2), 3), (3, at(5, 13), 0), (4, *late), (5, *late)]


def test_feature_table_matches_plain_rolling_statistics(spark, small_dir):
    from telemetra.operators import cleaning
    from telemetra.plans import fleet
    from telemetra.workspace import read_table

    clean = cleaning.clean_sensor_readings(read_table(spark, small_dir, "sensor_readings"), arrivals=True)[0].toPandas()
    clean = clean.sort_values(["vehicle_id", "timestamp", "ingest_seq"])
    by_vehicle = clean.groupby("vehicle_id", sort=False)
    clean["mean"] = by_vehicle["engine_temp"].transform(lambda x: x.rolling(10, min_periods=1).mean())
    clean["high"] = by_vehicle["rpm"].transform(lambda x: x.rolling(60, min_periods=1).max())
    clean["rate"] = by_vehicle["oil_pressure"].diff().fillna(0)
    got = fleet.sensor_feature_build(spark, small_dir).toPandas()
    assert len(got) == len(clean)
    names = {"mean": "engine_temp_rolling_mean_10", "high": "rpm_rolling_max_60", "rate": "oil_pressure_roc"}
    keys = ["vehicle_id", "timestamp", "engine_temp", "rpm", "oil_pressure", "mileage"]
    both = [f.sort_values([*keys, *c]) for f, c in ((clean, list(names)), (got, list(names.values())))]
    for plain, name in names.items():
        assert abs(both[0][plain].to_numpy() - both[1][name].to_numpy()).max() < 1e-6


def test_features_are_not_shuffled_once_computed(spark):
    rows = [("a", at(1, i), i, float(i), None if i == 2 else i, [30.0, None], "x") for i in range(5)]
    clean = spark.createDataFrame(
        rows, "vehicle_id string, timestamp timestamp_ntz, ingest_seq bigint, engine_temp double, rpm int, tire_pressure array<double>, note string"
    )
    for c in ("vibration_level", "oil_pressure", "battery_voltage", "brake_wear", "load_weight"):
        clean = clean.withColumn(c, F.col("engine_temp"))
    found = sensor_features(clean)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("FlatMapGroups")]
    assert found.orderBy("ingest_seq").select(clean.columns).collect() == clean.orderBy("ingest_seq").collect()
    assert [r["rpm_roc"] for r in found.orderBy("ingest_seq").collect()] == [0, 1, 0, 0, 1]
