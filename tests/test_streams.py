"""Streams over several micro-batches and a restart equal their batch definitions."""

import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetra.operators.readings import recent_by_arrival
from telemetra.sources.sensors import decode_sensor_payloads
from telemetra.streaming import jobs


def _land(spark, rows, schema, folder, parts):
    df = spark.createDataFrame(rows, schema)
    for i, chunk in enumerate(parts):
        df.filter(F.col("ingest_seq").between(*chunk)).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return df


def test_recent_buffer_across_batches_and_restart(spark):
    root = tempfile.mkdtemp(prefix="buffer-")
    src = os.path.join(root, "src")
    t0 = datetime(2025, 3, 1)
    # arrival order differs from time order on purpose (late readings)
    rows = [(("A" if i % 3 else "B"), t0 + timedelta(minutes=(i * 7) % 50), i) for i in range(1, 61)]
    schema = "vehicle_id string, timestamp timestamp_ntz, ingest_seq bigint"
    full = _land(spark, rows, schema, src, [(1, 20), (21, 45), (46, 60)])
    out = os.path.join(root, "out")
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(src)
        emitted = jobs.recent_buffer_stream(stream, size=7)
        jobs.run_available(emitted, os.path.join(out, "_cp"), jobs._batch_writer(out, lambda b: {"emitted": b}), "update")
    got = jobs.latest_buffers(spark.read.parquet(os.path.join(out, "emitted")))
    want = recent_by_arrival(full, 7, "buffer_pos")
    a = sorted((r["vehicle_id"], r["ingest_seq"], r["buffer_pos"]) for r in got.collect())
    b = sorted((r["vehicle_id"], r["ingest_seq"], r["buffer_pos"]) for r in want.collect())
    assert a == b


@pytest.mark.parametrize("clears_first", [True, False])
def test_clearing_one_vehicle_whatever_comes_first(spark, clears_first):
    root = tempfile.mkdtemp(prefix="clearing-")
    t0, minute = datetime(2025, 3, 1), timedelta(minutes=1)
    # made-up readings: received in order of ingest_seq, some with much older timestamps
    rows = [("ABC"[i % 3], t0 + (i - 30 * (i % 7 == 0)) * minute, i, t0 + i * minute) for i in range(1, 91)]
    clears = [("A", t0 + 40 * minute), ("A", t0 + 75 * minute), ("B", t0 + 500 * minute), ("unknown", t0), ("a", t0 + 500 * minute), ("C", None)]
    schemas = ["vehicle_id string, timestamp timestamp_ntz, ingest_seq bigint, received_at timestamp_ntz", "vehicle_id string, cleared_at timestamp_ntz"]
    parts = [(rows[60:], 0), (rows[:60], 0), (clears[1:], 1), (clears[:1], 1)]
    for kind in range(2):
        spark.createDataFrame([], schemas[kind]).coalesce(1).write.parquet(f"{root}/{kind}/none")
    for n, (part, kind) in enumerate(parts[::-1] if clears_first else parts):
        spark.createDataFrame(part, schemas[kind]).coalesce(1).write.parquet(f"{root}/{kind}/{n}")
        readings, commands = [spark.readStream.schema(schemas[k]).option("recursiveFileLookup", True).parquet(f"{root}/{k}") for k in range(2)]
        emitted = jobs.recent_buffer_stream(readings, 10, commands)
        jobs.run_available(emitted, f"{root}/_cp", jobs._batch_writer(root, lambda b: {"emitted": b}), "update")
    got = jobs.latest_buffers(spark.read.parquet(f"{root}/emitted")).collect()
    want = []
    for vehicle in "ABC":
        latest = sorted((r for r in rows if r[0] == vehicle), key=lambda r: -r[2])[:10]
        until = max((t for v, t in clears if v == vehicle and t), default=t0)
        want += [(vehicle, r[2], r[1], n) for n, r in enumerate((r for r in latest if r[3] > until), 1)]
    assert sorted(map(tuple, got)) == sorted(want) and {w[0] for w in want} == {"A", "C"}


def test_message_ingest_restart_has_no_duplicates(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(root, "messages")
    # made-up device messages for the test
    good = ('{"vehicle_id":"V-%d","timestamp":"2025-03-01 01:00:0%d","engine_temp":80,"vibration_level":2,'
            '"oil_pressure":40,"rpm":2000,"mileage":1,"battery_voltage":13,"brake_wear":20,'
            '"tire_pressure":[32,32,32,32],"ambient_temp":10,"load_weight":100}')
    rows = [(i, good % (i, i % 10) if i % 4 else '{"vehicle_id": "V-1"', datetime(2025, 3, 1)) for i in range(1, 13)]
    schema = "msg_offset bigint, payload string, received_at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    df.filter("msg_offset <= 6").coalesce(1).write.parquet(os.path.join(src, "a"))
    df.filter("msg_offset > 6").coalesce(1).write.parquet(os.path.join(src, "b"))
    out = os.path.join(root, "out")
    for _ in range(3):
        decoded = decode_sensor_payloads(
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src))
        jobs.run_available(decoded, os.path.join(out, "_cp"), jobs._batch_writer(out, lambda b: {
            "readings": b.filter(F.col("reason").isNull()).select(*jobs.READING_OUT),
            "quarantine": b.filter(F.col("reason").isNotNull()).select("msg_offset", "reason")}))
    readings = spark.read.parquet(os.path.join(out, "readings"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(r["msg_offset"] for r in readings.collect()) == [i for i in range(1, 13) if i % 4]
    assert sorted(r["msg_offset"] for r in quarantine.collect()) == [4, 8, 12]


def test_streamed_cycle_features_equal_the_batch_features(spark, small_dir):
    import math

    from telemetra import config
    from telemetra.operators import cycles as ops

    src = os.path.join(small_dir, "engine_cycles.parquet")
    schema = spark.read.parquet(src).schema
    out = tempfile.mkdtemp(prefix="cyclefeat-")
    stream = jobs.table_stream(spark, src, schema).filter(F.col("subset") == "test")
    jobs.run_available(jobs.cycle_feature_stream(stream), os.path.join(out, "_cp"),
                       jobs._batch_writer(out, lambda b: {"rows": b}))
    got = {(r["unit_number"], r["time_in_cycles"]): r for r in spark.read.parquet(os.path.join(out, "rows")).collect()}
    test = spark.read.parquet(src).filter(F.col("subset") == "test")
    want = ops.rolling_features(ops.drop_flat_sensors(test)).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[(w["unit_number"], w["time_in_cycles"])]
        for c in config.BASE_FEATURES:
            for s in ("mean", "std"):
                assert math.isclose(g[f"{c}_roll_{s}"], w[f"{c}_roll_{s}"], rel_tol=1e-9, abs_tol=1e-9)


def test_rows_of_many_vehicles_are_passed_on_before_they_pile_up():
    def batch(first):
        seq = range(first, first + 10)
        return pd.DataFrame({"vehicle_id": [f"v{n % 40}" for n in seq], "ingest_seq": seq, "cleared_at": pd.NaT})

    parts = list(jobs._newest(2, held_rows=20)(batch(n) for n in range(0, 200, 10)))
    assert len(parts) == 10 and max(map(len, parts)) == 20
    # one vehicle's rows are still reduced to its latest
    single = list(jobs._newest(2, held_rows=20)(batch(n).assign(vehicle_id="v") for n in range(0, 200, 10)))
    assert [sorted(p["ingest_seq"]) for p in single] == [[198, 199]]
