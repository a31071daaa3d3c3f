"""Chunked series windows and exact quantiles against brute-force Python."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.operators import readings as rd
from telemetra.operators import series


def _readings(spark, n_hot=40, n_cold=7, seed=1):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    start = datetime(2025, 3, 1)
    for vid, n in (("VEH-HOT", n_hot), ("VEH-COLD", n_cold)):
        for i in range(n):
            seq += 1
            # repeated timestamps on purpose: order falls back to ingest_seq
            ts = start + timedelta(minutes=37 * (i // 2))
            temp = None if i % 11 == 5 else round(rnd.uniform(70, 110), 2)
            rows.append((vid, ts, temp, float(rnd.randint(1000, 3000)), seq))
    return spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp_ntz, engine_temp double, rpm double, ingest_seq bigint")


def test_row_numbers_follow_series_order(spark):
    df = _readings(spark)
    got = {r["ingest_seq"]: r["row_no"] for r in rd.numbered(df).collect()}
    for vid in ("VEH-HOT", "VEH-COLD"):
        rows = sorted((r for r in df.collect() if r["vehicle_id"] == vid), key=lambda r: (r["timestamp"], r["ingest_seq"]))
        assert [got[r["ingest_seq"]] for r in rows] == list(range(1, len(rows) + 1))


def test_small_chunks_give_the_same_rolling_shape(spark):
    df = _readings(spark)
    whole = rd.rolling_shape_stats(df, ["engine_temp"], [5], chunk_rows=10_000)
    chunked = rd.rolling_shape_stats(df, ["engine_temp"], [5], chunk_rows=6)
    a = whole.select("ingest_seq", "engine_temp_skew_5", "engine_temp_kurt_5").orderBy("ingest_seq").collect()
    b = chunked.select("ingest_seq", "engine_temp_skew_5", "engine_temp_kurt_5").orderBy("ingest_seq").collect()
    assert len(a) == len(b) == df.count()
    for x, y in zip(a, b):
        for c in ("engine_temp_skew_5", "engine_temp_kurt_5"):
            assert (x[c] is None and y[c] is None) or math.isclose(x[c], y[c], abs_tol=1e-9)


def _skew(vals):
    v = [x for x in vals if x is not None]
    m = len(v)
    if m < 3:
        return None
    mu = sum(v) / m
    m2 = sum((x - mu) ** 2 for x in v) / m
    if m2 == 0:
        return 0.0
    m3 = sum((x - mu) ** 3 for x in v) / m
    return m3 / m2 ** 1.5 * math.sqrt(m * (m - 1)) / (m - 2)


def _kurt(vals):
    if len(vals) <= 2:
        return 0.0
    if any(x is None for x in vals):
        return None
    mu = sum(vals) / len(vals)
    m2 = sum((x - mu) ** 2 for x in vals) / len(vals)
    if m2 == 0:
        return None
    m4 = sum((x - mu) ** 4 for x in vals) / len(vals)
    return m4 / m2 ** 2 - 3


def test_shape_stats_match_brute_force(spark):
    df = _readings(spark)
    got = {r["ingest_seq"]: r for r in rd.rolling_shape_stats(df, ["engine_temp"], [5], chunk_rows=8).collect()}
    for vid in ("VEH-HOT", "VEH-COLD"):
        rows = sorted((r for r in df.collect() if r["vehicle_id"] == vid), key=lambda r: (r["timestamp"], r["ingest_seq"]))
        for i, r in enumerate(rows):
            frame = [x["engine_temp"] for x in rows[max(0, i - 4): i + 1]]
            s, k = _skew(frame), _kurt(frame)
            g = got[r["ingest_seq"]]
            assert (s is None) == (g["engine_temp_skew_5"] is None)
            if s is not None:
                assert math.isclose(s, g["engine_temp_skew_5"], abs_tol=1e-6)
            assert (k is None) == (g["engine_temp_kurt_5"] is None)
            if k is not None:
                assert math.isclose(k, g["engine_temp_kurt_5"], abs_tol=1e-6)


def test_sliding_windows_match_brute_force(spark):
    df = _readings(spark)
    got = {(r["vehicle_id"], r["end_row"]): r for r in rd.sliding_sequences(df, 4, 3, ["engine_temp", "rpm"]).collect()}
    want = {}
    for vid in ("VEH-HOT", "VEH-COLD"):
        rows = sorted((r for r in df.collect() if r["vehicle_id"] == vid), key=lambda r: (r["timestamp"], r["ingest_seq"]))
        for end in range(4, len(rows) + 1):
            if (end - 4) % 3 == 0:
                want[(vid, end)] = [[r["engine_temp"], r["rpm"]] for r in rows[end - 4: end]]
    assert set(got) == set(want)
    for k, seq in want.items():
        assert [list(s) for s in got[k]["sequence"]] == seq


def test_chunk_halo_copies_are_dropped(spark):
    df = spark.range(1, 21).withColumnRenamed("id", "row_no").withColumn("k", F.lit("a"))
    chunked = series.with_chunks(df, "row_no", 3, 5)
    # each of the four chunks passes its last three rows forward
    assert chunked.filter("_series_halo").count() == 4 * 3
    assert series.drop_halo(chunked).count() == 20


def test_maintenance_features_do_not_depend_on_chunking(spark, odd_dir):
    import os

    from telemetra.operators.history import maintenance_features
    from telemetra.sources.maintenance import normalise_records

    history = normalise_records(spark.read.parquet(os.path.join(odd_dir, "maintenance_records.parquet")))[0]
    cols = ["record_id", "days_since_last_maintenance", "maintenance_count", "avg_days_between_maintenance",
            "cumulative_repair_cost", "cost_trend", "failure_tire_count"]
    whole = sorted(maintenance_features(history).select(*cols).collect())
    small = sorted(maintenance_features(history, chunk_rows=3).select(*cols).collect())
    assert len(whole) == len(small) == history.count()
    for a, b in zip(whole, small):
        for c in cols:
            if isinstance(a[c], float):
                assert math.isclose(a[c], b[c], rel_tol=1e-9, abs_tol=1e-9), (c, a, b)
            else:
                assert a[c] == b[c], (c, a, b)


def test_windows_cross_chunks_and_keep_columns_of_their_last_row(spark):
    rows = [("a", datetime(2024, 1, 1 + n // 9, n % 9), n, float(n), f"r{n}") for n in range(25)]
    df = spark.createDataFrame(rows, "vehicle_id string, timestamp timestamp_ntz, ingest_seq bigint, rpm double, name string")
    got = rd.sliding_sequences(df, 4, 3, ["rpm"], keep=["name"], chunk_rows=5).orderBy("end_row").collect()
    assert [(r["end_row"], r["end_ingest_seq"], r["name"]) for r in got] == [(e, e - 1, f"r{e - 1}") for e in range(4, 26, 3)]
    assert all(r["sequence"] == [[float(n)] for n in range(r["end_row"] - 4, r["end_row"])] for r in got)
