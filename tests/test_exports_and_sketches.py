"""Laws of the export, sorted-series and sketch-quantile jobs on the small tables."""

import glob
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from telemetra import config
from telemetra.operators.cleaning import drop_redelivered
from telemetra.plans import fleet


def test_sketch_quartiles_are_within_the_rank_error(spark, small_dir):
    caps = {r["column_name"]: r for r in fleet.approx_outlier_caps(spark, small_dir).collect()}
    raw = spark.read.parquet(os.path.join(small_dir, "sensor_readings.parquet")).toPandas()
    for c in config.IQR_COLUMNS:
        vals = np.sort(raw[c].dropna().to_numpy())
        n = len(vals)
        assert caps[c]["n"] == n
        for q, key in ((0.25, "q1"), (0.75, "q3")):
            est = caps[c][key]
            ranks = np.flatnonzero(vals == est)
            assert len(ranks), (c, est)
            exact_rank = q * (n - 1)
            assert np.min(np.abs(ranks - exact_rank)) <= 0.001 * n + 1, (c, q)
        iqr = caps[c]["q3"] - caps[c]["q1"]
        assert abs(caps[c]["lower"] - (caps[c]["q1"] - 1.5 * iqr)) < 1e-9
