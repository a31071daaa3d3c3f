"""Saving and loading models with their metadata (feature order, classes, thresholds, metrics).

A model folder holds the Spark ML model (or a small parameter table) under
``model/`` and a one-row JSON metadata table under ``meta/``.  Loading needs
no training code.  Every training run saves a new version beside the earlier ones;
the metadata is written last, so a version with metadata is complete.
"""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from telemetra.workspace import exists, folder_names


def save_metadata(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1).write.text(f"{path}/meta")


def load_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()["value"])


def load_latest(spark: SparkSession, home: str) -> dict | None:
    """The metadata of the newest complete version, with its folder as ``path``; None if nothing is saved."""
    path = latest_version(spark, home)
    return None if path is None else {**load_metadata(spark, path), "path": path}


def new_version(home: str) -> str:
    """A folder for the next version of the model that lives in ``home``."""
    return f"{home}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, home: str) -> str | None:
    """The folder of the newest complete version, if any."""
    versions = sorted(folder_names(spark, home), reverse=True)
    return next((f"{home}/{v}" for v in versions if exists(spark, f"{home}/{v}/meta/_SUCCESS")), None)
