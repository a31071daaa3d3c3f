"""Where jobs read their tables and where they write what they produce.

Input tables are Parquet files named after the table inside one data folder.
Everything a job writes (history tables, model files, exports, stream
checkpoints) goes below the shared folder named by ``spark.checkpoint.dir``,
so that executors on any machine can reach it and lost executors can be
recovered from it.  On a local session without that setting a fresh folder is
created once and registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_ROOT_KEY = "telemetra.workspace.root"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of the data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="telemetra-")
    spark.conf.set(_OWN_ROOT_KEY, local)
    sc.setCheckpointDir(local)
    return local


def _base(spark: SparkSession) -> str:
    """The configured folder itself; Spark's checkpoints go to a new folder below it in every session."""
    own = checkpoint_root(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_OWN_ROOT_KEY, None) or own
    return re.sub("^file:/+", "/", root).rstrip("/")


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def dataset_tag(spark: SparkSession, data_dir: str) -> str:
    """A short tag of a data folder and of what it holds now: names, sizes and times of its tables."""
    hpath, fs = _file_system(spark, data_dir)
    tables = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath))
    return hashlib.sha1(repr((str(fs.makeQualified(hpath)), tables)).encode()).hexdigest()[:12]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the file system that holds it."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if it doesn't exist."""
    hpath, fs = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def run_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; never an existing one."""
    return os.path.join(_base(spark), "telemetra", "runs", job, uuid.uuid4().hex)


def model_path(spark: SparkSession, data_dir: str, model: str) -> str:
    """Stable home of the versions of a model trained on a data folder, shared by training and scoring jobs."""
    return os.path.join(_base(spark), "telemetra", "models", dataset_tag(spark, data_dir), model)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared checkpoint folder.

    Used before iterative work (model fits, column-by-column filters) so that
    a lost executor recomputes from the checkpoint rather than from the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
