"""Structured Streaming jobs: message ingest, per-vehicle recent buffers, continuous scoring, fan-out.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (the batch id names its output folder, and a
replayed batch overwrites its own folder), so a restart from the checkpoint
neither loses nor duplicates output.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telemetra import config
from telemetra.sources.sensors import decode_sensor_payloads
from telemetra.workspace import is_folder

#: Landed files that one micro-batch reads at most.
FILES_PER_BATCH = 1000

READING_OUT = ["msg_offset", *config.READING_COLUMNS]


def _batch_writer(path: str, split: Callable[[DataFrame], dict[str, DataFrame]]):
    """A foreachBatch function writing each named output of a batch to ``{path}/{name}/batch={id}``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, df in split(batch).items():
            df.write.mode("overwrite").parquet(f"{path}/{name}/batch={batch_id}")
        batch.unpersist()

    return write


def run_available(stream: DataFrame, checkpoint: str, sink, mode: str = "append") -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = (
        stream.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def table_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """A file stream over a landed Parquet table: a folder, or a single file named by its path."""
    folder, name = os.path.split(source.rstrip("/"))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if name.endswith(".parquet") and not is_folder(spark, source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def message_ingest_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """The decoded message stream of a landed message table (file source)."""
    return decode_sensor_payloads(table_stream(spark, source, schema))


def ingest_messages(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Decode, validate, land valid readings under ``out/readings`` and rejects under ``out/quarantine``."""
    schema = spark.read.parquet(source).schema
    decoded = message_ingest_stream(spark, source, schema)

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "readings": batch.filter(F.col("reason").isNull()).select(*READING_OUT),
            "quarantine": batch.filter(F.col("reason").isNotNull()).select("msg_offset", "payload", "reason"),
        }

    run_available(decoded, checkpoint, _batch_writer(out, split))


# ---------------------------------------------------------------- recent-reading buffer

BUFFER_SCHEMA = "vehicle_id string, ingest_seq bigint, timestamp timestamp_ntz, buffer_pos int"
BUFFER_STATE = "ingest_seq array<bigint>, timestamp array<timestamp_ntz>, received_at array<timestamp_ntz>, cleared_at timestamp_ntz"
_ARRIVAL = ["ingest_seq", "timestamp", "received_at"]
#: Rows that a task holds while it looks for those that can't be in a buffer, about.
HELD_ROWS = 100_000


def _newest(size: int, held_rows: int = HELD_ROWS):
    """Reduce a partition to rows that can still be in a buffer: each vehicle's ``size`` latest arrivals and latest clearing.

    About ``held_rows`` are in memory at once. If they belong to so many vehicles that few
    can be dropped, they are passed on, and the reduction starts anew.
    """

    def reduced(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts, ignore_index=True)
        clears = rows["cleared_at"].notna()
        latest = rows[~clears].sort_values("ingest_seq", ascending=False).groupby("vehicle_id", sort=False).head(size)
        cleared = rows[clears].sort_values("cleared_at", ascending=False).groupby("vehicle_id", sort=False).head(1)
        return pd.concat([latest, cleared], ignore_index=True)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= held_rows:
                held = [reduced(held)]
                if len(held[0]) > held_rows // 2:
                    yield held.pop()
        if held:
            yield reduced(held)

    return reduce


def _buffer_fn(size: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *columns, cleared = state.get if state.exists else ([], [], [], None)
        held = pd.DataFrame(dict(zip(_ARRIVAL, columns))).astype({"ingest_seq": "int64", "timestamp": "datetime64[us]", "received_at": "datetime64[us]"})
        for batch in batches:
            new = batch.loc[batch["cleared_at"].isna(), _ARRIVAL].astype(held.dtypes)
            # arrival order is ingest_seq; keep the newest `size`
            held = pd.concat([held, new], ignore_index=True).drop_duplicates("ingest_seq").nlargest(size, "ingest_seq")
            times = [t for t in (cleared, batch["cleared_at"].max()) if not pd.isna(t)]
            cleared = max(map(pd.Timestamp, times), default=None)
        moments = [list(held[c].dt.to_pydatetime()) for c in ("timestamp", "received_at")]
        state.update((held["ingest_seq"].tolist(), *moments, None if cleared is None else cleared.to_pydatetime()))
        # Cleared readings keep their place, so that no older ones move up.
        out = held[held["received_at"] > cleared] if cleared is not None else held
        if out.empty:
            out = pd.DataFrame({"ingest_seq": pd.Series([None], dtype="Int64"), "timestamp": pd.Series([pd.NaT], dtype="datetime64[us]")})
        out = out.assign(vehicle_id=key[0], buffer_pos=np.arange(1, len(out) + 1, dtype="int32"))
        yield out[["vehicle_id", "ingest_seq", "timestamp", "buffer_pos"]]

    return update


def recent_buffer_stream(readings: DataFrame, size: int = 1000, clearings: DataFrame | None = None) -> DataFrame:
    """Per-vehicle state of the ``size`` latest arrivals; each update emits the vehicle's whole buffer.

    ``clearings`` is a stream of ``vehicle_id`` and ``cleared_at``: it empties that
    vehicle's buffer of what was received until then.  Rows that can't be in a buffer are
    dropped before the shuffle, and those that arrive for one vehicle are taken batch by
    batch.  An empty buffer is emitted as one row without a reading.
    """
    received = "received_at" if "received_at" in readings.columns else "timestamp"
    never = F.lit(None).cast("timestamp_ntz").alias("cleared_at")
    events = readings.select("vehicle_id", "ingest_seq", "timestamp", F.col(received).alias("received_at"), never)
    if clearings is not None:
        # A number in place of a null keeps the column whole in pandas.
        clears = clearings.filter("cleared_at is not null").select("vehicle_id", F.lit(-1).cast("bigint").alias("ingest_seq"), "cleared_at")
        events = events.unionByName(clears, allowMissingColumns=True)
    return events.mapInPandas(_newest(size), events.schema).groupBy("vehicle_id").applyInPandasWithState(
        _buffer_fn(size), BUFFER_SCHEMA, BUFFER_STATE, "update", GroupStateTimeout.NoTimeout
    )


def latest_versions(emitted: DataFrame, key: list[str]) -> DataFrame:
    """Each row as the last batch that emitted it wrote it."""
    values = [c for c in emitted.columns if c not in (*key, "batch")]
    return emitted.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("_last")).select(*key, "_last.*")


def latest_buffers(emitted: DataFrame) -> DataFrame:
    """The final buffer of each vehicle: its rows from the last batch that emitted it."""
    last = emitted.groupBy("vehicle_id").agg(F.max("batch").alias("batch"))
    return emitted.join(last, ["vehicle_id", "batch"]).filter("ingest_seq is not null").drop("batch")


# ---------------------------------------------------------------- continuous cycle scoring

CYCLE_STATE = "rows array<array<double>>"


def _window_features_fn(features: list[str], window: int):
    from telemetra.operators.frames import moment_stats

    out_cols = ["unit_number", "time_in_cycles", *features, *[f"{c}_roll_{s}" for c in features for s in ("mean", "std")]]

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        new = pd.concat(frames, ignore_index=True)
        held = np.array(state.get[0], dtype=float).reshape(-1, len(features) + 1) if state.exists else np.empty((0, len(features) + 1))
        fresh = np.column_stack([new["time_in_cycles"].to_numpy(dtype=float), new[features].to_numpy(dtype=float)])
        series = np.vstack([held, fresh])
        order = np.argsort(series[:, 0], kind="stable")
        series, arrived = series[order], order >= len(held)
        # every row whose window holds an arrival, so a late cycle also corrects the rows after it
        changed = np.convolve(arrived, np.ones(window))[:len(series)] > 0.5
        out = {"unit_number": np.full(changed.sum(), key[0], dtype="int64"),
               "time_in_cycles": series[changed, 0].astype("int32")}
        for j, c in enumerate(features):
            x = series[:, j + 1]
            mean, std, _, _ = moment_stats(x, window)
            out[c] = x[changed]
            out[f"{c}_roll_mean"] = mean[changed]
            # a single row has no spread: 0
            out[f"{c}_roll_std"] = np.nan_to_num(std[changed], nan=0.0)
        state.update((series.tolist(),))
        yield pd.DataFrame(out)[out_cols]

    return update


def cycle_feature_stream(cycles: DataFrame, features: list[str] = config.BASE_FEATURES,
                         window: int = config.ROLL_WINDOW) -> DataFrame:
    """Each arriving cycle row with the mean and sample std of its unit's last ``window`` rows.

    The state holds a unit's cycles so far, which its service life bounds. When a cycle arrives after
    its successors, their rows are emitted again; ``latest_versions`` keeps the last of each.
    """
    schema = ", ".join(["unit_number bigint", "time_in_cycles int", *[f"{c} double" for c in features],
                        *[f"{c}_roll_{s} double" for c in features for s in ("mean", "std")]])
    return cycles.select("unit_number", "time_in_cycles", *features).groupBy("unit_number").applyInPandasWithState(
        _window_features_fn(list(features), window), schema, CYCLE_STATE, "append", GroupStateTimeout.NoTimeout
    )


# ---------------------------------------------------------------- fan-out to processors

class StreamFanOut:
    """Hands every micro-batch of readings to each registered processor, in registration order."""

    def __init__(self) -> None:
        self.processors: list[tuple[str, Callable[[DataFrame, int], DataFrame | None]]] = []

    def register(self, name: str, processor: Callable[[DataFrame, int], DataFrame | None]) -> None:
        self.processors.append((name, processor))

    def sink(self, out: str):
        def each(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            for order, (name, proc) in enumerate(self.processors, start=1):
                result = proc(batch, batch_id)
                if result is not None:
                    result.withColumn("processor", F.lit(name)).withColumn("position", F.lit(order)).withColumn(
                        "batch_id", F.lit(batch_id)
                    ).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
            batch.unpersist()

        return each
