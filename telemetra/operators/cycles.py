"""Engine run-to-failure series: labels, rolling features, splits and holdout truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra import config
from telemetra.operators import series

UNIT = ["subset", "unit_number"]


def drop_flat_sensors(cycles: DataFrame) -> DataFrame:
    """Keep the keys and the 17 base features; the seven flat sensors are removed."""
    return cycles.select(*config.CYCLE_KEYS, *config.BASE_FEATURES)


def unit_lengths(cycles: DataFrame, key: Sequence[str] = UNIT) -> DataFrame:
    """Last cycle of every unit (partial aggregation before the shuffle)."""
    return cycles.groupBy(*key).agg(F.max("time_in_cycles").alias("last_cycle"))


def label_cycle_rul(cycles: DataFrame, clip_at: int = config.RUL_CLIP, key: Sequence[str] = UNIT) -> DataFrame:
    """Add ``rul = min(last cycle - cycle, clip_at)``; the last cycle of each unit gets 0."""
    lengths = unit_lengths(cycles, key)
    return cycles.join(lengths, on=list(key), how="inner").withColumn(
        "rul", F.least(F.col("last_cycle") - F.col("time_in_cycles"), F.lit(clip_at)).cast("int")
    ).drop("last_cycle")


def rolling_features(
    cycles: DataFrame,
    features: Sequence[str] = config.BASE_FEATURES,
    window: int = config.ROLL_WINDOW,
    key: Sequence[str] = UNIT,
    chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``X_roll_mean`` and ``X_roll_std`` over the last ``window`` cycles of each unit.

    Sample standard deviation; a null or non-finite result becomes 0.  Long
    units are cut into chunks with a halo of ``window - 1`` rows.
    """
    numbered = series.number_rows(
        cycles, key, ["time_in_cycles"], series.block_bucket("time_in_cycles"), "_row"
    )
    chunked = series.with_chunks(numbered, "_row", window - 1, chunk_rows)
    frame = series.trailing(window, key, "_row")
    raw = []
    for c in features:
        raw.append(F.avg(c).over(frame).alias(f"{c}_roll_mean"))
        raw.append(F.stddev_samp(c).over(frame).alias(f"{c}_roll_std"))
    # window values first, then the 0-for-missing rule, so each window aggregate is evaluated once
    out = chunked.select("*", *raw)
    names = [f"{c}_roll_{s}" for c in features for s in ("mean", "std")]
    out = out.select(*[_finite_or_zero(F.col(n)).alias(n) if n in names else F.col(n) for n in out.columns])
    return series.drop_halo(out).drop("_row")


def _finite_or_zero(c):
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def split_units(
    cycles: DataFrame, val_fraction: float = 0.2, seed: int = 42, unit: str = "unit_number"
) -> DataFrame:
    """Assign ``floor(val_fraction * n)`` whole units to 'validation', the rest to 'train'.

    Units are ranked by ``md5(seed:unit)``: the choice depends only on the unit
    and the seed, never on row order or partitioning.
    """
    units = cycles.select(unit).distinct()
    hashed = units.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(unit).cast("string"))))
    # three hex digits make 4096 buckets of about equal size
    ranked = series.number_rows(hashed, [], ["_h", unit], F.substring("_h", 1, 3), "_rank")
    total = units.agg(F.count(F.lit(1)).alias("_total"))
    return ranked.crossJoin(F.broadcast(total)).select(
        unit,
        F.when(F.col("_rank") <= F.floor(F.col("_total") * F.lit(val_fraction)), F.lit("validation"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def attach_rul_truth(test_cycles: DataFrame, truth: DataFrame) -> DataFrame:
    """Give the k-th smallest test unit the k-th truth line's rul (unclipped).

    Returns one row per test unit with its last cycle.  Fails when the numbers
    of units and truth lines differ.
    """
    units = unit_lengths(test_cycles, ["unit_number"])
    ranked_units = series.number_rows(units, [], ["unit_number"], series.block_bucket("unit_number"), "_k")
    lines = truth.select("line_no", F.col("rul").cast("int").alias("rul"))
    ranked_truth = series.number_rows(lines, [], ["line_no"], series.block_bucket("line_no"), "_k").drop("line_no")
    counts = (
        units.agg(F.count(F.lit(1)).alias("n")).crossJoin(truth.agg(F.count(F.lit(1)).alias("m"))).first()
    )
    if counts["n"] != counts["m"]:
        raise ValueError(f"{counts['n']} test units but {counts['m']} truth lines")
    return ranked_units.join(ranked_truth, "_k").select("unit_number", "last_cycle", "rul")


def last_rows(df: DataFrame, key: Sequence[str] = UNIT) -> DataFrame:
    """The row of each unit with the largest cycle."""
    lengths = unit_lengths(df, key)
    return df.join(
        lengths.withColumnRenamed("last_cycle", "time_in_cycles"), on=[*key, "time_in_cycles"], how="left_semi"
    )


def prepare_cycle_dataset(
    cycles: DataFrame,
    truth: DataFrame,
    val_fraction: float = 0.2,
    seed: int = 42,
    clip_at: int = config.RUL_CLIP,
    window: int = config.ROLL_WINDOW,
    chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Train, validation and test rows with labels and the 51 model features.

    Train units keep all rows with clipped labels and are split by whole unit;
    test units keep their last row with the unclipped truth.
    """
    base = drop_flat_sensors(cycles)
    rolled = rolling_features(base, window=window, chunk_rows=chunk_rows)
    # one small table per unit (last cycle, split, truth), joined once to the rolled rows
    lengths = unit_lengths(cycles)
    train_units = lengths.filter(F.col("subset") == "train").join(
        split_units(cycles.filter(F.col("subset") == "train"), val_fraction, seed), "unit_number"
    ).withColumn("_truth", F.lit(None).cast("int"))
    truth_by_unit = attach_rul_truth(cycles.filter(F.col("subset") == "test"), truth)
    test_units = lengths.filter(F.col("subset") == "test").join(
        truth_by_unit.select("unit_number", F.col("rul").alias("_truth")), "unit_number"
    ).withColumn("split", F.lit("test"))
    units = train_units.unionByName(test_units)
    joined = rolled.join(units, ["subset", "unit_number"])
    kept = joined.filter((F.col("subset") == "train") | (F.col("time_in_cycles") == F.col("last_cycle")))
    rul = F.when(F.col("subset") == "train", F.least(F.col("last_cycle") - F.col("time_in_cycles"), F.lit(clip_at))) \
        .otherwise(F.col("_truth"))
    out = kept.withColumn("rul", rul.cast("int"))
    cols = [*config.CYCLE_KEYS, "split", "rul", *config.BASE_FEATURES,
            *[f"{c}_roll_{s}" for c in config.BASE_FEATURES for s in ("mean", "std")]]
    return out.select(*cols)
