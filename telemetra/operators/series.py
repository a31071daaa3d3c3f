"""Ordered per-asset series without putting a whole asset into one task.

A window partitioned by asset alone sends every row of an asset to one task,
which fails when one asset holds a large share of the data.  The helpers here
number each asset's rows with a two-level scheme and then cut the series into
fixed-size chunks:

1. rows are grouped by ``(asset, bucket)`` where the bucket is a coarse,
   order-preserving function of the sort key (a day of time, a block of
   cycles); each group numbers its own rows;
2. a small table of group sizes gives every group its offset within the asset
   (a prefix sum over buckets), so ``row_no = offset + local number``;
3. frame windows run per ``(asset, chunk)`` with ``chunk = (row_no-1) // size``;
   the last ``frame-1`` rows of each chunk are copied into the next chunk as a
   read-only halo, so every frame sees exactly the rows it would see in one
   unbroken series.

Every step is a DataFrame operation; the hot asset spreads over as many tasks
as it has buckets and chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000

_B = "_series_bucket"
_GROUP = "_series_group"
_LOCAL = "_series_local"
_CHUNK = "_series_chunk"
_HALO = "_series_halo"


def day_bucket(ts: str = "timestamp") -> Column:
    """Order-preserving day bucket of a timestamp."""
    return F.date_trunc("day", F.col(ts))


def block_bucket(c: str, size: int = 4096) -> Column:
    """Order-preserving block bucket of an integer position."""
    return F.floor(F.col(c) / size)


def number_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    name: str = "row_no",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in ``order``; without a key, in the whole table.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    key = list(key)
    # One struct names the group: nulls in it compare equal, so that the join finds the rows where the numbering left them.
    grouped = df.withColumn(_GROUP, F.struct(*key, bucket.alias(_B)))
    local = grouped.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_GROUP).orderBy(*order)))
    # sizes come from the numbered rows, so the input is computed once
    sizes = local.groupBy(_GROUP).agg(F.max(_LOCAL).alias("_n"))
    before = Window.partitionBy(*[F.col(_GROUP)[k] for k in key]).orderBy(F.col(_GROUP)[_B]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_GROUP, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, _GROUP).select(*df.columns, (F.col("_offset") + F.col(_LOCAL)).cast("bigint").alias(name))


def sums_before(df: DataFrame, value: str, order: str, bucket: Column, name: str, total: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows of the table that come earlier in ``order``, and ``total``, that over all rows.

    Rows are summed inside their buckets, and the small table of bucket totals
    carries the sums on; ``bucket`` must not decrease along ``order``.
    """
    here = Window.partitionBy(_B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn(_B, bucket)
    totals = placed.groupBy(F.col(_B).alias("_ob")).agg(F.sum(value).alias("_total"))
    carried = totals.select(
        "_ob", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"), F.sum("_total").over(Window.partitionBy()).alias(total)
    )
    joined = placed.withColumn(_LOCAL, F.coalesce(F.sum(value).over(here), F.lit(0))).join(carried, F.col(_B).eqNullSafe(F.col("_ob")))
    return joined.select(*df.columns, (F.col("_carried") + F.col(_LOCAL)).alias(name), total)


def with_chunks(df: DataFrame, row_no: str, halo: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` and copy each chunk's last ``halo`` rows forward.

    The result has ``_series_chunk`` and ``_series_halo`` (true on copies).
    """
    if halo >= chunk_rows:
        raise ValueError("chunk_rows must exceed the frame length")
    pos = F.col(row_no) - 1
    chunk = F.floor(pos / chunk_rows)
    if halo <= 0:
        return df.withColumn(_CHUNK, chunk).withColumn(_HALO, F.lit(False))
    own = F.struct(chunk.alias("c"), F.lit(False).alias("h"))
    copy = F.struct((chunk + 1).alias("c"), F.lit(True).alias("h"))
    # one pass: a row near a chunk's end is emitted twice, once as the next chunk's halo
    targets = F.when((pos % chunk_rows) >= (chunk_rows - halo), F.array(own, copy)).otherwise(F.array(own))
    return df.select("*", F.explode(targets).alias("_t")).select(
        *df.columns, F.col("_t.c").alias(_CHUNK), F.col("_t.h").alias(_HALO)
    )


def chunk_window(key: Sequence[str], row_no: str) -> Window:
    """Ordered window over a chunk of one key's series."""
    return Window.partitionBy(*key, _CHUNK).orderBy(row_no)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_HALO)).drop(_CHUNK, _HALO)


def trailing(n: int, key: Sequence[str], row_no: str) -> Window:
    """Frame of the current row and up to n-1 rows before it."""
    return chunk_window(key, row_no).rowsBetween(-(n - 1), 0)
