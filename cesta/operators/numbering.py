"""Exact consecutive numbering and equal-count tiling without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Instead, rows are
range-partitioned on the full sort key (Spark samples the key to balance the ranges, so a hot
value of a leading column is still split by the later columns), sorted inside each range, and
each row's range and position in it are stored with the row in a written table, so they stay
fixed however the table is later read or recomputed.  Only one count per range is aggregated;
a running sum over those few counts gives each range its offset, which is broadcast back
(its size is bounded by the number of ranges, not by the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cesta.session import materialize

_PID = "__range_id"
_POS = "__range_pos"
_OFF = "__range_offset"

# monotonically_increasing_id() puts the partition index in the bits above this one.
_POSITION_BITS = 33


def _ranges(df: DataFrame) -> int:
    """As many ranges as shuffle partitions: the setting sized for the data's shuffles."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def sequence(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
    ranges: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = start+1, start+2, ... following ``order_by``.

    Rows that tie on the whole of ``order_by`` take consecutive numbers in no defined order;
    make the order total when that matters.  The numbers do not depend on how the input is
    partitioned.  With ``total_name`` the frame's row count is attached as well, read off the per-range counts.
    """
    n = ranges or _ranges(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id()),
        "ranges",
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    by_range = Window.orderBy(_PID)
    extra = []
    if total_name:
        extra.append(
            F.sum("__n")
            .over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            .alias(total_name)
        )
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
        *extra,
    )
    within = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), _POSITION_BITS)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.lit(start) + F.col(_OFF) + within + 1).cast("long"))
        .drop(_PID, _POS, _OFF)
    )


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1..tiles) of a 1-based rank among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more than the others, which is what SQL's
    ntile does.
    """
    q = F.floor(total / tiles).cast("long")
    m = (total % tiles).cast("long")
    cut = m * (q + 1)
    r = rank.cast("long")
    return (
        F.when(r <= cut, F.floor((r - 1) / (q + 1)) + 1)
        .otherwise(m + F.floor((r - cut - 1) / q) + 1)
        .cast("int")
    )


def ntile(
    df: DataFrame, order_by: Sequence[Column | str], name: str, tiles: int
) -> DataFrame:
    """Equal-count tiles over the whole frame, like ``ntile(tiles) OVER (ORDER BY ...)``.

    Give a total order (append a unique column) for a result that does not depend on
    partitioning.
    """
    if tiles < 1:
        raise ValueError("tiles must be at least 1")
    ranked = sequence(df, order_by, "__tile_rank", total_name="__tile_total")
    return (
        ranked.withColumn(name, tile_of_rank(F.col("__tile_rank"), F.col("__tile_total"), tiles))
        .drop("__tile_rank", "__tile_total")
    )
