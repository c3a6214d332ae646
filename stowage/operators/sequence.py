"""Ordered operators within a key that stay balanced when one key holds a large share of rows.

A plain window partitioned by the key sends every row of a hot key to one task. These
operators partition by (key, time slice) instead: ordered work happens inside slices, and
only one summary row per slice crosses slice boundaries. The per-key work left is over
slice summaries, whose number grows with the key's time span, not with its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stowage.session import write_and_reread

HOUR_MS = 3_600_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    slice_col: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row just before, within the key.

    Rows of a key are ordered by ``order`` (ascending, nulls first), ties broken by the
    remaining columns; ``slice_col`` must be non-decreasing in that order (for example
    the hour of the event time). The first row of a key gets nulls, and ``_has_prev``
    tells a missing predecessor from null values.

    Within a (key, slice) partition a lag gives every row but the first its predecessor.
    The first row's predecessor is the last row of the key's previous non-empty slice:
    only the first and last row of each slice are kept, at most two per slice, and a lag
    over those per key finds it. Rows are numbered in a total order (up to identical
    rows), so both uses of the numbered rows agree on which row is first.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    ties = [c for c in df.columns if c not in keys and c not in order]
    sliced = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(*keys, "_slice").orderBy(*_cols(order), *_cols(ties))
    within = sliced.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(prefix + c) for c in carry],
    )
    within = write_and_reread(within, "numbered_rows")  # read twice below
    per_key = Window.partitionBy(*keys).orderBy("_slice", "_pos")
    ends = within.filter((F.col("_pos") == 1) | F.col("_last")).drop(*[prefix + c for c in carry])
    firsts = ends.select(
        "*",
        *[F.lag(c).over(per_key).alias(prefix + c) for c in carry],
        F.lag(F.lit(True)).over(per_key).isNotNull().alias("_has_prev"),
    ).filter(F.col("_pos") == 1)
    rest = within.filter(F.col("_pos") > 1).withColumn("_has_prev", F.lit(True))
    return firsts.unionByName(rest).drop("_slice", "_pos", "_last")


def trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    span_ms: int,
    out: str,
) -> DataFrame:
    """Add ``out``: rows of the same key with time in ``[t - span_ms, t]``, the row itself included.

    Each row is also copied into the next span-sized slice as context, so every window
    lies within one (key, slice) partition: the hot key is split into slices and the extra
    cost is one copy of the data. ``df`` is computed once.
    """
    keys = list(keys)
    slice_of = F.floor(F.col(time_ms) / span_ms)
    both = df.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns(
        {"_slice": slice_of + F.col("_later"), "_own": F.col("_later") == 0}
    )
    w = Window.partitionBy(*keys, "_slice").orderBy(F.col(time_ms)).rangeBetween(-span_ms, 0)
    counted = both.withColumn(out, F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_own")).drop("_slice", "_own", "_later")
