"""Exact and approximate global ranks without an unpartitioned window.

A percent rank only needs, for every value, the number of rows with a
smaller value.  ``rows_below`` computes that over a table of distinct keys
with weights: Spark's range partitioner cuts the keys into ordered buckets,
each bucket takes a running sum of its own rows, and a bucket's offset is
the total of the buckets before it.  The bucketed keys are checkpointed, so
every branch of the plan sees the same buckets.  Small inputs fall back to a
single running sum, which is the same computation with one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessgap.workspace import cut_lineage

# Distinct keys per bucket of the running sum.
ROWS_PER_BUCKET = 2_000_000
# Distinct values small enough to broadcast back to the rows.
BROADCAST_VALUES = 50_000
# Row counts small enough to rank in a single task with a plain window.
SINGLE_TASK_ROWS = 200_000


def rows_below(
    values: DataFrame,
    keys: list[str],
    weight: str,
    out: str = "below",
    *,
    rows_per_bucket: int | None = None,
    n_values: int | None = None,
) -> DataFrame:
    """Add ``out``: the total ``weight`` of all rows whose key sorts before this one.

    ``values`` holds distinct keys (ascending order, NULLs first) and a
    non-negative weight per key.  Up to ``rows_per_bucket`` keys take one
    running sum.  Above it, Spark's range partitioner cuts the keys into
    ordered buckets (sampled bounds, binary search per row) and the
    bucketed keys are checkpointed, so every branch below sees the same
    buckets; each bucket sums in its own task and adds the total of the
    buckets before it, a table of one row per bucket.
    """
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    n = values.count() if n_values is None else n_values
    order = [F.col(k).asc_nulls_first() for k in keys]
    if n <= rows_per_bucket:
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return values.withColumn(out, F.coalesce(F.sum(weight).over(w), F.lit(0)).cast("long"))

    n_buckets = int(math.ceil(n / rows_per_bucket))
    tagged = cut_lineage(
        values.repartitionByRange(n_buckets, *order).withColumn("_bucket", F.spark_partition_id())
    )
    per_bucket = tagged.groupBy("_bucket").agg(F.sum(weight).alias("_bw"))
    offsets = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_bw").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    inner = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_within", F.coalesce(F.sum(weight).over(inner), F.lit(0)))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_offset", "_within")
    )


def _distinct_bound(values: DataFrame, n_rows: int) -> int:
    """A bound on the number of distinct values: the row count, unless that is
    too large to settle the plan, in which case the values are counted."""
    if n_rows <= min(ROWS_PER_BUCKET, BROADCAST_VALUES):
        return n_rows
    return values.count()


def percent_rank_table(df: DataFrame, col: str, out: str, n_rows: int) -> tuple[DataFrame, int]:
    """Per distinct value of ``col``: (rows with a smaller value) / (N - 1).

    Returns the value table and a bound on its size.  NULL counts as smaller
    than every value; N = ``n_rows``; a single row gives 0.
    """
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    n_values = _distinct_bound(values, n_rows)
    ranked = rows_below(values, [col], "_n", "_below", n_values=n_values)
    norm = (
        F.lit(0.0)
        if n_rows <= 1
        else F.col("_below").cast("double") / F.lit(float(n_rows - 1))
    )
    return ranked.select(col, norm.alias(out)), n_values


def attach_values(rows: DataFrame, table: DataFrame, col: str, n_values: int) -> DataFrame:
    """Join a per-value table to rows on ``col``, NULL matching NULL.

    A value table of bounded size is broadcast; a larger one is shuffled,
    where adaptive execution splits a hot value's partition.
    """
    right = table.withColumnRenamed(col, "_v")
    right = F.broadcast(right) if n_values <= BROADCAST_VALUES else right.hint("merge")
    return rows.join(right, F.col(col).eqNullSafe(F.col("_v"))).drop("_v")


def add_norms(df: DataFrame, cols: dict[str, str], n_rows: int) -> DataFrame:
    """Add a percent-rank norm for each ``{column: output}`` over ``n_rows`` rows.

    Up to ``SINGLE_TASK_ROWS`` rows, one task applies ``percent_rank`` windows
    (the same (rank - 1) / (N - 1), NULLs first); above it each norm comes
    from the bucketed running count.
    """
    if n_rows <= SINGLE_TASK_ROWS:
        out = df
        for col, name in cols.items():
            w = Window.orderBy(F.col(col).asc_nulls_first())
            out = out.withColumn(name, F.percent_rank().over(w))
        return out
    out = df
    for col, name in cols.items():
        table, n_values = percent_rank_table(df, col, name, n_rows)
        out = attach_values(out, table, col, n_values)
    return out


def add_norms_within(df: DataFrame, group: str, cols: dict[str, str]) -> DataFrame:
    """Add a percent-rank norm for each ``{column: output}`` among the rows with the same ``group``.

    All groups take one running count, in order of group and value; what stands before a
    group's first value is then taken off.  So a group may be of any size.  ``df`` is read
    several times.  NULL counts as smaller than every value; a row alone in its group gets 0.
    """
    out = df
    for col, name in cols.items():
        values = df.groupBy(F.col(group).alias("_g"), F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        ranked = rows_below(values, ["_g", "_v"], "_n", "_below")
        groups = ranked.groupBy(F.col("_g").alias("_h")).agg(F.min("_below").alias("_first"), F.sum("_n").alias("_size"))
        norm = F.when(F.col("_size") > 1, (F.col("_below") - F.col("_first")) / (F.col("_size") - 1)).otherwise(0.0)
        table = ranked.join(groups, F.col("_g") == F.col("_h")).select("_g", "_v", norm.alias(name))
        out = out.join(table, (F.col(group) == F.col("_g")) & F.col(col).eqNullSafe(F.col("_v"))).drop("_g", "_v")
    return out


def percent_rank_norm(df: DataFrame, col: str, out: str, n_rows: int) -> DataFrame:
    """Add ``out`` = (rows with a strictly smaller ``col``) / (N - 1), 0 when N = 1.

    NULL counts as smaller than every value; equal values share a norm.
    ``n_rows`` is N, the row count of ``df``.
    """
    table, n_values = percent_rank_table(df, col, out, n_rows)
    return attach_values(df, table, col, n_values)


def average_rank(df: DataFrame, col: str, out: str, n_rows: int) -> DataFrame:
    """Add ``out``: the 1-based rank of ``col`` with tied values taking the mean rank.

    Rows with NULL in ``col`` must have been removed; ``n_rows`` is the row
    count of ``df``.
    """
    if n_rows <= SINGLE_TASK_ROWS:
        # First and last 1-based position of the value: the mean of its ranks.
        first = F.rank().over(Window.orderBy(F.col(col).asc()))
        after = F.rank().over(Window.orderBy(F.col(col).desc())) - F.lit(1)
        last = F.lit(n_rows) - after
        return df.withColumn(out, (first + last) / F.lit(2.0))
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    n_values = _distinct_bound(values, n_rows)
    ranked = rows_below(values, [col], "_n", "_below", n_values=n_values)
    table = ranked.select(
        col, (F.col("_below") + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias(out)
    )
    return attach_values(df, table, col, n_values)


def ordinal_rank(
    df: DataFrame,
    score: str,
    tie_key: str,
    out: str = "rank",
    *,
    descending: bool = True,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position by ``score`` (descending by default), ties by ``tie_key``.

    ``tie_key`` must be unique, so every row has a distinct position; equal
    scores held by many rows still spread over many buckets.
    """
    key = F.col(score)
    if n_rows is not None and n_rows <= SINGLE_TASK_ROWS:
        order = key.desc_nulls_last() if descending else key.asc_nulls_first()
        w = Window.orderBy(order, F.col(tie_key).asc())
        return df.withColumn(out, F.row_number().over(w).cast("long"))
    tagged = df.withColumn("_k1", -key if descending else key)
    keys = tagged.select("_k1", F.col(tie_key).alias("_k2")).withColumn("_one", F.lit(1))
    ranked = rows_below(keys, ["_k1", "_k2"], "_one", "_below", n_values=n_rows).select(
        F.col("_k1").alias("_rk1"), F.col("_k2").alias("_rk2"), "_below"
    )
    matched = F.col("_k1").eqNullSafe(F.col("_rk1")) & (F.col(tie_key) == F.col("_rk2"))
    return (
        tagged.join(ranked, matched)
        .withColumn(out, F.col("_below") + F.lit(1))
        .drop("_k1", "_rk1", "_rk2", "_below")
    )


def approx_norms(
    df: DataFrame,
    cols: dict[str, str],
    n_rows: int,
    *,
    levels: int = 256,
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate percent-rank norms for each ``{column: output}`` in one pass.

    One aggregate computes, per column, ``levels + 1`` quantiles with
    ``percentile_approx`` (rank error 1/``accuracy``) and the non-NULL
    count; the rows are never shuffled.  A value's share of smaller rows is
    read off the number of quantiles below it (error at most about
    1/(2*levels) + 1/accuracy) and scaled like the exact norm.  Equal values
    get equal norms; norms are clipped to [0, 1]; NULL counts as smallest.
    """
    qs = [i / levels for i in range(levels + 1)]
    aggs = []
    for i, col in enumerate(cols):
        aggs.append(F.percentile_approx(F.col(col), qs, accuracy).alias(f"q{i}"))
        aggs.append(F.count(F.col(col)).alias(f"n{i}"))
    stats = df.agg(*aggs).first() if cols else None
    out = df
    for i, (col, name) in enumerate(cols.items()):
        quantiles, n_non_null = stats[f"q{i}"], stats[f"n{i}"]
        if n_rows <= 1 or not quantiles:
            out = out.withColumn(name, F.lit(0.0))
            continue
        n_null = n_rows - n_non_null
        q_arr = F.array(*[F.lit(float(q)) for q in quantiles])
        v = F.col(col).cast("double")
        below_q = F.size(F.filter(q_arr, lambda q: q < v))
        share = F.when(below_q == 0, F.lit(0.0)).otherwise(
            F.least(F.lit(1.0), (below_q.cast("double") - F.lit(0.5)) / F.lit(float(levels)))
        )
        below = F.lit(float(n_null)) + share * F.lit(float(n_non_null))
        norm = F.when(F.col(col).isNull(), F.lit(0.0)).otherwise(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), below / F.lit(float(n_rows - 1))))
        )
        out = out.withColumn(name, norm)
    return out


def approx_percent_rank_norm(
    df: DataFrame,
    col: str,
    out: str,
    n_rows: int,
    *,
    levels: int = 256,
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate ``percent_rank_norm`` for one column; see ``approx_norms``."""
    return approx_norms(df, {col: out}, n_rows, levels=levels, accuracy=accuracy)


#: Norms are told apart by their gap to 1, in half powers of two down to a millionth.
GAP_STEPS, SMALLEST_GAP = 2, 2.0**-20


def contenders(rows: DataFrame, norms: Sequence[str], k: int) -> DataFrame:
    """Leave out rows that can't be among the ``k`` best under any weights.

    ``norms`` names three columns between 0 and 1.  A row that ``k`` others beat on
    all three stays behind them however the norms are weighted.  The rows are counted
    in a grid whose cells get finer towards 1, where the best ones are; running sums
    over the grid then give how many rows lie above a cell in all three directions.
    The grid's size is fixed, so only its counts come to the driver.  Rows with a
    missing norm are kept.
    """
    size = int(-GAP_STEPS * np.log2(SMALLEST_GAP)) + 1
    cell = [f"_cell_{c}" for c in norms]
    placed = rows.withColumns(
        {
            name: F.floor(-GAP_STEPS * F.log2(F.greatest(1 - F.col(c), F.lit(SMALLEST_GAP)))).cast("int")
            for name, c in zip(cell, norms)
        }
    ).persist()
    counts = np.zeros((size + 1,) * 3, np.int64)
    for *at, n in placed.dropna(subset=cell).groupBy(*cell).count().collect():
        counts[tuple(at)] = n
    # Rows in the same cell or above it, and from there the rows above it in every direction.
    for axis in range(3):
        counts = np.flip(np.cumsum(np.flip(counts, axis), axis), axis)
    beaten_by = counts[1:, 1:, 1:]
    lowest = (beaten_by >= k).sum(axis=2)
    limits = rows.sparkSession.createDataFrame(
        [(i, j, int(low)) for (i, j), low in np.ndenumerate(lowest) if low], "_i int, _j int, _lowest int"
    )
    beaten = (F.col(cell[0]) == F.col("_i")) & (F.col(cell[1]) == F.col("_j")) & (F.col(cell[2]) < F.col("_lowest"))
    return placed.join(F.broadcast(limits), beaten, "left_anti").drop(*cell)
