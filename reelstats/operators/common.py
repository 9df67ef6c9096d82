"""Shared building blocks: size-checked broadcast, exact quantiles from value
counts, skew-safe running positions and lagged running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count of a dimension table that is shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger table is left to
    the shuffle join (and AQE's runtime choice)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key with more than one in so many rows is dealt over several tasks.
HEAVY_SHARE = 200
HEAVY_PARTS = 32


def split_join(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table`` (one row a key) on ``key``, whatever share of the
    rows one key holds.

    A small table goes to every task. Else the rows of each heavy key (there are fewer
    than ``HEAVY_SHARE``) are dealt over ``HEAVY_PARTS`` tasks, and the key's table row
    goes to each of them. ``how`` is 'inner' or 'left'."""
    small = table.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    return rows.join(F.broadcast(table), key, how) if small else _dealt_join(rows, table, key, how)


def _dealt_join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    heavy = [x[0] for x in counts.where(F.col("_n") > total / HEAVY_SHARE).select(key).collect()]
    is_heavy = F.col(key).isin(heavy) if heavy else F.lit(False)
    part = F.when(is_heavy, F.pmod(F.xxhash64(*rows.columns), F.lit(HEAVY_PARTS))).otherwise(0).cast("int")
    parts = F.when(is_heavy, F.sequence(F.lit(0), F.lit(HEAVY_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_part", part).join(table.withColumn("_part", F.explode(parts)), [key, "_part"], how).drop("_part")


# Rows that one task sorts or collapses, so that they stay in its memory.
ROWS_A_TASK = 500_000
_KEY_BUCKETS = 4096


def deal(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """``rows``, ``total`` of them, dealt by ``keys`` over as many tasks as can hold them.
    Later steps by these keys find their rows together and need no shuffle."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_A_TASK)), *keys)


def heavy_keys(rows: DataFrame, key: str, most: int) -> tuple[int, list]:
    """The number of rows, and the values of ``key`` that more than ``most`` of them have.

    Rows are counted by hash bucket first, and by key only in buckets that are large
    enough to hold such a key. So there is no table of all keys."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS))
    sizes = dict(map(tuple, rows.groupBy(bucket).count().collect()))
    full = [k for k, n in sizes.items() if n > most]
    heavy = rows.where(bucket.isin(full)).groupBy(key).count().where(F.col("count") > most).select(key).collect() if full else []
    return sum(sizes.values()), [x[0] for x in heavy]


def as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def quantiles_from_counts(df: DataFrame, group_cols: str | Sequence[str], value: str,
                          probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation (type 7) per group.

    Rows are first reduced to (group, value, count) with a partial
    aggregation, so a group with a huge share of rows costs no more than its
    distinct values; the order statistics are then found on the counts.
    Returns group columns, ``n`` and one column per entry of ``probs``.
    """
    keys = as_list(group_cols)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    c = (counts
         .withColumn("_after", F.sum("_cnt").over(w_cum))
         .withColumn("_n", F.sum("_cnt").over(w_all))
         .withColumn("_before", F.col("_after") - F.col("_cnt")))
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo_i, hi_i = F.floor(h), F.ceil(h)
        at_lo = (F.col("_before") <= lo_i) & (lo_i < F.col("_after"))
        at_hi = (F.col("_before") <= hi_i) & (hi_i < F.col("_after"))
        aggs += [F.max(F.when(at_lo, F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(at_hi, F.col(value))).alias(f"_{name}_hi"),
                 F.max(h - lo_i).alias(f"_{name}_frac")]
    out = c.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + frac * (hi - lo)).cast("double").alias(name))
    return out.select(*cols)


def running_position(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                     bucket: Column, name: str) -> DataFrame:
    """Add ``name`` = number of rows of the same key that come earlier in
    ``order`` (0 for the first row).

    A plain window over the key would put every row of a hot key (a shared
    account with a third of all rows) in one task. Instead rows are split by
    (key, bucket), where ``bucket`` must be non-decreasing in ``order``
    (e.g. the day of the timestamp): bucket sizes are summed into offsets on
    a small table, and only rows of one (key, bucket) are ever sorted
    together.
    """
    keys = as_list(key)
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    w_off = (Window.partitionBy(*keys).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*keys, "_bucket",
                           F.coalesce(F.sum("_size").over(w_off), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    within = b.withColumn("_in_bucket", F.row_number().over(w_in) - 1)
    return (within.join(offsets, [*keys, "_bucket"], "inner")
            .withColumn(name, (F.col("_offset") + F.col("_in_bucket")).cast("bigint"))
            .drop("_bucket", "_in_bucket", "_offset"))


def unpivot_numeric(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    var_name: str = "column_name", value_name: str = "value") -> DataFrame:
    """Wide → long over numeric columns, values cast to double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), var_name, value_name)


def rank_by_count(df: DataFrame, count_col: str, tie_col: str, name: str,
                  tie_bucket_size: int = 1 << 16) -> DataFrame:
    """Add ``name`` = 1-based position when ordered by ``count_col``
    descending, then ``tie_col`` ascending (``tie_col`` unique per row).

    A global window would sort every row in one task. Here the rows with a
    larger count are counted from a histogram of count values (one row per
    distinct count), and ties are placed by ``running_position`` over
    buckets of ``tie_col``, so no task sees more than one bucket of ties.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    above = hist.select(count_col, F.coalesce(F.sum("_k").over(w), F.lit(0)).alias("_above"))
    placed = running_position(df, count_col, [tie_col],
                              F.floor(F.col(tie_col) / F.lit(tie_bucket_size)), "_tie")
    return (placed.join(above, count_col, "inner")
            .withColumn(name, (F.col("_above") + F.col("_tie") + 1).cast("bigint"))
            .drop("_above", "_tie"))
