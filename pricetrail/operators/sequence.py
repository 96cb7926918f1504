"""Skew-safe "previous row of the same key" over a total order.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key in
one task. One listing URL can hold a large share of all observations (cards
whose link has an empty href all resolve to the site's bare base URL), so
the window is split instead:

1. ``repartitionByRange(n, key, *order)`` samples the keys and cuts the
   global sort order into ``n`` contiguous, evenly sized ranges; a hot key
   is split across many ranges. The range index (``spark_partition_id``)
   is kept as ``_pid``.
2. A window over ``(key, _pid)`` gives the local previous row; every such
   group is at most one range partition.
3. One summary row per ``(key, _pid)`` (its last row) feeds a window over
   ``key`` ordered by ``_pid``; a key has at most ``n`` summary rows. That
   window yields the carry-in: the last row of the preceding range holding
   the same key, plus key-level facts such as the key's first row.
4. The carry-in is joined back on ``(key, _pid)``, to which the rows are
   already hash-partitioned.

The range bounds come from sampling, so the ranged rows are checkpointed
once; every later step reads the same ``_pid`` assignment.

Exact copies (rows with equal ``unique`` column, which are equal in every
column) are adjacent in this order and dropped in step 2, so no separate
dedup shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_previous(df: DataFrame, key: str, order: Sequence[str],
                  values: Sequence[str], unique: Sequence[str],
                  first_of: str, key_info: DataFrame | None = None,
                  n_partitions: int | None = None) -> DataFrame:
    """Add the preceding row's ``values`` within ``key`` in ``order``.

    Adds ``prev_<v>`` for each value (NULL for a key's first row),
    ``_first`` (the row is its key's first), ``_first_<first_of>`` (that
    column of the key's first row, e.g. its ``seq``) and, when ``key_info``
    (one row per key) is given, its columns on every row. Rows equal in all
    ``unique`` columns are copies and count once; they must also be equal
    in ``order``.
    """
    order = list(order)
    values = list(values)
    n = _partitions(df, n_partitions)
    ranged = (df.repartitionByRange(n, key, *order)
              .withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy(key, "_pid").orderBy(*order)
    same = [F.lag(u).over(local_w).eqNullSafe(F.col(u)) for u in unique]
    is_copy = F.row_number().over(local_w) > 1
    for cond in same:
        is_copy = is_copy & cond
    deduped = (ranged.withColumn("_dup", is_copy).where(~F.col("_dup"))
               .drop("_dup"))
    local = deduped.withColumn("_rn", F.row_number().over(local_w))
    for v in values:
        local = local.withColumn(f"prev_{v}", F.lag(v).over(local_w))
    # The range bounds come from a sample, so two evaluations of the range
    # shuffle may cut differently. Materialise the ranged rows once (a
    # reliable checkpoint in the shared work folder, which also survives
    # executor loss) so both branches below see the same _pid.
    ensure_checkpoint_dir(df.sparkSession)
    local = local.checkpoint(eager=True)

    summary = local.groupBy(key, "_pid").agg(
        F.max(F.struct(*order, *values)).alias("_last"),
        F.min(F.struct(*order, F.col(first_of).alias("_value"))).alias("_head"))
    across_w = Window.partitionBy(key).orderBy("_pid")
    whole_key = across_w.rowsBetween(Window.unboundedPreceding,
                                     Window.unboundedFollowing)
    carry = summary.select(
        key, "_pid",
        F.lag("_last").over(across_w).alias("_carry"),
        F.first(F.col("_head._value")).over(whole_key)
        .alias(f"_first_{first_of}"))
    if key_info is not None:
        carry = carry.join(key_info, key, "left")

    joined = local.join(carry, [key, "_pid"], "inner")
    head = F.col("_rn") == 1
    out = joined
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(head, F.col(f"_carry.{v}"))
                             .otherwise(F.col(f"prev_{v}")))
    out = out.withColumn("_first", head & F.col("_carry").isNull())
    return out.drop("_carry", "_rn", "_pid")


def running_sums(df: DataFrame, key: Sequence[str], order: Sequence[str],
                 values: Sequence[str], n_partitions: int | None = None) -> DataFrame:
    """Add ``sum_<v>``: the sum of each value from the key's first row in
    ``order`` up to the row itself.

    Hot keys are split as in :func:`with_previous`: rows are cut into ranges,
    summed within each, and a key's totals of the ranges before are added.
    Rows that are equal in ``key`` and ``order`` may be summed in any order.
    """
    n = _partitions(df, n_partitions)
    here = Window.partitionBy(*key, "_pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ensure_checkpoint_dir(df.sparkSession)
    local = (df.repartitionByRange(n, *key, *order).withColumn("_pid", F.spark_partition_id())
             .select("*", *[F.sum(v).over(here).alias(f"sum_{v}") for v in values])
             .checkpoint(eager=True))
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (local.groupBy(*key, "_pid").agg(*[F.sum(v).alias(f"_{v}") for v in values])
             .select(*key, "_pid", *[F.sum(f"_{v}").over(before).alias(f"_{v}") for v in values]))
    return (local.join(carry, [*key, "_pid"])
            .withColumns({f"sum_{v}": F.col(f"sum_{v}") + F.coalesce(f"_{v}", F.lit(0)) for v in values})
            .drop("_pid", *[f"_{v}" for v in values]))
