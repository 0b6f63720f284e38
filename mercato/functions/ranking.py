"""Exact global ranking without a single-partition window.

A window with no ``partitionBy`` (``row_number() over (order by x)``,
``ntile``, running sums) moves every row into one task. For per-customer or
per-product tables that is the whole table on one executor. Here Spark
range-partitions the rows by the sort keys instead:

1. the rows are sorted in their range and stored with its number and their
   place in it, so that every later step, also one repeated after an executor
   is lost, sees the same ranges, and none has to bring them together again;
2. one small aggregate gives the row count (and value sum) per range, and a
   window over those few rows gives each range's offset;
3. the offsets are added to the places; running sums take a window
   partitioned by range.

Sort keys must end with a unique tie-breaker, so ties on the metric also
spread across ranges and the order is total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.ids import full_id, with_full_ids, with_short_ids
from mercato.session import checkpointed


PLACE_BITS = (1 << 33) - 1


@dataclass(frozen=True)
class SortKey:
    """One ascending or descending sort column."""

    column: str
    descending: bool = False


def asc(c: str) -> SortKey:
    return SortKey(c, False)


def desc(c: str) -> SortKey:
    return SortKey(c, True)


def _ascending_exprs(df: DataFrame, keys: list[SortKey]) -> list[Column]:
    """Sort keys rewritten so that ascending order on them is the wanted order,
    with SQL's default NULL placement: first when ascending, last when
    descending.

    Each key becomes a NULL flag (NULLs first: 0, else 1; NULLs last: the
    reverse) followed by the value, negated when descending, so that no key
    column holds a NULL. Descending text keys are not supported (no operator
    needs them).
    """
    out = []
    for k in keys:
        c = F.col(k.column)
        dtype = df.schema[k.column].dataType
        if k.descending:
            if dtype.simpleString() == "string":
                raise ValueError("descending text sort keys are not supported")
            flag = F.when(c.isNull(), 1).otherwise(0)
            value = -c
        else:
            flag = F.when(c.isNull(), 0).otherwise(1)
            value = c
        out.append(flag)
        out.append(F.coalesce(value, F.lit(_zero_of(dtype)).cast(dtype)))
    return out


def _zero_of(dtype):
    name = dtype.simpleString()
    if name == "string":
        return ""
    if name == "date":
        return "1970-01-01"
    if name.startswith("timestamp"):
        return "1970-01-01 00:00:00"
    if name == "boolean":
        return False
    return 0


def global_rank(
    df: DataFrame,
    keys: list[SortKey],
    rank_col: str = "_rank",
    total_col: str | None = "_total",
    running_sum: str | None = None,
    running_sum_col: str = "_running_sum",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based ``row_number`` over the total order ``keys``.

    Optionally adds the row count of the whole input (``total_col``) and the
    running sum of ``running_sum`` up to and including the row, in that order,
    with the sum over all rows in ``<running_sum_col>_total``. ``ranges`` fixes
    the number of key ranges, which adaptive execution otherwise chooses.
    """
    # The last key is mostly a text id: it moves as a short one and sorts as text.
    tie, order = keys[-1].column, _ascending_exprs(df, keys)
    is_text = df.schema[tie].dataType.simpleString() == "string"
    if is_text:
        df = with_short_ids(df, tie)
        order[-1] = F.coalesce(full_id(tie), F.lit(""))
    ranged = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    # The lower 33 bits of this id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE_BITS))
    ranged = checkpointed(ranged.sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("_range"), place.alias("_place")))

    aggs = [F.count(F.lit(1)).alias("_range_rows")]
    if running_sum is not None:
        aggs.append(F.sum(running_sum).alias("_range_sum"))
    stats = ranged.groupBy("_range").agg(*aggs)
    # One row per range: ordering these few rows in one task is cheap.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = stats.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.sum("_range_rows").over(everything).alias("_all_rows"),
        *(
            [
                F.sum("_range_sum").over(before).alias("_sum_offset"),
                F.sum("_range_sum").over(everything).alias("_all_sum"),
            ]
            if running_sum is not None
            else []
        ),
    )
    out = ranged.join(F.broadcast(offsets), "_range").withColumn(rank_col, F.col("_row_offset") + F.col("_place") + 1)
    if total_col:
        out = out.withColumn(total_col, F.col("_all_rows"))
    if running_sum is not None:
        run = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sum_offset = F.col("_sum_offset")
        local = F.sum(running_sum).over(run)
        out = out.withColumn(
            running_sum_col, F.when(sum_offset.isNull(), local).otherwise(sum_offset + local)
        ).withColumn(running_sum_col + "_total", F.col("_all_sum"))
    drop = ["_range", "_place", "_row_offset", "_all_rows"] + (
        ["_sum_offset", "_all_sum"] if running_sum is not None else []
    )
    return with_full_ids(out.drop(*drop), *[tie] * is_text)


def exact_ntile(rank, total, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based rank and the row count.

    With q = n div k and m = n mod k the first m buckets hold q + 1 rows.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    m = n - q * buckets
    big = m * (q + 1)
    return (
        F.when(r <= big, F.ceil(r / (q + 1)))
        .otherwise(m + F.ceil((r - big) / F.greatest(q, F.lit(1))))
        .cast("int")
    )


def with_ntile(
    df: DataFrame,
    keys: list[SortKey],
    buckets: int,
    out_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = exact ``ntile(buckets)`` over ``keys``."""
    ranked = global_rank(df, keys, "_nt_rank", "_nt_total", ranges=ranges)
    return ranked.withColumn(out_col, exact_ntile("_nt_rank", "_nt_total", buckets)).drop(
        "_nt_rank", "_nt_total"
    )


def rank_within(
    df: DataFrame,
    group_col: str,
    keys: list[SortKey],
    rank_col: str,
    ranges: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """1-based ``row_number`` within each ``group_col`` value over ``keys``.

    A plain window partitioned by the group puts a whole group (a month of
    products, say) in one task. Instead the rows get one exact global rank
    over (group, keys); each group's rank offset is its smallest global rank
    less one, taken from a one-row-per-group aggregate that is broadcast, so
    the groups must be few (months, metrics), not one per entity.
    """
    ranked = global_rank(
        df, [asc(group_col), *keys], "_global_rank", None, ranges=ranges
    )
    offsets = ranked.groupBy(F.col(group_col).alias("_group")).agg(
        (F.min("_global_rank") - 1).alias("_group_offset"), F.count(F.lit(1)).alias("_group_size")
    )
    out = (
        ranked.join(F.broadcast(offsets), F.col(group_col).eqNullSafe(F.col("_group")))
        .drop("_group")
        .withColumn(rank_col, (F.col("_global_rank") - F.col("_group_offset")).cast("int"))
    )
    if size_col:
        out = out.withColumnRenamed("_group_size", size_col)
    return out.drop("_global_rank", "_group_offset", "_group_size")


def percent_rank_distributed(
    df: DataFrame, value_col: str, id_col: str, out_col: str, descending: bool = False
) -> DataFrame:
    """``percent_rank`` over ``value_col`` without a single-partition window.

    (rank - 1) / (n - 1) with ties sharing their lowest rank, 0 when n = 1;
    NULL values sort first and so rank 0. The rank of a tie group is its
    smallest exact global row number, taken from a per-value aggregate.
    """
    key = "_pr_value"
    value = F.col(value_col).cast("double")
    keyed = df.withColumn(key, F.coalesce(-value if descending else value, F.lit(float("-inf"))))
    ranked = global_rank(keyed, [asc(key), asc(id_col)], "_pr_row", "_pr_n")
    first_rows = ranked.groupBy(key).agg(F.min("_pr_row").alias("_pr_first"))
    return (
        ranked.join(first_rows, key)
        .withColumn(
            out_col,
            F.when(F.col("_pr_n") <= 1, F.lit(0.0)).otherwise(
                (F.col("_pr_first") - 1) / (F.col("_pr_n") - 1)
            ),
        )
        .drop(key, "_pr_row", "_pr_n", "_pr_first")
    )


def with_ntiles(
    df: DataFrame,
    id_col: str,
    specs: list[tuple[str, SortKey]],
    buckets: int,
    ranges: int | None = None,
) -> DataFrame:
    """Several exact ``ntile(buckets)`` columns, each over one sort key with
    ``id_col`` ascending as the tie-break. ``id_col`` must be unique and filled.

    Every row is repeated once per score and holds that score's sort value
    alone. All repeats are ranked together, score after score, so there is one
    range partitioning and one stored table, and one grouped step brings the
    row and its scores back together.
    """
    own = [F.col("_score") == i for i in range(len(specs))]
    values = [F.when(own[i], F.col(key.column)).alias(f"_value{i}") for i, (_, key) in enumerate(specs)]
    # A sort column comes back from its values; others travel with the first score.
    sorted_by = {key.column: i for i, (_, key) in reversed(list(enumerate(specs)))}
    others = [c for c in df.columns if c != id_col and c not in sorted_by]
    repeats = df.withColumn("_score", F.explode(F.lit(list(range(len(specs))))))
    ranked = global_rank(
        repeats.select(id_col, "_score", *values, *[F.when(own[0], F.col(c)).alias(c) for c in others]),
        [asc("_score"), *[SortKey(f"_value{i}", key.descending) for i, (_, key) in enumerate(specs)], asc(id_col)],
        "_nt_rank", "_nt_total", ranges=ranges,
    )
    rows = (F.col("_nt_total") / len(specs)).cast("bigint")
    bucket = exact_ntile(F.col("_nt_rank") - F.col("_score") * rows, rows, buckets)
    columns = [c for c in df.columns if c != id_col]
    scored = with_short_ids(ranked.withColumn("_bucket", bucket), id_col).groupBy(id_col).agg(
        *[F.max(f"_value{sorted_by[c]}" if c in sorted_by else c).alias(c) for c in columns],
        *[F.max(F.when(own[i], F.col("_bucket"))).alias(out_col) for i, (out_col, _) in enumerate(specs)],
    )
    return with_full_ids(scored, id_col)
