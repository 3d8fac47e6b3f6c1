"""Per-group ranking, top-k selection and deduplication. `order_by` arguments are SQL ORDER BY expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.scratch import materialize


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: str, rank_col: str = "rank"
) -> DataFrame:
    """Add a unique, 1-based row number within each group. Intended for groups of bounded size."""
    return df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS {rank_col}",
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, with their rank.

    Spark applies the limit in every task before the shuffle, so groups can be of any size.
    """
    return rank_within_groups(df, group_cols, order_by, rank_col).filter(
        f"{rank_col} <= {k:d}"
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first row for each key according to `order_by`."""
    return top_k_per_group(df, key_cols, order_by, 1, "_rank").drop("_rank")


def rank_large_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    name_col: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank all rows in groups too large for one task, by descending `count_col` with ties broken by `name_col`.

    The rows are range-partitioned. A row's rank is its row number within its group and partition, plus the
    number of rows its group has in earlier partitions.
    """
    partitioned = df.repartitionByRange(*group_cols, F.desc(count_col), name_col)
    with_partition_id = materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = (
        with_partition_id.groupBy(*group_cols, "_range")
        .count()
        .select(
            *group_cols,
            "_range",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    return (
        rank_within_groups(
            with_partition_id,
            [*group_cols, "_range"],
            f"{count_col} DESC, {name_col}",
            rank_col,
        )
        .join(offsets, [*group_cols, "_range"])
        .withColumn(rank_col, F.col(rank_col) + F.col("_offset"))
        .drop("_range", "_offset")
    )
