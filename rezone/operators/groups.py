"""Per-group aggregations that stay distributed when the group keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from rezone.runtime import materialize


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for a subsequent join on the same keys.

    Adaptive query execution (AQE) splits a skewed key only if both sides of the join come directly from a
    shuffle. A redundant extra grouping column keeps Spark from fusing the aggregate and join into one stage.
    """
    return (
        df.groupBy(*keys, expr(f"hash({', '.join(keys)}) AS key_hash"))
        .agg(*aggregates)
        .drop("key_hash")
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys`` for the right side of a semi or anti join, which Spark cannot split if skewed."""
    return aggregate_for_join(df, keys, count("*")).select(*keys)


def with_group_sums(df: DataFrame, keys: Sequence[str], **sums: str) -> DataFrame:
    """For each ``name=column``, add the column's sum over the rows with the same non-null ``keys``.

    A window would send each group to one task. This aggregates map-side and joins the sums back,
    so AQE can broadcast them when they are small or split the join when a group is skewed.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    totals = aggregate_for_join(
        df, keys, *(F.sum(column).alias(name) for name, column in sums.items())
    )
    return df.join(totals, list(keys))


def with_group_fractions(
    df: DataFrame, keys: Sequence[str], **values: str
) -> DataFrame:
    """For each ``name=column``, add the value divided by its group's sum, or null if the sum is 0."""
    fractions = (
        f"try_divide({column}, {name}) AS {name}" for name, column in values.items()
    )
    return with_group_sums(df, keys, **values).selectExpr(*df.columns, *fractions)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``. Rows are reduced map-side first."""
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    latest = df.groupBy(*keys).agg(
        expr(
            f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS latest"
        )
    )
    return latest.selectExpr(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank in its group by descending ``value_col``, with gaps after ties. Null values get a null rank.

    Distinct values are range-partitioned and ranked within each partition. Only one subtotal per
    partition is accumulated across a whole group, so groups can be arbitrarily large.
    """
    value_counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    ranges = materialize(
        value_counts.repartitionByRange(*keys, desc(value_col)).withColumn(
            "range_no", spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("range_no")
    offsets = (
        ranges.groupBy(*keys, "range_no")
        .agg(F.sum("count").alias("size"))
        .select(
            *keys,
            "range_no",
            (F.sum("size").over(offset_window) - col("size")).alias("ahead"),
        )
    )
    rank_window = Window.partitionBy(*keys, "range_no").orderBy(desc(value_col))
    rank = F.sum("count").over(rank_window) + expr("ahead - count + 1")
    ranks = ranges.join(offsets, [*keys, "range_no"]).select(
        *keys, value_col, rank.alias(rank_col)
    )
    return df.join(ranks, [*keys, value_col], "left").selectExpr(*df.columns, rank_col)
