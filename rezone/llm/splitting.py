"""Split arbitrarily large groups into parts small enough for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, pmod, spark_partition_id, xxhash64, zeroifnull

from rezone.llm.arrays import rebatch_by_group
from rezone.operators.groups import aggregate_for_join
from rezone.runtime import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in each row's group.

    Rows are range-partitioned and summed within each partition, so the window over a whole group only
    processes one subtotal per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*keys).orderBy("range_no").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "range_no").orderBy(*order_by).rowsBetween(*frame)
    )
    subtotals = partitioned.groupBy(*keys, "range_no").agg(
        F.sum(weight).alias("subtotal")
    )
    partition_offsets = subtotals.select(
        *keys, "range_no", F.sum("subtotal").over(preceding_partitions).alias("carried")
    )
    prefix_sum = zeroifnull("carried") + zeroifnull(F.sum(weight).over(preceding_rows))
    return partitioned.join(partition_offsets, [*keys, "range_no"]).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_stripes(
    df: DataFrame, group_col: str, member_col: str, weight: Column, target_weight: int
) -> DataFrame:
    """Hash each group's rows into buckets with a total weight of roughly ``target_weight`` or less.

    Adds ``stripes`` (the group's bucket count) and ``stripe`` (the row's bucket). ``df`` is read twice.
    """
    stripe_counts = aggregate_for_join(
        df,
        [group_col],
        ceil(F.sum(weight) / target_weight).cast("int").alias("stripes"),
    )
    return df.join(stripe_counts, group_col).withColumn(
        "stripe", pmod(xxhash64(member_col, group_col), "stripes").cast("int")
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. Each group must be of bounded size.

    Unlike ``applyInArrow``, each call receives multiple groups, so small groups can be processed together.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, *keys):
            yield from func(batch)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
