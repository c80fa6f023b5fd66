"""Incrementally update stored reports and estimates.

Tables are partitioned by period, and large tables are also bucketed by zone. An update writes only
its own rows, as a new delta layer in the affected buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from rezone.operators.groups import distinct_keys
from rezone.operators.restate import ZONE_KEY
from rezone.operators.tallies import REPORT_ORDER, TALLY_KEY, get_current_tallies
from rezone.runtime import materialize, parts_of
from rezone.sources.versioned import VersionedTable

TALLY_SCHEMA = (
    "period int, source_id bigint, ballot string, reported_at timestamp, report_id bigint, eligible bigint, "
    "voters bigint, valid bigint, invalid bigint, party_votes array<struct<party: string, votes: bigint>>"
)

# With 128 MB input splits and 20 periods, each bucket holds about 400 MB per period.
PARTS_PER_BUCKET = 64
MAX_BUCKETS = 16_384


def period_buckets_sql(zone_id: str, reports: DataFrame) -> str:
    """Build SQL for a partition ID from the period and zone hash, scaling the bucket count to ``reports``."""
    num_buckets = min(
        max(math.ceil(parts_of(reports) / PARTS_PER_BUCKET), 1), MAX_BUCKETS
    )
    return f"period * {num_buckets}L + pmod(xxhash64({zone_id}), {num_buckets})"


def tally_table(spark: SparkSession, path: str, feed: DataFrame) -> VersionedTable:
    """Return the table of current tallies per source zone and ballot, bucketed for the size of ``feed``."""
    return VersionedTable(
        spark,
        path,
        TALLY_SCHEMA,
        period_buckets_sql("source_id", feed),
        TALLY_KEY,
        REPORT_ORDER,
    )


def zone_table(
    spark: SparkSession, path: str, schema: str, feed: DataFrame
) -> VersionedTable:
    """Return a table of target zone results, in which all rows for a zone and ballot are replaced together."""
    return VersionedTable(
        spark, path, schema, period_buckets_sql("target_id", feed), ZONE_KEY
    )


def merge_reports(table: VersionedTable, reports: DataFrame, **progress) -> None:
    """Upsert ``reports`` into a :func:`tally_table`. A stored report is only replaced by a newer one."""
    table.add_layer(get_current_tallies(reports), **progress)


def affected_zone_weights(reports: DataFrame, weights: DataFrame) -> DataFrame:
    """Return all weights, per ballot, for the target zones affected by ``reports``."""
    affected_zones = distinct_keys(
        weights.join(distinct_keys(reports, TALLY_KEY), ["period", "source_id"]),
        ZONE_KEY,
    )
    return materialize(weights.join(affected_zones, ["period", "target_id"]))


def replace_zones(
    table: VersionedTable, updates: DataFrame, affected_zones: DataFrame, **progress
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``affected_zones`` in a :func:`zone_table` with ``updates``, removing any stale rows.

    Returns the stored rows for these zones before and after the update.
    """
    zone_keys = distinct_keys(affected_zones, ZONE_KEY)
    partitions = table.partitions_of(affected_zones)
    previous_rows = table.read(partitions, zone_keys)
    table.add_layer(updates, zone_keys, **progress)
    return previous_rows, table.read(partitions, zone_keys)
