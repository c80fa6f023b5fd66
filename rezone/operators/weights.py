"""Compute weights per period from the raw overlaps between source and target zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, try_divide

from rezone.functions.calendar import Calendar, state_voted
from rezone.operators.groups import with_group_fractions
from rezone.rules import COVERAGE, Coverage

PAIR_KEY = ("vintage", "source_id", "target_id")


def sum_overlap_fractions(overlaps: DataFrame) -> DataFrame:
    """Sum ``fraction`` per vintage, source and target. Rows with the same key are partial overlaps."""
    # Filtering nulls from all keys up front lets every downstream join reuse the same shuffle.
    valid_overlaps = overlaps.where(
        " AND ".join(f"{key} IS NOT NULL" for key in PAIR_KEY)
    )
    return valid_overlaps.groupBy(*PAIR_KEY).agg(F.sum("fraction").alias("fraction"))


def normalize_weights(pairs: DataFrame, by: str) -> DataFrame:
    """Add a ``weight`` that sums to 1 per vintage and ``by``; null where the fractions sum to 0.

    By ``target_id``, a restated count is a weighted average of source zones. By ``source_id``, each
    source zone is split among target zones, and overall totals are preserved.
    """
    return with_group_fractions(pairs, ["vintage", by], weight="fraction")


def expand_vintage_periods(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each row into one row per ``period`` that used its vintage."""
    return df.withColumn("period", explode(calendar.periods_of())).drop("vintage")


def join_zone_attributes(
    df: DataFrame, targets: DataFrame, *attributes: str
) -> DataFrame:
    """Left join attributes from the target zones, which are unique by id; null for an unmatched target."""
    return df.join(targets.select("target_id", *attributes), "target_id", "left")


def filter_coverage(df: DataFrame, coverage: Coverage = COVERAGE) -> DataFrame:
    """Drop rows whose state did not vote in their period. Imprecise source borders may still overlap such states."""
    return df.where(state_voted(coverage=coverage))


def _normalize_in_one_shuffle(overlaps: DataFrame) -> DataFrame:
    """Sum the fractions and normalize them by target, with all overlaps of a vintage and target in one partition."""
    zone_key = ["vintage", "target_id"]
    total = F.sum("fraction").over(Window.partitionBy(*zone_key))
    return sum_overlap_fractions(overlaps.repartition(*zone_key)).withColumn(
        "weight", try_divide("fraction", total)
    )


def compute_averaging_weights(
    overlaps: DataFrame,
    calendar: Calendar,
    targets: DataFrame,
    coverage: Coverage = COVERAGE,
    may_be_crowded: bool = True,
) -> DataFrame:
    """Compute weights per period that sum to 1 for each target whose state voted.

    Pass ``may_be_crowded=False`` to save several shuffles when the overlaps are known not to be skewed by target.
    """
    if may_be_crowded:
        weights = normalize_weights(sum_overlap_fractions(overlaps), by="target_id")
    else:
        weights = _normalize_in_one_shuffle(overlaps)
    return (
        weights.transform(join_zone_attributes, targets, "state_code")
        .transform(expand_vintage_periods, calendar)
        .transform(filter_coverage, coverage)
        .selectExpr("period", "source_id", "target_id", "weight")
    )


def compute_splitting_weights(overlaps: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute positive weights per period that sum to 1 for each source."""
    weights = normalize_weights(
        sum_overlap_fractions(overlaps).where("fraction > 0"), by="source_id"
    )
    return expand_vintage_periods(weights, calendar).selectExpr(
        "period", "source_id", "target_id", "weight"
    )
