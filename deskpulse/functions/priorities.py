"""Priority and SLA expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.config import (
    PRIORITIES,
    PRIORITY_LABELS,
    SLA_MET_LABEL,
    SLA_NOT_MET_LABEL,
    SLA_POLICY_HOURS,
)


def sla_threshold(priority: Column, policy: Mapping[str, int] = SLA_POLICY_HOURS) -> Column:
    """Hours allowed for a priority label (int); null for an unknown label."""
    expr = None
    for label, hours in policy.items():
        expr = (F.when if expr is None else expr.when)(priority == F.lit(label), F.lit(int(hours)))
    return expr.cast("int")


def sla_met(hours: Column, threshold: Column) -> Column:
    """Resolution hours within the allowed hours; null when either side is null."""
    return hours <= threshold


def priority_rank(priority: Column) -> Column:
    """1 for the most urgent label to 4 for the least; null for other texts."""
    expr = None
    for rank, label in enumerate(PRIORITIES, start=1):
        expr = (F.when if expr is None else expr.when)(priority == F.lit(label), F.lit(rank))
    return expr.cast("int")


def priority_label(priority: Column) -> Column:
    """English display name of a report priority label; null for other texts."""
    expr = None
    for label in PRIORITIES:
        expr = (F.when if expr is None else expr.when)(
            priority == F.lit(label), F.lit(PRIORITY_LABELS[label])
        )
    return expr


def sla_label(met: Column) -> Column:
    """'SLA met', 'SLA not met' or null for an unknown outcome."""
    return F.when(met, F.lit(SLA_MET_LABEL)).when(~met, F.lit(SLA_NOT_MET_LABEL))


def priority_count(priority: Column, label: str) -> Column:
    """1 when the priority is exactly ``label``, else 0 (for summing)."""
    return F.when(priority == F.lit(label), F.lit(1)).otherwise(F.lit(0))


def priority_counts(priority: Column) -> list[Column]:
    """Sums of rows per priority label, named P1_raised .. P4_raised."""
    return [
        F.sum(priority_count(priority, label)).cast("bigint").alias(f"P{rank}_raised")
        for rank, label in enumerate(PRIORITIES, start=1)
    ]
