"""Column expressions used by the operators."""

from deskpulse.functions.cells import cell, cleaned_cell, is_blank_row, na_to_null
from deskpulse.functions.departments import department_code, department_desc, top_unit
from deskpulse.functions.ordering import newest_report_key
from deskpulse.functions.priorities import (
    priority_count,
    priority_counts,
    priority_label,
    priority_rank,
    sla_label,
    sla_met,
    sla_threshold,
)
from deskpulse.functions.rounding import rounded_mean, rounded_percent, rounded_ratio
from deskpulse.functions.timestamps import (
    bucket_label,
    floored_days_between,
    floored_hours_between,
    grain_bucket,
    grain_bucket_expr,
    month_start,
    parse_day_first_date,
    parse_day_first_timestamp,
    week_start,
)

__all__ = [
    "bucket_label", "cell", "cleaned_cell", "department_code", "department_desc",
    "floored_days_between", "floored_hours_between", "grain_bucket", "grain_bucket_expr",
    "is_blank_row", "month_start", "na_to_null", "newest_report_key", "parse_day_first_date",
    "parse_day_first_timestamp", "priority_count", "priority_counts", "priority_label",
    "priority_rank", "rounded_mean", "rounded_percent", "rounded_ratio", "sla_label",
    "sla_met", "sla_threshold", "top_unit", "week_start",
]
