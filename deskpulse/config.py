"""Fixed vocabulary of the incident reports and the service-level policy.

The values here are part of the report format: sheet names, the positional
column names of each sheet, the priority labels and the hours each priority may
take before it breaches its service level agreement (SLA).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Worksheet names of a monthly report workbook.
CLOSED_SHEET = "MONTHLY INCIDENTS CLOSED"
BACKLOG_SHEET = "MONTHLY INCIDENTS BACKLOG"
RAISED_SHEET = "MONTHLY INCIDENTS RAISED"
REPORT_SHEETS = (CLOSED_SHEET, BACKLOG_SHEET, RAISED_SHEET)

# Value of backlog_indicator for rows from the closed and the backlog sheet.
CLOSED = "closed"
BACKLOG = "backlog"

# Positional column names of the closed and backlog sheets (20 cells).
INCIDENT_COLUMNS = (
    "incident_code", "customer_company_group", "customer_company", "creation_tstamp",
    "resolution_tstamp", "incident_status", "incident_description", "support_group",
    "tower_group", "domain_group", "priority", "resolution_description",
    "assigned_organization", "inc_category", "last_mod_date", "inc_type", "inc_element",
    "aging_days", "client_loc", "client_dept",
)

# Positional column names of the raised sheet (21 cells: urgency follows priority).
RAISED_COLUMNS = (
    "incident_code", "customer_company_group", "customer_company", "creation_tstamp",
    "resolution_tstamp", "incident_status", "incident_description", "support_group",
    "tower_group", "domain_group", "priority", "urgency", "resolution_description",
    "assigned_organization", "inc_category", "last_mod_date", "inc_type", "inc_element",
    "aging_days", "client_loc", "client_dept",
)

# Cell texts that mean "no value" in a report (matched exactly, untrimmed).
NA_MARKERS = ("", "N/A", "NA", "NULL", "#N/A", "n/a", "nan", "null", "None")

# Priority labels as written in the reports, most urgent first, with their
# English display names.
PRIORITIES = ("Crítica", "Alta", "Media", "Baja")
PRIORITY_LABELS = {"Crítica": "Critical", "Alta": "High", "Media": "Medium", "Baja": "Low"}
ENGLISH_PRIORITIES = ("Critical", "High", "Medium", "Low")

# Hours allowed to resolve an incident of each priority.
SLA_POLICY_HOURS = {"Crítica": 4, "Alta": 8, "Media": 120, "Baja": 360}

# Labels of the SLA outcome in dashboard panels.
SLA_MET_LABEL = "SLA met"
SLA_NOT_MET_LABEL = "SLA not met"

# Dashboard name for incidents without a mapped department.
NO_DEPARTMENT = "No Department Specified"

# Header texts of the department map workbook that locate its two used columns.
ORG_MAP_CODE_HEADER = "Departamento Código"
ORG_MAP_PATH_HEADER = "Ruta Departamentos - Desc.2"

# Column order of the stored incident table.
INCIDENT_TABLE_COLUMNS = (
    "incident_code", "clean_date", "month_year_opened", "month_year_closed",
    "customer_company_group", "department_name", "department_code", "department_desc",
    "creation_tstamp", "resolution_tstamp", "priority", "inc_type", "time_to_resolution",
    "sla_threshold", "sla_met", "backlog_indicator",
)

# Column order of the stored daily raised-count table.
DAILY_TABLE_COLUMNS = (
    "month_year", "clean_date", "customer_company_group", "total_raised",
    "P1_raised", "P2_raised", "P3_raised", "P4_raised",
)
DAILY_KEY = ("clean_date", "customer_company_group")
PRIORITY_COUNT_COLUMNS = ("P1_raised", "P2_raised", "P3_raised", "P4_raised")

# Time buckets a dashboard can group by; anything else means "day".
GRAINS = ("day", "week", "month")


@dataclass(frozen=True)
class DashboardRequest:
    """One dashboard question.

    ``start`` and ``end`` bound the first-of-month columns inclusively; ``groups``
    lists the customer groups to keep, or ``None`` for every non-null group;
    ``grain`` is ``day``, ``week`` or ``month`` (anything else means day).
    """

    start: _dt.date
    end: _dt.date
    groups: tuple[str, ...] | None = None
    grain: str = "week"

    @property
    def resolved_grain(self) -> str:
        return self.grain if self.grain in GRAINS else "day"


# The request the single-request jobs answer: mid-2019 to mid-2020, every
# customer group, weekly buckets.
STANDARD_REQUEST = DashboardRequest(
    start=_dt.date(2019, 7, 1), end=_dt.date(2020, 6, 15), groups=None, grain="week"
)


# A stricter candidate policy compared against the current one.
CANDIDATE_SLA_POLICY_HOURS = {"Crítica": 2, "Alta": 6, "Media": 72, "Baja": 240}
