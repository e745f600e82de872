"""Department map: code to department path, from the decoded map workbook.

The map's first row (smallest ``row_idx``) is its header.  Columns are found by
their exact header text; codes and paths are kept exactly as stored.  When a
code is listed again further down, the later row is the newer one and wins,
even with a null path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.config import ORG_MAP_CODE_HEADER, ORG_MAP_PATH_HEADER


def _header_positions(org_map_rows: DataFrame) -> tuple[int, int, int]:
    """``(header_row_idx, code_position, path_position)`` with 1-based positions.

    The header is a single row, so fetching it to the driver is bounded.
    """
    header = (
        org_map_rows.select("row_idx", "cells").orderBy("row_idx").limit(1).collect()
    )
    if not header:
        raise ValueError("the department map has no rows")
    row_idx, cells = header[0]["row_idx"], list(header[0]["cells"] or [])
    try:
        code_pos = cells.index(ORG_MAP_CODE_HEADER) + 1
        path_pos = cells.index(ORG_MAP_PATH_HEADER) + 1
    except ValueError as exc:
        raise ValueError(f"department map header lacks a required column: {cells!r}") from exc
    return row_idx, code_pos, path_pos


def org_map_listings(org_map_rows: DataFrame) -> DataFrame:
    """Every data row of the map with a non-null code: ``row_idx, department_code, department_name``."""
    header_idx, code_pos, path_pos = _header_positions(org_map_rows)
    return (
        org_map_rows
        .where(F.col("row_idx") > F.lit(header_idx))
        .select(
            "row_idx",
            F.get("cells", code_pos - 1).alias("department_code"),
            F.get("cells", path_pos - 1).alias("department_name"),
        )
        .where(F.col("department_code").isNotNull())
    )


def org_map_scan(org_map_rows: DataFrame) -> DataFrame:
    """Lookup ``department_code -> department_name``: one row per code, the last listing wins."""
    return (
        org_map_listings(org_map_rows)
        .groupBy("department_code")
        .agg(F.max_by("department_name", "row_idx").alias("department_name"))
    )


def org_map_conflicts(org_map_rows: DataFrame) -> DataFrame:
    """Codes listed more than once, with how many listings and paths, and which path is kept."""
    return (
        org_map_listings(org_map_rows)
        .groupBy("department_code")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("department_name").alias("distinct_paths"),
            F.min_by("department_name", "row_idx").alias("first_path"),
            F.max_by("department_name", "row_idx").alias("kept_path"),
        )
        .where(F.col("listings") >= 2)
    )
