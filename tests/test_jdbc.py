"""Statements the JDBC upsert sends to the database (no database is started here)."""

from __future__ import annotations

from deskpulse.config import DAILY_TABLE_COLUMNS, INCIDENT_TABLE_COLUMNS
from deskpulse.sources.jdbc import merge_statement


def test_ansi_merge_updates_non_key_columns_and_inserts_all():
    sql = merge_statement("summary_raised", "stage_1", DAILY_TABLE_COLUMNS,
                          ["clean_date", "customer_company_group"])
    assert sql.startswith("MERGE INTO summary_raised t USING stage_1 s ON "
                          "(t.clean_date = s.clean_date AND t.customer_company_group = s.customer_company_group)")
    assert "UPDATE SET month_year = s.month_year, total_raised = s.total_raised" in sql
    assert "clean_date = s.clean_date," not in sql.split("UPDATE SET")[1].split("WHEN NOT")[0]
    assert sql.endswith("VALUES (" + ", ".join(f"s.{c}" for c in DAILY_TABLE_COLUMNS) + ")")


def test_mysql_upsert_uses_duplicate_key_update():
    sql = merge_statement("summary_all_incidents", "stage_2", INCIDENT_TABLE_COLUMNS, ["incident_code"], "mysql")
    assert sql.startswith("INSERT INTO summary_all_incidents (incident_code, clean_date")
    assert "SELECT incident_code, clean_date" in sql and "FROM stage_2" in sql
    updates = sql.split("ON DUPLICATE KEY UPDATE ")[1].split(", ")
    assert updates == [f"{c} = VALUES({c})" for c in INCIDENT_TABLE_COLUMNS if c != "incident_code"]
