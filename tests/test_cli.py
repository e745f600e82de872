"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from deskpulse.__main__ import jobs, main
from tests.conftest import data_root


def test_runs_a_dashboard_job_with_a_request(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="deskpulse-cli-"), "sla")
    code = main(["sla_compliance", os.path.join(data_root(), "sf0.01"), out,
                 "--start", "2020-01-01", "--end", "2020-03-01", "--groups", "GRUPO SARVIX 0001"])
    assert code == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r["priority"] for r in rows} <= {"Critical", "High", "Medium", "Low"}
