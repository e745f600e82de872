"""Sort keys that decide which of several report rows wins.

The newest report wins and ties go to the smallest path.  The keys are structs
for ``min_by``: they let a winner be chosen by an ordinary aggregate, which Spark
combines map-side, so a key repeated in many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_report_key(modified: Column, path: Column, *more: Column) -> Column:
    """Struct that sorts the newest ``modified`` first, then the smallest ``path``, then ``more``."""
    fields = [(-F.unix_micros(modified)).alias("newest"), path.alias("path")]
    fields += [c.alias(f"k{i}") for i, c in enumerate(more)]
    return F.struct(*fields)
