"""deskpulse: IT-incident report ingest and dashboard analytics on Apache Spark.

The package turns monthly service-desk workbooks into two stored tables (one row
per incident, one row per day and customer group) and answers dashboard and
history questions over them.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst sees the whole plan; the ``plans`` modules wrap them into
jobs that take a folder of tables.

Subpackages:

* ``functions``  - column expressions (timestamp parsing, SLA rules, rounding).
* ``sources``    - table readers, the workbook decoder, the department map, JDBC.
* ``operators``  - report cleaning, facts, upserts, dashboard and history metrics.
* ``plans``      - runnable jobs over a folder of tables, writing results.
* ``streaming``  - Structured Streaming jobs that keep the tables current.
"""

__version__ = "0.1.0"
