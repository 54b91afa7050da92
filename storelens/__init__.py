"""storelens: app-store report analytics on Apache Spark.

The package turns raw Apple App Store and Google Play report feeds into typed,
partitioned silver tables, a star schema of six dimensions and three facts,
and KPI, audit and streaming jobs on top of them.

Layout:

* ``functions``  - column expressions: value parsers, header parsing, keys.
* ``sources``    - readers for raw feed tables, CSV deliveries and silver.
* ``operators``  - DataFrame -> DataFrame transforms (normalisers, checks,
  unions, dimensions, facts, KPIs, analytics, audits).
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``: the
  raw-to-silver loads, gold build and every report query.
* ``streaming``  - Structured Streaming jobs over arriving report files.
"""

__version__ = "0.1.0"
