"""ledgerlake: sales, margin and inventory analytics for ERP exports on Apache Spark.

The library turns twelve raw ERP entities (masters, sales documents and the
inventory ledger) into a star schema, a KPI layer, report datasets and a set
of reconciliation checks, all expressed as DataFrame operations so that Spark
plans, partitions and shuffles the work.

Layout:

* ``sources``   - declared schemas, raw reads and writes (Parquet, CSV),
                  manifests and fingerprints.
* ``functions`` - column helpers: money rounding, ratios, calendar keys,
                  dense surrogate keys and distributed dense ranks.
* ``operators`` - table-to-table steps: document posting, staging,
                  dimensions, facts, inventory positions, KPI reports and
                  data-quality checks.
* ``plans``     - end-to-end jobs: warehouse refresh, semantic layer,
                  validation suites and one entry point per report.
* ``streaming`` - incremental intake of ledger movements.
"""

__version__ = "0.1.0"
