"""dustline: PySpark jobs for an air-quality warehouse and the analyses around it.

Modules:

- ``dustline.sources``: reading named tables, raw feed payloads, and writing
  partitioned outputs.
- ``dustline.functions``: column expressions (pollution bands, text to
  number, time handling) that stay inside Spark's code generation.
- ``dustline.operators``: DataFrame-to-DataFrame building blocks (sums with
  exact decimals, global row numbers, pivots with margins, profiles,
  point-in-polygon joins, gap filling, ...).
- ``dustline.plans``: the jobs themselves: feed discovery, the type-2 station
  dimension, fact merges, the 24-hour marts, business reports, reading
  analytics, survey clean-up, documents, HTML and OCR extraction and
  forecasting of many series at once.
- ``dustline.streaming``: Structured Streaming versions of the ingest and
  warehouse jobs.

Every job takes a ``SparkSession`` and the folder that holds the tables and
returns a lazy DataFrame; nothing is collected to the driver unless it is a
bounded piece of metadata.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
