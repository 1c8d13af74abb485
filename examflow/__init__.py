"""examflow: PySpark batch and streaming jobs for national exam records.

The library converts landed ';'-separated files into typed Parquet, masks
registration numbers for a serving extract, builds per-municipality and
per-state summaries in a single aggregation pass, and offers the reports,
data-quality checks, answer-sheet analytics, estimates and feed processing a
data team runs on top of those records.

Layout:

* ``functions``  - column expressions (masking, number parsing, text checks).
* ``operators``  - DataFrame -> DataFrame transforms (summaries, ranking,
  sketches, graph components, clustering, models).
* ``sources``    - landing-file parsing and table I/O (Parquet, CSV, partitioned
  and incremental writes).
* ``plans``      - runnable jobs: each takes ``(spark, data_dir)`` and returns a
  DataFrame over the tables in ``data_dir``.
* ``streaming``  - Structured Streaming jobs over the registration feed and the
  landing folder.
"""

__version__ = "0.1.0"
