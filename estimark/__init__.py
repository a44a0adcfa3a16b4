"""estimark: story point estimation and evaluation as Spark DataFrame jobs.

The package reads issue-tracker exports, selects evaluation splits, turns
issue text into fixed-length token ids, fits and applies a per-project token
regression, scores with a model the user supplies, turns raw scores into
story point suggestions and reports row-level errors and per-project metrics.

Layout:

* ``sources``   - readers for export files, tables and written outputs
* ``functions`` - column expressions (text rules, tokens, rounding, formats)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``sinks``     - writers for predictions, metrics, summaries and tables
* ``plans``     - end-to-end jobs composed from operators
* ``streaming`` - Structured Streaming versions of the ingest and scoring jobs
* ``jobs``      - one entry point per job taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
