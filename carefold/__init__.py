"""carefold: longitudinal clinic-record analytics on Spark.

The library turns an entity-attribute-value store of clinical observations
("obs") hung on visits ("encounter") into per-visit tables, per-person running
state, curated person-day facts, data-quality checks and programme reports.
Every job is a lazy DataFrame plan: Catalyst prunes columns and pushes filters
to the Parquet scans, and the only data that reaches the Spark driver are
watermarks and run-log rows.

Subpackages:

* ``sources``   reading and writing tables (Parquet, CSV, ranged extracts, run log)
* ``functions`` column-level helpers (cleaning, dates, code decoding)
* ``operators`` reusable DataFrame operators (ordered scans, pivots, joins,
  incremental maintenance, quality checks)
* ``plans``     the jobs themselves, one function per job
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
