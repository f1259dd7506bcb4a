"""The jobs: derived tables, running state, curated facts, extracts and reports.

Each job is a function ``job(spark, source_dir, **parameters) -> DataFrame``
built from the operators; jobs that must persist a table take an output
folder or write under the session's shared checkpoint folder.
"""
