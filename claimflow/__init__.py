"""claimflow: quality-gated batch analytics for insurance policy and claim files on Spark.

Daily policy (poliza) and claim (siniestro) files land as CSV text. claimflow reads them
by header name, scores their quality, routes each batch date whole to processing or
quarantine, summarises accepted batches by product into a date-partitioned table and
keeps an audit trail. Every step is a DataFrame plan, so one job handles one day or
years of batches.

Sub-packages:

* ``functions``  column expressions: null tokens, numeric and date parsing, batch dates.
* ``sources``    raw tables, CSV files bound by header, warehouse tables and sinks.
* ``operators``  DataFrame-to-DataFrame operators: ingest, quality, summary, state, reports.
* ``plans``      named jobs ``(spark, root, ...) -> DataFrame`` over a folder of landed tables.
* ``streaming``  Structured Streaming versions of ingest, gate and summary upsert.

``python -m claimflow`` runs the validation, summary and flow jobs from a shell.
"""

__version__ = "0.1.0"
