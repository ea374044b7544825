"""Named jobs over a landing folder: each takes ``(spark, root, ...)`` and returns a DataFrame.

``root`` is a folder holding the landed Parquet tables (see ``claimflow.sources.tables``).
Jobs that write take their output locations as arguments; when none is given they write
under a fresh folder of the session's shared working folder.
"""
