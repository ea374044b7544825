"""Judge one pair of landed CSV files by path, as the validation command does.

Headers are read first (Spark reads only each file's first line to name the columns), so a
missing file or a missing required column is reported without scanning any row. Rows are
then read as text, bound by the header; quoted fields may hold line breaks. A record with more
fields than the header, or bytes that are not UTF-8, make the batch a parse failure; such
records are left out of the scored rows, as the landed tables leave them out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimflow import contracts as C
from claimflow.operators import quality as Q
from claimflow.sources import csvfiles
from claimflow.sources.csvlines import data_rows, file_manifest, read_records
from claimflow.sources.warehouse import path_exists


def read_header(spark: SparkSession, path: str) -> list[str] | None:
    """The header fields of a CSV file, [] for an empty file, None when it is absent."""
    if not path_exists(spark, path):
        return None
    df = spark.read.options(**csvfiles.READ_OPTIONS).csv(path)
    return [] if not df.columns else list(df.columns)


def _scan(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, Row]:
    """(rows that fit the header, what the file says of itself)."""
    records = read_records(spark, path).withColumn("archivo", F.lit(path))
    facts = file_manifest(records).withColumn("tabla", F.lit(table)).limit(1)
    return data_rows(records, facts, table).drop("fecha_proceso"), facts.first()


def validate_files(spark: SparkSession, policy_path: str, claim_path: str,
                   batch_day: dt.date | None = None,
                   threshold: float = C.CORRUPTION_THRESHOLD) -> DataFrame:
    """Verdict of one batch given its policy and claim CSV paths (one row)."""
    day = F.lit(batch_day or dt.date.today())
    headers = {C.POLICY_TABLE: read_header(spark, policy_path), C.CLAIM_TABLE: read_header(spark, claim_path)}
    paths = {C.POLICY_TABLE: policy_path, C.CLAIM_TABLE: claim_path}
    schema_ok = all(h and set(C.REQUIRED_COLUMNS[t]) <= set(h) for t, h in headers.items())
    manifest_rows, raw = [], {}
    for table, header in headers.items():
        if header is None:
            continue
        if header and schema_ok:
            raw[table], fact = _scan(spark, paths[table], table)
            malformed, encoding = fact.lineas_malformadas, fact.codificacion
        else:
            malformed, encoding = 0, C.EXPECTED_ENCODING
        manifest_rows.append((paths[table], table, None, header, encoding, malformed))
    files = spark.createDataFrame(manifest_rows, C.MANIFEST_SCHEMA).withColumn("fecha_proceso", day)

    def table_rows(table: str) -> DataFrame:
        cols = C.DATA_COLUMNS[table]
        if table in raw:
            df = raw[table]
            return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                               for c in cols], "archivo").withColumn("fecha_proceso", day)
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in cols + ["archivo"])).withColumn(
            "fecha_proceso", day)

    stats = Q.file_measures(table_rows(C.POLICY_TABLE), table_rows(C.CLAIM_TABLE), files)
    return Q.verdicts(files, stats, threshold)
