"""CSV files in the feed's dialect: header line, comma separator, quotes doubled.

Reading keeps every field as text and binds columns by the file's own header, so files
whose columns come in another order, or with extra columns, line up by name. Writing uses
the same dialect, keeps leading and trailing spaces, writes null as an empty field and
dates as YYYY-MM-DD, so a written file reads back to the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import batch_date
from claimflow.operators.inference import with_inferred_types

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, paths: str | list[str], infer_types: bool = False) -> DataFrame:
    """Files sharing one header, every column as text, plus ``archivo`` (the file path).

    With ``infer_types`` each column gets the type that fits all its values, which takes one more pass.
    """
    df = spark.read.options(**READ_OPTIONS).csv(paths)
    if infer_types:
        df = with_inferred_types(df, df.columns)
    return df.withColumn("archivo", F.col("_metadata.file_path"))


def read_by_header(spark: SparkSession, files_by_header: dict[tuple[str, ...], list[str]],
                   columns: list[str]) -> DataFrame:
    """Files grouped by their header, read group by group and unioned by column name.

    ``files_by_header`` maps each distinct header (from the landed-file manifest) to its
    file paths; there are only as many groups as header layouts. Columns a group lacks are
    null; the result has ``columns`` plus ``archivo``.
    """
    parts = []
    for _, paths in sorted(files_by_header.items()):
        df = read_csv_text(spark, paths)
        parts.append(df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                 for c in columns], "archivo"))
    return reduce(DataFrame.unionByName, parts)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              dynamic: bool = False) -> None:
    """Write ``df`` as headed CSV in the feed's dialect.

    Replaces ``path`` whole, or with ``dynamic`` only the partitions ``df`` carries.
    """
    writer = df.write.options(**WRITE_OPTIONS).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files under ``folder``: path, table, batch date, arrival time and size.

    Only file metadata is read (the content column of the binary file source is never
    selected). The table is the file name's prefix (``polizas``/``siniestros``) or the file
    name inside a ``fecha_proceso=`` folder. Zero-byte files are not listed, so a date whose
    file is empty shows that file as missing.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.csv").load(folder)
               .select("path", "modificationTime", "length"))
    name = F.regexp_extract("path", r"([^/]+)\.csv$", 1)
    table = F.regexp_extract(name, r"^([a-z]+)", 1)
    return listing.select(
        F.col("path").alias("ruta"), table.alias("tabla"), batch_date("path").alias("fecha_proceso"),
        F.col("modificationTime").alias("llegada"), F.col("length").alias("tamano"))


def complete_batches(files: DataFrame) -> DataFrame:
    """Per batch date: whether its policy file and its claim file are both present."""
    return files.groupBy("fecha_proceso").agg(
        F.coalesce(F.bool_or(F.col("tabla") == "polizas"), F.lit(False)).alias("hay_polizas"),
        F.coalesce(F.bool_or(F.col("tabla") == "siniestros"), F.lit(False)).alias("hay_siniestros"),
    ).withColumn("completo", F.col("hay_polizas") & F.col("hay_siniestros"))
