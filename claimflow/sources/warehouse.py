"""Warehouse tables: the date-partitioned summary and audit tables and the quarantine.

Tables are partitioned Parquet folders under one warehouse root, addressed by path so
that jobs need no metastore; ``register_tables`` also exposes them in the session catalog
with their descriptions. Loads replace only the partitions they carry (dynamic partition
overwrite), so reruns are idempotent and other dates are never touched; the audit table
is append-only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow import contracts as C


@dataclass(frozen=True)
class Warehouse:
    """Locations of the tables one pipeline writes."""

    root: str

    @property
    def summary(self) -> str:
        return f"{self.root}/{C.SUMMARY_TABLE}"

    @property
    def audit(self) -> str:
        return f"{self.root}/{C.AUDIT_TABLE}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/cuarentena_{table}"

    def state(self, name: str) -> str:
        return f"{self.root}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a metadata call on the driver, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` in ``schema``'s column order, or no rows if it does not exist."""
    if path_exists(spark, path):
        return _conform(spark.read.schema(schema).parquet(path), schema)
    return spark.createDataFrame([], schema)


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition: str,
                 seed: DataFrame | None = None, replace: bool = False) -> bool:
    """Create a partitioned table at ``path`` if absent (or when ``replace``).

    ``seed`` rows, when given, become the new table's content. Returns True when the
    table was (re)created, False when it already existed and was kept.
    """
    if path_exists(spark, path) and not replace:
        return False
    rows = _conform(seed, schema) if seed is not None else spark.createDataFrame([], schema)
    (rows.repartition(partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(partition).parquet(path))
    return True


def register_tables(spark: SparkSession, database: str, warehouse: Warehouse) -> None:
    """Expose the summary and audit folders as catalog tables with their descriptions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path, schema, part, desc in (
        (C.SUMMARY_TABLE, warehouse.summary, C.SUMMARY_SCHEMA, C.SUMMARY_PARTITION, C.SUMMARY_DESCRIPTION),
        (C.AUDIT_TABLE, warehouse.audit, C.AUDIT_SCHEMA, C.AUDIT_PARTITION, C.AUDIT_DESCRIPTION),
    ):
        cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
        if spark.catalog.tableExists(f"{database}.{name}"):
            # Re-pointing an external table only rewrites catalog metadata; a managed table
            # owns its files, so it is never dropped here.
            if spark.catalog.getTable(f"{database}.{name}").tableType != "EXTERNAL":
                raise ValueError(f"{database}.{name} exists and is not an external table")
            spark.sql(f"DROP TABLE {database}.{name}")
        spark.sql(
            f"CREATE TABLE {database}.{name} ({cols}) USING parquet "
            f"PARTITIONED BY ({part}) LOCATION '{path}' COMMENT '{desc}'")
        spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType,
                       partition: str, dates: list | None = None) -> None:
    """Replace the partitions of ``path`` that ``rows`` carries, leaving all others.

    ``dates`` lists partitions to be replaced even when ``rows`` has none for them; each
    such partition is overwritten with an empty file, so its old rows disappear.
    """
    data = _conform(rows, schema)
    (data.repartition(partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    for d in dates or []:
        empty = spark.createDataFrame([], T.StructType(
            [f for f in schema.fields if f.name != partition]))
        empty.write.mode("overwrite").parquet(f"{path}/{partition}={d.isoformat()}")


def append_rows(rows: DataFrame, path: str, schema: T.StructType, partition: str) -> None:
    """Append rows to a partitioned table."""
    _conform(rows, schema).repartition(partition).write.mode("append").partitionBy(partition).parquet(path)


def quarantine_rows(raw: DataFrame, reasons: DataFrame, path: str, judged: list | None = None) -> None:
    """Write every raw row of the rejected dates, unchanged, with its file and reason.

    ``raw`` holds the raw text rows with ``fecha_proceso``; ``reasons`` one row per
    rejected date (``fecha_proceso``, ``motivo``). A rerun replaces a date's partition;
    dates of ``judged`` that are no longer rejected are left without rows.
    """
    spark = raw.sparkSession
    # Partition values only: bounded by the calendar.
    days = T.StructType([T.StructField("fecha_proceso", T.DateType())])
    held = {r[0] for r in read_or_empty(spark, path, days).distinct().collect()} if judged else set()
    rejected = {r[0] for r in reasons.select("fecha_proceso").collect()}
    released = held & set(judged or []) - rejected
    # One row per rejected batch date: bounded by the number of dates, never by rows.
    rows = raw.join(F.broadcast(reasons.select("fecha_proceso", "motivo")), "fecha_proceso")
    cols = [c for c in raw.columns if c != "fecha_proceso"]
    out = rows.select(*cols, "motivo", "fecha_proceso")
    if rejected:
        # No shuffle by date: a rejected day may be large, so every task writes its own file.
        (out.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("fecha_proceso").parquet(path))
    for day in released:
        empty = spark.createDataFrame([], out.drop("fecha_proceso").schema)
        empty.write.mode("overwrite").parquet(f"{path}/fecha_proceso={day.isoformat()}")


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the summary and audit tables: type, position, partition flag.

    Types and partition flags come from the catalog; positions follow the contract order,
    in which the audit table's partition column is second.
    """
    rows = []
    for name, schema in ((C.SUMMARY_TABLE, C.SUMMARY_SCHEMA), (C.AUDIT_TABLE, C.AUDIT_SCHEMA)):
        order = {f.name: i + 1 for i, f in enumerate(schema.fields)}
        for col in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, col.name, col.dataType.upper(), order[col.name], bool(col.isPartition)))
    out = T.StructType([
        T.StructField("tabla", T.StringType()), T.StructField("columna", T.StringType()),
        T.StructField("tipo", T.StringType()), T.StructField("posicion", T.IntegerType()),
        T.StructField("particion", T.BooleanType())])
    return spark.createDataFrame(rows, out)
