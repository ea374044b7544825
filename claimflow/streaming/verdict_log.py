"""A log of verdicts while files stream in, with one for a missing file as soon as its run is due.

State is kept per batch date: the manifest records of its files so far, and whether a missing file has been
reported. A timer on arrival time ends the wait for a file that doesn't come. Time moves on with the arrivals;
``record_time`` moves it on when nothing arrives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from claimflow import contracts as C
from claimflow.operators.manifest import due_time_micros
from claimflow.sources import warehouse as W
from claimflow.sources.tables import with_batch_date
from claimflow.streaming import jobs

FILE_FIELDS = ["ruta", "tabla", "llegada_us", "encabezado", "codificacion", "lineas_malformadas", "datos"]
FILE_STATE = ("ruta string, tabla string, llegada_us long, encabezado array<string>, codificacion string, "
              "lineas_malformadas long, datos string")
EVENT_SCHEMA = f"fecha_proceso date, emitido_us long, {FILE_STATE}"
LOG_SCHEMA = T.StructType([
    T.StructField("fecha_proceso", T.DateType()), T.StructField("emitido_en", T.TimestampType()),
    T.StructField("estado_final", T.StringType()), T.StructField("motivo", T.StringType())])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class AwaitedFiles(StatefulProcessor):
    """Says of each batch date when both files are there, and before that when one is missing at the due time.

    A missing file gives one row without a file; a complete date gives a row for each of its files.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.files = handle.getListState("files", FILE_STATE)
        self.reported = handle.getValueState("reported", "since long")

    def _missing(self, day: dt.date, due: int) -> Iterator[Row]:
        if not self.reported.exists():
            self.reported.update((due,))
            yield Row(fecha_proceso=day, emitido_us=due, **dict.fromkeys(FILE_FIELDS))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        day = key[0]
        if day is None:  # only tells the time
            return
        new = list(rows)
        due = new[0].vence_us
        files = [tuple(f) for f in self.files.get()] + [tuple(r[c] for c in FILE_FIELDS) for r in new]
        self.files.put(files)
        latest = max(f[2] for f in files)
        first = {table: min(f[2] for f in files if f[1] == table) for table in {f[1] for f in files}}
        complete = len(first) == len(C.DATA_COLUMNS)
        if (max(first.values()) if complete else latest) > due:
            yield from self._missing(day, due)
        elif not complete:
            self.handle.registerTimer(due // 1000)
        if complete:
            self.reported.update((due,))  # nothing is missing any more
            for file in files:
                yield Row(fecha_proceso=day, emitido_us=latest, **dict(zip(FILE_FIELDS, file)))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._missing(key[0], expiredTimerInfo.getExpiryTimeInMs() * 1000)

    def close(self) -> None:
        pass


def record_time(spark: SparkSession, landing: str, now: dt.datetime) -> None:
    """Tell the stream that it is ``now``, so that it reports missing files although none arrives.

    Adds a manifest record without a file to the landing area. A scheduler calls this once all files that arrived before
    ``now`` are listed there.
    """
    (spark.createDataFrame([(now,)], "llegada timestamp")
     .select(*[F.col(f.name) if f.name == "llegada" else F.lit(None).cast(f.dataType).alias(f.name)
               for f in jobs.ARRIVAL_SCHEMA.fields])
     .coalesce(1).write.mode("append").parquet(f"{landing}/archivos"))


def start_verdict_log(spark: SparkSession, landing: str, output: str, checkpoint: str, max_files: int = 16,
                      disorder: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Log a verdict for each batch date when both files are there, and a ``missing_file`` verdict when one is late.

    A file is late after 02:00 UTC of the day after its batch date. The date's later verdict replaces the first one.
    Manifest records may reach the landing area out of order by up to ``disorder``; missing files are reported that much
    after they are due. The log is partitioned by micro-batch, so a restart neither loses nor repeats a verdict.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        missing = events.where("ruta IS NULL").select(
            "fecha_proceso", F.timestamp_micros("emitido_us").alias("emitido_en"),
            F.lit(C.CORRUPT).alias("estado_final"), F.lit("missing_file").alias("motivo"))
        files = events.where("ruta IS NOT NULL").withColumn("llegada", F.timestamp_micros("llegada_us"))
        verdicts = jobs._judge_dates(files, *jobs._dated_rows(spark, files)).select(
            "fecha_proceso", F.col("juzgado_en").alias("emitido_en"), "estado_final", "motivo")
        jobs._write_batch(missing.unionByName(verdicts), output, batch_id)
        events.unpersist()

    dated = jobs.arrivals(spark, landing, max_files, with_times=True).withWatermark("llegada", disorder)
    awaited = (dated.withColumn("llegada_us", F.unix_micros("llegada"))
               .withColumn("vence_us", due_time_micros(F.col("fecha_proceso")))
               .groupBy("fecha_proceso").transformWithState(AwaitedFiles(), EVENT_SCHEMA, "append", "eventTime"))
    writer = awaited.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # timers need it; a query keeps the settings that it started with
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(PROVIDER, before)


def read_verdict_log(spark: SparkSession, output: str) -> DataFrame:
    """Every verdict issued so far; ``vigente`` marks the last one of each batch date."""
    log = W.read_or_empty(spark, output, LOG_SCHEMA).select(*LOG_SCHEMA.names)
    last = F.max("emitido_en").over(Window.partitionBy("fecha_proceso"))  # a date has hardly more than two
    return log.withColumn("vigente", F.col("emitido_en") == last)
