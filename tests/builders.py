"""Small raw landings built in tests: raw text rows plus their file manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from claimflow import contracts as C
from claimflow.sources.tables import Landing, with_batch_date

POLICY_RAW = T.StructType([T.StructField(c, T.StringType()) for c in C.POLICY_COLUMNS + ["archivo"]])
CLAIM_RAW = T.StructType([T.StructField(c, T.StringType()) for c in C.CLAIM_COLUMNS + ["archivo"]])

F2_POLICY = {"poliza_id": "P01", "cliente_id": "C01", "producto": "AUTO", "suma_asegurada": "1000",
             "prima_mensual": "100", "fecha_inicio": "2023-01-01", "estado": "ACTIVA", "region": "CDMX"}
F2_CLAIM = {"siniestro_id": "S01", "poliza_id": "P01", "fecha_siniestro": "2023-02-01",
            "tipo_siniestro": "CHOQUE", "monto_reclamado": "500", "estado": "APROBADO"}


def pol_path(day: str) -> str:
    return f"entrada/polizas_{day.replace('-', '')}.csv"


def cla_path(day: str) -> str:
    return f"entrada/siniestros_{day.replace('-', '')}.csv"


def build(spark, policies: list[dict], claims: list[dict], day: str = "2024-03-01",
          policy_header: list[str] | None = None, claim_header: list[str] | None = None,
          files: list[dict] | None = None) -> Landing:
    """A landing of one batch date (unless rows carry their own ``archivo``)."""
    prow = [tuple(r.get(c) for c in C.POLICY_COLUMNS) + (r.get("archivo", pol_path(day)),) for r in policies]
    crow = [tuple(r.get(c) for c in C.CLAIM_COLUMNS) + (r.get("archivo", cla_path(day)),) for r in claims]
    pol = with_batch_date(spark.createDataFrame(prow, POLICY_RAW))
    cla = with_batch_date(spark.createDataFrame(crow, CLAIM_RAW))
    if files is None:
        files = [
            {"ruta": pol_path(day), "tabla": "polizas", "encabezado": policy_header or C.POLICY_REQUIRED},
            {"ruta": cla_path(day), "tabla": "siniestros", "encabezado": claim_header or C.CLAIM_REQUIRED},
        ]
    manifest = spark.createDataFrame([
        (f["ruta"], f["tabla"], f.get("llegada", dt.datetime(2024, 3, 2, 1, 0)), f["encabezado"],
         f.get("codificacion", "UTF-8"), f.get("lineas_malformadas", 0)) for f in files
    ], C.MANIFEST_SCHEMA)
    return Landing(policies=pol, claims=cla, files=with_batch_date(manifest, "ruta"))
