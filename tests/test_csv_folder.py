"""The flow on a folder of CSV files, whose content is made up for the test."""

import datetime as dt
import os

from claimflow.plans import flow
from claimflow.sources.warehouse import Warehouse

POLICIES = "poliza_id,cliente_id,producto,suma_asegurada,prima_mensual,fecha_inicio,estado,region"
CLAIMS = "siniestro_id,poliza_id,fecha_siniestro,tipo_siniestro,monto_reclamado,estado"
TURNED = "estado,monto_reclamado,tipo_siniestro,fecha_siniestro,poliza_id,siniestro_id"


def _landing(scratch, files):
    for name, content in files.items():
        path = f"{scratch}/landing/entrada/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content.encode() if isinstance(content, str) else content)
    return f"{scratch}/landing"


def _files(scratch):
    policy = 'P1,"Pérez, ""Ana""",AUTO,1000,100,2023-01-01,ACTIVA,CDMX\n'
    return _landing(scratch, {
        "polizas_20240501.csv": "﻿" + POLICIES + "\n\n" + policy,
        "siniestros_20240501.csv": CLAIMS + "\nS1,P1,2024-04-01,ROBO,50,APROBADO\n",
        "fecha_proceso=2024-05-02/polizas.csv": POLICIES + "\n" + policy,
        "fecha_proceso=2024-05-02/siniestros.csv": TURNED + "\nAPROBADO,70,ROBO,2024-04-01,P1,S2\nAPROBADO,5\n",
        "polizas_20240503.csv": POLICIES + "\n" + policy,
        "siniestros_20240503.csv": "",
        "polizas_20240504.csv": (POLICIES + "\n" + policy).encode("latin-1"),
        "siniestros_20240504.csv": CLAIMS + "\nS1,P1,2024-04-01,ROBO,50,APROBADO,more\n",
    })


def test_files_describe_themselves(spark, scratch):
    got = {r.ruta: r for r in flow.csv_file_manifest(spark, _files(scratch)).collect()}
    assert len(got) == 8
    first = got["entrada/polizas_20240501.csv"]
    assert first.encabezado == POLICIES.split(",") and first.filas == 1
    assert got["entrada/fecha_proceso=2024-05-02/siniestros.csv"].encabezado == TURNED.split(",")
    empty = got["entrada/siniestros_20240503.csv"]
    assert (empty.tabla, empty.fecha_proceso, empty.encabezado, empty.filas) == ("siniestros", dt.date(2024, 5, 3), [], 0)
    assert got["entrada/polizas_20240504.csv"].codificacion == "ISO-8859-1"
    bad = got["entrada/siniestros_20240504.csv"]
    assert (bad.lineas_malformadas, bad.filas) == (1, 0)


def test_backfill_from_files(spark, scratch):
    warehouse = f"{scratch}/warehouse"
    rows = flow.csv_folder_backfill(spark, _files(scratch), warehouse).collect()
    assert len(rows) == 8
    verdicts = {r.fecha_proceso.day: (r.estado_final, r.mensaje_error) for r in rows}
    assert verdicts == {1: ("VALIDO", None), 2: ("CORRUPTO", "rate"), 3: ("CORRUPTO", "missing_file"), 4: ("CORRUPTO", "parse")}
    summary = spark.read.parquet(Warehouse(warehouse).summary).collect()
    assert [(r.producto, r.numero_polizas, r.total_monto_reclamado) for r in summary] == [("AUTO", 1, 50.0)]
    held = spark.read.parquet(Warehouse(warehouse).quarantine("polizas"))
    assert held.groupBy("motivo").count().count() == 3


def test_one_date_from_files(spark, scratch):
    rows = flow.csv_folder_backfill(spark, _files(scratch), f"{scratch}/warehouse", batch_date="2024-05-01").collect()
    assert {(r.nombre_archivo, r.estado_final) for r in rows} == {
        ("entrada/polizas_20240501.csv", "VALIDO"), ("entrada/siniestros_20240501.csv", "VALIDO")}
