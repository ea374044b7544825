"""CSV files whose quoted fields hold line breaks, made up for the tests."""

import io
import os
import random

import pandas as pd
import pytest

from claimflow.plans import flow
from claimflow.plans.validation import validate_files

POLICIES = "poliza_id,cliente_id,producto,suma_asegurada,prima_mensual,fecha_inicio,estado,region"
CLAIMS = "siniestro_id,poliza_id,fecha_siniestro,tipo_siniestro,monto_reclamado,estado"


@pytest.fixture()
def small_pieces(spark):
    """Read even small files in many pieces."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_file_read_by_many_tasks_gives_the_rows_of_pandas(spark, scratch, small_pieces):
    draw = random.Random(9)
    rows = [f'P{i:04},"note\n{"x" * draw.randint(0, 90)}, ""{i}""\n",AUTO,{1000 + i},10,2023-01-01,ACTIVA,"CD\nMX"' if draw.random() < 0.5
            else f"P{i:04},C{i},VIDA,{1000 + i},10,2023-01-01,ACTIVA,GDL" for i in range(300)]
    text = "\r\n".join([POLICIES, *rows]) + "\r\n"
    os.makedirs(f"{scratch}/in/entrada")
    for name, content in (("polizas", text), ("siniestros", CLAIMS + '\nS1,P0001,2023-02-01,"RO\nBO",5,APROBADO\n')):
        with open(f"{scratch}/in/entrada/{name}_20240501.csv", "w", newline="") as f:
            f.write(content)
    assert spark.read.text(f"{scratch}/in/entrada/polizas_20240501.csv").rdd.getNumPartitions() > 10
    got = flow.csv_folder_tables(spark, f"{scratch}/in", f"{scratch}/out")
    want = pd.read_csv(io.StringIO(text, newline=""))
    columns = ["poliza_id", "cliente_id", "producto", "suma_asegurada", "region"]
    assert sorted(tuple(r) for r in got.select(columns).collect()) == sorted(want[columns].itertuples(index=False, name=None))
    assert spark.read.parquet(f"{scratch}/out/siniestros").first().tipo_siniestro == "RO\nBO"


def test_clean_policies_with_line_breaks_are_valid(spark, scratch):
    policies = "".join(f'P{i:02},C{i},"AUTO\nfamiliar",1000,100,2023-01-01,ACTIVA,CDMX\n' for i in range(20))
    for name, content in (("polizas", f"{POLICIES}\n{policies}"), ("siniestros", f"{CLAIMS}\nS1,P01,2023-02-01,ROBO,5,APROBADO\n")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(content)
    verdict = validate_files(spark, f"{scratch}/polizas.csv", f"{scratch}/siniestros.csv").first()
    assert (verdict.estado_final, verdict.motivo, verdict.filas) == ("VALIDO", None, 21)
