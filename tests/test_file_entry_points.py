"""Judging a pair of CSV files by path, including broken files written by the test."""

import datetime as dt

from claimflow.plans.validation import validate_files

POL_HEADER = "poliza_id,cliente_id,producto,suma_asegurada,prima_mensual,fecha_inicio,estado,region"
CLA_HEADER = "siniestro_id,poliza_id,fecha_siniestro,tipo_siniestro,monto_reclamado,estado"
POL_ROW = "P01,C01,AUTO,1000,100,2023-01-01,ACTIVA,CDMX"
CLA_ROW = "S01,P01,2023-02-01,CHOQUE,500,APROBADO"
DAY = dt.date(2024, 3, 1)


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def _judge(spark, scratch, pol_text, cla_text, encoding="utf-8"):
    p = _write(f"{scratch}/polizas_20240301.csv", pol_text, encoding)
    c = _write(f"{scratch}/siniestros_20240301.csv", cla_text) if cla_text is not None else f"{scratch}/none.csv"
    return validate_files(spark, p, c, DAY).collect()[0]


def test_clean_pair_is_valid(spark, scratch):
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", f"{CLA_HEADER}\n{CLA_ROW}\n")
    assert (v.estado_final, v.filas, v.errores, v.motivo) == ("VALIDO", 2, 0, None)


def test_missing_claim_file(spark, scratch):
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", None)
    assert (v.estado_final, v.motivo) == ("CORRUPTO", "missing_file")


def test_header_only_claim_file_is_valid(spark, scratch):
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", f"{CLA_HEADER}\n")
    assert (v.estado_final, v.filas) == ("VALIDO", 1)


def test_zero_byte_file_is_missing(spark, scratch):
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", "")
    assert v.motivo == "missing_file"


def test_missing_required_column_is_schema(spark, scratch):
    v = _judge(spark, scratch, "poliza_id,cliente_id\nP01,C01\n", f"{CLA_HEADER}\n{CLA_ROW}\n")
    assert v.motivo == "schema"


def test_extra_field_is_parse_even_with_quoted_commas(spark, scratch):
    # Made-up rows for the test: one claim line carries a seventh field.
    quoted = 'S02,P01,2023-02-01,"CHOQUE, leve",500,APROBADO'
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", f"{CLA_HEADER}\n{CLA_ROW}\n{quoted}\n")
    assert v.estado_final == "VALIDO"
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", f"{CLA_HEADER}\n{CLA_ROW},extra\n")
    assert (v.estado_final, v.motivo) == ("CORRUPTO", "parse")


def test_latin1_bytes_are_parse(spark, scratch):
    row = POL_ROW.replace("CDMX", "México")
    v = _judge(spark, scratch, f"{POL_HEADER}\n{row}\n", f"{CLA_HEADER}\n{CLA_ROW}\n", encoding="latin-1")
    assert v.motivo == "parse"


def test_unreadable_amount_is_type(spark, scratch):
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", f"{CLA_HEADER}\n{CLA_ROW.replace('500', '1d')}\n")
    assert (v.estado_final, v.motivo) == ("CORRUPTO", "type")


def test_columns_bind_by_name_in_any_order(spark, scratch):
    header = "estado,monto_reclamado,tipo_siniestro,fecha_siniestro,poliza_id,siniestro_id"
    v = _judge(spark, scratch, f"{POL_HEADER}\n{POL_ROW}\n", f"{header}\nAPROBADO,0,CHOQUE,2023-02-01,P01,S01\n")
    assert (v.errores, v.estado_final) == (1, "CORRUPTO")


def test_summary_from_csv_files_binds_by_header_and_replaces_output(spark, scratch):
    from claimflow.plans.summary import run_summary_files
    p = _write(f"{scratch}/polizas_20240301.csv",
               "prima_mensual,poliza_id,producto,suma_asegurada\n100,P01,AUTO,1000\n200,P02,VIDA,2000\n")
    c = _write(f"{scratch}/siniestros_20240301.csv", "siniestro_id,poliza_id,monto_reclamado\nS01,P01,500\n")
    out = f"{scratch}/resumen"
    for _ in range(2):
        rows = {r.producto: r for r in run_summary_files(spark, p, c, out).collect()}
    assert len(rows) == 2
    auto, vida = rows["AUTO"], rows["VIDA"]
    assert (auto.numero_polizas, auto.total_suma_asegurada, auto.total_prima_mensual,
            auto.numero_siniestros, auto.total_monto_reclamado) == (1, 1000.0, 100.0, 1, 500.0)
    assert (vida.numero_polizas, vida.numero_siniestros, vida.total_monto_reclamado) == (1, 0, None)
    assert auto.fecha_carga == DAY


def test_command_line_validate_exit_code(spark, scratch, capsys):
    from claimflow.cli import main
    p = _write(f"{scratch}/polizas_20240301.csv", f"{POL_HEADER}\n{POL_ROW}\n")
    c = _write(f"{scratch}/siniestros_20240301.csv", f"{CLA_HEADER}\n{CLA_ROW}\n")
    assert main(["validate", p, c]) == 0
    assert "Result: VALIDO" in capsys.readouterr().out
    bad = _write(f"{scratch}/siniestros_20240302.csv", f"{CLA_HEADER}\n{CLA_ROW.replace('P01', 'P09')}\n")
    assert main(["validate", p, bad]) == 1


def test_landed_file_listing_and_completeness(spark, scratch):
    import os
    from claimflow.sources.csvfiles import complete_batches, list_landed_files
    os.makedirs(f"{scratch}/entrada/fecha_proceso=2024-04-20")
    _write(f"{scratch}/entrada/polizas_20240301.csv", f"{POL_HEADER}\n{POL_ROW}\n")
    _write(f"{scratch}/entrada/siniestros_20240301.csv", f"{CLA_HEADER}\n{CLA_ROW}\n")
    _write(f"{scratch}/entrada/polizas_20240302.csv", f"{POL_HEADER}\n{POL_ROW}\n")
    _write(f"{scratch}/entrada/siniestros_20240302.csv", "")
    _write(f"{scratch}/entrada/fecha_proceso=2024-04-20/polizas.csv", f"{POL_HEADER}\n")
    files = list_landed_files(spark, f"{scratch}/entrada")
    assert {(r.tabla, str(r.fecha_proceso)) for r in files.collect()} == {
        ("polizas", "2024-03-01"), ("siniestros", "2024-03-01"), ("polizas", "2024-03-02"),
        ("polizas", "2024-04-20")}
    done = {str(r.fecha_proceso): r.completo for r in complete_batches(files).collect()}
    assert done == {"2024-03-01": True, "2024-03-02": False, "2024-04-20": False}
