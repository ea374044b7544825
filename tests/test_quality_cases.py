"""Quality scoring and verdicts on small landings built in the test, with odd rows."""

from claimflow import contracts as C
from claimflow.operators import manifest as M
from claimflow.operators import quality as Q
from tests.builders import F2_CLAIM, F2_POLICY, build


def verdict(land):
    stats = Q.file_measures(land.policies, land.claims, land.files)
    return Q.verdicts(land.files, stats).collect()[0]


def score(land):
    stats = Q.file_measures(land.policies, land.claims, land.files)
    return Q.quality_scores(stats).collect()[0]


def test_required_columns_present_and_missing(spark):
    land = build(spark, [], [], files=[
        {"ruta": "entrada/polizas_20240301.csv", "tabla": "polizas", "encabezado": C.POLICY_REQUIRED},
        {"ruta": "entrada/siniestros_20240301.csv", "tabla": "siniestros",
         "encabezado": ["siniestro_id", "poliza_id"]},
    ])
    missing = M.missing_columns(land.files).orderBy("posicion").collect()
    assert [(r.columna, r.posicion) for r in missing] == [
        ("fecha_siniestro", 3), ("tipo_siniestro", 4), ("monto_reclamado", 5), ("estado", 6)]
    assert verdict(land).motivo == "schema"


def test_clean_batch_scores_zero(spark):
    v = verdict(build(spark, [F2_POLICY], [F2_CLAIM]))
    assert (v.errores, v.tasa_error, v.estado_final, v.motivo, v.tasa_texto) == (0, 0.0, "VALIDO", None, "0.00%")


def test_dirty_batch_counts_violations_not_rows(spark):
    dummy = {c: "dummy" for c in C.POLICY_REQUIRED + C.CLAIM_REQUIRED}
    pols = [{**dummy, "poliza_id": "P01", "cliente_id": "C01", "suma_asegurada": "1000", "prima_mensual": "100"},
            {**dummy, "poliza_id": "P02", "cliente_id": "C02", "suma_asegurada": "-50", "prima_mensual": None}]
    clas = [{**dummy, "siniestro_id": "S01", "poliza_id": "P03", "monto_reclamado": "0"}]
    s = score(build(spark, pols, clas))
    assert (s.nulos, s.no_positivos, s.huerfanos, s.errores) == (1, 2, 1, 4)
    assert abs(s.tasa_error - 4 / 3) < 1e-12


def test_threshold_is_strictly_above_ten_percent(spark):
    pols = [{**F2_POLICY, "poliza_id": f"P{i:02d}"} for i in range(9)]
    clas = [{**F2_CLAIM, "poliza_id": "P00"}]
    one_bad = pols[:8] + [{**pols[8], "region": None}]
    v = verdict(build(spark, one_bad, clas))
    assert (v.estado_final, v.tasa_error, v.tasa_texto) == ("VALIDO", 0.1, "10.00%")
    two_bad = pols[:7] + [{**p, "region": None} for p in pols[7:]]
    v = verdict(build(spark, two_bad, clas))
    assert (v.estado_final, v.motivo) == ("CORRUPTO", "rate")


def test_header_only_files_are_valid_with_rate_zero(spark):
    v = verdict(build(spark, [], []))
    assert (v.filas, v.errores, v.tasa_error, v.estado_final) == (0, 0, 0.0, "VALIDO")


def test_null_claim_key_is_null_and_orphan(spark):
    s = score(build(spark, [F2_POLICY], [{**F2_CLAIM, "poliza_id": None}]))
    assert (s.nulos, s.huerfanos, s.errores) == (1, 1, 2)


def test_blank_keys_match_each_other(spark):
    s = score(build(spark, [{**F2_POLICY, "poliza_id": "NA"}], [{**F2_CLAIM, "poliza_id": None}]))
    assert (s.nulos, s.huerfanos, s.errores) == (2, 0, 2)


def test_extra_header_column_counts_blanks(spark):
    land = build(spark, [{**F2_POLICY, "canal": None}], [F2_CLAIM],
                 policy_header=C.POLICY_REQUIRED + ["canal"])
    assert score(land).errores == 1
    # Without the column in its header, the same null is padding and is not scored.
    assert score(build(spark, [{**F2_POLICY, "canal": None}], [F2_CLAIM])).errores == 0


def test_null_token_and_single_space(spark):
    assert score(build(spark, [{**F2_POLICY, "region": "NA"}], [F2_CLAIM])).errores == 1
    assert score(build(spark, [{**F2_POLICY, "region": " "}], [F2_CLAIM])).errores == 0


def test_unreadable_amount_rejects_without_failing(spark):
    for text in ("abc", "1d", "1.250.000"):
        v = verdict(build(spark, [F2_POLICY], [{**F2_CLAIM, "monto_reclamado": text}]))
        assert (v.estado_final, v.motivo, v.filas, v.tasa_error) == ("CORRUPTO", "type", None, None)


def test_reason_order_missing_schema_parse(spark):
    only_policy = build(spark, [F2_POLICY], [], files=[
        {"ruta": "entrada/polizas_20240301.csv", "tabla": "polizas", "encabezado": C.POLICY_REQUIRED}])
    assert verdict(only_policy).motivo == "missing_file"
    latin = build(spark, [F2_POLICY], [{**F2_CLAIM, "monto_reclamado": "abc"}], files=[
        {"ruta": "entrada/polizas_20240301.csv", "tabla": "polizas", "encabezado": C.POLICY_REQUIRED,
         "codificacion": "ISO-8859-1"},
        {"ruta": "entrada/siniestros_20240301.csv", "tabla": "siniestros", "encabezado": C.CLAIM_REQUIRED}])
    assert verdict(latin).motivo == "parse"


def test_repeated_policy_row_adds_no_error(spark):
    assert score(build(spark, [F2_POLICY, F2_POLICY], [F2_CLAIM])).errores == 0


def test_audit_counts_rows_with_any_violation(spark):
    land = build(spark, [F2_POLICY, {**F2_POLICY, "poliza_id": "P02", "suma_asegurada": "-1", "region": None}],
                 [F2_CLAIM, {**F2_CLAIM, "siniestro_id": "S02", "poliza_id": "P09"}])
    from pyspark.sql import functions as F
    stats = Q.file_measures(land.policies, land.claims, land.files)
    rows = Q.audit_records(land.files, stats, Q.verdicts(land.files, stats), F.lit("r1"), F.lit(3)).collect()
    got = {r.nombre_archivo.split("/")[-1]: (r.registros_validos, r.registros_invalidos) for r in rows}
    assert got == {"polizas_20240301.csv": (1, 1), "siniestros_20240301.csv": (1, 1)}
    assert {r.proceso_id for r in rows} == {"r1"} and {r.tiempo_ejecucion_seg for r in rows} == {3}
