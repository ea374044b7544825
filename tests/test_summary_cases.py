"""Product summaries at both grains on small landings built in the test."""

from claimflow.operators import summary as S
from tests.builders import F2_CLAIM, F2_POLICY, build


def measures(land, grain=S.JOINED, money="double"):
    out = S.product_summary(S.clean_policies(land.policies), S.clean_claims(land.claims),
                            grain=grain, money=money)
    return {r.producto: tuple(r[m] for m in S.MEASURES) for r in out.collect()}


def test_summary_of_two_products(spark):
    pols = [{"poliza_id": "P01", "producto": "AUTO", "suma_asegurada": "1000", "prima_mensual": "100"},
            {"poliza_id": "P02", "producto": "VIDA", "suma_asegurada": "2000", "prima_mensual": "200"}]
    clas = [{"siniestro_id": "S01", "poliza_id": "P01", "monto_reclamado": "500"}]
    got = measures(build(spark, pols, clas))
    assert got == {"AUTO": (1, 1000.0, 100.0, 1, 500.0), "VIDA": (1, 2000.0, 200.0, 0, None)}


def test_policy_counts_once_per_claim_in_joined_grain(spark):
    land = build(spark, [F2_POLICY], [F2_CLAIM, {**F2_CLAIM, "siniestro_id": "S02", "monto_reclamado": "300"}])
    assert measures(land)["AUTO"] == (2, 2000.0, 200.0, 2, 800.0)
    assert measures(land, S.POLICY)["AUTO"] == (1, 1000.0, 100.0, 2, 800.0)


def test_repeated_policy_row_multiplies_its_claims(spark):
    land = build(spark, [F2_POLICY, F2_POLICY], [F2_CLAIM])
    assert measures(land)["AUTO"] == (2, 2000.0, 200.0, 2, 1000.0)


def test_gate_does_not_clean_negative_or_cancelled(spark):
    land = build(spark, [{**F2_POLICY, "suma_asegurada": "-100", "estado": "CANCELADA"}],
                 [{**F2_CLAIM, "estado": "RECHAZADO"}])
    assert measures(land)["AUTO"] == (1, -100.0, 100.0, 1, 500.0)


def test_null_keys_and_products_drop_out(spark):
    land = build(spark, [F2_POLICY, {**F2_POLICY, "poliza_id": "NULL"}, {**F2_POLICY, "producto": "n/a"}],
                 [F2_CLAIM, {**F2_CLAIM, "siniestro_id": None}, {**F2_CLAIM, "poliza_id": "P77"}])
    assert measures(land) == {"AUTO": (1, 1000.0, 100.0, 1, 500.0)}


def test_products_keep_case_and_spaces(spark):
    land = build(spark, [F2_POLICY, {**F2_POLICY, "poliza_id": "P02", "producto": "auto "}], [])
    assert set(measures(land)) == {"AUTO", "auto "}


def test_exact_decimal_money(spark):
    land = build(spark, [{**F2_POLICY, "suma_asegurada": "0.1"}, {**F2_POLICY, "poliza_id": "P02",
                                                                  "suma_asegurada": "0.2"}], [])
    got = measures(land, money="decimal")["AUTO"]
    assert str(got[1]) == "0.30"


def test_join_keeps_claimless_policies_and_matches_row_count(spark):
    land = build(spark, [F2_POLICY, F2_POLICY, {**F2_POLICY, "poliza_id": "P02"}],
                 [F2_CLAIM, {**F2_CLAIM, "siniestro_id": "S02"}, {**F2_CLAIM, "poliza_id": "P99"}])
    rows = S.policy_claims_join(S.clean_policies(land.policies), S.clean_claims(land.claims)).collect()
    assert len(rows) == 2 * 2 + 1
    assert sum(1 for r in rows if r.siniestro_id is None) == 1


def test_hot_policy_and_hot_file_match_brute_force(spark):
    # A fleet policy with most of the claims, re-sent twice, next to ordinary policies.
    pols = [{**F2_POLICY, "poliza_id": "FLEET"}, {**F2_POLICY, "poliza_id": "FLEET", "suma_asegurada": "7"}]
    pols += [{**F2_POLICY, "poliza_id": f"P{i:03d}", "producto": "VIDA" if i % 2 else "AUTO"} for i in range(40)]
    clas = [{**F2_CLAIM, "siniestro_id": f"S{i:04d}", "poliza_id": "FLEET", "monto_reclamado": str(i)}
            for i in range(600)]
    clas += [{**F2_CLAIM, "siniestro_id": f"T{i:03d}", "poliza_id": f"P{i % 50:03d}"} for i in range(60)]
    land = build(spark, pols, clas)
    pol, cla = S.clean_policies(land.policies), S.clean_claims(land.claims)
    joined = S.policy_claims_join(pol, cla)
    from pyspark.sql import functions as F
    brute = joined.groupBy("producto").agg(
        F.count("poliza_id").alias("n"), F.sum("suma_asegurada").alias("s"), F.sum("prima_mensual").alias("p"),
        F.count("siniestro_id").alias("k"), F.sum("monto_reclamado").alias("m"))
    expected = {r.producto: (r.n, r.s, r.p, r.k, r.m) for r in brute.collect()}
    got = {p: m for p, m in measures(land).items()}
    assert got.keys() == expected.keys()
    for p in got:
        assert got[p][0] == expected[p][0] and got[p][3] == expected[p][3]
        for a, b in zip(got[p][1:3] + got[p][4:], expected[p][1:3] + expected[p][4:]):
            assert abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    assert expected["AUTO"][0] >= 1200


def test_cents_are_rounded_once_from_the_text(spark):
    from claimflow.functions import to_cents
    texts = ["0.0049999999", "0.005", "-0.005", " 1.250 ", "1e3", "abc", None, "250000.0"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(to_cents("t").cast("string")).collect()]
    assert got == ["0.00", "0.01", "-0.01", "1.25", "1000.00", None, None, "250000.00"]
