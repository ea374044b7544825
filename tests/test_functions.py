import datetime as dt

from pyspark.sql import functions as F

from claimflow.functions import (NULL_TOKENS, amount_class, batch_date, is_blank, iso_date,
                                 rate_text, to_number)


def test_blank_tokens_and_single_space(spark):
    rows = [(t,) for t in NULL_TOKENS] + [(None,), (" ",), ("none",), ("Null ",)]
    df = spark.createDataFrame(rows, "t string").select(is_blank("t").alias("b"))
    got = [r.b for r in df.collect()]
    assert got == [True] * (len(NULL_TOKENS) + 1) + [False, False, False]


def test_numbers_and_unreadable_amounts(spark):
    cases = {" 12 ": 12.0, "1e3": 1000.0, "1.": 1.0, ".5": 0.5, "+5": 5.0, "-100": -100.0,
             "250000.0": 250000.0, "350,000": None, "1d": None, "abc": None, "1.250.000": None,
             "NaN": None, " ": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", to_number("t").alias("n"), amount_class("t").alias("c"))
    for r in df.collect():
        assert r.n == cases[r.t], r.t
    classes = {r.t: r.c for r in df.collect()}
    assert classes["NaN"] == "blank" and classes["1d"] == "ilegible" and classes["1e3"] == "numero"
    assert classes[" "] == "ilegible"


def test_iso_dates_must_name_real_days(spark):
    cases = {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-02-30": None,
             "11/07/2019": None, "sin fecha": None, "2024-3-1": None,
             "2024-03-01\n": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", iso_date("t").alias("d"))
    for r in df.collect():
        assert r.d == cases[r.t], r.t


def test_batch_date_from_both_layouts(spark):
    df = spark.createDataFrame([("entrada/polizas_20240301.csv",),
                                ("entrada/fecha_proceso=2024-04-20/siniestros.csv",),
                                ("otra/ruta.csv",)], "p string")
    got = [r[0] for r in df.select(batch_date("p")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 4, 20), None]


def test_rate_text_rounds_exact_binary_value_half_even(spark):
    df = spark.createDataFrame([(1 / 32,), (1 / 4000,), (3 / 4000,), (4 / 3,), (0.0,)], "r double")
    got = [r[0] for r in df.select(rate_text(F.col("r"))).collect()]
    assert got == ["3.12%", "0.03%", "0.07%", "133.33%", "0.00%"]
