import itertools

from claimflow.plans.overlap import add_sketches, compare_dates


def _rows(spark, dates):
    rows = [(None if i is None else f"P{i}", f"entrada/polizas_{day}.csv") for day, ids in dates.items() for i in ids]
    return spark.createDataFrame(rows, "poliza_id string, archivo string")


def test_small_dates_are_compared_exactly_and_sketched_once(spark, scratch):
    dates = {"20240301": [*range(50), *range(50), None], "20240302": range(20, 90), "20240303": range(50)}
    store = f"{scratch}/sketches"
    add_sketches(_rows(spark, {d: ids for d, ids in dates.items() if d != "20240303"}), store)
    # The rows of stored dates are no longer read: other ones in their place change nothing.
    sketches = add_sketches(_rows(spark, {"20240301": [7], "20240303": dates["20240303"]}), store)
    got = {(r.desde.strftime("%Y%m%d"), r.hasta.strftime("%Y%m%d")): (r.comunes, r.nuevas, r.ausentes) for r in compare_dates(sketches).collect()}
    sets = {d: set(ids) - {None} for d, ids in dates.items()}
    assert got == {(a, b): (len(sets[a] & sets[b]), len(sets[b] - sets[a]), len(sets[a] - sets[b])) for a, b in itertools.combinations(sets, 2)}


def test_large_dates_stay_within_the_error(spark, scratch):
    days = spark.range(3).selectExpr("id as dia", "explode(sequence(id * 200000, id * 200000 + 599999)) as i")
    rows = days.selectExpr("concat('P', i) as poliza_id", "concat('entrada/polizas_2024030', dia + 1, '.csv') as archivo")
    for r in compare_dates(add_sketches(rows, f"{scratch}/sketches")).collect():
        gap = (r.hasta - r.desde).days * 200_000
        assert max(abs(r.comunes - 600_000 + gap), abs(r.nuevas - gap), abs(r.ausentes - gap)) < 0.01 * (600_000 + gap)
