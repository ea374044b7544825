"""Incremental merges of batches into the current-state table."""

from pyspark.sql import functions as F

from claimflow.operators import ingest as I
from claimflow.operators import state as ST
from claimflow.sources.tables import raw_policies

COLS = ["poliza_id", *ST.POLICY_VALUES, "fecha_proceso", "envios", "primera"]


def _rows(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=repr)


def test_merging_batches_in_any_order_equals_the_one_shot_state(spark, data_dir):
    typed = I.typed_policies(raw_policies(spark, f"{data_dir}/odd")).where(F.col("poliza_id").isNotNull()).cache()
    one_shot = ST.latest_per_key(typed, "poliza_id", ST.POLICY_VALUES)
    dates = sorted(r[0] for r in typed.select("fecha_proceso").distinct().collect())
    # Newest dates first, then the oldest: an older batch loaded later must not win.
    order = dates[len(dates) // 2:][::-1] + dates[: len(dates) // 2]
    state = spark.createDataFrame([], one_shot.schema)
    ledger = spark.createDataFrame([], "fecha_proceso date")
    for chunk in (order[:10], order[10:30], order[30:]):
        batch = typed.where(F.col("fecha_proceso").isin(chunk))
        state, ledger = ST.merge_state(state, ledger, batch, "poliza_id", ST.POLICY_VALUES)
        state, ledger = state.cache(), ledger.cache()
    assert _rows(state) == _rows(one_shot)
    # Re-merging a batch already merged changes nothing.
    again, _ = ST.merge_state(state, ledger, typed.where(F.col("fecha_proceso") == dates[0]),
                              "poliza_id", ST.POLICY_VALUES)
    assert _rows(again) == _rows(one_shot)
