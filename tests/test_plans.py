"""Plan properties: no Python in the hot path, no Cartesian products, pruned scans,
and results that do not depend on how the input is partitioned."""

import pytest

from claimflow.operators import quality as Q
from claimflow.operators import summary as S
from claimflow.plans import flow, quality, reports, state, summary
from claimflow.sources.tables import Landing, landing

JOBS = [quality.validate_batch_files, quality.null_profile, quality.orphan_claims, summary.product_summary_job,
        summary.policy_claims_join, summary.product_totals_pooled, flow.audit_rows, state.policy_current_state,
        state.policy_history, reports.orphan_resolution, reports.claims_before_policy_start,
        quality.duplicate_rows_report, quality.daily_quality_trend, quality.violation_counts,
        summary.summary_by_product_region, summary.claims_fan_out, summary.loss_ratio_by_region,
        state.cancelled_policy_claims, state.client_portfolio, state.top_claimed_policies,
        state.claim_status_transitions, reports.policy_conflicts, reports.sampled_error_rate,
        flow.route_batches]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs_or_cartesian_products(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_summary_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(summary.product_summary(spark, f"{data_dir}/sf0.001"))
    assert "cliente_id" not in plan and "fecha_inicio" not in plan
    assert "IsNotNull(poliza_id)" in plan or "isnotnull(poliza_id" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    land = landing(spark, f"{data_dir}/odd")

    def verdict_rows(l):
        stats = Q.file_measures(l.policies, l.claims, l.files)
        return sorted(tuple(r) for r in Q.verdicts(l.files, stats).collect())

    def summary_rows(l):
        out = S.product_summary(S.clean_policies(l.policies), S.clean_claims(l.claims), money="decimal")
        return sorted(tuple(r) for r in out.collect())

    shuffled = Landing(policies=land.policies.repartition(13), claims=land.claims.repartition(5).repartition(11),
                       files=land.files.repartition(3))
    assert verdict_rows(land) == verdict_rows(shuffled)
    assert summary_rows(land) == summary_rows(shuffled)
