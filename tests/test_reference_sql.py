"""Every job with a reference SQL statement returns exactly the rows the SQL states."""

import pytest

from claimflow.plans import flow, merge, portfolio, quality, reports, state, summary
from claimflow.plans import flow_sql, portfolio_sql, quality_sql, state_sql, summary_sql
from tests.compare import compare, duck

CASES = {
    "validate_batch_files": (quality.validate_batch_files, quality_sql.BATCH_VERDICTS_SQL),
    "quality_score": (quality.quality_score, quality_sql.QUALITY_SCORE_SQL),
    "violation_counts": (quality.violation_counts, quality_sql.VIOLATION_COUNTS_SQL),
    "null_profile": (quality.null_profile, quality_sql.NULL_PROFILE_SQL),
    "orphan_claims": (quality.orphan_claims, quality_sql.ORPHAN_CLAIMS_SQL),
    "non_positive_amounts": (quality.non_positive_amounts, quality_sql.NON_POSITIVE_AMOUNTS_SQL),
    "fault_presence": (quality.fault_presence, quality_sql.FAULT_PRESENCE_SQL),
    "unreadable_values": (quality.unreadable_values, quality_sql.UNREADABLE_VALUES_SQL),
    "cast_amounts": (quality.cast_amounts, quality_sql.CAST_AMOUNTS_SQL),
    "duplicate_rows_report": (quality.duplicate_rows_report, quality_sql.DUPLICATE_ROWS_SQL),
    "missing_columns": (quality.missing_columns, quality_sql.MISSING_COLUMNS_SQL),
    "header_variants": (quality.header_variants, quality_sql.HEADER_VARIANTS_SQL),
    "late_files": (quality.late_files, quality_sql.LATE_FILES_SQL),
    "dropped_claim_files": (quality.dropped_claim_files, quality_sql.DROPPED_CLAIM_FILES_SQL),
    "batch_manifest": (quality.batch_manifest, quality_sql.BATCH_MANIFEST_SQL),
    "daily_quality_trend": (quality.daily_quality_trend, quality_sql.DAILY_QUALITY_TREND_SQL),
    "create_warehouse_tables": (flow.create_warehouse_tables, flow_sql.CREATE_WAREHOUSE_TABLES_SQL),
    "audit_run_history": (reports.audit_run_history, flow_sql.AUDIT_RUN_HISTORY_SQL),
    "clean_policies": (summary.clean_policies, summary_sql.CLEAN_POLICIES_SQL),
    "clean_claims": (summary.clean_claims, summary_sql.CLEAN_CLAIMS_SQL),
    "policy_claims_join": (summary.policy_claims_join, summary_sql.POLICY_CLAIMS_JOIN_SQL),
    "product_summary_job": (summary.product_summary_job, summary_sql.PRODUCT_SUMMARY_SQL),
    "product_summary_policy_grain": (summary.product_summary_policy_grain, summary_sql.POLICY_GRAIN_SUMMARY_SQL),
    "product_lookup": (summary.product_lookup, summary_sql.PRODUCT_LOOKUP_SQL),
    "summary_by_product_region": (summary.summary_by_product_region, summary_sql.SUMMARY_BY_PRODUCT_REGION_SQL),
    "monthly_product_summary": (summary.monthly_product_summary, summary_sql.MONTHLY_PRODUCT_SUMMARY_SQL),
    "claims_fan_out": (summary.claims_fan_out, summary_sql.CLAIMS_FAN_OUT_SQL),
    "loss_ratio_by_product": (summary.loss_ratio_by_product, summary_sql.LOSS_RATIO_SQL),
    "loss_ratio_by_region": (summary.loss_ratio_by_region, summary_sql.LOSS_RATIO_BY_REGION_SQL),
    "product_totals_pooled": (summary.product_totals_pooled, summary_sql.PRODUCT_TOTALS_POOLED_SQL),
    "audit_rows": (flow.audit_rows, flow_sql.AUDIT_ROWS_SQL),
    "route_batches": (flow.route_batches, flow_sql.ROUTE_BATCHES_SQL),
    "summary_partition_load": (flow.summary_partition_load, flow_sql.SUMMARY_PARTITION_LOAD_SQL),
    "quarantine_batches": (flow.quarantine_batches, flow_sql.QUARANTINE_BATCHES_SQL),
    "quarantined_policies": (flow.quarantined_policies, flow_sql.QUARANTINED_POLICIES_SQL),
    "quarantined_claims": (flow.quarantined_claims, flow_sql.QUARANTINED_CLAIMS_SQL),
    "sequential_backfill": (flow.sequential_backfill, flow_sql.SEQUENTIAL_BACKFILL_SQL),
    "resume_after_stop": (flow.resume_after_stop, flow_sql.RESUME_AFTER_STOP_SQL),
    "summary_reload_diff": (flow.summary_reload_diff, flow_sql.SUMMARY_RELOAD_DIFF_SQL),
    "policy_current_state": (state.policy_current_state, state_sql.POLICY_CURRENT_STATE_SQL),
    "claim_current_state": (state.claim_current_state, state_sql.CLAIM_CURRENT_STATE_SQL),
    "policy_history": (state.policy_history, state_sql.POLICY_HISTORY_SQL),
    "claim_status_transitions": (state.claim_status_transitions, state_sql.CLAIM_STATUS_TRANSITIONS_SQL),
    "client_portfolio": (state.client_portfolio, state_sql.CLIENT_PORTFOLIO_SQL),
    "product_mix_by_channel": (state.product_mix_by_channel, state_sql.PRODUCT_MIX_BY_CHANNEL_SQL),
    "cancelled_policy_claims": (state.cancelled_policy_claims, state_sql.CANCELLED_POLICY_CLAIMS_SQL),
    "top_claimed_policies": (state.top_claimed_policies, state_sql.TOP_CLAIMED_POLICIES_SQL),
    "pending_claims_aging": (state.pending_claims_aging, state_sql.PENDING_CLAIMS_AGING_SQL),
    "ingest_policy_batches": (reports.ingest_policy_batches, state_sql.INGEST_POLICY_BATCHES_SQL),
    "ingest_claim_batches": (reports.ingest_claim_batches, state_sql.INGEST_CLAIM_BATCHES_SQL),
    "claim_status_breakdown": (reports.claim_status_breakdown, state_sql.CLAIM_STATUS_BREAKDOWN_SQL),
    "reporting_lag_by_type": (reports.reporting_lag_by_type, state_sql.REPORTING_LAG_BY_TYPE_SQL),
    "policy_conflicts": (reports.policy_conflicts, state_sql.POLICY_CONFLICTS_SQL),
    "claims_before_policy_start": (reports.claims_before_policy_start, state_sql.CLAIMS_BEFORE_POLICY_START_SQL),
    "repeated_losses": (state.repeated_losses, state_sql.REPEATED_LOSSES_SQL),
    "claims_development_triangle": (state.claims_development_triangle, state_sql.CLAIMS_DEVELOPMENT_SQL),
    "claim_frequency_by_product": (state.claim_frequency_by_product, state_sql.CLAIM_FREQUENCY_SQL),
    "merge_daily_batches": (merge.merge_daily_batches, state_sql.MERGED_BATCHES_SQL),
    "warehouse_reconciliation": (reports.warehouse_reconciliation, state_sql.WAREHOUSE_RECONCILIATION_SQL),
    "claims_over_cover": (portfolio.claims_over_cover, portfolio_sql.CLAIMS_OVER_COVER_SQL),
    "portfolio_movement": (portfolio.portfolio_movement, portfolio_sql.PORTFOLIO_MOVEMENT_SQL),
    "summary_claims_bridge": (portfolio.summary_claims_bridge, portfolio_sql.SUMMARY_CLAIMS_BRIDGE_SQL),
    "custom_rule_check": (quality.custom_rule_check, portfolio_sql.RULE_CHECK_SQL),
    "inferred_file_schemas": (quality.inferred_file_schemas, portfolio_sql.FILE_SCHEMAS_SQL),
    "orphan_resolution": (reports.orphan_resolution, state_sql.ORPHAN_RESOLUTION_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    root, con = folder
    job, sql = CASES[name]
    ok, message = compare(job(spark, root), con, sql)
    assert ok, message
