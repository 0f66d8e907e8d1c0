"""DuckDB reference queries, keyed by job name.

Each query restates the job's result in plain SQL over the registry tables,
registered as views under their own names (``birth_records``,
``birth_extract``). Reports and marts are restated over the built fact and star
(views ``fact_build`` and ``star_births``), whose labels have tests of their own.
Tests run the queries and compare with the Spark jobs. Jobs whose output
embeds the run time (staging and fact stamps, alert dates) are compared on
their other columns only, so their queries leave the stamp out.
"""

from __future__ import annotations

import re

from natalis.functions.sql_text import with_layers
from natalis.operators import checks as V
from natalis.operators import dimensions as DM
from natalis.operators import fact as FT
from natalis.operators import marts as MT
from natalis.operators import reports as R
from natalis.operators import staging as S
from natalis.operators import star as ST
from natalis.sources import registry_files as RF

LAYERS = (
    ("stage_births", S.STAGE_BIRTHS_SQL),
    ("latest_record_per_id", S.LATEST_RECORD_PER_ID_SQL),
)

_BODIES = {
    "latest_record_per_id": "SELECT * FROM latest_record_per_id",
    "null_out_of_range": S.NULL_OUT_OF_RANGE_SQL,
    "birth_risk_classes": FT.BIRTH_RISK_CLASSES_SQL,
    "municipality_metrics": FT.MUNICIPALITY_METRICS_SQL,
    "state_options": R.STATE_OPTIONS_SQL,
    "slice_kpis": R.SLICE_KPIS_SQL,
    "slice_by_month": R.SLICE_BY_MONTH_SQL,
    "slice_top_states": R.SLICE_TOP_STATES_SQL,
    "slice_weight_mix": R.SLICE_WEIGHT_MIX_SQL,
    "slice_age_mix": R.SLICE_AGE_MIX_SQL,
    "top_states_weight": R.TOP_STATES_WEIGHT_SQL,
    "weight_distribution": R.WEIGHT_DISTRIBUTION_SQL,
    "seasonality": R.SEASONALITY_SQL,
    "maternal_age_profile": R.MATERNAL_AGE_PROFILE_SQL,
    "state_risk_map": R.STATE_RISK_MAP_SQL,
    "national_kpis": R.NATIONAL_KPIS_SQL,
    "regional_comparison": R.REGIONAL_COMPARISON_SQL,
    "layer_row_counts": R.LAYER_ROW_COUNTS_SQL,
    "verification_summary": R.VERIFICATION_SUMMARY_SQL,
    "weight_category_share": R.WEIGHT_CATEGORY_SHARE_SQL,
    "dataset_profile": R.DATASET_PROFILE_SQL,
    "state_national_share": R.STATE_NATIONAL_SHARE_SQL,
    "who_low_weight_check": R.WHO_LOW_WEIGHT_CHECK_SQL,
    "monthly_growth": R.MONTHLY_GROWTH_SQL,
    "maternal_age_share": R.MATERNAL_AGE_SHARE_SQL,
    "management_indicators": R.MANAGEMENT_INDICATORS_SQL,
    "birth_trends": R.BIRTH_TRENDS_SQL,
    "expect_unique_ids": V.EXPECT_UNIQUE_IDS_SQL,
    "expect_not_null": V.EXPECT_NOT_NULL_SQL,
    "expect_range": V.EXPECT_RANGE_SQL,
    "weight_assertion": V.WEIGHT_ASSERTION_SQL,
    "outlier_rates": V.OUTLIER_RATES_SQL,
    "field_completeness": V.FIELD_COMPLETENESS_SQL,
    "integrity_rate": V.INTEGRITY_RATE_SQL,
    "regional_volume_assertion": V.REGIONAL_VOLUME_ASSERTION_SQL,
    "state_profile": DM.STATE_PROFILE_SQL,
    "municipality_ranking": DM.MUNICIPALITY_RANKING_SQL,
    "maternal_age_detail": ST.MATERNAL_AGE_DETAIL_SQL,
    "clinical_flags": ST.CLINICAL_FLAGS_SQL,
    "neonatal_risk": ST.NEONATAL_RISK_SQL,
    "robson_risk": ST.ROBSON_RISK_SQL,
    "summary_by_month": MT.SUMMARY_BY_MONTH_SQL,
    "summary_by_geography": MT.SUMMARY_BY_GEOGRAPHY_SQL,
    "summary_by_demography": MT.SUMMARY_BY_DEMOGRAPHY_SQL,
    "summary_by_clinical": MT.SUMMARY_BY_CLINICAL_SQL,
    "social_inequality": MT.SOCIAL_INEQUALITY_SQL,
    "geographic_variation": MT.GEOGRAPHIC_VARIATION_SQL,
    "seasonal_trend": MT.SEASONAL_TREND_SQL,
    "risk_factors": MT.RISK_FACTORS_SQL,
    "state_scorecard": MT.STATE_SCORECARD_SQL,
    "robson_audit": MT.ROBSON_AUDIT_SQL,
    "quality_trend": MT.QUALITY_TREND_SQL,
    "equity_gap": MT.EQUITY_GAP_SQL,
    "expect_accepted_values": V.EXPECT_ACCEPTED_VALUES_SQL,
    "data_quality_checks": V.DATA_QUALITY_CHECKS_SQL,
    "data_quality_summary": V.DATA_QUALITY_SUMMARY_SQL,
    "dashboard_slice_cube": R.DASHBOARD_SLICE_CUBE_SQL,
    "stage_labelled": S.STAGE_LABELLED_SQL,
}

# Queries whose result also carries a run timestamp, compared without it.
STAMPED = {
    "stage_births": ("SELECT * EXCLUDE (loaded_at, source_file) FROM stage_births", "dw_criado_em"),
    "health_alerts": (R.HEALTH_ALERTS_SQL, "data_alerta"),
    "dim_time": (DM.DIM_TIME_SQL, "data_criacao"),
}


def _reads_built_tables(sql: str) -> bool:
    return re.search(r"\b(fact_build|star_births)\b", sql) is not None


def reference_sql() -> dict[str, str]:
    """Reference queries that need the registry tables alone (without run stamps)."""
    out = {name: with_layers(body, *LAYERS) for name, body in _BODIES.items() if not _reads_built_tables(body)}
    out["extract_staging"] = S.EXTRACT_STAGING_SQL
    out["ingest_reconciliation"] = RF.INGEST_RECONCILIATION_SQL
    return out


def built_reference_sql() -> dict[str, str]:
    """Reference queries that also read the built fact or star."""
    return {name: with_layers(body, *LAYERS) for name, body in _BODIES.items() if _reads_built_tables(body)}


def stamped_reference_sql() -> dict[str, tuple[str, str]]:
    """Reference queries of jobs with a run stamp: (SQL, name of the stamp column)."""
    return {name: (with_layers(body, *LAYERS), stamp) for name, (body, stamp) in STAMPED.items()}
