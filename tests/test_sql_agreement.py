"""Every base and report job agrees with its reference SQL, on clean and on odd tables.

The odd tables repeat rows and keys and carry nulls where the clean ones
do not, so they exercise de-duplication, tie-breaking and null handling.
"""

from __future__ import annotations

import os

import pytest

from parcelscope.jobs import bases, modelling, profiles, reports, workload
from tests.conftest import assert_close_rows, data_root, duck_for

CASES = {
    "dominant_payment": (bases.dominant_payment, bases.DOMINANT_PAYMENT_SQL),
    "zip_centroid": (bases.zip_centroid, bases.ZIP_CENTROID_SQL),
    "latest_review_per_order": (bases.latest_review_per_order, bases.LATEST_REVIEW_PER_ORDER_SQL),
    "seller_customer_distance": (bases.seller_customer_distance, bases.SELLER_CUSTOMER_DISTANCE_SQL),
    "master_base_build": (bases.master_base_build, bases.MASTER_BASE_SQL),
    "consolidated_base_build": (bases.consolidated_base_build, bases.CONSOLIDATED_BASE_SQL),
    "processed_base_build": (bases.processed_base_build, bases.PROCESSED_BASE_SQL),
    "raw_source_row_audit": (bases.raw_source_row_audit, bases.RAW_SOURCE_ROW_AUDIT_SQL),
    "late_rate_by_customer_state": (reports.late_rate_by_customer_state, reports.LATE_RATE_BY_CUSTOMER_STATE_SQL),
    "late_rate_by_seller_state": (reports.late_rate_by_seller_state, reports.LATE_RATE_BY_SELLER_STATE_SQL),
    "late_rate_by_category": (reports.late_rate_by_category, reports.LATE_RATE_BY_CATEGORY_SQL),
    "late_rate_by_category_english": (reports.late_rate_by_category_english, reports.LATE_RATE_BY_CATEGORY_ENGLISH_SQL),
    "late_rate_by_payment_type": (reports.late_rate_by_payment_type, reports.LATE_RATE_BY_PAYMENT_TYPE_SQL),
    "late_rate_by_review_score": (reports.late_rate_by_review_score, reports.LATE_RATE_BY_REVIEW_SCORE_SQL),
    "worst_sellers": (reports.worst_sellers, reports.WORST_SELLERS_SQL),
    "late_rate_by_distance_band": (reports.late_rate_by_distance_band, reports.LATE_RATE_BY_DISTANCE_BAND_SQL),
    "late_rate_by_volume_band": (reports.late_rate_by_volume_band, reports.LATE_RATE_BY_VOLUME_BAND_SQL),
    "late_rate_by_weight_band": (reports.late_rate_by_weight_band, reports.LATE_RATE_BY_WEIGHT_BAND_SQL),
    "late_rate_by_month": (reports.late_rate_by_month, reports.LATE_RATE_BY_MONTH_SQL),
    "monthly_state_late_trend": (reports.monthly_state_late_trend, reports.MONTHLY_STATE_LATE_TREND_SQL),
    "lane_late_rate": (reports.lane_late_rate, reports.LANE_LATE_RATE_SQL),
    "promise_gap_by_state": (reports.promise_gap_by_state, reports.PROMISE_GAP_BY_STATE_SQL),
    "seller_scorecard": (reports.seller_scorecard, reports.SELLER_SCORECARD_SQL),
    "late_rate_by_freight_decile": (reports.late_rate_by_freight_decile, reports.LATE_RATE_BY_FREIGHT_DECILE_SQL),
    "seller_backlog_at_purchase": (workload.seller_backlog_at_purchase, workload.SELLER_BACKLOG_AT_PURCHASE_SQL),
    "carrier_handoff_delay_by_seller": (reports.carrier_handoff_delay_by_seller, reports.CARRIER_HANDOFF_DELAY_BY_SELLER_SQL),
    "late_rate_by_price_decile": (reports.late_rate_by_price_decile, reports.LATE_RATE_BY_PRICE_DECILE_SQL),
    "seller_history_before_purchase": (reports.seller_history_before_purchase,
                                       reports.SELLER_HISTORY_BEFORE_PURCHASE_SQL),
    "weight_volume_stats_by_label": (profiles.weight_volume_stats_by_label, profiles.WEIGHT_VOLUME_STATS_BY_LABEL_SQL),
    "null_profile": (profiles.null_profile, profiles.NULL_PROFILE_SQL),
    "base_table_info": (profiles.base_table_info, profiles.BASE_TABLE_INFO_SQL),
    "delivery_deltas_by_label": (profiles.delivery_deltas_by_label, profiles.DELIVERY_DELTAS_BY_LABEL_SQL),
    "label_flag_summary": (profiles.label_flag_summary, profiles.LABEL_FLAG_SUMMARY_SQL),
    "class_distribution": (profiles.class_distribution, profiles.CLASS_DISTRIBUTION_SQL),
    "categorical_cardinality": (profiles.categorical_cardinality, profiles.CATEGORICAL_CARDINALITY_SQL),
    "state_agreement": (profiles.state_agreement, profiles.STATE_AGREEMENT_SQL),
    "processed_outlier_audit": (profiles.processed_outlier_audit, profiles.PROCESSED_OUTLIER_AUDIT_SQL),
    "comment_profile": (profiles.comment_profile, profiles.COMMENT_PROFILE_SQL),
    "distance_histogram": (profiles.distance_histogram, profiles.DISTANCE_HISTOGRAM_SQL),
    "seller_rate_histogram": (profiles.seller_rate_histogram, profiles.SELLER_RATE_HISTOGRAM_SQL),
    "box_stats_by_label": (profiles.box_stats_by_label, profiles.BOX_STATS_BY_LABEL_SQL),
    "stratified_split": (modelling.stratified_split, modelling.STRATIFIED_SPLIT_SQL),
    "assign_folds": (modelling.assign_folds, modelling.ASSIGN_FOLDS_SQL),
    "class_weights": (modelling.class_weights, modelling.CLASS_WEIGHTS_SQL),
    "dummy_baseline": (modelling.dummy_baseline, modelling.DUMMY_BASELINE_SQL),
    "median_impute": (modelling.median_impute, modelling.MEDIAN_IMPUTE_SQL),
    "classification_report": (modelling.classification_report, modelling.CLASSIFICATION_REPORT_SQL),
    "roc_auc": (modelling.roc_auc, modelling.ROC_AUC_SQL),
    "roc_curve": (modelling.roc_curve, modelling.ROC_CURVE_SQL),
    "precision_recall_curve": (modelling.precision_recall_curve, modelling.PRECISION_RECALL_CURVE_SQL),
    "best_f1_threshold": (modelling.best_f1_threshold, modelling.BEST_F1_THRESHOLD_SQL),
    "threshold_sweep": (modelling.threshold_sweep, modelling.THRESHOLD_SWEEP_SQL),
    "ordinal_encode": (modelling.ordinal_encode, modelling.ORDINAL_ENCODE_SQL),
    "one_hot_encode": (modelling.one_hot_encode, modelling.ONE_HOT_ENCODE_SQL),
    "state_payment_dummies": (modelling.state_payment_dummies, modelling.STATE_PAYMENT_DUMMIES_SQL),
    "kfold_target_encode": (modelling.kfold_target_encode, modelling.KFOLD_TARGET_ENCODE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    con = duck_for(data_dir)
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    assert columns == df.columns
    assert_close_rows(df, result.fetchall())
