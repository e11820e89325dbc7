"""Each deterministic job against its DuckDB statement, on the odd tables
(nulls, NaN, repeated rows and keys) and on sf0.01."""

import pytest

from barcast.operators import features_sql as FS
from barcast.operators import quotes_sql as QS
from barcast.operators import reports_sql as RS
from barcast.plans import daily, features, modeling, yearly
from conftest import assert_frames_equal, duck

CASES = [
    (daily.validate_quotes, RS.VALIDATE_QUOTES_SQL, ["series", "ts", "source", "received_at", "reason", "open", "close"]),
    (daily.series_coverage, RS.SERIES_COVERAGE_SQL, ["series"]),
    (daily.latest_bars, RS.LATEST_BARS_SQL, ["series"]),
    (daily.head_tail_bars, RS.HEAD_TAIL_BARS_SQL, ["series", "ts"]),
    (daily.clean_daily_history, RS.CLEAN_DAILY_HISTORY_SQL, ["series", "ts"]),
    (daily.dedupe_repeated_values, RS.DEDUPE_REPEATED_VALUES_SQL, ["series", "ts"]),
    (daily.scan_symbol_range, RS.SCAN_SYMBOL_RANGE_SQL, ["series", "ts", "close"]),
    (daily.flatten_panel, RS.FLATTEN_QUOTE_PANEL_SQL, ["series", "ts"]),
    (features.missing_months, RS.MISSING_MONTHS_SQL, ["series", "period"]),
    (features.partial_month_bars, RS.PARTIAL_MONTH_BARS_SQL, ["series"]),
    (features.monthly_feature_table, FS.MONTHLY_FEATURE_TABLE_SQL, ["series", "period"]),
    (features.yearly_feature_table, FS.YEARLY_FEATURE_TABLE_SQL, ["series", "period"]),
    (features.yearly_feature_table_notebook, FS.YEARLY_FEATURE_TABLE_NOTEBOOK_SQL, ["series", "period"]),
    (features.quarterly_feature_table, FS.QUARTERLY_FEATURE_TABLE_SQL, ["series", "period"]),
    (features.monthly_last_close, FS.MONTHLY_LAST_CLOSE_SQL, ["series", "period"]),
    (features.macro_feature_table, FS.MACRO_FEATURE_TABLE_SQL, ["period"]),
    (features.aligned_macro_closes, FS.ALIGNED_MACRO_CLOSES_SQL, ["period"]),
    (features.monthly_macro_feature_table, FS.MONTHLY_MACRO_FEATURE_TABLE_SQL, ["series", "period"]),
    (features.commodity_feature_table, FS.COMMODITY_FEATURE_TABLE_SQL, ["series", "period"]),
    (features.matched_sample, FS.MATCHED_SAMPLE_SQL, ["series", "period"]),
    (features.distorted_periods, RS.DISTORTED_PERIODS_SQL, ["series", "period"]),
    (features.volume_change, RS.VOLUME_CHANGE_SQL, ["series", "period"]),
    (features.return_pivot, RS.RETURN_PIVOT_SQL, ["series", "year"]),
    (modeling.chronological_split, RS.CHRONOLOGICAL_SPLIT_SQL, ["series", "period"]),
    (modeling.class_balance, RS.CLASS_BALANCE_SQL, ["series", "role", "next_direction"]),
    (modeling.persistence_baseline_metrics, RS.PERSISTENCE_BASELINE_METRICS_SQL, ["series"]),
    (yearly.clean_prepared_features, RS.PREPARED_ROWS_SQL, ["series", "period"]),
    (yearly.kfold_folds, RS.KFOLD_FOLDS_SQL, ["series", "period"]),
    (yearly.loo_folds, RS.LOO_FOLDS_SQL, ["series", "period"]),
    (yearly.walk_forward_folds, RS.WALK_FORWARD_FOLDS_SQL, ["series", "fold", "period"]),
    (yearly.trainable_folds, RS.TRAINABLE_FOLDS_SQL, ["series", "fold"]),
    (daily.upsert_quote_versions, QS.QUOTE_VERSIONS_SQL, ["series", "ts", "source"]),
    (modeling.split_summary, RS.SPLIT_SUMMARY_SQL, ["series", "role"]),
    (features.yearly_history_report, RS.YEARLY_HISTORY_REPORT_SQL, ["series", "year"]),
    (features.return_histogram, RS.RETURN_HISTOGRAM_SQL, ["series", "bin"]),
    (yearly.bootstrap_samples, RS.BOOTSTRAP_SAMPLES_SQL, ["series", "replicate", "period"]),
    (daily.column_profile, RS.COLUMN_PROFILE_SQL, ["column"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, odd, job, sql, keys):
    assert_frames_equal(job(spark, odd), duck(odd, sql), keys)
