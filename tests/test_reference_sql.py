"""Every deterministic job against its reference SQL, on two data sets:
the regular sf0.01 tables and a small copy with NULLs, repeated rows and
repeated keys."""

import os

import pytest

from kestrel.plans import durations, model_selection, recommendations, tokens
from tests.support import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    ("ratings_latest", recommendations.ratings_latest, recommendations.RATINGS_LATEST_SQL),
    ("item_rating_norms", recommendations.item_rating_norms, recommendations.ITEM_RATING_NORMS_SQL),
    ("user_rating_norms", recommendations.user_rating_norms, recommendations.USER_RATING_NORMS_SQL),
    ("item_similarity", recommendations.item_similarity, recommendations.ITEM_SIMILARITY_SQL),
    ("user_similarity", recommendations.user_similarity, recommendations.USER_SIMILARITY_SQL),
    ("user_similarity_truncated", recommendations.user_similarity_truncated, recommendations.USER_SIMILARITY_TRUNCATED_SQL),
    ("item_neighbors", recommendations.item_neighbors, recommendations.ITEM_NEIGHBORS_SQL),
    ("user_neighbors", recommendations.user_neighbors, recommendations.USER_NEIGHBORS_SQL),
    ("item_neighbor_lists", recommendations.item_neighbor_lists, recommendations.ITEM_NEIGHBOR_LISTS_SQL),
    ("user_item_lists", recommendations.user_item_lists, recommendations.USER_ITEM_LISTS_SQL),
    ("unseen_candidates", recommendations.unseen_candidates, recommendations.UNSEEN_CANDIDATES_SQL),
    ("item_cf_recommend", recommendations.item_cf_recommend, recommendations.ITEM_CF_RECOMMEND_SQL),
    ("user_cf_recommend", recommendations.user_cf_recommend, recommendations.USER_CF_RECOMMEND_SQL),
    ("user_cf_recommend_truncated", recommendations.user_cf_recommend_truncated, recommendations.USER_CF_RECOMMEND_TRUNCATED_SQL),
    ("ratings_from_text", model_selection.ratings_from_text, model_selection.RATINGS_FROM_TEXT_SQL),
    ("rating_line_rejects", model_selection.rating_line_rejects, model_selection.RATING_LINE_REJECTS_SQL),
    ("ratings_profile", model_selection.ratings_profile, model_selection.RATINGS_PROFILE_SQL),
    ("ratings_time_split", model_selection.ratings_time_split, model_selection.RATINGS_TIME_SPLIT_SQL),
    ("mean_baseline", model_selection.mean_baseline, model_selection.MEAN_BASELINE_SQL),
    ("prediction_rmse", model_selection.prediction_rmse, model_selection.PREDICTION_RMSE_SQL),
    ("baseline_improvement", model_selection.baseline_improvement, model_selection.BASELINE_IMPROVEMENT_SQL),
    ("durations_from_text", durations.durations_from_text, durations.DURATIONS_FROM_TEXT_SQL),
    ("duration_line_rejects", durations.duration_line_rejects, durations.DURATION_LINE_REJECTS_SQL),
    ("trailing_rows_sum", durations.trailing_rows_sum, durations.TRAILING_ROWS_SUM_REFERENCE_SQL),
    ("trailing_rows_sum_sql", durations.trailing_rows_sum_sql, durations.TRAILING_ROWS_SUM_REFERENCE_SQL),
    ("cumulative_range_sum", durations.cumulative_range_sum, durations.CUMULATIVE_RANGE_SUM_SQL),
    ("cumulative_rows_sum", durations.cumulative_rows_sum, durations.CUMULATIVE_ROWS_SUM_SQL),
    ("trailing_days_sum", durations.trailing_days_sum, durations.TRAILING_DAYS_SUM_SQL),
    ("daily_durations", durations.daily_durations, durations.DAILY_DURATIONS_SQL),
    ("daily_trailing_rows_sum", durations.daily_trailing_rows_sum, durations.DAILY_TRAILING_ROWS_SUM_SQL),
    ("duration_rollup", durations.duration_rollup, durations.DURATION_ROLLUP_SQL),
    ("kafka_value_lines", tokens.kafka_value_lines, tokens.KAFKA_VALUE_LINES_SQL),
    ("space_token_counts", tokens.space_token_counts, tokens.SPACE_TOKEN_COUNTS_SQL),
    ("whitespace_token_counts", tokens.whitespace_token_counts, tokens.WHITESPACE_TOKEN_COUNTS_SQL),
    ("tab_token_counts", tokens.tab_token_counts, tokens.TAB_TOKEN_COUNTS_SQL),
    ("unblocked_token_counts", tokens.unblocked_token_counts, tokens.UNBLOCKED_TOKEN_COUNTS_SQL),
    ("recommender_comparison", recommendations.recommender_comparison, recommendations.RECOMMENDER_COMPARISON_SQL),
    ("duration_alerts", durations.duration_alerts, durations.DURATION_ALERTS_SQL),
    ("recommendation_reasons", recommendations.recommendation_reasons, recommendations.RECOMMENDATION_REASONS_SQL),
    ("liked_together_rules", recommendations.liked_together_rules, recommendations.LIKED_TOGETHER_RULES_SQL),
    ("kafka_lateness_profile", tokens.kafka_lateness_profile, tokens.KAFKA_LATENESS_PROFILE_SQL),
    ("visitor_retention", tokens.visitor_retention, tokens.VISITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    actual = spark_rows(job(spark, data_dir))
    expected = duckdb_rows(data_dir, sql)
    assert_same_rows(actual, expected)
