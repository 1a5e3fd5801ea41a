"""Plan properties of the batch jobs: JVM-only, no pair products, pushed filters."""

import os

import pytest

from kestrel.plans import durations, model_selection, recommendations, tokens

BATCH_JOBS = [
    getattr(module, name)
    for module, names in (
        (recommendations, ["ratings_latest", "item_similarity", "user_similarity", "item_neighbors",
                           "unseen_candidates", "item_cf_recommend", "user_cf_recommend", "user_item_lists"]),
        (model_selection, ["ratings_from_text", "ratings_profile", "ratings_split", "mean_baseline",
                           "prediction_rmse", "baseline_improvement"]),
        (durations, ["trailing_rows_sum", "trailing_rows_sum_sql", "cumulative_range_sum", "cumulative_rows_sum",
                     "trailing_days_sum", "daily_trailing_rows_sum", "duration_rollup"]),
        (tokens, ["space_token_counts", "whitespace_token_counts", "unblocked_token_counts"]),
    )
    for name in names
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_stay_in_the_jvm(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_topic_filter_and_pruning_reach_the_scan(spark, data_root):
    plan = tokens.space_token_counts(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(topic, [term-events,term-events-mobile]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


@pytest.mark.parametrize(
    "job", [durations.trailing_rows_sum, durations.trailing_rows_sum_sql, durations.cumulative_rows_sum], ids=lambda j: j.__name__
)
def test_row_windows_parse_the_text_once(spark, data_root, job):
    frame = job(spark, os.path.join(data_root, "sf0.001"))
    frame.collect()
    # The tree alone: a branch whose shuffle is reused still lists its plan below the reusing node.
    tree = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert tree.count("FileScan") - tree.count("ReusedExchange") <= 1, tree
