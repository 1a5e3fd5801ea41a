"""End-to-end jobs: catalog input by name, published tables, SQL text."""

import datetime as dt

from kestrel.plans import durations, recommendations

FIXTURE = [
    (1, 10, 5.0, 1), (1, 20, 3.0, 1), (2, 10, 4.0, 1), (2, 30, 2.0, 1), (3, 20, 1.0, 1), (3, 30, 5.0, 1),
    (3, 40, 4.0, 1), (4, 10, 5.0, 1), (4, 20, 3.0, 1), (4, 40, 1.0, 1), (5, 50, 4.0, 1),
]


def test_item_cf_job_reads_by_name_and_replaces_its_table(spark):
    schema = "user_id long, item_id long, rating double, ts long"
    spark.createDataFrame(FIXTURE, schema).createOrReplaceTempView("fixture_ratings")
    first = recommendations.run_item_cf(spark, "fixture_ratings", k=10, n=10, output_table="fixture_item_recs")
    assert first.count() == 6
    # A second run on fewer ratings replaces the table rather than adding to it.
    spark.createDataFrame(FIXTURE[:4], schema).createOrReplaceTempView("fixture_ratings")
    recommendations.run_item_cf(spark, "fixture_ratings", output_table="fixture_item_recs")
    assert sorted(tuple(r)[:2] for r in spark.table("fixture_item_recs").collect()) == [(1, 30), (2, 20)]
    user = recommendations.run_user_cf(spark, "fixture_ratings", output_table="fixture_user_recs")
    assert user.columns == ["user_id", "item_id", "score", "rank"]


def test_trailing_rows_sql_equals_dataframe_version(spark):
    D = dt.date
    rows = spark.createDataFrame(
        [(1, D(2020, 1, d), v) for d, v in ((1, 1), (2, 2), (3, 4), (4, 8), (5, 16), (10, 32))]
        + [(2, D(2020, 1, 1), 10), (2, D(2020, 1, 1), 20), (2, D(2020, 1, 2), None), (3, D(2020, 1, 1), None)],
        "pcode int, event_date date, duration int",
    )
    from kestrel.operators.windows import trailing_rows_sum

    via_sql = sorted(map(tuple, durations.trailing_rows_sql(spark, rows, "fixture_durations").collect()), key=str)
    via_df = sorted(map(tuple, trailing_rows_sum(rows).collect()), key=str)
    assert via_sql == via_df
    assert [r[3] for r in sorted(via_df, key=lambda t: (t[0], t[1])) if r[0] == 1] == [1, 3, 7, 15, 30, 60]


def test_command_line_batch_jobs(spark, tmp_path):
    from kestrel.__main__ import main

    text = tmp_path / "durations.txt"
    # Made-up duration lines, one of them malformed.
    text.write_text("1,2016-01-01,5\r\n1,2016-01-02,7\r\nbad line\r\n1,2016-01-04,\r\n")
    out, rejects = str(tmp_path / "out"), str(tmp_path / "rejects")
    main(["trailing-sum", "--text", str(text), "--output", out, "--rejects", rejects])
    sums = sorted((str(r.event_date), r.sum_duration) for r in spark.read.parquet(out).collect())
    assert sums == [("2016-01-01", 5), ("2016-01-02", 12), ("2016-01-04", 12)]
    assert [r.line for r in spark.read.parquet(rejects).collect()] == ["bad line\r"]
