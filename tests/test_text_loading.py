"""Strict parsing of rating and duration text, with a quarantine."""

from kestrel.sources.duration_text import duration_line_rejects, durations_from_lines
from kestrel.sources.rating_text import rating_line_rejects, ratings_from_lines


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_rating_lines_valid_and_rejected(spark):
    good = [
        "1::2::4::100",
        "1::2::4.0::100\r",
        "7::8::4.::5",
        "7::8::.5::5",
        "-3::8::-1.5::-9",
        "2147483647::0::0::9223372036854775807",
        "007::8::3::1356425967000",
    ]
    bad = [
        "",
        "   ",
        "user::item::rating::ts",
        "1::2::4",
        "1::2::4::100::",
        "1::2::4::100::web",
        "1::2::NA::100",
        "1::2::::100",
        "1::2::four::100",
        "1::2::4,5::100",
        " 1::2::4::100",
        "1 :: 2::4::100",
        "2147483648::2::4::100",
        "1::2::1e3::100",
        "1::2::4::9223372036854775808",
        "1:2::4::100",
        "1::2::4::100\r\r",
        "1::2::4::+5",
    ]
    rows = ratings_from_lines(_lines(spark, good + bad)).collect()
    assert sorted(tuple(r) for r in rows) == sorted(
        [
            (1, 2, 4.0, 100),
            (1, 2, 4.0, 100),
            (7, 8, 4.0, 5),
            (7, 8, 0.5, 5),
            (-3, 8, -1.5, -9),
            (2147483647, 0, 0.0, 9223372036854775807),
            (7, 8, 3.0, 1356425967000),
        ]
    )
    rejects = rating_line_rejects(_lines(spark, good + bad)).collect()
    assert sorted(r.line for r in rejects) == sorted(bad)
    assert all(r.reason for r in rejects)


def test_rating_lines_are_split_and_parsed_once(spark):
    plan = ratings_from_lines(_lines(spark, ["1::2::3::4"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("RLIKE") == 4, plan


def test_rating_lines_keep_repeats(spark):
    rows = ratings_from_lines(_lines(spark, ["1::2::3::4"] * 3))
    assert rows.count() == 3


def test_duration_lines_valid_and_rejected(spark):
    good = [
        "1517,2016-03-07,240\r",
        "1517,2016-03-07,",
        "1517,2016-02-29,-5",
        "-1,2016-01-01,2147483647",
    ]
    bad = [
        "",
        "\r",
        "pcode,event_date,duration",
        "1517,2016/03/07,240",
        "1517,2016-3-7,240",
        "1517,2016-02-30,240",
        "1517,2015-02-29,240",
        "1517,2016-03-07,12s",
        "1517,2016-03-07,12.0",
        "1517,2016-03-07,2147483648",
        "1517,2016-03-07",
        "1517,2016-03-07,240,web",
        " 1517,2016-03-07,240",
        "1517, 2016-03-07,240",
        "1517,2016-03-07,240 ",
        "1517,2016-03-07,240\r\r",
    ]
    rows = durations_from_lines(_lines(spark, good + bad)).collect()
    assert sorted(((r.pcode, str(r.event_date), r.duration) for r in rows), key=str) == sorted(
        [
            (1517, "2016-03-07", 240),
            (1517, "2016-03-07", None),
            (1517, "2016-02-29", -5),
            (-1, "2016-01-01", 2147483647),
        ],
        key=str,
    )
    rejects = duration_line_rejects(_lines(spark, good + bad)).collect()
    assert sorted(r.line for r in rejects) == sorted(bad)
