"""Column functions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedsync.functions import (
    email_domain,
    identity_hash,
    is_active_status,
    is_missing_city,
    legacy_text,
    parse_feed_id,
    parse_feed_time,
    smoking_flag,
)


def _one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_identity_hash(spark):
    # Names and addresses below are made up for the test.
    rows = [("Ada", "Lane", "ada@example.com"), ("Kim", None, "k@example.com"),
            (None, "Kim", "k@example.com"), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(identity_hash("a", "b", "c")).collect()]
    assert got == [
        "e85a3a4486b4622cbe4cf05139bcc768",
        "d8b19037f64aede24bc7e401cab9da8a",
        "d8b19037f64aede24bc7e401cab9da8a",
        "d41d8cd98f00b204e9800998ecf8427e",
    ]


def test_email_domain(spark):
    values = ["a@example.com", "a.b@mail.example.com", "A@Example.COM", "a@b@c.example",
              "a@localhost", "a@.example", None]
    assert _one_col(spark, values, email_domain) == ["example", "mail", "Example", "b@c", "", "", None]


@pytest.mark.parametrize(
    "text,want",
    [
        ("2021-03-04T05:06:07+02:00", dt.datetime(2021, 3, 4, 3, 6, 7)),
        ("2021-03-04T05:06:59.700Z", dt.datetime(2021, 3, 4, 5, 6, 59, 700000)),
        ("2024-01-01 06:25:32", dt.datetime(2024, 1, 1, 6, 25, 32)),
        ("2020-01-31T19:24:48.915331-05:00", dt.datetime(2020, 2, 1, 0, 24, 48, 915331)),
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("x", None),
        ("", None),
        ("31/01/2024 10:00", None),
        ("2024-13-45 25:00:00", None),
        ("53788153-02-25 00:00:00", None),
        ("2024-1-5", None),
        (None, None),
    ],
)
def test_parse_feed_time(spark, text, want):
    assert _one_col(spark, [text], parse_feed_time) == [want]


def test_parse_feed_id(spark):
    values = ["007", "x", "1.5", "", None, "99999999999999999999", "+7", " 42 ", "3000000000"]
    assert _one_col(spark, values, parse_feed_id) == [7, None, None, None, None, None, 7, 42, 3000000000]


def test_active_status(spark):
    values = ["Active", "ACTIVE", "áctive", "Áctive", "Active ", " Active", "None", None, "Inactive"]
    assert _one_col(spark, values, is_active_status) == [True, True, True, True, False, False, False, False, False]


def test_missing_city(spark):
    values = [None, "None", "none", "Nöne", "", "L'Aquila", " None"]
    assert _one_col(spark, values, is_missing_city) == [True, True, True, True, False, False, False]


def test_smoking_and_legacy_text(spark):
    assert _one_col(spark, [True, False, None], smoking_flag, "boolean") == [1, 0, 0]
    assert _one_col(spark, [True, False, None], lambda c: legacy_text(c, boolean=True), "boolean") == [
        "True", "False", "None"]
    assert _one_col(spark, ["x", None, "None"], legacy_text) == ["x", "None", "None"]


def test_cluster_settings_scale_with_input():
    from feedsync.session import cluster_settings

    small = cluster_settings(10 * 1024**3)
    large = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_text_with_a_final_newline_is_neither_time_nor_id(spark):
    df = spark.createDataFrame([("7\n", "2024-01-01T00:00:00Z\n"), ("7", "2024-01-01 00:00\n")], "i string, t string")
    found = df.select(parse_feed_id("i"), parse_feed_time("t")).collect()
    assert [tuple(r) for r in found] == [(None, None), (7, None)]
