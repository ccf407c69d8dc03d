"""Each check passes and fails on cue; reshaping options on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwell.operators import quality

D = dt.date


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, "a", 10, "x"), (2, "b", 20, "x"), (3, None, 30, "y"), (4, "d", None, "y")]
    return spark.createDataFrame(rows, "id int, name string, score int, grp string")


def test_row_checks_pass_and_fail(spark, people):
    assert quality.check_not_null(people, "id").count() == 0
    assert quality.check_not_null(people, "name").count() == 1
    assert quality.check_unique(people, "id").count() == 0
    assert quality.check_unique(people, "grp").count() == 2
    assert quality.check_accepted_values(people, "grp", ["x", "y"]).count() == 0
    assert [r.value for r in quality.check_accepted_values(people, "grp", ["x"]).collect()] == ["y"]
    assert quality.check_not_accepted_values(people, "grp", ["z"]).count() == 0
    assert quality.check_not_accepted_values(people, "grp", ["x"]).count() == 1
    assert quality.check_expression(people, "score > 0").count() == 0
    assert quality.check_expression(people, "> 15", column="score").count() == 1
    assert quality.check_accepted_range(people, "score", 10, 30).count() == 0
    assert quality.check_accepted_range(people, "score", 10, 30, inclusive=False).count() == 2
    assert quality.check_columns_equal(people, "id", "id").count() == 0
    assert quality.check_columns_equal(people, "id", F.col("id") + 1).count() == 4


def test_empty_strings(spark):
    # Made-up text values for the test.
    df = spark.createDataFrame([(1, "text"), (2, "text  "), (3, "   "), (4, ""), (5, None)], "id int, s string")
    assert sorted(r.id for r in quality.check_not_empty_string(df, "s").collect()) == [3, 4]
    assert [r.id for r in quality.check_not_empty_string(df, "s", trim_whitespace=False).collect()] == [4]
    assert quality.check_not_empty_string(df.filter("id < 3"), "s").count() == 0


def test_grouped_checks(spark, people):
    assert quality.check_not_null_proportion(people, "name", 0.5, by=["grp"]).count() == 0
    failing = quality.check_not_null_proportion(people, "name", 0.9, by=["grp"]).collect()
    assert [(r.grp, r.not_null_proportion) for r in failing] == [("y", 0.5)]
    assert quality.check_at_least_one(people, "score").count() == 0
    assert quality.check_at_least_one(people.filter("score IS NULL"), "score").count() == 1
    constant = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None)], "g string, v int")
    assert [r.g for r in quality.check_not_constant(constant, "v", by=["g"]).collect()] == ["a"]
    assert quality.check_unique_combination(people, ["id", "grp"]).count() == 0
    assert quality.check_unique_combination(people, ["grp"]).count() == 2


def test_recency(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 12, 2, 0, 0)), ("b", dt.datetime(2024, 12, 1, 23, 0))], "g string, t timestamp_ntz"
    )
    now = dt.datetime(2025, 1, 1)
    assert [r.g for r in quality.check_recency(df, "t", "day", 30, now, by=["g"]).collect()] == ["b"]
    assert quality.check_recency(df.filter("g = 'a'"), "t", "day", 30, now).count() == 0
    assert quality.check_recency(df.limit(0), "t", "day", 30, now).count() == 0
    late = dt.datetime(2025, 1, 1, 12, 0)
    assert quality.check_recency(df.filter("g = 'a'"), "t", "day", 30, late, ignore_time=True).count() == 0


def test_relationships(spark):
    child = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "b")], "id int, k string")
    parent = spark.createDataFrame([("A",), ("B",), ("B",)], "k string")
    assert sorted(r.id for r in quality.check_relationships(child, "k", parent, "k").collect()) == [4]
    assert quality.check_relationships(child, "k", parent, "k", from_condition="id < 3").count() == 0
    only_a = quality.check_relationships(child, "k", parent, "k", to_condition="k = 'A'")
    assert sorted(r.id for r in only_a.collect()) == [2, 4]


def test_row_count_comparisons(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("y",), ("z",)], "g string")
    assert [(r.g, r.difference) for r in quality.check_equal_rowcount(a, b, ["g"]).collect()] == [("x", 1)]
    assert quality.check_equal_rowcount(a.filter("g = 'y'"), b, ["g"]).count() == 0
    fewer = sorted((r.g, r.excess) for r in quality.check_fewer_rows(a, b, ["g"]).collect())
    assert fewer == [("x", 1), ("y", 1)]


def test_set_comparisons(spark):
    a = spark.createDataFrame([(1, "p"), (2, "q")], "id int, v string")
    b = spark.createDataFrame([(1, "p"), (3, "r")], "id int, v string")
    diff = sorted((r.which, r.id) for r in quality.check_equality(a, b).collect())
    assert diff == [("a_minus_b", 2), ("b_minus_a", 3)]
    assert quality.check_equality(a, a.union(a)).count() == 0
    assert quality.check_cardinality_equality(a, "v", a, "v").count() == 0
    assert quality.check_cardinality_equality(a, "v", b, "v").count() == 2


def test_report_statuses(spark, people):
    checks = [
        quality.Check("names", quality.check_not_null(people, "name")),
        quality.Check("names_warn", quality.check_not_null(people, "name"), warn_if=0, error_if=5),
        quality.Check("ids", quality.check_unique(people, "id")),
    ]
    fused = quality.row_check_counts(people, {"null_score": F.col("score").isNull(), "big": F.col("score") > 100})
    got = {r.test: (r.failures, r.status) for r in quality.quality_report(checks, [fused]).collect()}
    assert got == {
        "names": (1, "error"),
        "names_warn": (1, "warn"),
        "ids": (0, "pass"),
        "null_score": (1, "error"),
        "big": (0, "pass"),
    }


def test_strict_row_counts(spark):
    a = spark.createDataFrame([("x",), (None,), ("y",)], "g string")
    b = spark.createDataFrame([("x",), (None,), (None,)], "g string")
    strict = sorted((r.g or "", r.count_a, r.count_b) for r in quality.check_equal_rowcount(a, b, ["g"], strict=True).collect())
    assert strict == [("", 1, 2), ("y", 1, 0)]
    assert quality.check_equal_rowcount(a, b, ["g"]).count() == 0
    fewer = sorted((r.g or "", r.excess) for r in quality.check_fewer_rows(a, b, ["g"], strict=True).collect())
    assert fewer == [("x", 1), ("y", 1)]


def test_range_gap_modes(spark):
    df = spark.createDataFrame([("t", 1, 0, 2), ("t", 2, 2, 4), ("t", 3, 5, 6)], "k string, id int, lo int, hi int")

    def bad(gaps):
        out = quality.check_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps, tie_breakers=["id"])
        return sorted(r.id for r in out.collect())

    assert bad("allowed") == []
    assert bad("not_allowed") == [2]
    assert bad("required") == [1]


def test_distance_units_and_key_nulls(spark):
    import hashlib

    from tickwell.functions import columns as cols

    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, None), (0.0, 0.0, 0.0, 1.0, "a")], "a double, b double, c double, d double, s string")
    miles = [r.m for r in df.select(cols.haversine_distance("a", "b", "c", "d").alias("m")).collect()]
    km = [r.k for r in df.select(cols.haversine_distance("a", "b", "c", "d", unit="km").alias("k")).collect()]
    assert miles[0] == 0.0 and km[1] == pytest.approx(miles[1] * 1.60934)
    with pytest.raises(ValueError):
        cols.haversine_distance("a", "b", "c", "d", unit="ft")
    keys = [r.k for r in df.select(cols.surrogate_key(["s", "a"]).alias("k")).collect()]
    assert keys[0] == hashlib.md5(f"{cols.SURROGATE_KEY_NULL}-0.0".encode()).hexdigest()


def test_report_entries_with_a_where_filter(spark, people):
    entries = [
        quality.check("all", quality.check_not_null, people, "name"),
        quality.check("grp_x", quality.check_not_null, people, "name", where="grp = 'x'"),
        quality.check("tolerated", quality.check_not_null, people, "score", warn_if=1, error_if=1),
    ]
    got = {r.test: (r.failures, r.status) for r in quality.quality_report(entries).collect()}
    assert got == {"all": (1, "error"), "grp_x": (0, "pass"), "tolerated": (1, "pass")}
