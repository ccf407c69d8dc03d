"""Jobs' rules on small rows whose results were worked out by hand. Payloads here are made up, some broken on purpose."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tickwell.functions import columns
from tickwell.operators import features, staging
from tickwell.sources import feeds


def test_url_parts(spark):
    urls = ["https://a.com:80/x/y?q=1", "http://a.com?x=/y", "a.com", "http://a.com/", "a.com?b", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    got = df.select("i", columns.url_host("url").alias("host"), columns.url_path("url").alias("path")).orderBy("i").collect()
    assert [r["host"] for r in got] == ["a.com:80", "a.com", "a.com", "a.com", "a.com", None]
    assert [r["path"] for r in got] == ["x/y", "y", "a.com", "", "", None]


def test_url_parameter_keeps_a_recurring_name(spark):
    urls = ["u?symbol=AAsymbol=B&x=1", "u?symbol=&x=1", "u?x=1", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    got = df.orderBy("i").select(columns.url_parameter("url", "symbol").alias("v")).collect()
    assert [r["v"] for r in got] == ["AAsymbol=B", None, None, None]


def test_only_whole_json_objects_are_read(spark):
    bodies = ['{"Symbol":"A"}', " {\"Symbol\":\"A\"}\n", "{'Symbol':'A'}", '{"Symbol":"A"} trailing', '{"Symbol":"A', "[1]", '{"Note":"slow"}', "{}"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id long, body string").withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    got = [r["status"] for r in feeds.parse_company_payloads(df).orderBy("payload_id").collect()]
    assert got == ["ok", "ok", "malformed", "malformed", "malformed", "malformed", "throttled", "no_symbol"]
    series = '{"observations":[{"date":"2024-01-02","value":"1.5"}]}'
    macro = df.limit(1).select(F.explode(F.array(*map(F.lit, [series, series + " x", series.replace('"', "'")]))).alias("body"), "payload_id", "fetched_at")
    assert feeds.parse_macro_payloads(macro.withColumn("series_id", F.lit("VIXCLS"))).count() == 1


def test_price_earnings_text_must_be_a_decimal_number(spark):
    texts = ["12.5", "-3", "12.5d", "0x1p3", "None", "-", "1e2", None]
    rows = [(f"T{i}", "s", "i", "1", text, "") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "ticker string, sector string, industry string, market_cap string, pe_ratio string, description string")
    assert [r["pe_ratio"] for r in staging.stage_companies(df).orderBy("ticker").collect()] == [12.5, -3.0, None, None, None, None, 100.0, None]


def test_sector_return_pools_missing_sectors(spark):
    rows = [("A", "x", 1, 1.0), ("B", "x", 1, 3.0), ("C", None, 1, 5.0), ("D", None, 1, None), ("A", "x", 2, None)]
    df = spark.createDataFrame(rows, "ticker string, sector string, date int, return_5d double")
    got = {(r["ticker"], r["date"]): r["sector_return_1w"] for r in features.with_sector_return(df).collect()}
    assert got == {("A", 1): 2.0, ("B", 1): 2.0, ("C", 1): 5.0, ("D", 1): 5.0, ("A", 2): None}


def test_a_plain_local_session_can_write(data_root, tmp_path):
    code = (
        "from tickwell.session import build_session; from tickwell.plans import queries\n"
        f"print('rows', queries.run_quarantine_price_rows(build_session('local[2]'), '{data_root}/sf0.001').count())"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "rows" in done.stdout, done.stderr[-2000:]
