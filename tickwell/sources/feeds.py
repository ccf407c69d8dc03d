"""Parsing landed vendor data into typed rows.

Each function runs over a whole table of landed bars or responses with built-in
JSON and column expressions; no row passes through Python or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Macro series ids and the indicator names they load as.
SERIES_INDICATORS = {"VIXCLS": "vix", "DGS10": "treasury_10y", "FEDFUNDS": "fed_rate"}

# The fields kept from a company overview response, with their table columns.
COMPANY_FIELDS = {
    "Symbol": "ticker",
    "Sector": "sector",
    "Industry": "industry",
    "MarketCapitalization": "market_cap",
    "PERatio": "pe_ratio",
}
DESCRIPTION_CHARS = 500

# The marker a macro feed uses for a missing observation.
MISSING_VALUE = "."

NORMALIZED_FEED_COLUMNS = ["batch_id", "ticker", "date", "open", "high", "low", "close", "volume", "fetched_at"]


def _case_insensitive(df: DataFrame, name: str) -> Column:
    lookup = {c.lower(): c for c in df.columns}
    return F.col(lookup[name.lower()])


def _nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def normalize_price_feed(feed: DataFrame) -> DataFrame:
    """Landed vendor bars as typed seven-column price rows with batch id and arrival time.

    Columns are matched without regard to case. The ticker stays as given (rows
    with an empty or blank ticker are skipped); date is the calendar day of the
    bar stamp; NaN prices become NULL; volume is truncated toward zero, NULL for
    NULL or NaN. Nothing else is filtered.
    """
    def c(name: str) -> Column:
        return _case_insensitive(feed, name)

    ticker = c("ticker")
    volume = c("volume")
    return feed.filter(F.coalesce(F.trim(ticker) != "", F.lit(True))).select(
        c("batch_id").cast("bigint").alias("batch_id"),
        ticker.alias("ticker"),
        F.to_date(c("date")).alias("date"),
        *[_nan_to_null(c(n).cast("double")).alias(n) for n in ("open", "high", "low", "close")],
        F.when(~F.isnan(volume), volume.try_cast("bigint")).alias("volume"),
        c("fetched_at").alias("fetched_at"),
    )


def is_json_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else. Keys may repeat.

    Spark's JSON functions also read single-quoted strings; an apostrophe outside
    double-quoted strings therefore tells that a text is not JSON.
    """
    text = F.btrim(body, F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    outside = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    single_quoted = F.contains(text, F.lit("'")) & F.contains(outside, F.lit("'"))
    return F.coalesce(text.startswith("{") & text.endswith("}") & alone & ~single_quoted, F.lit(False))


def _company_schema() -> str:
    names = [*COMPANY_FIELDS, "Description", "Note", "Information"]
    return ", ".join(f"`{n}` STRING" for n in names)


def parse_company_payloads(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Classify each company response and extract the six company fields from usable ones.

    status is 'malformed' (not a JSON object), 'ok' (a non-null Symbol, even beside
    a Note), 'throttled' (a Note or Information key) or 'no_symbol'. For 'ok' rows
    the fields are the JSON text values, escapes decoded; description is the first
    500 characters of Description, '' when missing. Other rows carry NULLs.
    """
    keys = F.when(is_json_object(F.col(body)), F.json_object_keys(F.col(body)))
    parsed = F.from_json(F.col(body), _company_schema())
    staged = payloads.withColumns({"_keys": keys, "_p": parsed})
    status = (
        F.when(F.col("_keys").isNull(), F.lit("malformed"))
        .when(F.col("_p.Symbol").isNotNull(), F.lit("ok"))
        .when(F.array_contains("_keys", "Note") | F.array_contains("_keys", "Information"), F.lit("throttled"))
        .otherwise(F.lit("no_symbol"))
    )
    staged = staged.withColumn("status", status)
    ok = F.col("status") == "ok"
    fields = [F.when(ok, F.col(f"_p.`{src}`")).alias(dst) for src, dst in COMPANY_FIELDS.items()]
    description = F.when(ok, F.substring(F.coalesce(F.col("_p.Description"), F.lit("")), 1, DESCRIPTION_CHARS))
    return staged.select("payload_id", "fetched_at", "status", *fields, description.alias("description"))


def series_indicator(series_id: Column) -> Column:
    """Indicator name of a macro series (exact, case-sensitive), NULL for other series."""
    pairs = [F.lit(x) for kv in SERIES_INDICATORS.items() for x in kv]
    return F.create_map(*pairs)[series_id]


def explode_macro_observations(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Every observation item of every macro response with its raw date and value text.

    Bodies that are not JSON objects or lack the array give no rows. Columns:
    payload_id, series_id, fetched_at, date_text, value_text.
    """
    schema = "observations ARRAY<STRUCT<date: STRING, value: STRING>>"
    obs = payloads.filter(is_json_object(F.col(body))).select(
        "payload_id", "series_id", "fetched_at", F.explode(F.from_json(F.col(body), schema)["observations"]).alias("o")
    )
    return obs.select(
        "payload_id", "series_id", "fetched_at", F.col("o.date").alias("date_text"), F.col("o.value").alias("value_text")
    )


def parse_macro_payloads(payloads: DataFrame, body: str = "body") -> DataFrame:
    """One typed row per reported observation (missing-value markers skipped).

    date is read from its YYYY-MM-DD text and value as a double; indicator is the
    mapped name of the requested series. Nothing is deduplicated.
    """
    obs = explode_macro_observations(payloads, body)
    obs = obs.filter(~F.col("value_text").eqNullSafe(F.lit(MISSING_VALUE)))
    return obs.select(
        "payload_id",
        "series_id",
        series_indicator(F.col("series_id")).alias("indicator"),
        F.try_to_date(F.col("date_text"), "yyyy-MM-dd").alias("date"),
        F.col("value_text").try_cast("double").alias("value"),
        "fetched_at",
    )


def unreadable_macro_observations(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Observations (other than missing markers) whose date or value text does not parse, with a reason."""
    obs = explode_macro_observations(payloads, body)
    obs = obs.filter(~F.col("value_text").eqNullSafe(F.lit(MISSING_VALUE)))
    bad_date = F.try_to_date(F.col("date_text"), "yyyy-MM-dd").isNull()
    bad_value = F.col("value_text").isNotNull() & F.col("value_text").try_cast("double").isNull()
    reason = F.when(bad_date, F.lit("unreadable_date")).when(bad_value, F.lit("unreadable_value"))
    return obs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
