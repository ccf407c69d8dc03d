"""Staging: typed, normalised views over the raw warehouse tables.

Each function is a narrow projection and filter, so Catalyst pushes the null and
range predicates into the Parquet scan and the result keeps the input's
partitioning (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]
COMPANY_COLUMNS = ["ticker", "sector", "industry", "market_cap", "pe_ratio", "description"]
MACRO_COLUMNS = ["series_id", "indicator", "date", "value"]


def normalize_ticker(col: Column) -> Column:
    """Spaces removed at both ends, then upper case; inner white space stays."""
    return F.upper(F.trim(col))


def _price_rules() -> list[tuple[str, Column]]:
    # Rules a raw bar must satisfy, in the order their breach is reported.
    # NaN is above every number in Spark, so a NaN close passes close > 0.
    return [
        ("null_ticker", F.col("ticker").isNotNull()),
        ("null_date", F.col("date").isNotNull()),
        ("null_close", F.col("close").isNotNull()),
        ("close_not_positive", F.col("close") > 0),
        ("null_volume", F.col("volume").isNotNull()),
        ("negative_volume", F.col("volume") >= 0),
    ]


def stage_prices(raw: DataFrame) -> DataFrame:
    """Bars with a ticker, a date, a positive close and a non-negative volume.

    Open, high and low are not checked and nothing is deduplicated.
    """
    keep = None
    for _, rule in _price_rules():
        keep = rule if keep is None else keep & rule
    return raw.filter(keep).select(
        normalize_ticker(F.col("ticker")).alias("ticker"), *PRICE_COLUMNS[1:]
    )


def quarantine_price_rows(raw: DataFrame) -> DataFrame:
    """Raw bars that stage_prices drops, each with the first rule it breaks.

    Together with stage_prices' rows this accounts for every raw row once.
    """
    reason = None
    for name, rule in reversed(_price_rules()):
        broken = ~F.coalesce(rule, F.lit(False))
        reason = F.when(broken, F.lit(name)) if reason is None else F.when(broken, F.lit(name)).otherwise(reason)
    return raw.select(*PRICE_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


# A decimal number with an optional exponent; Spark's cast also reads suffixes such as 12.5d.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def title_case(col: Column) -> Column:
    """First letter of every space-separated word upper case, the rest lower case."""
    return F.initcap(col)


def stage_companies(raw: DataFrame) -> DataFrame:
    """Company rows with a ticker; sector and industry title-cased, numbers read.

    market_cap must be whole-number text (surrounding spaces ignored) and pe_ratio
    any numeric text; anything else becomes NULL. Repeats stay.
    """
    market_cap, pe_ratio = F.trim(F.col("market_cap")), F.trim(F.col("pe_ratio"))
    return raw.filter(F.col("ticker").isNotNull()).select(
        normalize_ticker(F.col("ticker")).alias("ticker"),
        title_case(F.col("sector")).alias("sector"),
        title_case(F.col("industry")).alias("industry"),
        F.when(market_cap.rlike(r"^[+-]?[0-9]+$"), market_cap.try_cast("bigint")).alias("market_cap"),
        F.when(pe_ratio.rlike(DECIMAL_TEXT), pe_ratio.try_cast("double")).alias("pe_ratio"),
        F.col("description"),
    )


def stage_macro(raw: DataFrame) -> DataFrame:
    """Macro rows with a date and a value; series ids upper case, indicators lower case."""
    return raw.filter(F.col("date").isNotNull() & F.col("value").isNotNull()).select(
        F.upper("series_id").alias("series_id"),
        F.lower("indicator").alias("indicator"),
        "date",
        "value",
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.
STAGED_PRICES_SQL = """
SELECT upper(trim(ticker, ' ')) AS ticker, date, open, high, low, close, volume
FROM stock_prices
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND close > 0 AND volume >= 0
"""

QUARANTINED_PRICES_SQL = """
SELECT ticker, date, open, high, low, close, volume,
       CASE WHEN ticker IS NULL THEN 'null_ticker'
            WHEN date IS NULL THEN 'null_date'
            WHEN close IS NULL THEN 'null_close'
            WHEN NOT close > 0 THEN 'close_not_positive'
            WHEN volume IS NULL THEN 'null_volume'
            ELSE 'negative_volume' END AS reason
FROM stock_prices
WHERE NOT (ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
           AND close > 0 AND volume >= 0)
"""

STAGED_COMPANIES_SQL = """
SELECT upper(trim(ticker, ' ')) AS ticker,
       array_to_string(list_transform(string_split(lower(sector), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS sector,
       array_to_string(list_transform(string_split(lower(industry), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS industry,
       CASE WHEN regexp_full_match(trim(market_cap, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(market_cap, ' ') AS BIGINT) END AS market_cap,
       TRY_CAST(pe_ratio AS DOUBLE) AS pe_ratio,
       description
FROM company_info
WHERE ticker IS NOT NULL
"""

STAGED_MACRO_SQL = """
SELECT upper(series_id) AS series_id, lower(indicator) AS indicator, date, value
FROM economic_indicators
WHERE date IS NOT NULL AND value IS NOT NULL
"""
