"""Declared schemas of the raw warehouse tables and the landed vendor feeds."""

from __future__ import annotations

from pyspark.sql import types as T

STOCK_PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

COMPANY_INFO = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("ticker", "sector", "industry", "market_cap", "pe_ratio", "description")
    ]
)

ECONOMIC_INDICATORS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Landed bars keep the price vendor's column names.
PRICE_FEED = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

COMPANY_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("requested_symbol", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MACRO_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FEATURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "stock_prices": STOCK_PRICES,
    "company_info": COMPANY_INFO,
    "economic_indicators": ECONOMIC_INDICATORS,
    "price_feed": PRICE_FEED,
    "company_payloads": COMPANY_PAYLOADS,
    "macro_payloads": MACRO_PAYLOADS,
    "feature_requests": FEATURE_REQUESTS,
}

# The columns each raw source declares to the transformation layer, in declared
# order. description (company_info) and ingested_at (economic_indicators) are read
# but not declared.
DECLARED_COLUMNS = {
    "stock_prices": ["ticker", "date", "open", "high", "low", "close", "volume"],
    "company_info": ["ticker", "sector", "industry", "market_cap", "pe_ratio"],
    "economic_indicators": ["series_id", "indicator", "date", "value"],
}
