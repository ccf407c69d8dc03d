"""Reference SQL (DuckDB dialect) for the named jobs, over views named after the tables.

NaN is tested through its text form: DuckDB may fold ``isnan`` to false from
Parquet column statistics once a filter is pushed into the scan.

Each constant states independently what a job returns; the tests run it in
DuckDB over the same Parquet tables and compare the results with the Spark job.
The building blocks live beside the operators they describe.
"""

from __future__ import annotations

from tickwell.operators import features, marts, staging
from tickwell.operators.retrieval import SERVED_FEATURES

STAGED_PRICES = staging.STAGED_PRICES_SQL
STAGED_COMPANIES = staging.STAGED_COMPANIES_SQL
STAGED_MACRO = staging.STAGED_MACRO_SQL
QUARANTINED_PRICES = staging.QUARANTINED_PRICES_SQL

UNIQUE_BARS = marts.UNIQUE_BARS_SQL.format(staged=STAGED_PRICES)
DAILY_PRICES = marts.DAILY_PRICES_SQL.format(staged_prices=STAGED_PRICES, staged_companies=STAGED_COMPANIES)
LOG_RETURNS = marts.LOG_RETURNS_SQL.format(bars=UNIQUE_BARS)
PRICE_FEATURES = features.PRICE_FEATURES_SQL.format(
    bars=UNIQUE_BARS, staged_companies=STAGED_COMPANIES, staged_macro=STAGED_MACRO
)

READ_RAW_SOURCES = """
SELECT 'stock_prices' AS source, count(*) AS rows, CAST(7 AS INTEGER) AS declared, '' AS missing FROM stock_prices
UNION ALL SELECT 'company_info', count(*), CAST(5 AS INTEGER), '' FROM company_info
UNION ALL SELECT 'economic_indicators', count(*), CAST(4 AS INTEGER), '' FROM economic_indicators
"""

LATEST_MACRO_OBSERVATIONS = """
SELECT series_id, date, value FROM (
  SELECT *, dense_rank() OVER (PARTITION BY series_id ORDER BY date DESC) AS r
  FROM economic_indicators WHERE date IS NOT NULL
) WHERE r <= 10 AND value IS NOT NULL
"""

TICKER_COVERAGE = f"""
WITH d AS (SELECT DISTINCT ticker, date FROM ({STAGED_PRICES})),
t AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
             count(*) FILTER (WHERE isodow(date) <= 5) AS weekday_bars
      FROM d GROUP BY ticker)
SELECT ticker, first_date, last_date, bars,
       CAST((SELECT count(*) FROM generate_series(CAST(first_date AS TIMESTAMP), CAST(last_date AS TIMESTAMP),
                                                  INTERVAL 1 DAY) g(x)
             WHERE isodow(x) <= 5) - weekday_bars AS BIGINT) AS missing_weekdays
FROM t
"""

VIX_MISSING_DATES = f"""
SELECT date, count(*) AS bars FROM ({STAGED_PRICES}) p
WHERE date NOT IN (SELECT date FROM ({STAGED_MACRO}) WHERE indicator = 'vix')
GROUP BY date
"""

SURROGATE_KEY = """
SELECT ticker, date, md5(coalesce(ticker, '') || '-' || coalesce(strftime(date, '%Y-%m-%d'), '')) AS surrogate_key
FROM stock_prices
"""

SAFE_ADD = """
SELECT ticker, date, coalesce(open, 0) + coalesce(high, 0) + coalesce(low, 0) + coalesce(close, 0) AS price_sum
FROM stock_prices
"""

SAFE_SUBTRACT = "SELECT ticker, date, coalesce(high, 0) - coalesce(low, 0) AS day_range FROM stock_prices"

SAFE_DIVIDE = """
SELECT ticker, date, CASE WHEN close = 0 THEN NULL ELSE CAST(volume AS DOUBLE) / close END AS volume_per_close
FROM stock_prices
"""

WIDTH_BUCKET = """
SELECT ticker, date, close,
       CASE WHEN close IS NULL OR CAST(close AS VARCHAR) = 'nan' THEN NULL
            WHEN close < 0 THEN 0
            WHEN close >= 500 THEN 11
            ELSE CAST(floor(close / 50) AS BIGINT) + 1 END AS bucket
FROM stock_prices
"""

URL_HOST = """
SELECT page_id,
       split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''),
                             '/', 1), '?', 1) AS host
FROM pages
"""

URL_PATH = """
WITH s AS (SELECT page_id, replace(replace(url, 'http://', ''), 'https://', '') AS s FROM pages)
SELECT page_id,
       CASE WHEN s IS NULL THEN NULL
            WHEN strpos(s, '/') > 0 THEN split_part(substr(s, strpos(s, '/') + 1), '?', 1)
            WHEN strpos(s, '?') > 0 THEN ''
            ELSE s END AS path
FROM s
"""

URL_PARAMETER = """
SELECT payload_id, nullif(split_part(split_part(request_url, 'symbol=', 2), '&', 1), '') AS symbol
FROM company_payloads
"""

SELECT_EXCEPT = """
SELECT ticker AS feed_ticker, "Date" AS "feed_Date", "Open" AS "feed_Open", "High" AS "feed_High",
       "Low" AS "feed_Low", "Close" AS "feed_Close", "Volume" AS "feed_Volume"
FROM price_feed
"""

BLANK_TO_NULL = """
SELECT nullif(ticker, '') AS ticker, nullif(sector, '') AS sector, nullif(industry, '') AS industry,
       nullif(market_cap, '') AS market_cap, nullif(pe_ratio, '') AS pe_ratio, nullif(description, '') AS description
FROM company_info
"""

PIVOT_VALUES = """
SELECT date,
       CAST(sum(CASE WHEN indicator = 'vix' THEN 1 ELSE 0 END) AS BIGINT) AS vix,
       CAST(sum(CASE WHEN indicator = 'treasury_10y' THEN 1 ELSE 0 END) AS BIGINT) AS treasury_10y,
       CAST(sum(CASE WHEN indicator = 'fed_rate' THEN 1 ELSE 0 END) AS BIGINT) AS fed_rate
FROM economic_indicators GROUP BY date
"""

COLUMN_VALUES = """
SELECT sector AS value, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sector ASC NULLS LAST) AS INTEGER) AS rank
FROM company_info GROUP BY sector
"""

UNION_TABLES = """
SELECT 'price_feed' AS source_relation, batch_id, ticker, "Date", "Open", "High", "Low", "Close", "Volume", fetched_at
FROM price_feed
UNION ALL
SELECT 'stock_prices', NULL, ticker, CAST(date AS TIMESTAMP), open, high, low, close, CAST(volume AS DOUBLE), NULL
FROM stock_prices
"""

UNION_BY_PATTERN = """
SELECT 'company_payloads' AS source_relation, payload_id, requested_symbol, request_url, fetched_at, http_status, body,
       CAST(NULL AS VARCHAR) AS series_id
FROM company_payloads
UNION ALL
SELECT 'macro_payloads', payload_id, NULL, request_url, fetched_at, http_status, body, series_id FROM macro_payloads
"""

UNPIVOT = """
SELECT ticker, date, 'open' AS field_name, CAST(open AS VARCHAR) AS value FROM stock_prices
UNION ALL SELECT ticker, date, 'high', CAST(high AS VARCHAR) FROM stock_prices
UNION ALL SELECT ticker, date, 'low', CAST(low AS VARCHAR) FROM stock_prices
UNION ALL SELECT ticker, date, 'close', CAST(close AS VARCHAR) FROM stock_prices
UNION ALL SELECT ticker, date, 'volume', CAST(volume AS VARCHAR) FROM stock_prices
"""

DEDUPLICATE = """
SELECT batch_id, ticker, "Date", "Open", "High", "Low", "Close", "Volume", fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, "Date"
                               ORDER BY fetched_at DESC, batch_id DESC, "Close" DESC NULLS LAST,
                                        "Volume" DESC NULLS LAST, "Open" DESC NULLS LAST,
                                        "High" DESC NULLS LAST, "Low" DESC NULLS LAST) AS rn
  FROM price_feed
) WHERE rn = 1
"""

CHECK_ACCEPTED_VALUES = f"""
SELECT indicator AS value, count(*) AS n_records FROM ({STAGED_MACRO})
WHERE indicator IS NOT NULL AND indicator NOT IN ('vix', 'treasury_10y', 'fed_rate')
GROUP BY indicator
"""

CHECK_NOT_ACCEPTED_VALUES = "SELECT DISTINCT pe_ratio AS value FROM company_info WHERE pe_ratio IN ('None', '-', '')"

CHECK_EXPRESSION = "SELECT * FROM stock_prices WHERE NOT (high >= low)"

CHECK_NOT_EMPTY_STRING = "SELECT ticker, description FROM company_info WHERE trim(description, ' ') = ''"

CHECK_NOT_NULL_PROPORTION = """
SELECT industry, CAST(count(sector) AS DOUBLE) / count(*) AS not_null_proportion
FROM company_info GROUP BY industry
HAVING NOT (CAST(count(sector) AS DOUBLE) / count(*) BETWEEN 0.95 AND 1)
"""

CHECK_AT_LEAST_ONE = """
SELECT ticker, count("Volume") AS non_null FROM price_feed GROUP BY ticker HAVING count("Volume") = 0
"""

CHECK_NOT_CONSTANT = """
SELECT ticker, count(DISTINCT close) AS distinct_values FROM stock_prices
GROUP BY ticker HAVING count(DISTINCT close) = 1
"""

CHECK_UNIQUE_COMBINATION = f"""
SELECT ticker, date, count(*) AS n FROM ({STAGED_PRICES}) GROUP BY ticker, date HAVING count(*) > 1
"""

CHECK_RECENCY = """
SELECT series_id, max(ingested_at) AS most_recent FROM economic_indicators
GROUP BY series_id HAVING max(ingested_at) < TIMESTAMP '2024-12-02 00:00:00'
"""

CHECK_RELATIONSHIPS = f"""
SELECT request_id, ticker FROM feature_requests
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM ({STAGED_PRICES}))
"""

CHECK_EXCLUSIVE_RANGES = """
WITH r AS (SELECT ticker, batch_id, min("Date") AS lower_bound, max("Date") AS upper_bound
           FROM price_feed GROUP BY ticker, batch_id),
w AS (SELECT *, lead(lower_bound) OVER (PARTITION BY ticker ORDER BY lower_bound, upper_bound, batch_id) AS next_lower_bound,
             row_number() OVER (PARTITION BY ticker ORDER BY lower_bound DESC, upper_bound DESC, batch_id DESC) = 1
               AS is_last
      FROM r),
c AS (SELECT ticker, batch_id, lower_bound, upper_bound, next_lower_bound,
             coalesce(lower_bound < upper_bound, false) AS lower_ok,
             CASE WHEN is_last THEN true ELSE coalesce(upper_bound <= next_lower_bound, false) END AS upper_ok
      FROM w)
SELECT * FROM c WHERE NOT lower_ok OR NOT upper_ok
"""

CHECK_SEQUENTIAL_VALUES = f"""
SELECT series_id, date, previous_date FROM (
  SELECT series_id, date, lag(date) OVER (PARTITION BY series_id ORDER BY date) AS previous_date
  FROM ({STAGED_MACRO}) WHERE series_id = 'FEDFUNDS'
) WHERE previous_date IS NOT NULL AND date <> CAST(previous_date + INTERVAL 1 MONTH AS DATE)
"""

CHECK_EQUAL_ROWCOUNT = f"""
WITH a AS (SELECT ticker, count(*) AS c FROM ({DAILY_PRICES}) GROUP BY ticker),
b AS (SELECT ticker, count(*) AS c FROM ({STAGED_PRICES}) GROUP BY ticker)
SELECT a.ticker, a.c AS count_a, b.c AS count_b, abs(a.c - b.c) AS difference
FROM a JOIN b ON a.ticker = b.ticker WHERE a.c <> b.c
"""

CHECK_FEWER_ROWS = f"""
WITH a AS (SELECT ticker, count(*) AS c FROM ({LOG_RETURNS}) GROUP BY ticker),
b AS (SELECT ticker, count(*) AS c FROM ({DAILY_PRICES}) GROUP BY ticker)
SELECT a.ticker, a.c AS count_a, b.c AS count_b, CASE WHEN a.c = b.c THEN 1 ELSE a.c - b.c END AS excess
FROM a JOIN b ON a.ticker = b.ticker WHERE a.c >= b.c
"""

NORMALIZED_FEED = """
SELECT batch_id, ticker, CAST("Date" AS DATE) AS date,
       CASE WHEN CAST("Open" AS VARCHAR) = 'nan' THEN NULL ELSE "Open" END AS open,
       CASE WHEN CAST("High" AS VARCHAR) = 'nan' THEN NULL ELSE "High" END AS high,
       CASE WHEN CAST("Low" AS VARCHAR) = 'nan' THEN NULL ELSE "Low" END AS low,
       CASE WHEN CAST("Close" AS VARCHAR) = 'nan' THEN NULL ELSE "Close" END AS close,
       CASE WHEN CAST("Volume" AS VARCHAR) = 'nan' THEN NULL ELSE CAST(trunc("Volume") AS BIGINT) END AS volume,
       fetched_at
FROM price_feed
WHERE ticker IS NULL OR trim(ticker, ' ') <> ''
"""

INGESTED_PRICES = f"""
WITH feed AS ({NORMALIZED_FEED}),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY fetched_at DESC NULLS LAST, batch_id DESC NULLS LAST, close DESC NULLS LAST,
                                          volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST) AS rn
    FROM feed WHERE ticker IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1
)
SELECT t.ticker, t.date,
       CASE WHEN w.ticker IS NOT NULL THEN w.open ELSE t.open END AS open,
       CASE WHEN w.ticker IS NOT NULL THEN w.high ELSE t.high END AS high,
       CASE WHEN w.ticker IS NOT NULL THEN w.low ELSE t.low END AS low,
       CASE WHEN w.ticker IS NOT NULL THEN w.close ELSE t.close END AS close,
       CASE WHEN w.ticker IS NOT NULL THEN w.volume ELSE t.volume END AS volume
FROM stock_prices t LEFT JOIN win w ON t.ticker = w.ticker AND t.date = w.date
UNION ALL
SELECT w.ticker, w.date, w.open, w.high, w.low, w.close, w.volume FROM win w
WHERE NOT EXISTS (SELECT 1 FROM stock_prices t WHERE t.ticker = w.ticker AND t.date = w.date)
"""

CHECK_EQUALITY = f"""
WITH a AS (SELECT ticker, date, close FROM ({STAGED_PRICES})),
b AS (SELECT upper(trim(ticker, ' ')) AS ticker, date, close FROM ({INGESTED_PRICES}) m
      WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
        AND close > 0 AND volume >= 0)
SELECT 'a_minus_b' AS which, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

CHECK_CARDINALITY_EQUALITY = f"""
WITH a AS (SELECT ticker AS value, count(*) AS n FROM company_info GROUP BY ticker),
b AS (SELECT ticker AS value, count(*) AS n FROM ({STAGED_COMPANIES}) GROUP BY ticker)
SELECT 'a' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

CHECK_COLUMNS_EQUAL = """
SELECT batch_id, ticker, "Date", "Close" FROM price_feed WHERE "Close" <> round("Close", 2)
"""

CHECK_PRICE_JUMPS = f"""
SELECT * FROM (
  SELECT ticker, date, close, lag(close) OVER w AS prev_close, close / lag(close) OVER w AS ratio
  FROM ({UNIQUE_BARS}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
) WHERE ratio > 10
"""

DATA_TESTS_REPORT = f"""
WITH sp AS ({STAGED_PRICES}), sc AS ({STAGED_COMPANIES}), sm AS ({STAGED_MACRO}),
dp AS ({DAILY_PRICES}), fr AS ({LOG_RETURNS}),
counts AS (
  SELECT 'not_null__stg_prices__ticker' AS test, count(*) FILTER (WHERE ticker IS NULL) AS failures FROM sp
  UNION ALL SELECT 'not_null__stg_prices__date', count(*) FILTER (WHERE date IS NULL) FROM sp
  UNION ALL SELECT 'not_null__stg_prices__close', count(*) FILTER (WHERE close IS NULL) FROM sp
  UNION ALL SELECT 'not_null__stg_companies__ticker', count(*) FILTER (WHERE ticker IS NULL) FROM sc
  UNION ALL SELECT 'not_null__stg_macro__series_id', count(*) FILTER (WHERE series_id IS NULL) FROM sm
  UNION ALL SELECT 'not_null__stg_macro__date', count(*) FILTER (WHERE date IS NULL) FROM sm
  UNION ALL SELECT 'not_null__stg_macro__value', count(*) FILTER (WHERE value IS NULL) FROM sm
  UNION ALL SELECT 'not_null__fct_daily_prices__ticker', count(*) FILTER (WHERE ticker IS NULL) FROM dp
  UNION ALL SELECT 'not_null__fct_daily_prices__date', count(*) FILTER (WHERE date IS NULL) FROM dp
  UNION ALL SELECT 'not_null__fct_daily_prices__close', count(*) FILTER (WHERE close IS NULL) FROM dp
  UNION ALL SELECT 'not_null__fct_returns__ticker', count(*) FILTER (WHERE ticker IS NULL) FROM fr
  UNION ALL SELECT 'not_null__fct_returns__return_1d', count(*) FILTER (WHERE return_1d IS NULL) FROM fr
  UNION ALL SELECT 'not_null__dim_companies__ticker', count(*) FILTER (WHERE ticker IS NULL) FROM sc
  UNION ALL SELECT 'unique__stg_companies__ticker',
                   (SELECT count(*) FROM (SELECT ticker FROM sc WHERE ticker IS NOT NULL
                                          GROUP BY ticker HAVING count(*) > 1))
  UNION ALL SELECT 'unique__dim_companies__ticker',
                   (SELECT count(*) FROM (SELECT ticker FROM sc WHERE ticker IS NOT NULL
                                          GROUP BY ticker HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_range__stg_prices__close', count(*) FILTER (WHERE close <= 0) FROM sp
  UNION ALL SELECT 'assert_close_price_reasonable', (SELECT count(*) FROM ({CHECK_PRICE_JUMPS}))
)
SELECT test, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM counts
"""

PARSED_COMPANY_PAYLOADS = """
WITH p AS (
  SELECT payload_id, fetched_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
  FROM company_payloads
),
s AS (
  SELECT *, CASE WHEN keys IS NULL THEN 'malformed'
                 WHEN json_extract_string(body, '$.Symbol') IS NOT NULL THEN 'ok'
                 WHEN list_contains(keys, 'Note') OR list_contains(keys, 'Information') THEN 'throttled'
                 ELSE 'no_symbol' END AS status
  FROM p
)
SELECT payload_id, fetched_at, status,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.Symbol') END AS ticker,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.Sector') END AS sector,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.Industry') END AS industry,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.MarketCapitalization') END AS market_cap,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.PERatio') END AS pe_ratio,
       CASE WHEN status = 'ok' THEN substr(coalesce(json_extract_string(body, '$.Description'), ''), 1, 500) END
         AS description
FROM s
"""

PARSED_MACRO_PAYLOADS = """
WITH p AS (
  SELECT payload_id, series_id, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.observations') END AS obs
  FROM macro_payloads
),
o AS (
  SELECT payload_id, series_id, fetched_at,
         unnest(from_json(obs, '[{"date": "VARCHAR", "value": "VARCHAR"}]')) AS o
  FROM p WHERE json_type(obs) = 'ARRAY'
)
SELECT payload_id, series_id,
       CASE series_id WHEN 'VIXCLS' THEN 'vix' WHEN 'DGS10' THEN 'treasury_10y' WHEN 'FEDFUNDS' THEN 'fed_rate' END
         AS indicator,
       TRY_CAST(o.date AS DATE) AS date, TRY_CAST(o.value AS DOUBLE) AS value, fetched_at
FROM o WHERE o.value IS DISTINCT FROM '.'
"""

INGESTED_COMPANIES = f"""
WITH ok AS (SELECT * FROM ({PARSED_COMPANY_PAYLOADS}) WHERE status = 'ok'),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) AS rn
                       FROM ok) WHERE rn = 1)
SELECT t.ticker,
       CASE WHEN w.ticker IS NOT NULL THEN w.sector ELSE t.sector END AS sector,
       CASE WHEN w.ticker IS NOT NULL THEN w.industry ELSE t.industry END AS industry,
       CASE WHEN w.ticker IS NOT NULL THEN w.market_cap ELSE t.market_cap END AS market_cap,
       CASE WHEN w.ticker IS NOT NULL THEN w.pe_ratio ELSE t.pe_ratio END AS pe_ratio,
       CASE WHEN w.ticker IS NOT NULL THEN w.description ELSE t.description END AS description
FROM company_info t LEFT JOIN win w ON t.ticker = w.ticker
UNION ALL
SELECT w.ticker, w.sector, w.industry, w.market_cap, w.pe_ratio, w.description FROM win w
WHERE NOT EXISTS (SELECT 1 FROM company_info t WHERE t.ticker = w.ticker)
"""

INGESTED_MACRO = f"""
WITH obs AS (SELECT * FROM ({PARSED_MACRO_PAYLOADS}) WHERE series_id IS NOT NULL AND date IS NOT NULL),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                                    ORDER BY fetched_at DESC, payload_id DESC, value DESC NULLS LAST) AS rn
                       FROM obs) WHERE rn = 1)
SELECT t.series_id, t.indicator, t.date,
       CASE WHEN w.series_id IS NOT NULL THEN w.value ELSE t.value END AS value, t.ingested_at
FROM economic_indicators t LEFT JOIN win w ON t.series_id = w.series_id AND t.date = w.date
UNION ALL
SELECT w.series_id, w.indicator, w.date, w.value, TIMESTAMP '2025-01-01 00:00:00' FROM win w
WHERE NOT EXISTS (SELECT 1 FROM economic_indicators t WHERE t.series_id = w.series_id AND t.date = w.date)
"""

# The served features in serving order.
_SERVED = SERVED_FEATURES

HISTORICAL_FEATURES = f"""
WITH f AS ({PRICE_FEATURES}),
m AS (
  SELECT r.request_id, r.ticker, r.event_timestamp, f.date AS hit, {", ".join(f"f.{c}" for c in _SERVED)}
  FROM feature_requests r ASOF LEFT JOIN f
    ON r.ticker = f.ticker AND r.event_timestamp >= CAST(f.date AS TIMESTAMP)
)
SELECT request_id, ticker, event_timestamp,
       {", ".join(f"CASE WHEN CAST(hit AS TIMESTAMP) >= event_timestamp - INTERVAL 1 DAY THEN {c} END AS price_features__{c}" for c in _SERVED)}
FROM m
"""

TRAINING_SET_SUMMARY = f"""
SELECT count(*) AS rows, min(price_features__rsi_14) AS rsi_min, max(price_features__rsi_14) AS rsi_max,
       CAST(coalesce(sum({" + ".join(f"CAST(price_features__{c} IS NULL AS BIGINT)" for c in _SERVED)}), 0) AS BIGINT)
         AS null_cells
FROM ({HISTORICAL_FEATURES})
"""

LOOKUP_LATEST_FEATURES = f"""
WITH f AS ({PRICE_FEATURES}),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM f) WHERE rn = 1),
k AS (SELECT DISTINCT ticker FROM feature_requests WHERE ticker IS NOT NULL)
SELECT k.ticker, s.ma_5 AS price_features__ma_5, s.rsi_14 AS price_features__rsi_14,
       s.volatility_20d AS price_features__volatility_20d, s.vix_close AS price_features__vix_close
FROM k LEFT JOIN s ON k.ticker = s.ticker
"""

MATERIALIZED_SNAPSHOT = f"""
WITH f AS ({PRICE_FEATURES})
SELECT ticker, date, {", ".join(_SERVED)} FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM f
  WHERE date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31'
) WHERE rn = 1
"""

PUBLISHED_LAYERS = f"""
SELECT 'stg_prices' AS model, 'view' AS kind, (SELECT count(*) FROM ({STAGED_PRICES})) AS rows
UNION ALL SELECT 'stg_companies', 'view', (SELECT count(*) FROM ({STAGED_COMPANIES}))
UNION ALL SELECT 'stg_macro', 'view', (SELECT count(*) FROM ({STAGED_MACRO}))
UNION ALL SELECT 'dim_companies', 'table', (SELECT count(*) FROM ({STAGED_COMPANIES}))
UNION ALL SELECT 'fct_daily_prices', 'table', (SELECT count(*) FROM ({DAILY_PRICES}))
UNION ALL SELECT 'fct_returns', 'table', (SELECT count(*) FROM ({LOG_RETURNS}))
UNION ALL SELECT 'price_features', 'table', (SELECT count(*) FROM ({PRICE_FEATURES}))
"""

BACKFILLED_FEATURES = features.PRICE_FEATURES_SQL.format(
    bars=marts.UNIQUE_BARS_SQL.format(staged=STAGED_PRICES.replace("FROM stock_prices", f"FROM ({INGESTED_PRICES})")),
    staged_companies=STAGED_COMPANIES,
    staged_macro=STAGED_MACRO,
)

# The standing data tests over the raw tables after merging the three landed feeds.
DAILY_REFRESH = (
    f"WITH stock_prices AS ({INGESTED_PRICES}), company_info AS ({INGESTED_COMPANIES}), "
    f"economic_indicators AS ({INGESTED_MACRO}), "
    + DATA_TESTS_REPORT.strip().removeprefix("WITH ")
)

FORWARD_RETURNS = marts.FORWARD_RETURNS_SQL.format(bars=UNIQUE_BARS)

FEED_REVISIONS = f"""
SELECT ticker, date, count(DISTINCT batch_id) AS batches, count(DISTINCT close) AS distinct_closes,
       max(close) - min(close) AS close_spread
FROM ({NORMALIZED_FEED}) WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ticker, date HAVING count(DISTINCT close) > 1
"""

COMPANY_PAYLOAD_QUARANTINE = f"""
SELECT payload_id, status AS reason FROM ({PARSED_COMPANY_PAYLOADS}) WHERE status <> 'ok'
"""

STAGED_PRICE_LOAD = f"""
WITH feed AS (SELECT *, fetched_at::DATE AS run_date FROM ({NORMALIZED_FEED})),
touched AS (SELECT DISTINCT run_date, ticker, date FROM feed WHERE ticker IS NOT NULL AND date IS NOT NULL),
judged AS (
  SELECT run_date, run_date = min(run_date) OVER (PARTITION BY ticker, date)
         AND NOT EXISTS (SELECT 1 FROM stock_prices p WHERE p.ticker = t.ticker AND p.date = t.date) AS inserted
  FROM touched t
)
SELECT run_date, (SELECT count(*) FROM feed f WHERE f.run_date = j.run_date) AS staged_rows,
       count(*) FILTER (WHERE inserted) AS inserted_keys, count(*) FILTER (WHERE NOT inserted) AS updated_keys
FROM judged j GROUP BY run_date
"""

# Over a stored price_features table: values at a bin's edge may differ in their last bit when computed anew.
_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, date, CASE WHEN {name}::VARCHAR <> 'nan' THEN {name} END AS value FROM price_features" for name in features.FEATURE_NAMES
)
FEATURE_DRIFT_REPORT = f"""
WITH cells AS (
  SELECT feature, value, date >= (SELECT min(date) FROM (SELECT DISTINCT date FROM price_features ORDER BY date DESC LIMIT 21)) AS recent
  FROM ({_DRIFT_VALUES})
),
ranked AS (
  SELECT feature, value, cume_dist() OVER (PARTITION BY feature ORDER BY value) AS share FROM cells WHERE NOT recent AND value IS NOT NULL
),
edges AS (
  SELECT feature, k, min(value) FILTER (WHERE share >= k / 10.0 - 1e-12) AS edge FROM ranked, range(1, 10) t(k) GROUP BY feature, k
),
bins AS (
  SELECT c.feature, c.recent, (SELECT count(*) FROM edges e WHERE e.feature = c.feature AND e.edge < c.value) AS bin
  FROM cells c WHERE value IS NOT NULL
),
shares AS (
  SELECT f.feature, t.bin, greatest(count(*) FILTER (WHERE NOT b.recent AND b.bin = t.bin) / nullif(count(*) FILTER (WHERE NOT b.recent), 0), 0.0001) AS b,
         greatest(count(*) FILTER (WHERE b.recent AND b.bin = t.bin) / nullif(count(*) FILTER (WHERE b.recent), 0), 0.0001) AS r,
         bool_or(b.recent) AND bool_or(NOT b.recent) AS both_sides
  FROM (SELECT DISTINCT feature FROM cells) f CROSS JOIN range(0, 10) t(bin) LEFT JOIN bins b ON b.feature = f.feature
  GROUP BY f.feature, t.bin
)
SELECT c.feature, count(*) FILTER (WHERE value IS NULL AND NOT recent) AS baseline_missing, count(*) FILTER (WHERE value IS NULL AND recent) AS recent_missing,
       (SELECT CASE WHEN bool_and(both_sides) THEN sum((r - b) * ln(r / b)) END FROM shares s WHERE s.feature = c.feature) AS psi
FROM cells c GROUP BY c.feature
"""

_USABLE_RETURNS = f"""
SELECT * FROM (
  SELECT ticker, date, ln(close / lag(close) OVER w) AS return_1d, lag(date) OVER w AS previous_date
  FROM ({UNIQUE_BARS}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
) WHERE return_1d::VARCHAR <> 'nan' AND abs(return_1d) <= ln(10) + 1e-9
"""

SECTOR_INDEX = f"""
WITH members AS (
  SELECT ticker, max(sector) FILTER (WHERE sector <> 'None') AS sector, max(market_cap)::DOUBLE AS cap FROM ({STAGED_COMPANIES}) GROUP BY ticker
),
days AS (
  SELECT sector, date, count(*) AS tickers, sum(cap * (exp(return_1d) - 1)) / sum(cap) AS change
  FROM ({_USABLE_RETURNS}) JOIN members USING (ticker) WHERE sector IS NOT NULL AND cap > 0 GROUP BY sector, date
)
SELECT *, 100 * exp(sum(ln(1 + change)) OVER (PARTITION BY sector ORDER BY date)) AS level FROM days
"""

CORRELATED_TICKERS = f"""
WITH r AS MATERIALIZED ({_USABLE_RETURNS}),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, count(*) AS common_days,
         covar_pop(a.return_1d, b.return_1d) / (stddev_pop(a.return_1d) * stddev_pop(b.return_1d)) AS correlation
  FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 60 AND min(a.return_1d) < max(a.return_1d) AND min(b.return_1d) < max(b.return_1d)
)
SELECT ticker, row_number() OVER w AS rank, peer, correlation, common_days FROM pairs
WINDOW w AS (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)
QUALIFY row_number() OVER w <= 5
"""

MACRO_SENSITIVITY = f"""
WITH obs AS (
  SELECT indicator, date, max(value) AS value FROM ({STAGED_MACRO}) WHERE indicator IS NOT NULL AND value::VARCHAR <> 'nan' GROUP BY ALL
),
last AS (SELECT indicator, max(date) AS last FROM obs GROUP BY indicator),
asked AS (SELECT r.*, indicator FROM ({_USABLE_RETURNS}) r JOIN last ON r.date <= last),
pairs AS (
  SELECT a.ticker, a.indicator, a.return_1d AS r, round(n.value - b.value, 6) AS change
  FROM asked a ASOF JOIN obs n ON a.indicator = n.indicator AND a.date >= n.date
  ASOF JOIN obs b ON a.indicator = b.indicator AND a.previous_date >= b.date
)
SELECT ticker, indicator, count(*) AS days, count(*) FILTER (WHERE change <> 0) AS moves,
       CASE WHEN count(DISTINCT change) > 1 THEN covar_pop(r, change) / var_pop(change) END AS sensitivity,
       CASE WHEN count(DISTINCT change) > 1 AND count(DISTINCT r) > 1 THEN corr(r, change) END AS correlation
FROM pairs GROUP BY ticker, indicator
"""

FEATURE_SIGNAL_REPORT = f"""
WITH rows AS (SELECT *, lead(return_1d) OVER (PARTITION BY ticker ORDER BY date) AS next FROM ({PRICE_FEATURES})),
cells AS (
  SELECT date, round(next, 9) AS next, feature, round(value, 9) AS value
  FROM (UNPIVOT rows ON {', '.join(features.FEATURE_NAMES)} INTO NAME feature VALUE value)
  WHERE next::VARCHAR <> 'nan' AND value::VARCHAR <> 'nan'
),
places AS (
  SELECT feature, date, rank() OVER (PARTITION BY feature, date ORDER BY value) + count(*) OVER (PARTITION BY feature, date, value) / 2 AS a,
         rank() OVER (PARTITION BY feature, date ORDER BY next) + count(*) OVER (PARTITION BY feature, date, next) / 2 AS b
  FROM cells
),
scores AS (
  SELECT feature, corr(a, b) AS score FROM places GROUP BY feature, date HAVING count(DISTINCT a) > 1 AND count(DISTINCT b) > 1
)
SELECT feature, count(score) AS days, avg(score) AS mean_score, stddev_samp(score) AS score_deviation
FROM (SELECT unnest({features.FEATURE_NAMES}) AS feature) LEFT JOIN scores USING (feature) GROUP BY feature
"""

_CHANGED_FEATURE = " OR ".join(
    f"(o.{c} IS NULL) <> (n.{c} IS NULL) OR (o.{c}::VARCHAR = 'nan') <> (n.{c}::VARCHAR = 'nan') "
    f"OR (o.{c}::VARCHAR <> 'nan' AND n.{c}::VARCHAR <> 'nan' AND abs(o.{c} - n.{c}) > 0.000001 * greatest(1, abs(o.{c}), abs(n.{c})))"
    for c in features.FEATURE_NAMES
)
REFRESHED_FEATURES = f"""
WITH changes AS (
  SELECT ticker, date, CASE WHEN o.return_1d IS NULL THEN 'added' WHEN n.return_1d IS NULL THEN 'removed' WHEN {_CHANGED_FEATURE} THEN 'revised' END AS change
  FROM ({PRICE_FEATURES}) o FULL JOIN ({BACKFILLED_FEATURES}) n USING (ticker, date)
)
SELECT ticker, count(*) FILTER (WHERE change = 'added') AS added, count(*) FILTER (WHERE change = 'removed') AS removed,
       count(*) FILTER (WHERE change = 'revised') AS revised, min(date) AS first_date
FROM changes WHERE change IS NOT NULL GROUP BY ticker
"""
