"""Named jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``<tables_dir>/<name>.parquet``).
Jobs that publish a model write it under a fresh folder of the shared folder
(``spark.checkpoint.dir``) and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.functions import columns as cols
from tickwell.operators import analysis, correlation, direction, drift, market_reports, marts, quality, reports, retrieval, staging
from tickwell.operators.features import FEATURE_NAMES
from tickwell.plans import ingest, jobs, refresh, snapshots, staged_load
from tickwell.plans.jobs import standing_tests
from tickwell.plans.models import Models, RawTables
from tickwell.session import new_run_dir, sized_tasks
from tickwell.sources import feeds
from tickwell.sources.raw import raw_source_report, read_table, table_path
from tickwell.sources.schemas import DECLARED_COLUMNS, TABLE_SCHEMAS
from tickwell.sources.sinks import YEAR_COLUMN, publish_view, replace_daily_table, replace_table, write_new_table

# The fixed run time of the jobs that stamp or judge by the current time, so
# that reruns are reproducible.
RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def _models(spark: SparkSession, tables_dir: str) -> Models:
    return Models(RawTables.load(spark, tables_dir))


# Staging views


def run_stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw prices and publish them as the stg_prices view."""
    return publish_view(_models(spark, tables_dir).stg_prices, "stg_prices")


def run_stage_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw company rows and publish them as the stg_companies view."""
    return publish_view(_models(spark, tables_dir).stg_companies, "stg_companies")


def run_stage_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw macro rows and publish them as the stg_macro view."""
    return publish_view(_models(spark, tables_dir).stg_macro, "stg_macro")


def run_quarantine_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw bars that price staging drops, with the first rule each breaks."""
    rejected = staging.quarantine_price_rows(read_table(spark, tables_dir, "stock_prices"))
    return replace_table(rejected, f"{new_run_dir(spark, 'quarantine')}/stock_prices_rejected")


# Mart and feature tables


def _write_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return replace_table(_models(spark, tables_dir).model(name), f"{new_run_dir(spark, 'models')}/{name}")


def run_company_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the company dimension table (dim_companies) in full."""
    return _write_model(spark, tables_dir, "dim_companies")


def run_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily price fact table (fct_daily_prices) in full."""
    return _write_model(spark, tables_dir, "fct_daily_prices")


def run_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the returns table (fct_returns) in full."""
    return _write_model(spark, tables_dir, "fct_returns")


def run_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table (price_features) in full, laid out by year."""
    return _feature_table(spark, tables_dir).drop(YEAR_COLUMN)


# Reports over the raw and staged tables


def run_read_raw_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and missing declared columns of the three raw tables, as found."""
    found = {name: spark.read.parquet(table_path(tables_dir, name)) for name in DECLARED_COLUMNS}
    return raw_source_report(spark, found)


def run_ticker_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: span of staged bars, distinct bar dates and weekdays without a bar."""
    return reports.ticker_coverage(_models(spark, tables_dir).stg_prices)


def run_vix_missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged bar dates without a staged VIX value on that exact date."""
    m = _models(spark, tables_dir)
    return reports.dates_missing_indicator(m.stg_prices, m.stg_macro, "vix")


# Column functions


def run_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw bar with an MD5 surrogate key of its ticker and date (legacy NULL handling)."""
    raw = read_table(spark, tables_dir, "stock_prices")
    return raw.select("ticker", "date", cols.surrogate_key(["ticker", "date"], nulls_as_empty=True).alias("surrogate_key"))


def run_safe_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw bar with the sum of its four prices, NULL counted as 0."""
    raw = read_table(spark, tables_dir, "stock_prices")
    return raw.select("ticker", "date", cols.safe_add(["open", "high", "low", "close"]).alias("price_sum"))


def run_safe_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw bar with its daily range high - low, NULL counted as 0."""
    raw = read_table(spark, tables_dir, "stock_prices")
    return raw.select("ticker", "date", cols.safe_subtract(["high", "low"]).alias("day_range"))


def run_safe_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw bar with volume per unit of close, NULL for a zero or NULL close."""
    raw = read_table(spark, tables_dir, "stock_prices")
    return raw.select("ticker", "date", cols.safe_divide("volume", "close").alias("volume_per_close"))


def run_width_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw close in one of ten equal-width buckets between 0 and 500."""
    raw = read_table(spark, tables_dir, "stock_prices")
    return raw.select("ticker", "date", "close", cols.width_bucket("close", 0.0, 500.0, 10).alias("bucket"))


def run_url_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host (port included) of every page URL."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return pages.select("page_id", cols.url_host("url").alias("host"))


def run_url_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path (no leading slash) of every page URL."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return pages.select("page_id", cols.url_path("url").alias("path"))


def run_url_parameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'symbol' parameter of every company request URL."""
    payloads = read_table(spark, tables_dir, "company_payloads")
    return payloads.select("payload_id", cols.url_parameter("request_url", "symbol").alias("symbol"))


# Reshaping


# Data checks


def run_check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged macro indicator names outside vix, treasury_10y and fed_rate, with counts."""
    staged = _models(spark, tables_dir).stg_macro
    return quality.check_accepted_values(staged, "indicator", ["vix", "treasury_10y", "fed_rate"])


def run_check_not_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder values ('None', '-', '') found in raw P/E text."""
    raw = read_table(spark, tables_dir, "company_info")
    return quality.check_not_accepted_values(raw, "pe_ratio", ["None", "-", ""])


def run_check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bars whose high is below their low."""
    return quality.check_expression(read_table(spark, tables_dir, "stock_prices"), "high >= low")


def run_check_not_empty_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw company rows whose description is empty or only spaces."""
    raw = read_table(spark, tables_dir, "company_info")
    return quality.check_not_empty_string(raw, "description").select("ticker", "description")


def run_check_not_null_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industries where under 95% of raw company rows carry a sector."""
    raw = read_table(spark, tables_dir, "company_info")
    return quality.check_not_null_proportion(raw, "sector", 0.95, 1.0, by=["industry"])


def run_check_at_least_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fed tickers without a single reported volume."""
    feed = read_table(spark, tables_dir, "price_feed")
    return quality.check_at_least_one(feed, "Volume", by=["ticker"])


def run_check_not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tickers whose close never changes."""
    raw = read_table(spark, tables_dir, "stock_prices")
    return quality.check_not_constant(raw, "close", by=["ticker"])


def run_check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged (ticker, date) pairs held by more than one bar."""
    return quality.check_unique_combination(_models(spark, tables_dir).stg_prices, ["ticker", "date"])


def run_check_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw macro series not loaded within 30 days of 2025-01-01."""
    raw = read_table(spark, tables_dir, "economic_indicators")
    return quality.check_recency(raw, "ingested_at", "day", 30, RUN_TIME, by=["series_id"])


def run_check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature requests whose ticker has no staged bars."""
    requests = read_table(spark, tables_dir, "feature_requests")
    staged = _models(spark, tables_dir).stg_prices
    return quality.check_relationships(requests, "ticker", staged, "ticker").select("request_id", "ticker")


def run_check_exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch batches whose day range is empty or overlaps the ticker's next batch."""
    feed = read_table(spark, tables_dir, "price_feed")
    ranges = feed.groupBy("ticker", "batch_id").agg(
        F.min("Date").alias("lower_bound"), F.max("Date").alias("upper_bound")
    )
    # A polled ticker has many batches: its ranges are checked month by month in parallel.
    month = F.date_trunc("month", F.col("lower_bound"))
    out = quality.check_exclusive_ranges(
        ranges, "lower_bound", "upper_bound", ["ticker"], gaps="allowed", tie_breakers=["batch_id"], piece=month
    )
    return out.select("ticker", "batch_id", "lower_bound", "upper_bound", "next_lower_bound", "lower_ok", "upper_ok")


def run_check_sequential_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy-rate rows that do not follow the previous row by exactly one month."""
    staged = _models(spark, tables_dir).stg_macro.filter(F.col("series_id") == "FEDFUNDS")
    out = quality.check_sequential_values(staged, "date", 1, "month", by=["series_id"], piece=F.year("date"))
    return out.select("series_id", "date", "previous_date")


def run_check_equal_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose fact table and staged prices have different row counts."""
    m = _models(spark, tables_dir)
    out = quality.check_equal_rowcount(m.fct_daily_prices, m.stg_prices, ["ticker"])
    return out.select("ticker", "count_a", "count_b", "difference")


def run_check_fewer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose returns table is not strictly smaller than their fact table."""
    m = _models(spark, tables_dir)
    out = quality.check_fewer_rows(m.fct_returns, m.fct_daily_prices, ["ticker"])
    return out.select("ticker", "count_a", "count_b", "excess")


def run_check_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged closes before and after merging the landed feed: the set difference both ways."""
    raw = read_table(spark, tables_dir, "stock_prices")
    # The merged table feeds both directions of the difference: write it once and read it back.
    out = new_run_dir(spark, "check_equality")
    merged = ingest.ingest_price_feed(read_table(spark, tables_dir, "price_feed"), raw, f"{out}/stock_prices")
    before = staging.stage_prices(raw)
    after = staging.stage_prices(merged)
    return quality.check_equality(before, after, ["ticker", "date", "close"])


def run_check_cardinality_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and staged company tickers whose (value, count) pairs differ."""
    raw = read_table(spark, tables_dir, "company_info")
    return quality.check_cardinality_equality(raw, "ticker", staging.stage_companies(raw), "ticker")


def run_check_columns_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars whose close is not a whole number of cents."""
    feed = read_table(spark, tables_dir, "price_feed").withColumn("_expected", F.round("Close", 2))
    out = quality.check_columns_equal(feed, "Close", "_expected")
    return out.select("batch_id", "ticker", "Date", "Close")


def run_check_price_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close is more than ten times the previous bar's close."""
    return quality.check_price_jumps(_models(spark, tables_dir).bars)


def run_data_tests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seventeen standing data tests over the current models."""
    return standing_tests(_models(spark, tables_dir))


# Landed feeds and ingestion


def run_normalize_price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vendor bars as typed price rows with batch id and arrival time."""
    return feeds.normalize_price_feed(read_table(spark, tables_dir, "price_feed"))


def run_parse_company_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed company response classified, with its six fields when usable."""
    return feeds.parse_company_payloads(read_table(spark, tables_dir, "company_payloads"))


def run_parse_macro_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported observation of the landed macro responses as a typed row."""
    return feeds.parse_macro_payloads(read_table(spark, tables_dir, "macro_payloads"))


def run_ingest_price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw price table after merging the whole landed feed, written to a new location."""
    out = new_run_dir(spark, "ingest_prices")
    feed = read_table(spark, tables_dir, "price_feed")
    return ingest.ingest_price_feed(feed, read_table(spark, tables_dir, "stock_prices"), f"{out}/stock_prices")


def run_staged_price_load(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Load every day of the landed feed through the stage table; what each day's run staged, inserted and updated.

    With a ``location``, the stage, the price table and the log are kept there, and only new days are loaded.
    """
    location = location or new_run_dir(spark, "price_loads")
    loads = staged_load.PriceLoads(spark, location, read_table(spark, tables_dir, "stock_prices"))
    return loads.load(read_table(spark, tables_dir, "price_feed")).drop("load_id")


def run_ingest_company_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw company table after merging the usable landed responses; the rest quarantined."""
    out = new_run_dir(spark, "ingest_companies")
    payloads = read_table(spark, tables_dir, "company_payloads")
    target = read_table(spark, tables_dir, "company_info")
    return ingest.ingest_company_payloads(payloads, target, f"{out}/company_info", f"{out}/parsed")


def run_ingest_macro_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw macro table after merging the landed observations (values only for known keys)."""
    out = new_run_dir(spark, "ingest_macro")
    payloads = read_table(spark, tables_dir, "macro_payloads")
    target = ingest.load_or_create_macro(spark, table_path(tables_dir, "economic_indicators"))
    return ingest.ingest_macro_payloads(payloads, target, f"{out}/economic_indicators", RUN_TIME)


# Feature retrieval


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table published by year; the read-back keeps the year column for pruning."""
    path = f"{new_run_dir(spark, 'models')}/price_features"
    return replace_daily_table(_models(spark, tables_dir).price_features, path)


def run_historical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time training set: each request with its ticker's feature row at most a day old."""
    requests = read_table(spark, tables_dir, "feature_requests")
    view = retrieval.PRICE_FEATURES_VIEW
    return retrieval.historical_features(requests, view, _feature_table(spark, tables_dir), "request_id")


def run_training_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, RSI range and NULL feature cells of the point-in-time training set."""
    training = run_historical_features(spark, tables_dir)
    view = retrieval.PRICE_FEATURES_VIEW
    names = [f"{view.name}__{f}" for f in view.features]
    return retrieval.training_set_summary(training, names, f"{view.name}__rsi_14")


def run_lookup_latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current moving average, RSI, volatility and VIX for every requested ticker."""
    view = retrieval.PRICE_FEATURES_VIEW
    wanted = ["ma_5", "rsi_14", "volatility_20d", "vix_close"]
    snapshot = retrieval.latest_rows(_feature_table(spark, tables_dir), view, wanted)
    keys = read_table(spark, tables_dir, "feature_requests")
    return retrieval.lookup_latest(keys, view, snapshot, wanted)


# Weekday 21:00 runs of the snapshot materialization through 2024.
SNAPSHOT_RUNS = snapshots.weekday_run_ends(dt.date(2024, 1, 2), dt.date(2024, 12, 31))


def run_materialize_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-value snapshot after every weekday run of 2024, folded run by run."""
    view = retrieval.PRICE_FEATURES_VIEW
    store = new_run_dir(spark, "snapshot")
    final = snapshots.materialize_schedule(spark, _feature_table(spark, tables_dir), view, store, SNAPSHOT_RUNS)
    return final.select(view.entity, view.date_col, *view.features)


# End-to-end runs


def run_publish_layers(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild and publish every model over the raw tables; report each model's row count.

    With a ``location``, the tables replace those published there before.
    """
    return jobs.publish_layers(spark, _models(spark, tables_dir), location or new_run_dir(spark, "models"))


def run_backfill_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole landed feed into the raw price table, then rebuild the feature table."""
    out = new_run_dir(spark, "backfill")
    feed = read_table(spark, tables_dir, "price_feed")
    merged = ingest.ingest_price_feed(feed, read_table(spark, tables_dir, "stock_prices"), f"{out}/stock_prices")
    raw = RawTables.load(spark, tables_dir)
    models = Models(RawTables(merged, raw.company_info, raw.economic_indicators))
    return replace_table(models.price_features, f"{out}/price_features")


def run_refresh_price_features(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Update the published feature table from the landed bars; the feature rows each ticker gained, lost or had revised.

    With a ``location``, the tables published there before are updated.
    """
    location = location or new_run_dir(spark, "published_features")
    return refresh.refresh_price_features(RawTables.load(spark, tables_dir), read_table(spark, tables_dir, "price_feed"), location)


def run_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run: ingest the three feeds, publish all models, run the data tests, refresh the snapshot."""
    out = new_run_dir(spark, "daily_refresh")
    prices = ingest.ingest_price_feed(
        read_table(spark, tables_dir, "price_feed"), read_table(spark, tables_dir, "stock_prices"), f"{out}/raw/stock_prices"
    )
    companies = ingest.ingest_company_payloads(
        read_table(spark, tables_dir, "company_payloads"),
        read_table(spark, tables_dir, "company_info"),
        f"{out}/raw/company_info",
        f"{out}/parsed/company_payloads",
    )
    macro = ingest.ingest_macro_payloads(
        read_table(spark, tables_dir, "macro_payloads"),
        ingest.load_or_create_macro(spark, table_path(tables_dir, "economic_indicators")),
        f"{out}/raw/economic_indicators",
        RUN_TIME,
    )
    models = Models(RawTables(prices, companies, macro))
    jobs.publish_layers(spark, models, f"{out}/models")
    with sized_tasks(spark, prices.count()):
        report = replace_table(jobs.standing_tests(models), f"{out}/data_tests")
        view = retrieval.PRICE_FEATURES_VIEW
        snapshots.materialize_schedule(spark, models.price_features, view, f"{out}/snapshot", SNAPSHOT_RUNS)
    return report


# Added reports


def run_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and date the next bar's log return, the prediction target for the features."""
    return marts.forward_returns(_models(spark, tables_dir).bars)


def run_feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars the price feed delivered with more than one close, with batch counts and spread."""
    return reports.feed_revisions(feeds.normalize_price_feed(read_table(spark, tables_dir, "price_feed")))


# Analyses


def run_weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars rolled up to weeks, with the return from week to week."""
    return analysis.weekly_bars(_models(spark, tables_dir).bars)


def run_ticker_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly volatility, market beta and deepest fall from a peak of every ticker."""
    return analysis.ticker_risk(run_log_returns(spark, tables_dir))


def run_backtest_macd_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth per ticker from following the MACD signal, against always holding."""
    return analysis.macd_backtest(_models(spark, tables_dir).price_features)


def run_company_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a company's facts in the landed responses, with the times it held."""
    return analysis.company_history(feeds.parse_company_payloads(read_table(spark, tables_dir, "company_payloads")))


def run_prices_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request the newest bar that had landed by its time, with the values known then."""
    feed = feeds.normalize_price_feed(read_table(spark, tables_dir, "price_feed"))
    return analysis.prices_as_known(read_table(spark, tables_dir, "feature_requests"), feed)


def run_feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's distribution over the last 21 trading days has moved from its earlier history."""
    return drift.feature_drift(_feature_table(spark, tables_dir), FEATURE_NAMES)


def run_feature_signal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each feature ranks the tickers of a day by their next return, averaged over all days."""
    return market_reports.feature_signal(_feature_table(spark, tables_dir), FEATURE_NAMES)


def run_sector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily index for every sector, its companies weighted by market capitalisation."""
    m = _models(spark, tables_dir)
    return market_reports.sector_index(m.bars, m.stg_companies)


def run_correlated_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ticker the five others whose daily returns move most closely with its own."""
    returns = market_reports.usable_returns(_models(spark, tables_dir).bars).select("ticker", "date", "return_1d")
    return correlation.correlated_tickers(write_new_table(returns, f"{new_run_dir(spark, 'correlation')}/returns"))


def run_macro_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each ticker's daily return responds to changes of volatility, treasury yield and policy rate."""
    m = _models(spark, tables_dir)
    return market_reports.macro_sensitivity(m.bars, m.stg_macro)


def run_train_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a model of the next return's direction, and score the later days with it."""
    folder = new_run_dir(spark, "models")
    # Added before the table is written, the outcomes need no shuffle: the features lie by ticker and date.
    examples = replace_daily_table(direction.with_direction(_models(spark, tables_dir).price_features), f"{folder}/price_features")
    return direction.score_later_days(examples, retrieval.SERVED_FEATURES, f"{folder}/direction")
