"""Multi-step jobs over the models: the standing data tests and the layer rebuild."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.operators import quality
from tickwell.plans.models import Models
from tickwell.session import sized_tasks
from tickwell.sources.sinks import publish_set, publish_view, write_model

# not_null tests of the standing suite: (model, column), in suite order.
NOT_NULL_TESTS = [
    ("stg_prices", "ticker"),
    ("stg_prices", "date"),
    ("stg_prices", "close"),
    ("stg_companies", "ticker"),
    ("stg_macro", "series_id"),
    ("stg_macro", "date"),
    ("stg_macro", "value"),
    ("fct_daily_prices", "ticker"),
    ("fct_daily_prices", "date"),
    ("fct_daily_prices", "close"),
    ("fct_returns", "ticker"),
    ("fct_returns", "return_1d"),
    ("dim_companies", "ticker"),
]
UNIQUE_TESTS = [("stg_companies", "ticker"), ("dim_companies", "ticker")]


def standing_tests(models: Models) -> DataFrame:
    """The seventeen standing data tests: test, failures, status.

    not_null counts NULL rows; unique counts distinct non-null values occurring
    more than once; accepted_range on stg_prices.close (exclusive minimum 0)
    counts rows with close <= 0, NULL and NaN passing; the price-jump test counts
    flagged bars. The row-level tests of one model run as a single aggregation.
    """
    row_tests: dict[str, dict[str, F.Column]] = {}
    for model, column in NOT_NULL_TESTS:
        row_tests.setdefault(model, {})[f"not_null__{model}__{column}"] = F.col(column).isNull()
    row_tests["stg_prices"]["accepted_range__stg_prices__close"] = F.col("close") <= 0
    fused = [quality.row_check_counts(models.model(m), preds) for m, preds in row_tests.items()]
    checks = [
        quality.Check(f"unique__{m}__{c}", quality.check_unique(models.model(m), c)) for m, c in UNIQUE_TESTS
    ]
    checks.append(quality.Check("assert_close_price_reasonable", quality.check_price_jumps(models.bars)))
    return quality.quality_report(checks, fused)


def publish_layers(spark: SparkSession, models: Models, location: str) -> DataFrame:
    """Rebuild every model in dependency order: staging as views, the rest as full tables.

    Tables are written in full to a new folder under ``location`` (daily tables laid out
    by year) and read back, and later models read the written tables. At the end they
    replace the previous ones together: ``sinks.published_set`` tells where the current
    tables lie. Returns one row per model: model, kind and rows. A model whose build fails
    gets NULL rows, and so does every model downstream of it; those are not written, and
    their previous versions stay current.
    """
    report = []
    written: dict[str, str] = {}
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    failed: set[str] = set()
    for name, kind, upstream in Models.GRAPH:
        rows = None
        if not failed.intersection(upstream):
            try:
                if kind == "view":
                    published = publish_view(models.model(name), name)
                else:
                    largest = max(count or 0 for *_, count in report)
                    with sized_tasks(spark, largest):
                        published = write_model(models.model(name), f"{folder}/{name}")
                    models.use_published(name, published)
                rows = published.count()
                if kind == "table":
                    written[name] = f"{folder}/{name}"
            except Exception:
                logging.getLogger(__name__).exception("model %s failed to build", name)
                rows = None
        if rows is None:
            failed.add(name)
        report.append((name, kind, rows))
    publish_set(spark, location, written)
    return spark.createDataFrame(report, "model string, kind string, rows bigint")
