"""The nightly update of the published feature table, with a report of what it changed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwell.operators.features import FEATURE_NAMES, MOST_BROADCAST_ROWS
from tickwell.plans import ingest
from tickwell.plans.models import Models, RawTables
from tickwell.session import new_run_dir
from tickwell.sources.sinks import publish_set, published_set, write_model, write_new_table

TOLERANCE = 0.000001
# Nearly every revised bar shows in one of these: a close in the first, a volume in the second, another ticker's close in the third.
TELLING = ["ma_50", "volume_ratio", "sector_return_1w"]


def differ(a: Column, b: Column) -> Column:
    """Whether two numbers differ by more than rounding; NULL and NaN each equal only themselves."""
    far = F.abs(a - b) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return ~a.eqNullSafe(b) & (a.isNull() | b.isNull() | (F.isnan(a) != F.isnan(b)) | far)


def any_differs(names: Sequence[str]) -> Column:
    """Whether any of the named numbers differs between the sides ``old`` and ``new`` of a join."""
    return reduce(or_, (differ(F.col(f"old.{name}"), F.col(f"new.{name}")) for name in names))


def changes_by_ticker(old: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    """Per ticker with any change: the feature rows added, removed and revised, and the earliest date among them.

    Both tables hold one row per ticker and date. Rows are matched with their telling features and
    a hash of the others. Only where the hashes differ and no telling feature does are the whole
    rows compared. What is found on the way is written to ``folder``.
    """
    keys = ["ticker", "date"]
    others = [name for name in FEATURE_NAMES if name not in TELLING]
    # A hash passes over NULLs, so it also takes in where they stand.
    rest = F.xxhash64(*others, F.array(*[F.col(name).isNull() for name in others])).alias("rest")
    brief = [table.select(*keys, *TELLING, rest).alias(side) for table, side in ((old, "old"), (new, "new"))]
    change = (
        F.when(F.col("old.rest").isNull(), "added")
        .when(F.col("new.rest").isNull(), "removed")
        .when(any_differs(TELLING), "revised")
        .when(F.col("old.rest") != F.col("new.rest"), "unclear")
    )
    both = brief[0].join(brief[1], keys, "full_outer").select(*keys, change.alias("change"))
    found = write_new_table(both.filter("change is not null"), f"{folder}/found")
    unclear = write_new_table(found.filter("change = 'unclear'").select(*keys), f"{folder}/unclear")
    unclear = F.broadcast(unclear) if unclear.count() <= MOST_BROADCAST_ROWS else unclear.hint("merge")
    whole = old.join(unclear, keys, "left_semi").alias("old").join(new.join(unclear, keys, "left_semi").alias("new"), keys).filter(any_differs(others))
    changed = found.filter("change != 'unclear'").unionByName(whole.select(*keys, F.lit("revised").alias("change")))
    counts = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "removed", "revised")]
    return changed.groupBy("ticker").agg(*counts, F.min("date").alias("first_date"))


def refresh_price_features(raw: RawTables, feed: DataFrame, location: str) -> DataFrame:
    """Merge landed bars into the raw prices kept at ``location``, publish the feature table anew, report the changes.

    Raw prices and features become current together, so readers see the old pair or the new one. A
    first update starts from ``raw`` and publishes its features before the merge. Updating again
    from the same feed leaves every row as it was.
    """
    spark = feed.sparkSession

    def publish(prices: DataFrame, prices_path: str | None, folder: str) -> None:
        models = Models(RawTables(prices, raw.company_info, raw.economic_indicators))
        write_model(models.price_features, f"{folder}/price_features")
        kept = {"stock_prices": prices_path} if prices_path else {}
        publish_set(spark, location, kept | {"price_features": f"{folder}/price_features"})

    if "price_features" not in published_set(spark, location):
        publish(raw.stock_prices, None, new_run_dir(spark, "feature_refresh"))
    before = published_set(spark, location)
    prices = spark.read.parquet(before["stock_prices"]) if "stock_prices" in before else raw.stock_prices
    folder = new_run_dir(spark, "feature_refresh")
    merged = ingest.ingest_price_feed(feed, prices, f"{folder}/stock_prices")
    publish(merged, f"{folder}/stock_prices", folder)
    old, new = (spark.read.parquet(tables["price_features"]) for tables in (before, published_set(spark, location)))
    return write_new_table(changes_by_ticker(old, new, folder), f"{folder}/changes")
