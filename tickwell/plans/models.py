"""The transformation graph: raw tables to staging views, marts and features.

::

    stock_prices ------> stg_prices ----+--> fct_daily_prices --> fct_returns
    company_info ------> stg_companies -+          |                  |
                              +--> dim_companies   v                  |
    economic_indicators -> stg_macro ------> price_features <---------+

Every model is a lazy DataFrame over the three raw tables; nothing runs until a
model is written or counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickwell.operators import features as feat
from tickwell.operators import marts, staging
from tickwell.session import sized_tasks
from tickwell.sources.raw import read_table


@dataclass
class RawTables:
    """The three raw warehouse tables the models read."""

    stock_prices: DataFrame
    company_info: DataFrame
    economic_indicators: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "RawTables":
        return cls(
            read_table(spark, tables_dir, "stock_prices"),
            read_table(spark, tables_dir, "company_info"),
            read_table(spark, tables_dir, "economic_indicators"),
        )


class Models:
    """Lazily built models over one set of raw tables."""

    # (name, kind, upstream models) in dependency order.
    GRAPH = [
        ("stg_prices", "view", []),
        ("stg_companies", "view", []),
        ("stg_macro", "view", []),
        ("dim_companies", "table", ["stg_companies"]),
        ("fct_daily_prices", "table", ["stg_prices", "stg_companies"]),
        ("fct_returns", "table", ["fct_daily_prices"]),
        ("price_features", "table", ["fct_daily_prices", "fct_returns", "stg_macro"]),
    ]

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def stg_prices(self) -> DataFrame:
        return staging.stage_prices(self.raw.stock_prices)

    @cached_property
    def stg_companies(self) -> DataFrame:
        return staging.stage_companies(self.raw.company_info)

    @cached_property
    def stg_macro(self) -> DataFrame:
        return staging.stage_macro(self.raw.economic_indicators)

    @cached_property
    def dim_companies(self) -> DataFrame:
        return marts.company_dimension(self.stg_companies)

    @cached_property
    def fct_daily_prices(self) -> DataFrame:
        return marts.daily_prices(self.stg_prices, self.stg_companies)

    @cached_property
    def bars(self) -> DataFrame:
        """Staged bars made unique per (ticker, date)."""
        return marts.unique_bars(self.stg_prices)

    @cached_property
    def fct_returns(self) -> DataFrame:
        return marts.log_returns(self.bars)

    @cached_property
    def price_features(self) -> DataFrame:
        prices = self.raw.stock_prices
        with sized_tasks(prices.sparkSession, prices.count()):
            return feat.price_features(self.bars, self.stg_companies, self.stg_macro)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use_published(self, name: str, table: DataFrame) -> None:
        """Let later models read a published model instead of recomputing it.

        A published fact table also becomes the source of the unique bars: every
        staged bar appears in it at least once, so its distinct bars are the same.
        """
        self.__dict__[name] = table
        if name == "fct_daily_prices":
            self.__dict__["bars"] = marts.unique_bars(table.select(*staging.PRICE_COLUMNS))
