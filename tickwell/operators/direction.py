"""A model of whether a ticker's next return is positive, fitted on earlier days and judged on later ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.operators.analysis import is_number
from tickwell.operators.marts import ticker_window
from tickwell.session import new_run_dir
from tickwell.sources.sinks import write_new_table

FITTED_SHARE = 0.8


def with_direction(features: DataFrame) -> DataFrame:
    """Add ``next_date`` and ``up``: whether the ticker's next return is above 0, NULL when there is none."""
    following = F.lead("return_1d").over(ticker_window())
    return features.withColumns(
        {"next_date": F.lead("date").over(ticker_window()), "up": F.when(is_number(following), following > 0)}
    )


def cutoff_date(rows: DataFrame, share: float = FITTED_SHARE) -> dt.date | None:
    """The earliest date by which ``share`` of the rows are dated; works on one row per date."""
    days = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy("date"))
    reached = days.select("date", (so_far / F.sum("n").over(Window.partitionBy())).alias("part")).filter(F.col("part") >= share)
    return reached.agg(F.min("date")).first()[0]


def fit_direction_model(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """A logistic model of ``up``; missing features are filled with their mean over ``examples``."""
    means = examples.agg(*[F.avg(F.when(is_number(F.col(c)), F.col(c))).alias(c) for c in features]).first()
    filled = ", ".join(f"CAST(coalesce(nanvl({c}, NULL), {means[c] or 0.0!r}D) AS DOUBLE) AS filled_{c}" for c in features)
    steps = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"filled_{c}" for c in features], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="label", regParam=0.1, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(examples.withColumn("label", F.col("up").cast("double")))


def score_later_days(features_table: DataFrame, features: Sequence[str], model_path: str) -> DataFrame:
    """Fit on the first 80% of the rows, save the model at ``model_path`` and score every later row.

    An example whose outcome falls after the cutoff is not fitted on. Fitting reads the rows several
    times. So ``features_table`` is a written table that has the columns of with_direction, or else
    it is written with them first.
    """
    rows = features_table
    if not {"next_date", "up"} <= set(rows.columns):
        rows = write_new_table(with_direction(rows), f"{new_run_dir(rows.sparkSession, 'direction')}/examples")
    cutoff = F.lit(cutoff_date(rows))
    model = fit_direction_model(rows.filter((F.col("next_date") <= cutoff) & F.col("up").isNotNull()), features)
    model.save(model_path)
    scored = model.transform(rows.filter(F.col("date") > cutoff))
    return scored.select("ticker", "date", "up", vector_to_array("probability")[1].alias("probability"))
