"""How likely an impression is to be clicked, learned from past ones.

A logistic regression over five categories of an impression. Every weight, the constant's
included, is held back by half its square, so categories seen rarely stay near the average and there is
exactly one best set of weights. Impressions are summed per combination of categories
before training, so its cost depends on the number of combinations, not of records.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import carrier_bucket, device_type_bucket, network_bucket, os_bucket
from ..functions.text import log_with_defaults
from .clicks import is_click, is_impression

CATEGORIES = ("adspacetype", "pname", "net_type", "devicetypes", "clientname")


def categorised(log: DataFrame) -> DataFrame:
    """``sessionid`` and the five categories of every impression."""
    return log_with_defaults(log).where(is_impression()).select(
        "sessionid", "adspacetype", carrier_bucket().alias("pname"), network_bucket().alias("net_type"),
        device_type_bucket().alias("devicetypes"), os_bucket().alias("clientname"))


def click_examples(log: DataFrame) -> DataFrame:
    """The categories, ``impressions`` and ``clicks``: impressions per combination, and those in a session with a click."""
    clicked = log.where(is_click()).select("sessionid").distinct().withColumn("clicked", F.lit(True))
    seen = categorised(log).groupBy("sessionid", *CATEGORIES).agg(F.count(F.lit(1)).alias("n"))
    return seen.join(clicked, "sessionid", "left").groupBy(*CATEGORIES).agg(
        F.sum("n").alias("impressions"), F.sum(F.when(F.col("clicked"), F.col("n")).otherwise(F.lit(0))).alias("clicks"))


def _as_text(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_text": F.col(c).cast("string") for c in CATEGORIES} | {"constant": F.lit(1.0), "sign": F.lit(1.0)})


def fit_click_model(examples: DataFrame) -> PipelineModel:
    """Learn the weights from :func:`click_examples`; a category value not met there weighs nothing later."""
    # An example counts half as it is, and half with all signs turned and the other outcome, which costs the same under any
    # weights. The trainer ignores columns without variance, and so no column is, not even the constant.
    outcomes = [F.struct(F.lit(float(label)).alias("label"), F.lit(sign).alias("sign"), (n / 2).alias("n"))
                for clicked, n in ((True, F.col("clicks")), (False, F.col("impressions") - F.col("clicks")))
                for label, sign in ((clicked, 1.0), (not clicked, -1.0))]
    rows = _as_text(examples).drop("sign").withColumn("outcome", F.explode(F.array(*outcomes))).select("*", "outcome.*").where("n > 0")
    total = rows.agg(F.sum("n")).first()[0]
    if not total:
        raise ValueError("no impressions to learn from")
    texts, places, flags = ([f"{c}_{kind}" for c in CATEGORIES] for kind in ("text", "place", "flags"))
    return Pipeline(stages=[
        StringIndexer(inputCols=texts, outputCols=places, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=places, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=["constant", *flags], outputCol="flags"),
        Interaction(inputCols=["sign", "flags"], outputCol="features"),
        # The trainer takes the mean loss of all examples, so the penalty is divided by their number as well.
        LogisticRegression(weightCol="n", regParam=1 / total, fitIntercept=False, standardization=False, tol=1e-14, maxIter=1000),
    ]).fit(rows)


def click_chances(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``chance``, by a model from :func:`fit_click_model`, to rows that hold the five categories."""
    scored = model.transform(_as_text(examples))
    return scored.select(*examples.columns, vector_to_array("probability")[1].alias("chance"))
