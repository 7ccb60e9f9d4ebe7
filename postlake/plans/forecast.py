"""Forecasts a post's total engagement from what is known when it is posted.

Two tables hold how the posts of each author and in each language did, on a
logarithmic scale. A linear model weighs both with the post's tags, length and
hour. Tables and model are stored together; a new author counts as average.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.metrics import engagement
from postlake.functions.tags import split_tags
from postlake.session import materialize

SPLIT = "2026-06-01 00:00:00"
STEADY = 5
"""Posts that an author needs to count half as much as the average of all."""
MOST = 40.0
"""Largest logarithm that a forecast may have, to keep it finite."""
GROUPS = {"author": "user_id", "language": "lang"}


def _known(posts: DataFrame) -> DataFrame:
    """What is known of a post when it goes out; no counter is used."""
    return posts.withColumns({
        **{name: F.coalesce(F.col(c).cast("string"), F.lit("")) for name, c in GROUPS.items()},
        "tags": F.coalesce(F.size(split_tags(F.col("hashtags"))), F.lit(0)).cast("double"),
        "length": F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double")),
        "hour": F.coalesce(F.substring("created_at", 12, 2).try_cast("double"), F.lit(0.0))})


def _with_levels(rows: DataFrame, path: str, own: Column | None = None) -> DataFrame:
    """Add the mean level of each row's author and language, drawn towards the mean of all.

    For a row that the tables were made of, ``own`` is its level, which is taken out.
    """
    mean = rows.sparkSession.read.parquet(f"{path}/language").agg(F.sum("total") / F.sum("posts")).first()[0]
    total, posts = F.coalesce("total", F.lit(0.0)), F.coalesce("posts", F.lit(0))
    if own is not None:
        total, posts = total - own, posts - 1
    for name in GROUPS:
        levels = rows.sparkSession.read.parquet(f"{path}/{name}")
        rows = (rows.join(levels, name, "left").withColumn(f"{name}_level", (total + mean * STEADY) / (posts + STEADY))
                .drop("total", "posts"))
    return rows


def train_forecast(posts: DataFrame, path: str) -> bool:
    """Learn from ``posts`` and store the model at ``path``, which must be new. False if there are none."""
    rows = _known(posts).withColumn("level", F.log1p(F.greatest(engagement(), F.lit(0)).cast("double")))
    rows = materialize(rows.where("level IS NOT NULL").select(*GROUPS, "tags", "length", "hour", "level"), "training-posts")
    if rows.isEmpty():
        return False
    for name in GROUPS:
        rows.groupBy(name).agg(F.sum("level").alias("total"), F.count("*").alias("posts")).write.parquet(f"{path}/{name}")
    inputs = [*(f"{name}_level" for name in GROUPS), "tags", "length", "hour"]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                             LinearRegression(labelCol="level", solver="normal", regParam=1e-3)])
    model.fit(_with_levels(rows, path, F.col("level"))).write().save(f"{path}/weights")
    return True


def forecast(posts: DataFrame, path: str) -> DataFrame:
    """``tweet_id``, its actual ``engagement`` and what the model stored at ``path`` predicts."""
    found = PipelineModel.load(f"{path}/weights").transform(_with_levels(_known(posts), path))
    size = F.expm1(F.least("prediction", F.lit(MOST)))
    return found.select("tweet_id", engagement().alias("engagement"), F.greatest(size, F.lit(0.0)).alias("predicted_engagement"))


def engagement_forecast(posts: DataFrame, path: str, split: str = SPLIT) -> DataFrame:
    """Train on posts of batches before ``split`` and forecast all others.

    ``posts`` has one row per post. The model is stored at ``path`` and read
    back. Without earlier posts every forecast is 0.
    """
    later = posts.where(F.col("batch_datetime") >= split)
    if train_forecast(posts.where(F.col("batch_datetime") < split), path):
        return forecast(later, path)
    return later.select("tweet_id", engagement().alias("engagement"), F.lit(0.0).alias("predicted_engagement"))
