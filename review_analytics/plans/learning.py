"""Models learned from the reviews with Spark ML.

* Star prediction from review text: tokens are hashed into a fixed-size
  feature space (no vocabulary is gathered on the driver), weighted by IDF
  and fed to a multinomial logistic regression trained with distributed
  gradient aggregation.
* Matrix factorisation of the user x business star matrix with ALS.

Both hold out a fixed fifth of the rows, chosen by a hash of the row's id,
so a model is always judged on rows it never saw.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_analytics.operators.joins import skew_join
from review_analytics.operators.keys import latest_per_key
from review_analytics.workdir import shared_root


def holdout_flag(id_column: str, folds: int = 5) -> F.Column:
    """True for the fifth of rows (by a hash of the id) kept out of training."""
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(folds)) == 0


def review_stars_from_text(
    reviews: DataFrame,
    num_features: int = 1 << 14,
    max_iter: int = 20,
    reg_params: tuple[float, ...] = (0.01, 0.03),
) -> DataFrame:
    """``review_id, stars, predicted_stars, split`` for every kept review.

    Reviews with a star value train the model unless held out; every kept
    review is scored, NULL text reading as empty. Features (hashed token
    counts weighted by IDF) are computed once and kept across the
    optimiser's passes; the L1 penalty is chosen on a validation split of the
    training rows, candidates fitted side by side, so words that carry no
    signal are dropped rather than fitted to noise.
    """
    spark = reviews.sparkSession
    shared_root(spark)
    kept = latest_per_key(reviews.select("review_id", "stars", "text", "seq"), ["review_id"]).select(
        "review_id",
        "stars",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.when(holdout_flag("review_id"), "holdout").otherwise("train").alias("split"),
    )
    kept = kept.checkpoint()
    training = kept.where((F.col("split") == "train") & F.col("stars").isNotNull()).withColumn(
        "label", F.col("stars").cast("double")
    )
    featurizer = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{M}\p{N}]+", minTokenLength=1),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        ]
    ).fit(training)
    features = (
        featurizer.transform(training)
        .select("label", "features")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, elasticNetParam=1.0, family="multinomial"
    )
    search = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=ParamGridBuilder().addGrid(classifier.regParam, list(reg_params)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        trainRatio=0.8,
        seed=11,
        parallelism=len(reg_params),
    )
    try:
        model = search.fit(features).bestModel
    finally:
        features.unpersist()
    scored = model.transform(featurizer.transform(kept))
    return scored.select("review_id", "stars", F.col("prediction").cast("bigint").alias("predicted_stars"), "split")


def dense_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """``<column>, <id_column>``: distinct values numbered 0..n-1 without a single-task step.

    Rows are numbered within each partition, and a partition's offset is the
    count of rows in all partitions before it (a table with one row per
    partition). The numbered partitions are checkpointed first, so both uses
    see the same partitioning.
    """
    distinct = (
        values.select(column).distinct().withColumn("__part", F.spark_partition_id()).checkpoint()
    )
    local = distinct.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(column)) - 1
    )
    sizes = distinct.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__part", "__offset")
    return local.join(offsets, "__part").select(column, (F.col("__offset") + F.col("__local")).cast("int").alias(id_column))


def rating_matrix_factorization(
    reviews: DataFrame,
    businesses: DataFrame | None = None,
    reviewers: DataFrame | None = None,
    rank: int = 8,
    max_iter: int = 10,
    reg_params: tuple[float, ...] = (0.1, 1.0, 10.0),
    bias_shrinkage: float = 25.0,
) -> DataFrame:
    """``user_id, business_id, stars, prediction``: predicted stars for held-out user-business pairs.

    Kept reviews with a star value are the ratings (a user's several reviews
    of one business are averaged); where ``businesses`` or ``reviewers`` are
    given, only those of listed ones. A fifth
    of the pairs, chosen by hash, is held out. The model is the global mean
    plus shrunken user and business offsets, plus ALS factors fitted to what
    the offsets leave unexplained; offsets and factors learn only from the
    training pairs, a part of which also chooses among ``reg_params``. A user
    or business absent from training gets no offset or factor, so its
    prediction falls back to the rest of the model.
    """
    shared_root(reviews.sparkSession)
    kept = latest_per_key(reviews.select("review_id", "user_id", "business_id", "stars", "seq"), ["review_id"])
    rated = kept.where(F.col("stars").isNotNull())
    for known, key in ((businesses, "business_id"), (reviewers, "user_id")):
        if known is not None:
            rated = rated.join(known.select(key), key, "left_semi")
    ratings = rated.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    users = dense_ids(ratings, "user_id", "user")
    items = dense_ids(ratings, "business_id", "item")
    indexed = (
        skew_join(skew_join(ratings, users, "user_id"), items, "business_id")
        .withColumn("holdout", F.pmod(F.xxhash64("user_id", "business_id"), F.lit(5)) == 0)
        .checkpoint()
    )
    train = indexed.where(~F.col("holdout"))
    mean = train.agg(F.avg("stars")).first()[0]
    if mean is None:
        return indexed.select("user_id", "business_id", "stars", F.lit(None).cast("double").alias("prediction")).limit(0)
    lam = F.lit(bias_shrinkage)
    user_bias = train.groupBy("user").agg((F.sum(F.col("stars") - mean) / (F.count(F.lit(1)) + lam)).alias("bu"))
    with_user = skew_join(train, user_bias, "user")
    item_bias = with_user.groupBy("item").agg(
        (F.sum(F.col("stars") - mean - F.col("bu")) / (F.count(F.lit(1)) + lam)).alias("bi")
    )
    residuals = skew_join(with_user, item_bias, "item").select(
        "user", "item", (F.col("stars") - mean - F.col("bu") - F.col("bi")).alias("residual")
    )
    als = ALS(
        rank=rank, maxIter=max_iter, userCol="user", itemCol="item", ratingCol="residual",
        coldStartStrategy="drop", seed=7, checkpointInterval=5,
    )
    if len(reg_params) > 1:
        search = TrainValidationSplit(
            estimator=als,
            estimatorParamMaps=ParamGridBuilder().addGrid(als.regParam, list(reg_params)).build(),
            evaluator=RegressionEvaluator(labelCol="residual"),
            trainRatio=0.8,
            seed=11,
            parallelism=len(reg_params),
        )
        model = search.fit(residuals).bestModel
    else:
        model = als.setRegParam(reg_params[0]).fit(residuals)
    model = model.setColdStartStrategy("nan")
    unseen = skew_join(skew_join(indexed.where(F.col("holdout")), user_bias, "user", "left"), item_bias, "item", "left")
    scored = model.transform(unseen)
    factor = F.coalesce(F.nanvl(F.col("prediction"), F.lit(0.0)), F.lit(0.0))
    prediction = F.lit(mean) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0)) + factor
    return scored.select("user_id", "business_id", "stars", prediction.cast("double").alias("prediction"))
