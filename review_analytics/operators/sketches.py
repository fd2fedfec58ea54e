"""Estimates from mergeable sketches, for questions where an exact answer costs a full distinct pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.operators.keys import latest_per_key


def approx_city_count(businesses: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """One row ``approx_nr_cities``: HyperLogLog++ estimate of distinct cities, NULL counting as one."""
    return businesses.agg(
        (
            F.approx_count_distinct("city", relative_sd)
            + F.coalesce(F.max(F.col("city").isNull().cast("int")), F.lit(0))
        )
        .cast("double")
        .alias("approx_nr_cities")
    )


def approx_distinct_reviewers_per_city(businesses: DataFrame, reviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``city, approx_reviewers``: estimated distinct reviewers of each city's businesses.

    One HLL sketch of user ids is built per business (the hot business's
    reviews fold into one sketch per task), the small sketches are joined to
    the businesses, and the sketches of a city's businesses are unioned. No
    review row crosses the join.
    """
    per_business = reviews.groupBy("business_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    per_city = (
        per_business.join(businesses.select("business_id", "city"), "business_id")
        .groupBy("city")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
    )
    return per_city.select("city", F.hll_sketch_estimate("sketch").cast("double").alias("approx_reviewers"))


def top_businesses_by_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``business_id, approx_reviews``: the ``k`` businesses with most kept reviews.

    Counts are exact, which is within any error bound: the hash aggregate
    combines each business's reviews map-side, so the hot business costs
    one row per task, and the top-k keeps ``k`` rows per task.
    """
    kept = latest_per_key(reviews.select("review_id", "business_id", "seq"), ["review_id"])
    counts = kept.groupBy("business_id").agg(F.count(F.lit(1)).cast("double").alias("approx_reviews"))
    return counts.orderBy(F.col("approx_reviews").desc(), F.col("business_id").asc()).limit(k)


def approx_user_rating_percentiles(
    reviews: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99), min_ratings: int = 5, accuracy: int = 10000
) -> DataFrame:
    """``percentile, value``: percentiles of users' mean star, users with more than ``min_ratings`` ratings.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/``accuracy``.
    """
    kept = latest_per_key(reviews.select("review_id", "user_id", "stars", "seq"), ["review_id"])
    per_user = (
        kept.groupBy("user_id")
        .agg(F.avg("stars").alias("mean"), F.count("stars").alias("n"))
        .where(F.col("n") > min_ratings)
    )
    wanted = F.array(*[F.lit(p) for p in percentiles])
    values = per_user.agg(F.percentile_approx("mean", wanted, accuracy).alias("values"))
    return values.select(F.explode(F.arrays_zip(wanted.alias("percentile"), F.col("values").alias("value"))).alias("p")).select(
        F.col("p.percentile").alias("percentile"), F.col("p.value").alias("value")
    )
