"""The four city questions and their building blocks.

1. How many different cities are the businesses in?
2. Which ten cities have the most businesses?
3. Which city has the most businesses?
4. In that city, which ten users with more than five ratings give the
   highest average rating?

Every function takes and returns DataFrames and stays lazy: the busiest city
is never collected to the driver but travels as a one-row DataFrame joined
back into the plan. City names compare exactly (case, white space and
Unicode form matter) and a NULL city is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.operators.joins import skew_join

NR_BUSINESSES = "nr_businesses"


def city_count(businesses: DataFrame) -> DataFrame:
    """One row ``nr_cities``: distinct city values, NULL counting as one.

    ``count_distinct`` would drop NULL, so the distinct values are counted
    as rows instead.
    """
    return businesses.select("city").distinct().agg(F.count(F.lit(1)).alias("nr_cities"))


def businesses_per_city(businesses: DataFrame) -> DataFrame:
    """``city, nr_businesses``: rows with a non-NULL business_id per city, repeats counted."""
    return businesses.groupBy("city").agg(F.count("business_id").alias(NR_BUSINESSES))


def max_businesses_per_city(businesses: DataFrame) -> DataFrame:
    """One row ``max``: the largest per-city count, NULL without businesses."""
    return businesses_per_city(businesses).agg(F.max(NR_BUSINESSES).alias("max"))


def _city_order() -> list:
    return [F.col(NR_BUSINESSES).desc(), F.col("city").asc_nulls_last()]


def top_cities(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most businesses, ties to the smaller name, NULL last.

    ``orderBy`` + ``limit`` plans as a top-k (TakeOrderedAndProject), which
    keeps ``k`` rows per task instead of sorting every city.
    """
    return businesses_per_city(businesses).orderBy(*_city_order()).limit(k)


def busiest_city(businesses: DataFrame) -> DataFrame:
    """One row ``city, nr_businesses`` for the city with most businesses; none without businesses."""
    return top_cities(businesses, 1)


def _busiest_city_businesses(businesses: DataFrame) -> DataFrame:
    """Business rows of the busiest city; nothing when that city is NULL.

    The busiest city is one row by construction (``limit(1)``), so it is the
    one side here that is broadcast on purpose. The equi-join never matches
    a NULL city.
    """
    city = busiest_city(businesses).select("city")
    return businesses.join(F.broadcast(city), "city", "left_semi").select(*businesses.columns)


def busiest_city_businesses(businesses: DataFrame) -> DataFrame:
    """Every business row (all columns) whose city equals the busiest city, exactly."""
    return _busiest_city_businesses(businesses)


def join_business_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Business rows of the busiest city paired with their reviews (inner; repeats multiply).

    Columns come from the review row, ``city`` from the business row.
    """
    city_businesses = _busiest_city_businesses(businesses).select("business_id", "city")
    review_cols = reviews.select("business_id", "review_id", "user_id", "stars", "seq")
    return city_businesses.join(review_cols, "business_id").select(
        "business_id", "city", "review_id", "user_id", "stars", "seq"
    )


def join_review_users(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """The pairs of ``join_business_reviews`` joined to their authors (inner).

    ``stars`` and ``seq`` come from the review, ``name`` from the reviewer;
    each side is projected before the join, so the business's own ``stars``
    and ``name`` can never be picked up by mistake.
    """
    pairs = join_business_reviews(businesses, reviews).drop("city")
    users = reviewers.select("user_id", "name")
    return pairs.join(users, "user_id").select("business_id", "review_id", "user_id", "stars", "seq", "name")


def _rating_stats(per_user: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Finish per-user star sums and counts into ``user_id, name, avg_rating, count_ratings``.

    ``per_user`` holds one row per user with ``stars_sum`` and ``stars_n``.
    Joining the reviewers after the reduction keeps the join input at one
    row per user rather than one per review. A repeated reviewer row
    multiplies the sums and counts, exactly as joining every review would.
    """
    users = reviewers.select("user_id", "name")
    joined = per_user.join(users, "user_id")
    stats = joined.groupBy("user_id", "name").agg(
        F.sum("stars_sum").alias("stars_sum"), F.sum("stars_n").alias("count_ratings")
    )
    return stats.select(
        "user_id",
        "name",
        F.when(F.col("count_ratings") > 0, F.col("stars_sum") / F.col("count_ratings"))
        .cast("double")
        .alias("avg_rating"),
        "count_ratings",
    )


def _sum_stars(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("stars").cast("double").alias("stars_sum"), F.count("stars").alias("stars_n")
    )


def user_rating_stats(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Average rating and number of non-NULL ratings per ``(user_id, name)``.

    Reviews are reduced per user first (partial aggregation combines the
    reviews of a very active user inside each task), then joined to the
    reviewers, so unknown users drop out and reviewers without reviews give
    no row.
    """
    return _rating_stats(_sum_stars(reviews, "user_id"), reviewers)


def rating_order() -> list:
    """Average descending, count descending, user_id, then name with NULL last."""
    return [
        F.col("avg_rating").desc(),
        F.col("count_ratings").desc(),
        F.col("user_id").asc(),
        F.col("name").asc_nulls_last(),
    ]


def rated_reviews_in_busiest_city(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """``stars, user_id, name``: the three columns the flagship keeps after its three-way join."""
    return join_review_users(businesses, reviews, reviewers).select("stars", "user_id", "name")


def frequent_reviewers_in_busiest_city(
    businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Every ``(user_id, name)`` with more than ``min_ratings`` ratings in the busiest city, unordered."""
    city_businesses = _busiest_city_businesses(businesses).select("business_id")
    city_reviews = skew_join(city_businesses, reviews.select("business_id", "user_id", "stars"), "business_id")
    stats = _rating_stats(_sum_stars(city_reviews, "user_id"), reviewers)
    return stats.where(F.col("count_ratings") > min_ratings)


def top_reviewers_in_busiest_city(
    businesses: DataFrame,
    reviews: DataFrame,
    reviewers: DataFrame,
    min_ratings: int = 5,
    k: int = 10,
) -> DataFrame:
    """The ``k`` users with the highest average rating in the busiest city.

    Only users with more than ``min_ratings`` non-NULL ratings there count.
    Ratings are counted per review, not per business, and are not rounded.
    Ties are broken by count (descending), user_id, then name (NULL last).

    Plan: the one-row busiest city semi-joins the businesses; their reviews
    are reduced to per-user sums before the reviewers are joined; a top-k
    keeps ``k`` rows per task.
    """
    frequent = frequent_reviewers_in_busiest_city(businesses, reviews, reviewers, min_ratings)
    return frequent.orderBy(*rating_order()).limit(k)


# Reference SQL for the questions above, over views named after the landed
# tables; tests run it on DuckDB and compare.

CITY_COUNT_SQL = "SELECT count(*) AS nr_cities FROM (SELECT DISTINCT city FROM businesses) AS c"

BUSINESSES_PER_CITY_SQL = "SELECT city, count(business_id) AS nr_businesses FROM businesses GROUP BY city"

MAX_BUSINESSES_PER_CITY_SQL = f"SELECT max(nr_businesses) AS max FROM ({BUSINESSES_PER_CITY_SQL}) AS p"

TOP_CITIES_SQL = f"""
SELECT city, nr_businesses FROM ({BUSINESSES_PER_CITY_SQL}) AS p
ORDER BY nr_businesses DESC, city ASC NULLS LAST LIMIT 10
"""

BUSIEST_CITY_SQL = f"""
SELECT city, nr_businesses FROM ({BUSINESSES_PER_CITY_SQL}) AS p
ORDER BY nr_businesses DESC, city ASC NULLS LAST LIMIT 1
"""

JOIN_BUSINESS_REVIEWS_SQL = f"""
SELECT r.business_id, b.city, r.review_id, r.user_id, r.stars, r.seq
FROM businesses b JOIN ({BUSIEST_CITY_SQL}) t ON b.city = t.city
JOIN reviews r ON r.business_id = b.business_id
"""

JOIN_REVIEW_USERS_SQL = f"""
SELECT p.business_id, p.review_id, p.user_id, p.stars, p.seq, u.name
FROM ({JOIN_BUSINESS_REVIEWS_SQL}) p JOIN reviewers u ON u.user_id = p.user_id
"""

FILTER_EQUALS_SQL = f"""
SELECT b.* FROM businesses b JOIN ({BUSIEST_CITY_SQL}) t ON b.city = t.city
"""

PROJECT_COLUMNS_SQL = f"""
SELECT stars, user_id, name FROM ({JOIN_REVIEW_USERS_SQL}) j
"""

FILTER_HAVING_SQL = f"""
SELECT r.user_id, u.name, avg(r.stars) AS avg_rating, count(r.stars) AS count_ratings
FROM businesses b
JOIN ({BUSIEST_CITY_SQL}) t ON b.city = t.city
JOIN reviews r ON r.business_id = b.business_id
JOIN reviewers u ON u.user_id = r.user_id
GROUP BY r.user_id, u.name
HAVING count(r.stars) > 5
"""

USER_RATING_STATS_SQL = """
SELECT r.user_id, u.name, avg(r.stars) AS avg_rating, count(r.stars) AS count_ratings
FROM reviews r JOIN reviewers u ON u.user_id = r.user_id
GROUP BY r.user_id, u.name
"""

TOP_REVIEWERS_IN_BUSIEST_CITY_SQL = f"""
SELECT r.user_id, u.name, avg(r.stars) AS avg_rating, count(r.stars) AS count_ratings
FROM businesses b
JOIN ({BUSIEST_CITY_SQL}) t ON b.city = t.city
JOIN reviews r ON r.business_id = b.business_id
JOIN reviewers u ON u.user_id = r.user_id
GROUP BY r.user_id, u.name
HAVING count(r.stars) > 5
ORDER BY avg_rating DESC, count_ratings DESC, r.user_id ASC, u.name ASC NULLS LAST
LIMIT 10
"""
