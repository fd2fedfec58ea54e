"""Questions over the keyed view of the data.

Every question here first reduces each table to one row per primary key, the
latest delivery winning (``latest_per_key``), which is what the keyed store
holds. Reviews are always reduced per business or per user *before* they are
joined to anything: the hot business that holds a tenth of all reviews is
then combined map-side into a few rows instead of crossing the shuffle row
by row, and the joins only see one row per business or user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_analytics.functions.columns import as_set, month_of
from review_analytics.operators.joins import skew_join
from review_analytics.operators.keys import latest_per_key
from review_analytics.operators.topk import top_k_per_group
from review_analytics.plans import city_questions as cq
from review_analytics.tables import BUSINESS, REVIEW, TIP, USER


def keyed_businesses(businesses: DataFrame) -> DataFrame:
    return latest_per_key(businesses, BUSINESS.key)


def keyed_reviews(reviews: DataFrame) -> DataFrame:
    return latest_per_key(reviews, REVIEW.key)


def keyed_users(reviewers: DataFrame) -> DataFrame:
    return latest_per_key(reviewers, USER.key)


def keyed_tips(tips: DataFrame) -> DataFrame:
    return latest_per_key(tips, TIP.key)


def keyed_businesses_per_city(businesses: DataFrame) -> DataFrame:
    """Businesses per city after key de-duplication."""
    return cq.businesses_per_city(keyed_businesses(businesses.select("business_id", "city", "seq")))


def keyed_report(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame, k: int = 10) -> DataFrame:
    """The flagship question over the key-de-duplicated tables."""
    b = keyed_businesses(businesses.select("business_id", "city", "seq"))
    r = keyed_reviews(reviews.select("review_id", "business_id", "user_id", "stars", "seq"))
    u = keyed_users(reviewers.select("user_id", "name", "seq"))
    return cq.top_reviewers_in_busiest_city(b, r, u, k=k)


def _review_sums(reviews: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: review rows, non-NULL star count and star sum."""
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("stars").alias("stars_n"),
        F.sum("stars").cast("double").alias("stars_sum"),
    )


def _mean(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n)).cast("double")


def top_reviewers_per_city(
    businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame, min_ratings: int = 5, k: int = 10
) -> DataFrame:
    """Per non-NULL city, the ``k`` users with the highest average rating there.

    Users need more than ``min_ratings`` non-NULL ratings in the city; ranks
    follow average descending, count descending, user_id ascending.
    """
    b = keyed_businesses(businesses.select("business_id", "city", "seq")).where(F.col("city").isNotNull())
    r = keyed_reviews(reviews.select("review_id", "business_id", "user_id", "stars", "seq"))
    u = keyed_users(reviewers.select("user_id", "name", "seq")).select("user_id", "name")
    per_business_user = _review_sums(r, "business_id", "user_id")
    per_city_user = (
        skew_join(per_business_user, b.select("business_id", "city"), "business_id")
        .groupBy("city", "user_id")
        .agg(F.sum("stars_sum").alias("stars_sum"), F.sum("stars_n").alias("count_ratings"))
        .where(F.col("count_ratings") > min_ratings)
        .join(u, "user_id")
        .select("city", "user_id", "name", _mean("stars_sum", "count_ratings").alias("avg_rating"), "count_ratings")
    )
    ranked = top_k_per_group(
        per_city_user,
        ["city"],
        [F.col("avg_rating").desc(), F.col("count_ratings").desc(), F.col("user_id").asc()],
        k,
        spread_by=["user_id"],
    )
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "user_id", "name", "avg_rating", "count_ratings")


def city_rating_summary(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per city of the kept businesses: businesses, their reviews, and the mean star."""
    b = keyed_businesses(businesses.select("business_id", "city", "seq")).select("business_id", "city")
    r = keyed_reviews(reviews.select("review_id", "business_id", "stars", "seq"))
    per_business = _review_sums(r, "business_id")
    joined = b.join(per_business, "business_id", "left")
    agg = joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("nr_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("nr_reviews"),
        F.sum("stars_sum").alias("stars_sum"),
        F.coalesce(F.sum("stars_n"), F.lit(0)).alias("stars_n"),
    )
    return agg.select("city", "nr_businesses", "nr_reviews", _mean("stars_sum", "stars_n").alias("avg_stars"))


def business_review_stats(reviews: DataFrame) -> DataFrame:
    """Per business_id of the kept reviews: count, mean star, first and last date."""
    r = keyed_reviews(reviews.select("review_id", "business_id", "stars", "date", "seq"))
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("nr_reviews"),
        F.avg("stars").alias("avg_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_cities_by_reviews(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities whose kept businesses received most kept reviews."""
    b = keyed_businesses(businesses.select("business_id", "city", "seq")).select("business_id", "city")
    r = keyed_reviews(reviews.select("review_id", "business_id", "seq"))
    per_business = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    per_city = per_business.join(b, "business_id").groupBy("city").agg(F.sum("n").alias("nr_reviews"))
    return per_city.orderBy(F.col("nr_reviews").desc(), F.col("city").asc_nulls_last()).limit(k)


def reviews_per_month(reviews: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month of the kept reviews: count and mean star."""
    r = keyed_reviews(reviews.select("review_id", "stars", "date", "seq"))
    return r.groupBy(month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("nr_reviews"), F.avg("stars").alias("avg_stars")
    )


def tips_per_business(tips: DataFrame) -> DataFrame:
    """Per business of the kept tips: tips (one per user) and their summed likes."""
    t = keyed_tips(tips.select("user_id", "business_id", "likes", "seq"))
    return t.groupBy("business_id").agg(F.count(F.lit(1)).alias("nr_tips"), F.sum("likes").alias("likes"))


def checkin_rows_per_business(checkins: DataFrame) -> DataFrame:
    """Per business: check-in rows (all kept) and the summed distinct non-NULL time slots per row."""
    slots = F.coalesce(F.array_size(F.array_distinct(F.array_compact("time"))), F.lit(0))
    return checkins.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("nr_rows"), F.sum(slots).cast("bigint").alias("nr_slots")
    )


def checkins_by_hour(checkins: DataFrame) -> DataFrame:
    """``day, hour, nr_checkins``: check-ins per weekday and hour over all businesses.

    Each slot entry ``Day-H:count`` of a row's time set (as the keyed store
    keeps it: repeats and NULLs dropped) adds ``count`` to its day and hour.
    Entries that do not follow the pattern are skipped. At most 7 x 24
    groups, combined map-side.
    """
    pattern = r"^([A-Za-z]+)-(\d{1,2}):(\d+)$"
    slots = checkins.select(F.explode(as_set("time")).alias("slot")).where(F.col("slot").rlike(pattern))
    return slots.groupBy(
        F.regexp_extract("slot", pattern, 1).alias("day"),
        F.regexp_extract("slot", pattern, 2).cast("int").alias("hour"),
    ).agg(F.sum(F.regexp_extract("slot", pattern, 3).cast("bigint")).alias("nr_checkins"))


def reviewer_activity(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per user_id of the kept reviews: reviews, distinct businesses and distinct known cities.

    Reviews are first reduced to one row per (user, business), so the join to
    the businesses carries at most one row per pair.
    """
    r = keyed_reviews(reviews.select("review_id", "user_id", "business_id", "seq"))
    b = keyed_businesses(businesses.select("business_id", "city", "seq")).select("business_id", "city")
    pairs = r.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
    with_city = skew_join(pairs, b, "business_id", "left")
    return with_city.groupBy("user_id").agg(
        F.sum("n").alias("nr_reviews"),
        F.count(F.lit(1)).alias("nr_businesses"),
        F.count_distinct("city").alias("nr_cities"),
    )


def review_star_join(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Every kept review with its business's city and its author's name (inner joins).

    Both dimension sides hold one row per key, so the joins never multiply
    rows, and each asks for a shuffle of both sides, so that adaptive
    execution can split the partition of the hot business.
    """
    b = keyed_businesses(businesses.select("business_id", "city", "seq")).select("business_id", "city")
    r = keyed_reviews(reviews.select("review_id", "business_id", "user_id", "stars", "date", "seq"))
    u = keyed_users(reviewers.select("user_id", "name", "seq")).select("user_id", "name")
    return (
        skew_join(skew_join(r, b, "business_id"), u, "user_id")
        .select("review_id", "business_id", "city", "user_id", "name", "stars", "date")
    )


def city_star_histogram(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per city and non-NULL star value: how many kept reviews gave it."""
    b = keyed_businesses(businesses.select("business_id", "city", "seq")).select("business_id", "city")
    r = keyed_reviews(reviews.select("review_id", "business_id", "stars", "seq")).where(F.col("stars").isNotNull())
    per_business = r.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_business.join(b, "business_id")
        .groupBy("city", "stars")
        .agg(F.sum("n").alias("nr_reviews"))
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """``cohort, months_later, nr_users, share``: who still writes reviews months after the first one.

    A cohort are the users whose earliest review is dated in the same month.
    A user's months are gathered in one list, no longer than the calendar, so
    a user with very many reviews is reduced before the shuffle.
    """
    dated = latest_per_key(reviews.select("review_id", "user_id", "date", "seq"), ["review_id"])
    months = F.collect_set(month_of("date"))
    users = dated.groupBy("user_id").agg(months.alias("months")).withColumn("cohort", F.array_min("months"))

    def number(month: str) -> Column:
        return 12 * F.substring(month, 1, 4).cast("int") + F.substring(month, 6, 2).cast("int")

    active = users.select("cohort", F.explode("months").alias("month"))
    active = active.groupBy("cohort", (number("month") - number("cohort")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("nr_users")
    )
    # One row a month and cohort: everybody is there in month 0.
    size = F.max("nr_users").over(Window.partitionBy("cohort"))
    return active.withColumn("share", F.col("nr_users") / size)


def city_guide(businesses: DataFrame, reviews: DataFrame, min_ratings: int = 5, k: int = 10) -> DataFrame:
    """Per city and category, the ``k`` businesses with the highest average rating among those with more than ``min_ratings``."""
    b = keyed_businesses(businesses.select("business_id", "name", "city", "categories", "seq")).where(F.col("city").isNotNull())
    rated = _review_sums(keyed_reviews(reviews.select("review_id", "business_id", "stars", "seq")), "business_id")
    rated = rated.where(F.col("stars_n") > min_ratings)
    listed = skew_join(b, rated, "business_id").select(
        "city",
        F.explode(F.array_distinct(F.array_compact("categories"))).alias("category"),
        "business_id",
        "name",
        _mean("stars_sum", "stars_n").alias("avg_rating"),
        F.col("stars_n").alias("count_ratings"),
    )
    order = [F.desc("avg_rating"), F.desc("count_ratings"), F.asc("business_id")]
    best = top_k_per_group(listed, ["city", "category"], order, k, spread_by=["business_id"])
    return best.select("city", "category", "rank", "business_id", "name", "avg_rating", "count_ratings")


def stated_ratings_audit(businesses: DataFrame, reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per business and user: the review count and average stars that the record states, and those of the delivered reviews."""
    kept = keyed_reviews(reviews.select("review_id", "business_id", "user_id", "stars", "seq"))

    def audit(entity: str, records: DataFrame, key: str, stars: str) -> DataFrame:
        found = skew_join(records.select(key, "review_count", stars), _review_sums(kept, key), key, "left")
        return found.select(
            F.lit(entity).alias("entity"),
            F.col(key).alias("id"),
            F.col("review_count").alias("stated_count"),
            F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("found_count"),
            F.col(stars).alias("stated_stars"),
            _mean("stars_sum", "stars_n").alias("found_stars"),
        )

    b = keyed_businesses(businesses.select("business_id", "review_count", "stars", "seq"))
    u = keyed_users(reviewers.select("user_id", "review_count", "average_stars", "seq"))
    return audit("business", b, "business_id", "stars").union(audit("user", u, "user_id", "average_stars"))


# Reference SQL over views named after the landed tables; tests run it on
# DuckDB and compare. Each ``k*`` view keeps the row with the largest seq per key.


def _keyed_view(table: str, key: str) -> str:
    return (
        f"SELECT * FROM {table} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1"
    )


KEYED_VIEWS_SQL = f"""
WITH kb AS ({_keyed_view('businesses', 'business_id')}),
     kr AS ({_keyed_view('reviews', 'review_id')}),
     ku AS ({_keyed_view('reviewers', 'user_id')}),
     kt AS ({_keyed_view('tips', 'user_id, business_id')})
"""

KEYED_BUSINESSES_PER_CITY_SQL = KEYED_VIEWS_SQL + """
SELECT city, count(*) AS nr_businesses FROM kb GROUP BY city
"""

KEYED_REPORT_SQL = KEYED_VIEWS_SQL + """
, per_city AS (SELECT city, count(*) AS n FROM kb GROUP BY city),
  busiest AS (SELECT city FROM per_city ORDER BY n DESC, city ASC NULLS LAST LIMIT 1)
SELECT r.user_id, u.name, avg(r.stars) AS avg_rating, count(r.stars) AS count_ratings
FROM kb b JOIN busiest t ON b.city = t.city
JOIN kr r ON r.business_id = b.business_id
JOIN ku u ON u.user_id = r.user_id
GROUP BY r.user_id, u.name
HAVING count(r.stars) > 5
ORDER BY avg_rating DESC, count_ratings DESC, r.user_id ASC
LIMIT 10
"""

TOP_REVIEWERS_PER_CITY_SQL = KEYED_VIEWS_SQL + """
, stats AS (
  SELECT b.city, r.user_id, u.name, avg(r.stars) AS avg_rating, count(r.stars) AS count_ratings
  FROM kr r JOIN kb b ON r.business_id = b.business_id JOIN ku u ON u.user_id = r.user_id
  WHERE b.city IS NOT NULL
  GROUP BY b.city, r.user_id, u.name
  HAVING count(r.stars) > 5
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city
      ORDER BY avg_rating DESC, count_ratings DESC, user_id ASC) AS INTEGER) AS rank
  FROM stats
)
SELECT city, rank, user_id, name, avg_rating, count_ratings FROM ranked WHERE rank <= 10
"""

CITY_RATING_SUMMARY_SQL = KEYED_VIEWS_SQL + """
SELECT b.city, count(DISTINCT b.business_id) AS nr_businesses, count(r.review_id) AS nr_reviews,
       avg(r.stars) AS avg_stars
FROM kb b LEFT JOIN kr r ON r.business_id = b.business_id
GROUP BY b.city
"""

BUSINESS_REVIEW_STATS_SQL = KEYED_VIEWS_SQL + """
SELECT business_id, count(*) AS nr_reviews, avg(stars) AS avg_stars,
       min(date) AS first_date, max(date) AS last_date
FROM kr GROUP BY business_id
"""

TOP_CITIES_BY_REVIEWS_SQL = KEYED_VIEWS_SQL + """
SELECT b.city, count(*) AS nr_reviews
FROM kr r JOIN kb b ON r.business_id = b.business_id
GROUP BY b.city ORDER BY nr_reviews DESC, b.city ASC NULLS LAST LIMIT 10
"""

REVIEWS_PER_MONTH_SQL = KEYED_VIEWS_SQL + """
SELECT substr(date, 1, 7) AS month, count(*) AS nr_reviews, avg(stars) AS avg_stars
FROM kr GROUP BY substr(date, 1, 7)
"""

TIPS_PER_BUSINESS_SQL = KEYED_VIEWS_SQL + """
SELECT business_id, count(*) AS nr_tips, CAST(sum(likes) AS BIGINT) AS likes FROM kt GROUP BY business_id
"""

CHECKIN_ROWS_PER_BUSINESS_SQL = """
SELECT business_id, count(*) AS nr_rows,
       CAST(sum(coalesce(len(list_distinct(time)), 0)) AS BIGINT) AS nr_slots
FROM checkins GROUP BY business_id
"""

REVIEWER_ACTIVITY_SQL = KEYED_VIEWS_SQL + """
SELECT r.user_id, count(*) AS nr_reviews, count(DISTINCT r.business_id) AS nr_businesses,
       count(DISTINCT b.city) AS nr_cities
FROM kr r LEFT JOIN kb b ON r.business_id = b.business_id
GROUP BY r.user_id
"""

REVIEW_STAR_JOIN_SQL = KEYED_VIEWS_SQL + """
SELECT r.review_id, r.business_id, b.city, r.user_id, u.name, r.stars, r.date
FROM kr r JOIN kb b ON r.business_id = b.business_id JOIN ku u ON u.user_id = r.user_id
"""

CITY_STAR_HISTOGRAM_SQL = KEYED_VIEWS_SQL + """
SELECT b.city, r.stars, count(*) AS nr_reviews
FROM kr r JOIN kb b ON r.business_id = b.business_id
WHERE r.stars IS NOT NULL
GROUP BY b.city, r.stars
"""

CHECKINS_BY_HOUR_SQL = """
WITH slots AS (SELECT unnest(list_distinct(time)) AS slot FROM checkins),
ok AS (SELECT slot FROM slots WHERE regexp_matches(slot, '^([A-Za-z]+)-(\\d{1,2}):(\\d+)$'))
SELECT regexp_extract(slot, '^([A-Za-z]+)-', 1) AS day,
       CAST(regexp_extract(slot, '-(\\d{1,2}):', 1) AS INTEGER) AS hour,
       CAST(sum(CAST(regexp_extract(slot, ':(\\d+)$', 1) AS BIGINT)) AS BIGINT) AS nr_checkins
FROM ok GROUP BY 1, 2
"""

CITY_GUIDE_SQL = KEYED_VIEWS_SQL + """
, rated AS (SELECT business_id, avg(stars) AS avg_rating, count(stars) AS count_ratings FROM kr GROUP BY business_id),
listed AS (SELECT DISTINCT city, unnest(categories) AS category, business_id, name FROM kb WHERE city IS NOT NULL)
SELECT city, category, CAST(row_number() OVER (PARTITION BY city, category
    ORDER BY avg_rating DESC, count_ratings DESC, business_id) AS INTEGER) AS rank,
  business_id, name, avg_rating, count_ratings
FROM listed JOIN rated USING (business_id) WHERE category IS NOT NULL AND count_ratings > 5
QUALIFY rank <= 10
"""

STATED_RATINGS_AUDIT_SQL = KEYED_VIEWS_SQL + """
SELECT 'business' AS entity, b.business_id AS id, b.review_count AS stated_count, count(r.review_id) AS found_count,
  b.stars AS stated_stars, avg(r.stars) AS found_stars
FROM kb b LEFT JOIN kr r USING (business_id) GROUP BY ALL
UNION ALL
SELECT 'user', u.user_id, u.review_count, count(r.review_id), u.average_stars, avg(r.stars)
FROM ku u LEFT JOIN kr r USING (user_id) GROUP BY ALL
"""

REVIEWER_RETENTION_SQL = KEYED_VIEWS_SQL + """
, months AS (SELECT DISTINCT user_id, substr(date, 1, 7) AS month FROM kr),
firsts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_later,
  count(*) AS nr_users, count(*) / any_value(n) AS share
FROM months JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month
"""
