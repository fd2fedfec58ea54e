"""Data-quality reports over the landed tables.

They find what the keyed store would silently change or lose: repeated
keys, references to unknown businesses or users, spellings of one city that
the questions keep apart, and reviews delivered long after newer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_analytics.functions.columns import fold_city
from review_analytics.operators.joins import skew_join


def duplicate_keys(df: DataFrame, table_name: str, key: list[str], order: str = "seq") -> DataFrame:
    """``table_name, key_value, nr_rows, versions`` for every key held by more than one row.

    ``versions`` counts distinct ``order`` values, so 1 means exact replays
    only. A composite key is shown as its parts joined by '|'.
    """
    key_value = F.col(key[0]) if len(key) == 1 else F.concat_ws("|", *[F.col(k) for k in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("nr_rows"), F.count_distinct(order).alias("versions"))
        .where(F.col("nr_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), key_value.alias("key_value"), "nr_rows", "versions")
    )


def duplicate_key_report(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Repeated keys of several tables, given as (name, DataFrame, key) triples."""
    parts = [duplicate_keys(df.select(*key, "seq"), name, key) for name, df, key in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def keyed_store_losses(tables: list[tuple[str, DataFrame, list[str], bool]]) -> DataFrame:
    """``table_name, column_name, delivered, kept``: what the keyed store drops without saying so.

    For each (name, table, key, key is unique): one row with ``column_name``
    NULL comparing delivered rows with the rows the store keeps (one per key,
    or all for a non-unique key), and one row per array column comparing
    delivered elements with the elements its set keeps (no repeats, no
    NULLs). Everything is counted in one aggregation per table, plus one
    distinct-key count.
    """
    parts = []
    for name, df, key, unique in tables:
        arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
        sums = [F.count(F.lit(1)).alias("__rows")]
        for c in arrays:
            sums.append(F.coalesce(F.sum(F.array_size(F.col(c))), F.lit(0)).alias(f"d_{c}"))
            sums.append(F.coalesce(F.sum(F.array_size(F.array_distinct(F.array_compact(F.col(c))))), F.lit(0)).alias(f"k_{c}"))
        totals = df.agg(*sums)
        if unique:
            # Two one-row aggregates side by side: stack them and take each column's value.
            keys = df.select(*key).distinct().agg(F.count(F.lit(1)).alias("__keys"))
            totals = totals.unionByName(keys, allowMissingColumns=True).agg(
                *[F.max(c).alias(c) for c in totals.columns + ["__keys"]]
            )
        else:
            totals = totals.withColumn("__keys", F.col("__rows"))
        rows = [F.struct(F.lit(None).cast("string").alias("column_name"), F.col("__rows").alias("delivered"), F.col("__keys").alias("kept"))]
        rows += [
            F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("delivered"), F.col(f"k_{c}").alias("kept"))
            for c in arrays
        ]
        parts.append(
            totals.select(F.explode(F.array(*rows)).alias("r")).select(
                F.lit(name).alias("table_name"), "r.column_name",
                F.col("r.delivered").cast("bigint").alias("delivered"), F.col("r.kept").cast("bigint").alias("kept"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _known(ids: DataFrame, column: str, flag: str) -> DataFrame:
    return ids.select(F.col(column)).distinct().withColumn(flag, F.lit(True))


def orphan_reviews(reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """``seq, review_id, missing`` for distinct review rows naming an unknown business or user.

    ``missing`` is 'business', 'user' or 'both'. Each side is reduced to its
    distinct ids before the outer joins, so the joins carry one row per id.
    """
    r = reviews.select("seq", "review_id", "business_id", "user_id").dropDuplicates(["seq"])
    placed = skew_join(r, _known(businesses, "business_id", "__b"), "business_id", "left")
    flagged = skew_join(placed, _known(reviewers, "user_id", "__u"), "user_id", "left")
    no_b, no_u = F.col("__b").isNull(), F.col("__u").isNull()
    missing = F.when(no_b & no_u, "both").when(no_b, "business").when(no_u, "user")
    return flagged.where(no_b | no_u).select("seq", "review_id", missing.alias("missing"))


def dangling_references(references: list[tuple[str, str, DataFrame, DataFrame, str]]) -> DataFrame:
    """``table_name, column_name, nr_rows``: referencing rows whose id matches no target id.

    ``references`` holds (table name, column, referencing table, target
    table, target column). Referencing rows are first counted per id, so a
    hot id crosses the shuffle as one row per task.
    """
    parts = []
    for table, column, source, target, target_column in references:
        per_id = source.groupBy(F.col(column).alias("__id")).agg(F.count(F.lit(1)).alias("n"))
        known = target.select(F.col(target_column).alias("__id")).distinct()
        dangling = per_id.join(known, "__id", "left_anti")
        parts.append(
            dangling.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nr_rows")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "nr_rows"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def city_spelling_variants(businesses: DataFrame) -> DataFrame:
    """``city, folded, nr_businesses`` for raw city names whose folded form another raw name shares.

    Folding (trim, NFC, lower case) runs once per distinct raw city, after
    the rows are counted per city.
    """
    per_city = businesses.groupBy("city").agg(F.count(F.lit(1)).alias("nr_businesses")).where(F.col("city").isNotNull())
    folded = per_city.withColumn("folded", fold_city("city")).where(F.col("folded") != "")
    shared = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1)
    return folded.join(shared, "folded", "left_semi").select("city", "folded", "nr_businesses")


def late_reviews(reviews: DataFrame, max_days: int = 30) -> DataFrame:
    """``seq, review_id, date, newest_before, days_late`` for reviews delivered late.

    ``newest_before`` is the latest date among rows delivered earlier (smaller
    seq); a row is late when its date lies more than ``max_days`` before it.

    A running maximum over the whole delivery order would run in one task.
    Instead the seq range is cut into about sqrt(n) buckets: a window inside
    each bucket gives the running maximum there, the bucket maxima are turned
    into a prefix maximum over buckets (a table of sqrt(n) rows), and each row
    takes the larger of the two.
    """
    rows = reviews.select("seq", "review_id", "date").dropDuplicates(["seq"])
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if not stats["n"]:
        return rows.select("seq", "review_id", "date", F.lit(None).cast("string").alias("newest_before"),
                           F.lit(None).cast("int").alias("days_late")).limit(0)
    buckets = max(1, int(math.isqrt(stats["n"])))
    width = max(1, (stats["hi"] - stats["lo"] + buckets) // buckets)
    bucketed = rows.withColumn("__bucket", F.floor((F.col("seq") - F.lit(stats["lo"])) / F.lit(width)))
    inside = Window.partitionBy("__bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("__before_here", F.max("date").over(inside))
    across = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        bucketed.groupBy("__bucket")
        .agg(F.max("date").alias("__bucket_max"))
        .withColumn("__before_bucket", F.max("__bucket_max").over(across))
        .select("__bucket", "__before_bucket")
    )
    newest = F.greatest(F.col("__before_here"), F.col("__before_bucket"))
    days = F.datediff(F.to_date(newest), F.to_date(F.col("date")))
    return (
        bucketed.join(prefix, "__bucket")
        .select("seq", "review_id", "date", newest.alias("newest_before"), days.cast("int").alias("days_late"))
        .where(F.col("days_late") > max_days)
    )


# Reference SQL over views named after the landed tables; tests run it on
# DuckDB and compare.

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'businesses' AS table_name, business_id AS key_value, count(*) AS nr_rows, count(DISTINCT seq) AS versions
FROM businesses GROUP BY business_id HAVING count(*) > 1
UNION ALL
SELECT 'reviews', review_id, count(*), count(DISTINCT seq) FROM reviews GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'reviewers', user_id, count(*), count(DISTINCT seq) FROM reviewers GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'tips', user_id || '|' || business_id, count(*), count(DISTINCT seq)
FROM tips GROUP BY user_id, business_id HAVING count(*) > 1
"""

ORPHAN_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT seq, review_id, business_id, user_id FROM reviews),
flags AS (
  SELECT seq, review_id,
         business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL) AS no_b,
         user_id NOT IN (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL) AS no_u
  FROM r
)
SELECT seq, review_id,
       CASE WHEN no_b AND no_u THEN 'both' WHEN no_b THEN 'business' ELSE 'user' END AS missing
FROM flags WHERE no_b OR no_u
"""

DANGLING_REFERENCES_SQL = """
SELECT 'reviews' AS table_name, 'business_id' AS column_name,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS nr_rows FROM reviews
UNION ALL
SELECT 'tips', 'business_id', count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) FROM tips
UNION ALL
SELECT 'checkins', 'business_id', count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) FROM checkins
UNION ALL
SELECT 'reviews', 'user_id', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM reviewers)) FROM reviews
UNION ALL
SELECT 'tips', 'user_id', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM reviewers)) FROM tips
"""

CITY_SPELLING_VARIANTS_SQL = """
WITH per_city AS (
  SELECT city, count(*) AS nr_businesses,
         lower(nfc_normalize(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))) AS folded
  FROM businesses WHERE city IS NOT NULL GROUP BY city
), shared AS (
  SELECT folded FROM per_city WHERE folded <> '' GROUP BY folded HAVING count(*) > 1
)
SELECT city, folded, nr_businesses FROM per_city WHERE folded IN (SELECT folded FROM shared)
"""

LATE_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, review_id, date FROM reviews ORDER BY seq),
w AS (
  SELECT *, max(date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM d
)
SELECT seq, review_id, date, newest_before,
       CAST(date_diff('day', CAST(date AS DATE), CAST(newest_before AS DATE)) AS INTEGER) AS days_late
FROM w WHERE date_diff('day', CAST(date AS DATE), CAST(newest_before AS DATE)) > 30
"""

KEYED_STORE_LOSSES_SQL = """
SELECT 'business' AS table_name, CAST(NULL AS VARCHAR) AS column_name, count(*) AS delivered,
       (SELECT count(*) FROM (SELECT DISTINCT business_id FROM businesses)) AS kept FROM businesses
UNION ALL SELECT 'business', 'attributes', sum(coalesce(len(attributes), 0)), sum(coalesce(len(list_distinct(attributes)), 0)) FROM businesses
UNION ALL SELECT 'business', 'categories', sum(coalesce(len(categories), 0)), sum(coalesce(len(list_distinct(categories)), 0)) FROM businesses
UNION ALL SELECT 'business', 'hours', sum(coalesce(len(hours), 0)), sum(coalesce(len(list_distinct(hours)), 0)) FROM businesses
UNION ALL SELECT 'review', NULL, count(*), (SELECT count(*) FROM (SELECT DISTINCT review_id FROM reviews)) FROM reviews
UNION ALL SELECT 'user', NULL, count(*), (SELECT count(*) FROM (SELECT DISTINCT user_id FROM reviewers)) FROM reviewers
UNION ALL SELECT 'user', 'friends', sum(coalesce(len(friends), 0)), sum(coalesce(len(list_distinct(friends)), 0)) FROM reviewers
UNION ALL SELECT 'user', 'elite', sum(coalesce(len(elite), 0)), sum(coalesce(len(list_distinct(elite)), 0)) FROM reviewers
UNION ALL SELECT 'tip', NULL, count(*), (SELECT count(*) FROM (SELECT DISTINCT user_id, business_id FROM tips)) FROM tips
UNION ALL SELECT 'checkin', NULL, count(*), count(*) FROM checkins
UNION ALL SELECT 'checkin', 'time', sum(coalesce(len(time), 0)), sum(coalesce(len(list_distinct(time)), 0)) FROM checkins
"""
