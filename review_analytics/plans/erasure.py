"""Erasing users from a keyed store, as a deletion request demands."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from review_analytics.parallel import run_concurrently
from review_analytics.plans.review_stats import KEYED_VIEWS_SQL
from review_analytics.sources.keyed_store import write_once
from review_analytics.sources.migration import Store
from review_analytics.tables import DATASET


def busiest_users(reviews: DataFrame, k: int = 10) -> list[str]:
    """The ``k`` users with most reviews, ties to the smaller id."""
    counts = reviews.where("user_id IS NOT NULL").groupBy("user_id").count()
    return [r["user_id"] for r in counts.orderBy(F.desc("count"), "user_id").limit(k).collect()]


def erase_users(spark: SparkSession, source: Store, target: Store, user_ids: Sequence[str]) -> DataFrame:
    """Write ``source`` without the users to ``target``; ``table_name, deleted, changed, row_count`` of each table.

    Rows with an erased ``user_id`` are left out, and the ids leave all lists
    of friends; ``changed`` counts the rows whose list got shorter. All else
    stays as it is, also counts and stars that records state. Ids compare
    exactly, and unknown ones do no harm.

    The target never holds erased data, but the source still does: nothing
    here removes files of an earlier run, so its owner has to, once this
    returns. Tables that the target already has complete are kept, so a run
    that was stopped between tables can be repeated; if a table's write was
    killed midway, name a new target. The ids are part of each task's filter,
    which suits requests of up to some ten thousand users.
    """
    ids = list(user_ids)

    def erased(user: Column) -> Column:
        return F.coalesce(user.isin(ids), F.lit(False))

    def parts(table: str) -> tuple[DataFrame, Column, Column]:
        rows = source.read(spark, table)
        gone = erased(F.col("user_id")) if "user_id" in rows.columns else F.lit(False)
        named = F.exists("friends", erased) if "friends" in rows.columns else F.lit(False)
        return rows, gone, F.coalesce(named, F.lit(False)) & ~gone

    def copy(table: str) -> str:
        rows, gone, _ = parts(table)
        kept = rows.where(~gone)
        if "friends" in rows.columns:
            kept = kept.withColumn("friends", F.filter("friends", lambda friend: ~erased(friend)))
        return write_once(kept, target.path(table), target.file_format, target.options)

    names = [spec.name for spec in DATASET]
    run_concurrently(copy, names, str)

    def counted(table: str) -> DataFrame:
        rows, gone, changed = parts(table)
        name, none = F.lit(table).alias("table_name"), F.lit(0).cast("bigint")
        before = rows.agg(F.count_if(gone).alias("deleted"), F.count_if(changed).alias("changed"))
        after = target.read(spark, table).agg(F.count(F.lit(1)).alias("row_count"))
        return before.select(name, "deleted", "changed", none.alias("row_count")).union(after.select(name, none, none, "row_count"))

    sums = [F.sum(c).alias(c) for c in ("deleted", "changed", "row_count")]
    return reduce(DataFrame.union, map(counted, names)).groupBy("table_name").agg(*sums)


USER_ERASURE_SQL = KEYED_VIEWS_SQL + """
, ids AS (SELECT user_id FROM kr GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
gone AS (SELECT list(user_id) AS l FROM ids),
rows AS (
  SELECT 'business' AS table_name, false AS g, false AS c FROM kb
  UNION ALL SELECT 'checkin', false, false FROM checkins
  UNION ALL SELECT 'review', list_contains(l, user_id), false FROM kr, gone
  UNION ALL SELECT 'tip', list_contains(l, user_id), false FROM kt, gone
  UNION ALL SELECT 'user', list_contains(l, user_id), coalesce(list_has_any(friends, l), false) FROM ku, gone)
SELECT table_name, count(*) FILTER (g) AS deleted, count(*) FILTER (c AND NOT g) AS changed, count(*) FILTER (NOT g) AS row_count
FROM rows GROUP BY table_name
"""
