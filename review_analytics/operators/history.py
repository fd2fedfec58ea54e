"""Every version of a keyed record, which an upsert would overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_analytics.tables import ORDER_COLUMN


def version_spans(df: DataFrame, key: Sequence[str], order: str = ORDER_COLUMN) -> DataFrame:
    """``df`` with one row per version of each key, and ``version, valid_from, valid_to`` in place of ``order``.

    A row opens a version if any column differs from the row before it, NULL
    equalling NULL and lists comparing in order. So a return to earlier values
    is a new version, and a record delivered again unchanged is none. A
    version holds from its own ``order`` value until the next one's, which is
    NULL for the current version. Rows that share key and ``order`` are copies.
    """
    by_order = Window.partitionBy(*key).orderBy(order)
    content = F.struct(*[c for c in df.columns if c != order and c not in key])
    marked = df.dropDuplicates([*key, order]).withColumn("__opens", ~content.eqNullSafe(F.lag(content).over(by_order)))
    first = F.row_number().over(by_order) == 1
    versions = marked.withColumn("__opens", F.col("__opens") | first).where("__opens").drop("__opens")
    return versions.select(
        *[c for c in df.columns if c != order],
        F.row_number().over(by_order).alias("version"),
        F.col(order).alias("valid_from"),
        F.lead(order).over(by_order).alias("valid_to"),
    )


BUSINESS_HISTORY_SQL = """
WITH one AS (SELECT DISTINCT ON (business_id, seq) * FROM businesses),
content AS (
  SELECT *, row(name, neighborhood, address, city, state, postal_code, latitude, longitude, stars, review_count,
    is_open, attributes, categories, hours, type) AS c FROM one),
marked AS (
  SELECT *, row_number() OVER w = 1 OR c IS DISTINCT FROM lag(c) OVER w AS opens
  FROM content WINDOW w AS (PARTITION BY business_id ORDER BY seq))
SELECT business_id, CAST(row_number() OVER w AS INTEGER) AS version, seq AS valid_from, lead(seq) OVER w AS valid_to,
  name, city, stars, review_count, is_open
FROM marked WHERE opens WINDOW w AS (PARTITION BY business_id ORDER BY seq)
"""
