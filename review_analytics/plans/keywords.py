"""The words that set the reviews of one business apart from those of all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_analytics.operators.joins import skew_join
from review_analytics.operators.keys import BROADCAST_KEYS, latest_rows
from review_analytics.operators.topk import top_k_per_group
from review_analytics.workdir import new_run_dir

_WORD = r"[\p{L}\p{M}\p{N}]+"
#: Stands for a review itself among its words, so that one count gives both.
_REVIEW = ""


def words_of(text: Column) -> Column:
    """The distinct words of a text in lower case; NULL has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """The G-test statistic of two properties: how many rows have both, the first, the second, and how many there are."""

    def term(found: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / total
        return F.when(found > 0, found * F.ln(found / expected)).otherwise(0.0)

    return 2 * (
        term(both, first, second)
        + term(first - both, first, total - second)
        + term(second - both, total - first, second)
        + term(total - first - second + both, total - first, total - second)
    )


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet, which stores repeated names once a file, and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_totals(counts: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    if totals.count() <= BROADCAST_KEYS:
        return counts.join(F.broadcast(totals), key)
    return skew_join(counts, totals, key)


def business_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``business_id, rank, word, nr_reviews, score``: each business's ``k`` most telling words.

    A word is a run of letters, marks and digits and counts once a review.
    ``score`` is the G-test statistic of "review of this business" and "has
    the word". Only words that are more frequent here than elsewhere take part,
    so a lone business has none.

    Reviews are reduced to counts of business and word before anything is
    joined, and those counts are stored once. The totals of words and
    businesses are joined without moving the counts while there are
    ``BROADCAST_KEYS`` of them at most.
    """
    kept = latest_rows(reviews.select("review_id", "business_id", "text", "seq"), ["review_id"])
    words = kept.select("business_id", F.explode(F.array_append(words_of(F.col("text")), _REVIEW)).alias("word"))
    counts = _kept(words.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("nr_reviews")), "word-counts")

    sizes = counts.where(F.col("word") == _REVIEW).select("business_id", F.col("nr_reviews").alias("of_business"))
    total = F.lit(sizes.agg(F.sum("of_business")).first()[0] or 0).cast("bigint")
    with_word = counts.where(F.col("word") != _REVIEW).groupBy("word").agg(F.sum("nr_reviews").alias("of_word"))
    joined = _with_totals(_with_totals(counts, _kept(with_word, "word-totals"), "word"), _kept(sizes, "business-totals"), "business_id")

    # Products of two counts can pass 64 bits.
    both, here, word, all_reviews = (
        c.cast("decimal(18,0)") for c in (F.col("nr_reviews"), F.col("of_business"), F.col("of_word"), total)
    )
    score = F.round(log_likelihood(F.col("nr_reviews"), F.col("of_business"), F.col("of_word"), total), 6)
    telling = joined.where(both * all_reviews > here * word).select("business_id", "word", "nr_reviews", score.alias("score"))
    # In one bucket, every task hands on no more than its own first k words of a business.
    ranked = top_k_per_group(telling, ["business_id"], [F.desc("score"), F.asc("word")], k, spread_by=["word"], buckets=1)
    return ranked.select("business_id", "rank", "word", "nr_reviews", "score")


BUSINESS_KEYWORDS_SQL = r"""
WITH kr AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1),
words AS (
  SELECT business_id, unnest(list_distinct(list_transform(
    regexp_extract_all(coalesce(text, ''), '[\p{L}\p{M}\p{N}]+'), lambda w: lower(w)))) AS word
  FROM kr),
n AS (SELECT business_id, word, count(*) AS a FROM words GROUP BY ALL),
b AS (SELECT business_id, count(*) AS nb FROM kr GROUP BY ALL),
w AS (SELECT word, sum(a)::BIGINT AS nw FROM n GROUP BY ALL),
cells AS (
  SELECT business_id, word, a, t, unnest([
    {'o': a, 'r': nb, 'c': nw}, {'o': nb - a, 'r': nb, 'c': t - nw},
    {'o': nw - a, 'r': t - nb, 'c': nw}, {'o': t - nb - nw + a, 'r': t - nb, 'c': t - nw}]) AS x
  FROM n JOIN b USING (business_id) JOIN w USING (word), (SELECT count(*) AS t FROM kr)
  WHERE a * (t - nb) > (nw - a) * nb),
scored AS (
  SELECT business_id, word, a AS nr_reviews,
    round(2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / (x.r::DOUBLE * x.c / t)) ELSE 0 END), 6) AS score
  FROM cells GROUP BY business_id, word, a)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank,
  word, nr_reviews, score
FROM scored QUALIFY rank <= 10
"""
