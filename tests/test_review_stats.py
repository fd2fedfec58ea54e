import pytest

from review_analytics import jobs
from review_analytics.operators import history
from review_analytics.plans import competitors, keywords
from review_analytics.plans import review_stats as rs
from tests.conftest import SCALES, tables_dir
from tests.oracle import assert_same

CASES = [
    (jobs.keyed_businesses_per_city, rs.KEYED_BUSINESSES_PER_CITY_SQL, False),
    (jobs.keyed_report, rs.KEYED_REPORT_SQL, True),
    (jobs.top_reviewers_per_city, rs.TOP_REVIEWERS_PER_CITY_SQL, False),
    (jobs.city_rating_summary, rs.CITY_RATING_SUMMARY_SQL, False),
    (jobs.business_review_stats, rs.BUSINESS_REVIEW_STATS_SQL, False),
    (jobs.top_cities_by_reviews, rs.TOP_CITIES_BY_REVIEWS_SQL, True),
    (jobs.reviews_per_month, rs.REVIEWS_PER_MONTH_SQL, False),
    (jobs.tips_per_business, rs.TIPS_PER_BUSINESS_SQL, False),
    (jobs.checkin_rows_per_business, rs.CHECKIN_ROWS_PER_BUSINESS_SQL, False),
    (jobs.checkins_by_hour, rs.CHECKINS_BY_HOUR_SQL, False),
    (jobs.reviewer_activity, rs.REVIEWER_ACTIVITY_SQL, False),
    (jobs.review_star_join, rs.REVIEW_STAR_JOIN_SQL, False),
    (jobs.city_star_histogram, rs.CITY_STAR_HISTOGRAM_SQL, False),
    (jobs.city_guide, rs.CITY_GUIDE_SQL, False),
    (jobs.stated_ratings_audit, rs.STATED_RATINGS_AUDIT_SQL, False),
    (jobs.business_history, history.BUSINESS_HISTORY_SQL, False),
    (jobs.reviewer_retention, rs.REVIEWER_RETENTION_SQL, False),
    (jobs.business_keywords, keywords.BUSINESS_KEYWORDS_SQL, False),
    (jobs.nearest_competitor, competitors.NEAREST_COMPETITOR_SQL, False),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    d = tables_dir(scale)
    assert_same(job(spark, d), d, sql, ordered)


@pytest.mark.parametrize(
    "job",
    [jobs.top_reviewers_in_busiest_city, jobs.keyed_report, jobs.review_star_join, jobs.city_rating_summary,
     jobs.top_reviewers_per_city, jobs.reviewer_activity],
    ids=lambda j: j.__name__,
)
def test_plans_prune_columns_and_avoid_pair_joins(spark, job):
    d = tables_dir("sf0.001")
    plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Review text is never needed by these questions, so no scan may read it.
    assert "text:string" not in plan
    assert "ReadSchema" in plan or "FileScan" in plan or "Scan parquet" in plan
