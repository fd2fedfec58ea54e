import pytest

from review_analytics import jobs
from review_analytics.plans import city_questions as cq
from tests.conftest import SCALES, tables_dir
from tests.oracle import assert_same

CASES = [
    (jobs.city_count, cq.CITY_COUNT_SQL, False),
    (jobs.businesses_per_city, cq.BUSINESSES_PER_CITY_SQL, False),
    (jobs.max_businesses_per_city, cq.MAX_BUSINESSES_PER_CITY_SQL, False),
    (jobs.top_cities, cq.TOP_CITIES_SQL, True),
    (jobs.busiest_city, cq.BUSIEST_CITY_SQL, True),
    (jobs.join_business_reviews, cq.JOIN_BUSINESS_REVIEWS_SQL, False),
    (jobs.join_review_users, cq.JOIN_REVIEW_USERS_SQL, False),
    (jobs.user_rating_stats, cq.USER_RATING_STATS_SQL, False),
    (jobs.filter_equals, cq.FILTER_EQUALS_SQL, False),
    (jobs.project_columns, cq.PROJECT_COLUMNS_SQL, False),
    (jobs.filter_having, cq.FILTER_HAVING_SQL, False),
    (jobs.top_reviewers_in_busiest_city, cq.TOP_REVIEWERS_IN_BUSIEST_CITY_SQL, True),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, ordered):
    d = tables_dir(scale)
    assert_same(job(spark, d), d, sql, ordered)


def _edge_tables(spark, extra_null_city=0, no_businesses=False):
    # Made-up businesses, users and reviews covering the edge cases of the questions.
    business = [("b1", "Alpha"), ("b2", "Alpha"), ("b3", "Beta"), ("b4", "Beta"), ("b5", None), ("b6", "alpha")]
    business += [(f"bn{i}", None) for i in range(extra_null_city)]
    if no_businesses:
        business = []
    users = [("u1", "Ann"), ("u2", "Ann"), ("u3", "Bo"), ("u4", None), ("u5", "Cy")]
    plan = [
        ("u1", "b1", [5, 5, 5]),
        ("u1", "b2", [4, 4, 4]),
        ("u1", "b3", [1]),
        ("u2", "b1", [5, 5, 5, 5, 5]),
        ("u3", "b1", [5, 5, 5, 5, 5, None]),
        ("u4", "b2", [5, 5, 5, 5, 4, 4, 4, 4]),
        ("u5", "b1", [3, 3, 3, 3, 3, 3]),
        ("u5", "b9", [5]),
        ("u9", "b1", [5, 5, 5, 5, 5, 5]),
    ]
    reviews = []
    for u, b, stars in plan:
        for s in stars:
            reviews.append((f"r{len(reviews)}", u, b, s, len(reviews)))
    b = spark.createDataFrame(business, "business_id string, city string")
    r = spark.createDataFrame(reviews, "review_id string, user_id string, business_id string, stars bigint, seq bigint")
    u = spark.createDataFrame(users, "user_id string, name string")
    return b, r, u


def test_four_questions_on_edge_cases(spark):
    b, r, u = _edge_tables(spark)
    assert cq.city_count(b).first()[0] == 4
    assert [tuple(x) for x in cq.top_cities(b).collect()] == [("Alpha", 2), ("Beta", 2), ("alpha", 1), (None, 1)]
    assert [tuple(x) for x in cq.busiest_city(b).collect()] == [("Alpha", 2)]
    got = [tuple(x) for x in cq.top_reviewers_in_busiest_city(b, r, u).collect()]
    assert got == [("u4", None, 4.5, 8), ("u1", "Ann", 4.5, 6), ("u5", "Cy", 3.0, 6)]


def test_null_busiest_city_gives_no_reviewers(spark):
    b, r, u = _edge_tables(spark, extra_null_city=2)
    assert [tuple(x) for x in cq.busiest_city(b).collect()] == [(None, 3)]
    assert cq.top_reviewers_in_busiest_city(b, r, u).count() == 0
    assert cq.join_business_reviews(b, r).count() == 0


def test_no_businesses(spark):
    b, r, u = _edge_tables(spark, no_businesses=True)
    assert cq.city_count(b).first()[0] == 0
    assert cq.max_businesses_per_city(b).first()[0] is None
    assert cq.top_cities(b).count() == 0
    assert cq.busiest_city(b).count() == 0
    assert cq.top_reviewers_in_busiest_city(b, r, u).count() == 0


def test_flagship_plan_is_top_k_without_python_or_cartesian(spark):
    d = tables_dir("sf0.001")
    plan = jobs.top_reviewers_in_busiest_city(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "Python" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    d = tables_dir("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = [tuple(x) for x in jobs.top_reviewers_in_busiest_city(spark, d).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = [tuple(x) for x in jobs.top_reviewers_in_busiest_city(spark, d).collect()]
    assert a == b


def test_cluster_settings_scale_partitions():
    from review_analytics.session import cluster_settings

    small = cluster_settings(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = cluster_settings(100 * (1 << 40), 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
