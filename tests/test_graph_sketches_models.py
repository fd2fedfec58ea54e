import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from review_analytics import jobs
from review_analytics.operators import graph
from review_analytics.plans import learning
from review_analytics.tables import read_landed
from tests.conftest import tables_dir


def _kept_users(d):
    return duckdb.sql(
        f"SELECT user_id, friends FROM '{d}/reviewers.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1"
    ).fetchall()


def _edges(users):
    known = {u for u, _ in users}
    return {(u, f) for u, fr in users for f in (fr or []) if f is not None and f != u and f in known}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    d = tables_dir(scale)
    users = _kept_users(d)
    parent = {u: u for u, _ in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, f in _edges(users):
        a, b = find(u), find(f)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r["user_id"]: (r["component"], r["size"]) for r in jobs.friend_graph_components(spark, d).collect()}
    assert got == want


def test_components_of_small_graph(spark):
    # A made-up graph: a singleton, a three-node component and a self-loop.
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "user_id string")
    edges = spark.createDataFrame([("b", "c"), ("d", "c"), ("e", "e")], "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 1), "b": ("b", 3), "c": ("b", 3), "d": ("b", 3), "e": ("e", 1)}


def test_components_of_a_long_chain(spark):
    # A made-up path of 400 nodes whose ids do not follow the path.
    import random

    ids = [f"n{i:04d}" for i in range(400)]
    random.Random(2).shuffle(ids)
    nodes = spark.createDataFrame([(i,) for i in ids], "user_id string")
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src string, dst string")
    got = graph.connected_components(nodes, edges).collect()
    assert {r["component"] for r in got} == {"n0000"}
    assert {r["size"] for r in got} == {400}


def test_a_round_of_components_reads_its_edges_few_times(spark):
    # Made-up edges; a round's plan stays in the session's memory, so it must be small.
    edges = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "high int, low int")
    after = graph._small_star(graph._large_star(edges))
    assert after._jdf.queryExecution().optimizedPlan().collectLeaves().size() <= 6
    assert {tuple(r) for r in after.collect()} == {(2, 1), (3, 1), (4, 2)}
    assert not graph._are_stars(edges) and graph._are_stars(edges.where("high = 2"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pagerank_matches_power_iteration(spark, scale):
    d = tables_dir(scale)
    users = _kept_users(d)
    ids = sorted(u for u, _ in users)
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    out = {}
    for u, f in _edges(users):
        out.setdefault(u, []).append(f)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.zeros(n)
        dangling = sum(rank[index[u]] for u in ids if u not in out)
        for u, fs in out.items():
            share = rank[index[u]] / len(fs)
            for f in fs:
                new[index[f]] += share
        new = 0.15 / n + 0.85 * (new + dangling / n)
        if np.max(np.abs(new - rank) / new) < 1e-12:
            rank = new
            break
        rank = new
    got = {r["user_id"]: r["rank"] for r in jobs.friend_rank(spark, d).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for u in ids:
        assert abs(got[u] - rank[index[u]]) / rank[index[u]] < 1e-3


def _exact(d, sql):
    return duckdb.sql(sql.replace("{d}", d)).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_estimates_are_within_bounds(spark, scale):
    d = tables_dir(scale)
    exact = _exact(d, "SELECT count(*) FROM (SELECT DISTINCT city FROM '{d}/businesses.parquet')")[0][0]
    approx = jobs.approx_city_count(spark, d).first()[0]
    assert abs(approx - exact) <= 0.05 * exact

    per_city = dict(
        (c, n)
        for c, n in _exact(
            d,
            "SELECT b.city, count(DISTINCT r.user_id) FROM '{d}/reviews.parquet' r "
            "JOIN '{d}/businesses.parquet' b ON r.business_id = b.business_id GROUP BY b.city",
        )
    )
    got = {r["city"]: r["approx_reviewers"] for r in jobs.approx_distinct_reviewers_per_city(spark, d).collect()}
    assert set(got) == set(per_city)
    for city, n in per_city.items():
        assert abs(got[city] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_businesses_and_percentiles(spark, scale):
    d = tables_dir(scale)
    kept = (
        "(SELECT * FROM '{d}/reviews.parquet' QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1)"
    )
    counts = _exact(d, f"SELECT business_id, count(*) AS n FROM {kept} GROUP BY business_id ORDER BY n DESC")
    got = jobs.approx_top_businesses_by_reviews(spark, d).collect()
    assert len(got) == min(10, len(counts))
    true = dict(counts)
    tenth = counts[min(10, len(counts)) - 1][1]
    listed = {r["business_id"] for r in got}
    for b, n in counts:
        if n > 1.02 * tenth:
            assert b in listed
    for r in got:
        assert abs(r["approx_reviews"] - true[r["business_id"]]) <= 0.01 * true[r["business_id"]]
    assert [r["approx_reviews"] for r in got] == sorted((r["approx_reviews"] for r in got), reverse=True)

    means = [
        m for (m,) in _exact(d, f"SELECT avg(stars) FROM {kept} GROUP BY user_id HAVING count(stars) > 5")
    ]
    got = {r["percentile"]: r["value"] for r in jobs.approx_user_rating_percentiles(spark, d).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, v in got.items():
        assert any(math.isclose(v, m) for m in means)
        at_or_below = sum(m <= v + 1e-12 for m in means) / len(means)
        below = sum(m < v - 1e-12 for m in means) / len(means)
        assert below - 0.01 <= p <= at_or_below + 0.01


def _holdout_accuracy(scored):
    holdout = scored.where((F.col("split") == "holdout") & F.col("stars").isNotNull())
    n = holdout.count()
    accuracy = holdout.where(F.col("stars") == F.col("predicted_stars")).count() / n
    majority = holdout.groupBy("stars").count().agg(F.max("count")).first()[0] / n
    return accuracy, majority


def test_star_model_learns_a_real_signal(spark):
    # Made-up reviews whose wording decides the stars, with filler words.
    import random

    rng = random.Random(5)
    words = {1: "awful", 2: "poor", 3: "okay", 4: "nice", 5: "superb"}
    filler = ["food", "table", "menu", "coffee", "wait", "room", "staff"]
    rows = []
    for i in range(3000):
        stars = rng.randint(1, 5)
        text = " ".join(rng.sample(filler, 4) + [words[stars]] * rng.randint(1, 3))
        rows.append((f"r{i}", stars, text, i))
    reviews = spark.createDataFrame(rows, "review_id string, stars bigint, text string, seq bigint")
    accuracy, majority = _holdout_accuracy(learning.review_stars_from_text(reviews))
    assert accuracy > 0.95 > majority


def test_star_model_on_reviews_is_no_worse_than_a_constant(spark):
    d = tables_dir("sf0.01")
    scored = learning.review_stars_from_text(read_landed(spark, d, "reviews"))
    kept = duckdb.sql(f"SELECT count(DISTINCT review_id) FROM '{d}/reviews.parquet'").fetchall()[0][0]
    assert scored.count() == kept
    accuracy, majority = _holdout_accuracy(scored)
    # The review texts carry little star signal, so the bar is the
    # majority-class rate, with a small margin for the validation split.
    assert accuracy >= majority - 0.03


def _rmse(predicted):
    mean = predicted["stars"].mean()
    rmse = float(np.sqrt(((predicted["prediction"] - predicted["stars"]) ** 2).mean()))
    baseline = float(np.sqrt(((predicted["stars"] - mean) ** 2).mean()))
    return rmse, baseline


def test_matrix_factorization_learns_low_rank_ratings(spark):
    # Made-up ratings from two user tastes and two business kinds.
    import random

    rng = random.Random(3)
    reviews, users, businesses = [], [(f"u{i}", i) for i in range(120)], [(f"b{j}", j) for j in range(60)]
    for i in range(120):
        for j in rng.sample(range(60), 30):
            stars = 5 if (i % 2) == (j % 2) else 1
            reviews.append((f"r{i}-{j}", f"u{i}", f"b{j}", stars, len(reviews)))
    predicted = learning.rating_matrix_factorization(
        spark.createDataFrame(reviews, "review_id string, user_id string, business_id string, stars bigint, seq bigint"),
        spark.createDataFrame(businesses, "business_id string, seq bigint"),
        spark.createDataFrame(users, "user_id string, seq bigint"),
        reg_params=(0.05,),
        bias_shrinkage=5.0,
    ).toPandas()
    rmse, baseline = _rmse(predicted)
    assert len(predicted) > 500
    assert rmse < 0.5 * baseline


def test_matrix_factorization_on_reviews_is_no_worse_than_the_mean(spark):
    d = tables_dir("sf0.01")
    tables = [read_landed(spark, d, name) for name in ("reviews", "businesses", "reviewers")]
    predicted = learning.rating_matrix_factorization(*tables).toPandas()
    assert len(predicted) > 0
    rmse, baseline = _rmse(predicted)
    # Stars in these tables barely depend on user or business, so the bar is
    # the global mean, with a small margin for shrinkage that is not exact.
    assert rmse < baseline * 1.03


def test_both_models_beat_the_constants_on_rated_reviews(spark):
    d = tables_dir("sf0.01")
    scored = jobs.review_stars_from_text(spark, d)
    assert scored.count() == duckdb.sql(f"SELECT count(DISTINCT review_id) FROM '{d}/rated_reviews.parquet'").fetchall()[0][0]
    accuracy, majority = _holdout_accuracy(scored)
    assert accuracy > majority + 0.05
    rmse, baseline = _rmse(jobs.rating_matrix_factorization(spark, d).toPandas())
    assert rmse < 0.8 * baseline
