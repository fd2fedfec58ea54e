"""Nearest competitors and keywords on rows made up for the tests."""

import math
import random

import pytest

from review_analytics.plans import competitors, keywords

BUSINESS = "business_id string, is_open bigint, latitude double, longitude double, categories array<string>, seq bigint"
REVIEW = "review_id string, business_id string, text string, seq bigint"


def nearest(spark, rows):
    table = spark.createDataFrame([(i, o, lat, lon, c, seq) for seq, (i, o, lat, lon, c) in enumerate(rows)], BUSINESS)
    return {r.business_id: (r.competitor_id, r.distance_m) for r in competitors.nearest_competitor(table).collect()}


def metres(a, b):
    (p, x), (q, y) = [(math.radians(r[2]), math.radians(r[3])) for r in (a, b)]
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(1.0, half))))


def by_hand(rows):
    found = {}
    for a in rows:
        others = [(metres(a, b), b[0]) for b in rows if a[0] != b[0] and set(a[4]) & set(b[4])]
        if others:
            found[a[0]] = min(others)[::-1]
    return found


def test_nearest_competitor_equals_comparing_all_pairs(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        # Tight clusters of all widths, the poles, the 180th meridian, and lone places.
        lat, lon = rnd.choice([(0.0, 0.0), (89.9999, 10.0), (-33.0, 179.9999), (-33.0, -179.9999), (48.1, 11.5), (rnd.uniform(-90, 90), rnd.uniform(-180, 180))])
        width = 10.0 ** rnd.randint(-7, 0)
        lat, lon = max(-90.0, min(90.0, lat + rnd.uniform(-width, width))), lon + rnd.uniform(-width, width)
        rows.append((f"b{i}", 1, lat, lon, rnd.sample(["a", "b", "c", "d"], rnd.randint(0, 2))))
    assert nearest(spark, rows) == by_hand(rows)


def test_businesses_at_one_place_compete_at_no_distance(spark):
    rows = [(i, 1, 10.0, 20.0, ["x"]) for i in "cab"] + [("0", 1, 10.000001, 20.0, ["x", "x"])]
    assert nearest(spark, rows) == {"0": ("a", 0), "a": ("0", 0), "b": ("0", 0), "c": ("0", 0)}


def test_only_open_businesses_with_place_and_category_compete(spark):
    rows = [
        ("a", 1, 1.0, 1.0, ["x", None]), ("b", 0, 1.0, 1.0, ["x"]), ("c", 1, None, 1.0, ["x"]), ("d", 1, 1.0, 1.0, [None]),
        ("e", 1, 1.0, 1.0, None), ("f", 1, 1.0, 1.0, ["X"]), ("g", 1, 1.0, 1.0, ["x"]), ("g", 1, -1.0, -179.0, ["x"]),
    ]
    found = nearest(spark, rows)
    assert {k: v[0] for k, v in found.items()} == {"a": "g", "g": "a"} and found["a"][1] == pytest.approx(math.pi * 6_371_000, abs=2)
    assert nearest(spark, rows[:1]) == {} and nearest(spark, []) == {}


def test_keywords_of_small_tables(spark):
    def words(rows):
        table = spark.createDataFrame([(str(i), b, t, i) for i, (b, t) in enumerate(rows)], REVIEW)
        return {(r.business_id, r["rank"]): (r.word, r.nr_reviews, r.score) for r in keywords.business_keywords(table).collect()}

    assert words([]) == {} and words([("a", "only one business")]) == {}
    # Two of two reviews here have the word and none of the two others: 2 * 4 * ln 2.
    found = words([("a", "ÉCLAIR, éclair!"), ("a", "éclair the"), ("b", "the"), ("b", None)])
    assert found[("a", 1)] == ("éclair", 2, 5.545177) and ("a", 2) not in found and ("b", 1) not in found


def test_keyword_counts_stay_where_they_are_to_meet_their_totals(spark, monkeypatch):
    rows = [(f"r{i}", f"b{i % 3}", f"good place{i % 3} w{i % 5}", i) for i in range(60)]
    reviews = spark.createDataFrame(rows, "review_id string, business_id string, text string, seq bigint")

    def found():
        result = keywords.business_keywords(reviews)
        return "SortMergeJoin" in result._jdf.queryExecution().executedPlan().toString(), sorted(result.collect())

    moved, expected = found()
    assert not moved and {(r.business_id, r.word) for r in expected if r.rank == 1} == {(f"b{i}", f"place{i}") for i in range(3)}
    monkeypatch.setattr(keywords, "BROADCAST_KEYS", -1)
    assert found()[1] == expected
