import os
import re

import pytest
from pyspark.sql import functions as F

from review_analytics import jobs
from review_analytics.operators import keys, quality
from review_analytics.sources import files
from review_analytics.sources import json_store as js
from review_analytics.sources import keyed_store as ks
from tests.conftest import SCALES, tables_dir
from tests.oracle import assert_same, duck

CASES = [
    (jobs.primary_key_dedup, keys.PRIMARY_KEY_DEDUP_SQL),
    (jobs.tip_key_dedup, keys.TIP_KEY_DEDUP_SQL),
    (jobs.array_to_set, keys.ARRAY_TO_SET_SQL),
    (jobs.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    (jobs.orphan_reviews, quality.ORPHAN_REVIEWS_SQL),
    (jobs.dangling_references, quality.DANGLING_REFERENCES_SQL),
    (jobs.city_spelling_variants, quality.CITY_SPELLING_VARIANTS_SQL),
    (jobs.late_reviews, quality.LATE_REVIEWS_SQL),
    (jobs.keyed_store_losses, quality.KEYED_STORE_LOSSES_SQL),
    (jobs.keyed_table_scan, keys.ARRAY_TO_SET_SQL.replace("FROM businesses", "FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1")),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = tables_dir(scale)
    assert_same(job(spark, d), d, sql)


def test_dedup_is_idempotent_and_partition_independent(spark):
    d = tables_dir("odd")
    reviews = spark.read.parquet(os.path.join(d, "reviews.parquet"))
    once = keys.latest_per_key(reviews, ["review_id"])
    twice = keys.latest_per_key(once.repartition(3), ["review_id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_array_to_set_edge_cases(spark):
    # Made-up arrays with repeats, NULLs, case and trailing-space variants.
    df = spark.createDataFrame([(["b", "a", None, "b", "B", "Food", "Food "],), ([],), (None,)], "a array<string>")
    got = [r[0] for r in keys.array_columns_to_sets(df).collect()]
    assert got == [["B", "Food", "Food ", "a", "b"], [], []]


UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_surrogate_keys_are_unique_v4_and_stable(spark):
    d = tables_dir("odd")
    stored = jobs.surrogate_key(spark, d)
    first = stored.collect()
    assert len(first) == spark.read.parquet(os.path.join(d, "checkins.parquet")).count()
    assert len({r["key_uuid"] for r in first}) == len(first)
    assert all(UUID.match(r["key_uuid"]) for r in first)
    assert sorted(r["key_uuid"] for r in stored.collect()) == sorted(r["key_uuid"] for r in first)


def test_checkin_keyed_load_keeps_rows_and_sets(spark):
    d = tables_dir("odd")
    got = jobs.checkin_keyed_load(spark, d)
    want = duck(d, "SELECT business_id, coalesce(list_sort(list_distinct(time)), []) AS time, type, seq FROM checkins")
    assert got.count() == len(want)
    assert got.select("key_uuid").distinct().count() == len(want)
    got_rows = sorted((r["business_id"], tuple(r["time"]), r["seq"]) for r in got.collect())
    want_rows = sorted((r["business_id"], tuple(r["time"]), r["seq"]) for r in want.to_dict("records"))
    assert got_rows == want_rows


def test_keyed_write_rules(spark, scratch):
    # Made-up users: a repeated key, a NULL key, and a boolean column.
    users = spark.createDataFrame(
        [("u1", "a", ["x", None, "x"], 1), ("u1", "b", None, 2), ("u2", "c", [], 1)],
        "user_id string, name string, friends array<string>, seq bigint",
    )
    assert ks.write_keyed_table(users, scratch, "ns", "user", ["user_id"]) == "written"
    stored = {r["user_id"]: (r["name"], r["friends"]) for r in ks.read_keyed_table(spark, scratch, "ns", "user").collect()}
    assert stored == {"u1": ("b", []), "u2": ("c", [])}
    other = users.withColumn("name", F.lit("changed"))
    assert ks.write_keyed_table(other, scratch, "ns", "user", ["user_id"]) == "skipped"
    assert {r["name"] for r in ks.read_keyed_table(spark, scratch, "ns", "user").collect()} == {"b", "c"}

    null_key = spark.createDataFrame([(None, "x", 1)], "user_id string, name string, seq bigint")
    with pytest.raises(Exception, match="user_id"):
        ks.write_keyed_table(null_key, scratch, "ns", "nullkey", ["user_id"])
    assert not files.exists(ks.table_path(scratch, "ns", "nullkey"))

    boolean = spark.createDataFrame([("u1", True, 1)], "user_id string, verified boolean, seq bigint")
    with pytest.raises(ks.UnsupportedTypeError, match="verified"):
        ks.write_keyed_table(boolean, scratch, "ns", "strict", ["user_id"])
    assert not files.exists(ks.table_path(scratch, "ns", "strict"))
    with pytest.raises(ks.MissingTableError):
        ks.read_keyed_table(spark, scratch, "ns", "absent")


def test_failed_write_can_be_done_again(spark, scratch):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "user_id string, seq bigint")
    with pytest.raises(Exception, match="NULL value in key column user_id"):
        ks.write_keyed_table(rows, scratch, "ns", "people", ["user_id"])
    with pytest.raises(ks.MissingTableError):
        ks.read_keyed_table(spark, scratch, "ns", "people")
    assert ks.write_keyed_table(rows.dropna(), scratch, "ns", "people", ["user_id"]) == "written"
    assert [tuple(r) for r in ks.read_keyed_table(spark, scratch, "ns", "people").collect()] == [("a", 1)]


def test_rows_go_through_a_connector_as_a_keyed_table_holds_them(spark, scratch):
    rows = spark.createDataFrame(
        [("a", ["x", "x", None], 1), ("a", ["z", "y"], 2), ("b", None, 1)], "user_id string, friends array<string>, seq bigint"
    )
    # A file format stands for a database's connector here.
    ks.save_through_connector(rows, "orc", {"path": files.join(scratch, "table")}, ["user_id"], drop=["seq"])
    got = spark.read.format("orc").load(files.join(scratch, "table")).collect()
    assert sorted((r["user_id"], r["friends"]) for r in got) == [("a", ["y", "z"]), ("b", [])]
    with pytest.raises(ks.UnsupportedTypeError):
        ks.save_through_connector(rows.withColumn("ok", F.lit(True)), "orc", {"path": files.join(scratch, "no")}, ["user_id"])


def test_json_write_if_absent_rules(spark, scratch):
    d = tables_dir("sf0.001")
    reviews = spark.read.parquet(os.path.join(d, "reviews.parquet"))
    path = files.join(scratch, "review")
    assert js.write_json_if_absent(reviews, path) == "written"
    back = js.read_json_table(spark, path, reviews.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, reviews.collect()))
    assert js.write_json_if_absent(reviews.limit(3), path) == "skipped"
    assert js.read_json_table(spark, path, reviews.schema).count() == reviews.count()
    os.remove(os.path.join(path, files.MANIFEST))
    with pytest.raises(files.IncompleteTargetError):
        js.write_json_if_absent(reviews, path)


def test_dataset_load_fails_on_missing_table(spark, scratch):
    d = tables_dir("sf0.001")
    tables = {n: spark.read.parquet(os.path.join(d, f"{l}.parquet")) for n, l in
              [("business", "businesses"), ("review", "reviews"), ("user", "reviewers"), ("tip", "tips")]}
    js.copy_dataset_to_json(spark, tables, scratch)
    with pytest.raises(ks.MissingTableError, match="checkin"):
        js.load_dataset(spark, "json", scratch)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dataset_load_and_copy_count_every_row(spark, scale):
    d = tables_dir(scale)
    want = {n: int(duck(d, f"SELECT count(*) AS n FROM {l}")["n"][0]) for n, l in
            [("business", "businesses"), ("review", "reviews"), ("user", "reviewers"), ("tip", "tips"), ("checkin", "checkins")]}
    assert {r["table_name"]: r["row_count"] for r in jobs.dataset_load(spark, d).collect()} == want
    copy = jobs.json_dataset_copy(spark, d).collect()
    assert {r["table_name"]: r["row_count"] for r in copy} == want
    assert {r["status"] for r in copy} == {"written"}


def test_array_to_set_is_idempotent(spark):
    d = tables_dir("odd")
    businesses = spark.read.parquet(os.path.join(d, "businesses.parquet"))
    once = keys.array_columns_to_sets(businesses)
    twice = keys.array_columns_to_sets(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_json_and_keyed_stores_answer_alike_when_keys_are_unique(spark, scratch):
    from review_analytics.plans import city_questions as cq
    from review_analytics.tables import DATASET

    d = tables_dir("odd")
    unique = {}
    for spec in DATASET:
        df = spark.read.parquet(os.path.join(d, f"{spec.landed}.parquet"))
        unique[spec.name] = keys.latest_per_key(df, spec.key) if spec.key_is_unique else df
    json_root, keyed_root = files.join(scratch, "json"), files.join(scratch, "keyed")
    js.copy_dataset_to_json(spark, unique, json_root)
    for spec in DATASET:
        ks.write_keyed_table(unique[spec.name], keyed_root, "ns", spec.name, spec.key, key_is_unique=spec.key_is_unique)
    schemas = {name: df.schema for name, df in unique.items()}
    from_json = js.load_dataset(spark, "json", json_root, schemas=schemas)
    from_keyed = js.load_dataset(spark, "keyed", keyed_root, namespace="ns")

    def answer(t):
        return [tuple(r) for r in cq.top_reviewers_in_busiest_city(t["business"], t["review"], t["user"]).collect()]

    assert answer(from_json) == answer(from_keyed)
    assert cq.city_count(from_json["business"]).first()[0] == cq.city_count(from_keyed["business"]).first()[0]


def test_keyed_write_without_order_is_deterministic(spark, scratch):
    # Made-up rows sharing a key with different values.
    rows = spark.createDataFrame([("k", "a"), ("k", "c"), ("k", "b")], "id string, v string")
    ks.write_keyed_table(rows.repartition(3), scratch, "ns", "t1", ["id"], order=None)
    ks.write_keyed_table(rows.coalesce(1), scratch, "ns", "t2", ["id"], order=None)
    first = ks.read_keyed_table(spark, scratch, "ns", "t1").collect()
    second = ks.read_keyed_table(spark, scratch, "ns", "t2").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second] == [("k", "c")]


def test_latest_per_key_matches_python_on_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up rows: few keys so they collide, seq ties, NULL values.
    rows = st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3), st.one_of(st.none(), st.text(max_size=3))),
        max_size=25,
    )

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows)
    def check(data):
        df = spark.createDataFrame(data, "k string, seq bigint, v string").repartition(3)
        got = {r["k"]: (r["seq"], r["v"]) for r in keys.latest_per_key(df, ["k"]).collect()}
        want = {}
        for k, seq, v in data:
            # Largest seq wins; among equal seq the larger value, NULL smallest.
            candidate = (seq, v)
            best = want.get(k)
            if best is None or (candidate[0], candidate[1] is not None, candidate[1] or "") > (
                best[0], best[1] is not None, best[1] or ""
            ):
                want[k] = candidate
        assert got == want

    check()


def test_top_k_per_group_matches_python_on_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from review_analytics.operators.topk import top_k_per_group

    # Made-up scores in a few groups, one group much larger than the rest.
    rows = st.lists(
        st.tuples(st.sampled_from(["big", "big", "big", "x", "y"]), st.integers(0, 5), st.integers(0, 10_000)),
        max_size=60,
        unique_by=lambda r: r[2],
    )

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows)
    def check(data):
        df = spark.createDataFrame(data, "g string, score bigint, id bigint")
        order = [F.col("score").desc(), F.col("id").asc()]
        got = {(r["g"], r["rank"], r["id"]) for r in top_k_per_group(df, ["g"], order, 3, spread_by=["id"], buckets=4).collect()}
        want = set()
        for g in {r[0] for r in data}:
            ranked = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
            want |= {(g, i + 1, r[2]) for i, r in enumerate(ranked)}
        assert got == want

    check()


def test_sets_match_python_on_random_arrays(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up arrays mixing repeats, NULLs, case, spaces and non-ASCII text.
    arrays = st.lists(
        st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "é", "é", "z", ""])), max_size=6)),
        max_size=10,
    )

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(arrays)
    def check(data):
        df = spark.createDataFrame([(i, a) for i, a in enumerate(data)], "i int, a array<string>")
        got = {r["i"]: r["a"] for r in keys.array_columns_to_sets(df).collect()}
        want = {
            i: sorted({x for x in (a or []) if x is not None}, key=lambda s: s.encode("utf-8")) for i, a in enumerate(data)
        }
        assert got == want

    check()
