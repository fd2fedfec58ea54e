"""Copies of a store, versions of a record, and key handling that leaves unique rows alone; all rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from review_analytics import jobs
from review_analytics.operators import history, keys
from review_analytics.plans import ingest
from review_analytics.sources import files, migration
from review_analytics.sources import keyed_store as ks
from review_analytics.tables import DATASET, read_landed
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    ingest.load_keyed_store({s.name: read_landed(spark, tables_dir("odd"), s.landed) for s in DATASET}, root)
    return migration.Store(files.join(root, ingest.NAMESPACE))


@pytest.mark.parametrize("file_format, options", [("orc", {"compression": "zlib"}), ("json", {"compression": "gzip"})])
def test_a_store_moves_whole_and_only_once(spark, store, scratch, file_format, options):
    target = migration.Store(scratch, file_format, options)
    first = {r.table_name: (r.status, r.row_count) for r in migration.migrate(spark, store, target).collect()}
    assert first == {s.name: ("written", store.read(spark, s.name).count()) for s in DATASET}
    assert {r.status for r in migration.migrate(spark, store, target).collect()} == {"skipped"}
    ids = [sorted(r[0] for r in s.read(spark, "checkin").select("key_uuid").collect()) for s in (store, target)]
    assert ids[0] == ids[1]


def test_a_different_or_incomplete_target_fails(spark, store, scratch):
    changed = store.read(spark, "tip").withColumn("likes", F.when(F.col("likes") == 0, 1).otherwise(F.col("likes")))
    target = migration.Store(files.join(scratch, "a"))
    ks.write_once(changed, target.path("tip"), "parquet")
    with pytest.raises(migration.DifferentCopyError, match="tip"):
        migration.migrate(spark, store, target)
    # What a killed write leaves behind.
    target = migration.Store(files.join(scratch, "b"))
    os.makedirs(files.join(target.path("user"), "data-0"))
    with pytest.raises(files.IncompleteTargetError, match="user"):
        migration.migrate(spark, store, target)
    assert os.listdir(target.folder) == ["user"]
    with pytest.raises(ks.MissingTableError, match="business"):
        migration.migrate(spark, migration.Store(files.join(scratch, "none")), target)


def test_digest_tells_rows_apart_but_not_their_order(spark):
    schema = "a string, b string, c array<string>"
    rows = [("x", None, ["p", "q"]), (None, "x", None), ("x", None, ["p", None])]
    own = migration.digest(spark.createDataFrame(rows, schema)).first()
    same = [("x", None, [None, "p"]), ("x", None, ["q", "p"]), (None, "x", [])]
    assert migration.digest(spark.createDataFrame(same, schema)).first() == own
    for i, other in enumerate([(None, "x", ["p", "q"]), ("x", None, None), ("x", None, ["p"])]):
        assert migration.digest(spark.createDataFrame(rows[:i] + [other] + rows[i + 1 :], schema)).first() != own


def test_a_cut_off_manifest_is_no_complete_table(spark, scratch):
    path = files.join(scratch, "t")
    assert ks.write_parquet_once(spark.range(3), path) == "written"
    with open(files.join(path, files.MANIFEST), "w") as out:
        out.write('{"folder": "da')
    with pytest.raises(files.IncompleteTargetError):
        ks.read_stored(spark, path)


def test_versions_open_on_any_change_and_on_a_return(spark):
    rows = [
        ("a", "x", [1, None], 1), ("a", "x", [1, None], 1), ("a", "x", [1, None], 3), ("a", None, [1, None], 4),
        ("a", None, [1, None], 5), ("a", None, [None, 1], 6), ("a", "x", [1, None], 9), ("b", None, None, 2), ("b", None, None, 7),
    ]
    got = history.version_spans(spark.createDataFrame(rows, "id string, v string, l array<int>, seq bigint"), ["id"])
    assert sorted(tuple(r) for r in got.select("id", "version", "valid_from", "valid_to").collect()) == [
        ("a", 1, 1, 4), ("a", 2, 4, 6), ("a", 3, 6, 9), ("a", 4, 9, None), ("b", 1, 2, None),
    ]


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_unique_rows_pass_through_key_handling(spark, monkeypatch, limit):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", limit)
    rows = [("a", None, 1, "t"), ("a", None, 2, "u"), (None, None, 1, "v"), (None, None, 1, "v"), ("b", "x", 1, "w"), ("a", "x", 1, None)]
    df = spark.createDataFrame(rows, "k string, l string, seq bigint, text string")
    got = keys.latest_rows(df, ["k", "l"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, keys.latest_per_key(df, ["k", "l"]).collect()), key=str)
    if limit:
        unique = got._jdf.queryExecution().optimizedPlan().children().head()
        assert "Aggregate" not in unique.toString() and "Sort" not in unique.toString()


def test_report_lines_hold_the_four_answers(spark):
    d = tables_dir("sf0.01")
    rows = jobs.stored_report(spark, d).collect()
    own = {q: sorted((r for r in rows if r.question == q), key=lambda r: r["rank"]) for q in {r.question for r in rows}}
    top = jobs.keyed_report(spark, d).collect()
    assert [(r.user_id, r.name, r.avg_rating, r.nr) for r in own["top_reviewers"]] == [tuple(r) for r in top]
    assert len(own["top_cities"]) == 10 and own["busiest_city"][0].city == own["top_cities"][0].city == own["top_reviewers"][0].city
    assert own["city_count"][0].nr == jobs.city_count(spark, d).first()[0]
