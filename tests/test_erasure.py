"""Erasing users from a small keyed store made up for the tests."""

import pytest

from review_analytics import jobs
from review_analytics.plans import erasure, ingest
from review_analytics.sources import files
from review_analytics.sources.migration import Store
from review_analytics.tables import DATASET, LANDED_SCHEMAS
from tests.conftest import SCALES, tables_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", SCALES)
def test_erasing_the_busiest_users_matches_reference_sql(spark, scale):
    d = tables_dir(scale)
    assert_same(jobs.user_erasure(spark, d), d, erasure.USER_ERASURE_SQL)


def test_no_erased_id_is_left_and_a_second_run_changes_nothing(spark, scratch):
    rows = {
        "user": [{"user_id": "a", "friends": ["b", "c"]}, {"user_id": "b", "friends": ["a"]}, {"user_id": "c", "friends": None}, {"user_id": "A", "friends": ["c"]}],
        "review": [{"review_id": "1", "user_id": "a"}, {"review_id": "2", "user_id": "b"}, {"review_id": "3", "user_id": None}],
        "tip": [{"user_id": "a", "business_id": "x"}, {"user_id": "c", "business_id": "x"}],
        "business": [{"business_id": "x", "review_count": 2}],
        "checkin": [{"business_id": "x"}, {"business_id": "x"}],
    }
    tables = {s.name: spark.createDataFrame([r | {"seq": i} for i, r in enumerate(rows[s.name])], LANDED_SCHEMAS[s.landed]) for s in DATASET}
    ingest.load_keyed_store(tables, scratch)
    store, clean, again = Store(files.join(scratch, ingest.NAMESPACE)), Store(f"{scratch}/clean"), Store(f"{scratch}/again")

    def report(source, target):
        return {r.table_name: (r.deleted, r.changed, r.row_count) for r in erasure.erase_users(spark, source, target, ["a", "unknown"]).collect()}

    assert report(store, clean) == {"user": (1, 1, 3), "review": (1, 0, 2), "tip": (1, 0, 1), "business": (0, 0, 1), "checkin": (0, 0, 2)}
    assert {r.user_id: r.friends for r in clean.read(spark, "user").collect()} == {"b": [], "c": [], "A": ["c"]}
    assert {r.user_id for r in clean.read(spark, "review").collect()} == {"b", None}
    assert all(deleted == changed == 0 for deleted, changed, _ in report(clean, again).values())
