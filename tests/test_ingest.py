import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from review_analytics import jobs
from review_analytics.plans import ingest
from review_analytics.sources import files
from review_analytics.sources import json_store as js
from review_analytics.sources import keyed_store as ks
from tests import reference_ingest as ref
from tests.conftest import SCALES, tables_dir


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_archive_ingest_counts_match_brute_force(spark, scale):
    d = tables_dir(scale)
    lines, distinct = ref.archive_table_counts(d)
    want = {t: (lines[t] if t == "checkin" else distinct[t]) for t in lines}
    report = jobs.archive_ingest(spark, d)
    assert _as_dict(report, "table_name", "row_count") == want
    assert set(_as_dict(report, "table_name", "status").values()) == {"written"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_to_json_store_keeps_every_line(spark, scale):
    d = tables_dir(scale)
    lines, _ = ref.archive_table_counts(d)
    report = jobs.archive_to_json_store(spark, d)
    assert _as_dict(report, "table_name", "row_count") == lines


def _tar(members, gz=True, directory=False):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gz else "w") as tar:
        if directory:
            info = tarfile.TarInfo("docs")
            info.type = tarfile.DIRTYPE
            tar.addfile(info)
        for name, text in members:
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_rerun_skips_and_incomplete_table_raises(spark, scratch):
    d = tables_dir("sf0.001")
    archives = spark.read.parquet(os.path.join(d, "feed_archives.parquet"))
    root, staging = files.join(scratch, "store"), files.join(scratch, "staging")
    first = ingest.ingest_archives(spark, archives, scratch, root=root, staging=staging)
    counts = _as_dict(first.report, "table_name", "row_count")
    keys_before = sorted(r[0] for r in ks.read_keyed_table(spark, root, ingest.NAMESPACE, "checkin").select("key_uuid").collect())
    second = ingest.ingest_archives(spark, archives, scratch, root=root, staging=staging)
    assert _as_dict(second.report, "table_name", "status") == {t: "skipped" for t in counts}
    assert _as_dict(second.report, "table_name", "row_count") == counts
    assert {r["status"] for r in second.manifest.collect() if r["status"] != "rejected"} == {"skipped"}
    keys_after = sorted(r[0] for r in ks.read_keyed_table(spark, root, ingest.NAMESPACE, "checkin").select("key_uuid").collect())
    assert keys_before == keys_after
    assert os.path.isdir(staging)
    # A table folder without its manifest stands for a stopped write.
    os.remove(os.path.join(root, ingest.NAMESPACE, "review", files.MANIFEST))
    with pytest.raises(files.IncompleteTargetError, match="review"):
        ingest.ingest_archives(spark, archives, scratch, root=root, staging=staging)


def test_killed_write_is_named_and_other_tables_stay(spark, scratch):
    archives = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "feed_archives.parquet"))
    root = files.join(scratch, "store")
    # What a process leaves that is killed while it writes the reviews.
    os.makedirs(files.join(root, ingest.NAMESPACE, "review", "data-0", "_temporary"))
    with pytest.raises(files.IncompleteTargetError, match="review"):
        ingest.ingest_archives(spark, archives, scratch, root=root)
    assert os.listdir(files.join(root, ingest.NAMESPACE)) == ["review"]


def test_report_over_an_existing_store(spark, scratch):
    archives = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "feed_archives.parquet"))
    keyed, lines = files.join(scratch, "keyed"), files.join(scratch, "json")
    ingest.ingest_pipeline(spark, archives, scratch, keyed_root=keyed, json_root=lines)
    want = [tuple(r) for r in ingest.dataset_report(spark, archives, files.join(scratch, "again")).top_reviewers.collect()]
    assert want and [tuple(r) for r in ingest.stored_report(spark, keyed).top_reviewers.collect()] == want
    stored = js.read_json_table(spark, files.join(lines, "business"))
    assert ingest.stored_report(spark, lines, "json").city_count.first()[0] == stored.select("city").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_reports_match_plain_python(spark, scale):
    d = tables_dir(scale)
    for job, objects in ((jobs.dataset_report, ref.archive_objects), (jobs.staged_report, ref.feed_objects)):
        got, want = [tuple(r) for r in job(spark, d).collect()], ref.top_reviewers(objects(d))
        assert [(u, name, n) for u, name, _, n in got] == [(u, name, n) for u, name, _, n in want]
        assert [r[2] for r in got] == pytest.approx([r[2] for r in want])


@pytest.mark.parametrize("scale", SCALES)
def test_archive_scan_lists_every_archive(spark, scale):
    d = tables_dir(scale)
    rows = spark.read.parquet(os.path.join(d, "feed_archives.parquet")).collect()
    want = sorted((r["archive_id"], r["path"], len(r["content"])) for r in rows)
    assert sorted(tuple(r) for r in jobs.archive_scan(spark, d).collect()) == want


def test_temporary_staging_is_removed(spark, scratch):
    d = tables_dir("sf0.001")
    archives = spark.read.parquet(os.path.join(d, "feed_archives.parquet"))
    result = ingest.ingest_archives(spark, archives, scratch, root=files.join(scratch, "store"))
    assert result.staging_removed and not os.path.exists(result.staging)
    assert result.report.count() == 5


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_feed_line_load_matches_brute_force(spark, scale):
    d = tables_dir(scale)
    stored, quarantined = ref.feed_line_outcome(d)
    report = jobs.json_to_keyed_tables(spark, d)
    assert _as_dict(report, "table_name", "row_count") == stored
    assert {k: v for k, v in _as_dict(report, "table_name", "quarantined").items() if v} == quarantined


@pytest.mark.parametrize("scale", SCALES)
def test_quarantines_match_brute_force(spark, scale):
    d = tables_dir(scale)
    corrupt, null_key = set(), {}
    for line_id, _, member, _, line in ref.feed_lines(d):
        if ref.is_blank(line):
            continue
        obj = ref.as_object(line)
        if obj is None:
            corrupt.add(line_id)
            continue
        missing = [k for k in ref.KEYS[member][1] if obj.get(k) is None]
        if missing:
            null_key[line_id] = missing[0]
    assert {r["line_id"] for r in jobs.corrupt_line_quarantine(spark, d).collect()} == corrupt
    assert _as_dict(jobs.null_key_quarantine(spark, d), "line_id", "key_field") == null_key


def test_strict_type_check_names_boolean_fields(spark):
    # Made-up staged lines: a boolean field and a nested object.
    rows = [(1, 1, "dataset_user.json", 1, '{"user_id": "u", "verified": true, "o": {"a": 1}}')]
    feed = spark.createDataFrame(rows, "line_id bigint, delivery_id bigint, member string, line_no bigint, line string")
    got = {(r["member"], r["field"], r["data_type"]) for r in ingest.strict_type_report(spark, feed).collect()}
    assert got == {("dataset_user.json", "verified", "boolean"), ("dataset_user.json", "o", "struct<a:bigint>")}


def test_json_scan_matches_python_parse(spark):
    import json as _json

    d = tables_dir("sf0.01")
    got = jobs.json_scan(spark, d).collect()
    want = []
    for _, _, member, _, line in ref.feed_lines(d):
        if member != "dataset_review.json" or ref.is_blank(line):
            continue
        obj = ref.as_object(line)
        want.append((obj or {}).get("review_id") if obj else None)
    assert sorted(map(str, [r["review_id"] for r in got])) == sorted(map(str, want))
    assert sum(r["_corrupt_record"] is not None for r in got) == sum(1 for x in want if x is None and True) - sum(
        1 for _, _, m, _, line in ref.feed_lines(d)
        if m == "dataset_review.json" and not ref.is_blank(line) and ref.as_object(line) and ref.as_object(line).get("review_id") is None
    )
    stars = {r["review_id"]: r["stars"] for r in got if r["review_id"]}
    for _, _, member, _, line in ref.feed_lines(d):
        obj = ref.as_object(line) if member == "dataset_review.json" else None
        if obj and obj.get("review_id") in stars and obj.get("stars") is not None:
            assert isinstance(stars[obj["review_id"]], float)
    del _json


def test_pipeline_loads_both_stores_from_one_extraction(spark, scratch):
    d = tables_dir("sf0.01")
    lines, distinct = ref.archive_table_counts(d)
    archives = spark.read.parquet(os.path.join(d, "feed_archives.parquet"))
    staging = files.join(scratch, "staging")
    result = ingest.ingest_pipeline(
        spark, archives, scratch, keyed_root=files.join(scratch, "store"), json_root=files.join(scratch, "json"),
        staging=staging,
    )
    got = {(r["target"], r["table_name"]): r["row_count"] for r in result.report.collect()}
    want = {("json", t): n for t, n in lines.items()}
    want.update({("keyed", t): (lines[t] if t == "checkin" else distinct[t]) for t in lines})
    assert got == want
    # Loading again from the kept staging folder, without extraction, skips every table.
    again = ingest.ingest_pipeline(
        spark, archives, scratch, keyed_root=files.join(scratch, "store"), staging=staging, extract=False
    )
    assert {r["status"] for r in again.report.collect()} == {"skipped"}
    with pytest.raises(ValueError):
        ingest.ingest_pipeline(spark, archives, scratch, keyed_root=files.join(scratch, "store"), extract=False)


def test_archive_lines_are_stored_replaced_or_set_aside(spark, scratch):
    # Made-up archives with cut-off lines, missing keys, blank lines and repeated keys and fields.
    reviews = ['{"review_id": "r1", "stars": 1}', "", '{"review_id": "r2", "stars": 2, "stars": 3}', '{"review_id": ', '{"stars": 4}', '{"review_id": "r1", "stars": 5}']
    a = _tar([("dataset_review.json", "\n".join(reviews)), ("dataset_checkin.json", '{"business_id": "b"}\n' * 2)])
    b = _tar([("dataset_review.json", '{"review_id": "r2", "stars": 4}\n{"review_id": null}\n'), ("other.json", "x")], gz=False)
    archives = spark.createDataFrame([(2, "p/a", a), (1, "p/b", b)], "archive_id bigint, path string, content binary")
    root, staging = files.join(scratch, "store"), files.join(scratch, "staging")
    ingest.ingest_archives(spark, archives, scratch, root=root, staging=staging)
    stored = ks.read_keyed_table(spark, root, ingest.NAMESPACE, "review")
    assert sorted(tuple(r) for r in stored.select("review_id", "stars").collect()) == [("r1", 5), ("r2", 4)]
    bad = ingest.quarantined_archive_lines(spark, root).select("archive_id", "member", "line_no", "reason").collect()
    assert sorted(tuple(r) for r in bad) == [
        (1, "dataset_review.json", 2, "null_key"), (2, "dataset_review.json", 4, "malformed"), (2, "dataset_review.json", 5, "null_key"),
    ]
    audit = ingest.archive_line_audit(ingest.staged_lines(spark, staging, archives))
    assert sorted(tuple(r) for r in audit.collect()) == [(1, "review", 2, 0, 1, 0, 1), (2, "checkin", 2, 0, 0, 0, 2), (2, "review", 5, 1, 1, 2, 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_archive_audit_accounts_for_every_line(spark, scale):
    d = tables_dir(scale)
    lines, distinct = ref.archive_table_counts(d)
    rows = jobs.archive_line_audit(spark, d).collect()
    assert all(r.nr_lines == r.malformed + r.null_key + r.superseded + r.stored for r in rows)
    stored = {t: sum(r.stored for r in rows if r.table_name == t) for t in lines}
    assert stored == {t: lines[t] if t == "checkin" else distinct[t] for t in lines}
