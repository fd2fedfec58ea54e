"""Plain-Python references for the ingest jobs, used to check the Spark versions."""

import io
import json
import re
import tarfile
from collections import Counter, defaultdict

import duckdb

KEYS = {
    "dataset_business.json": ("business", ["business_id"]),
    "dataset_review.json": ("review", ["review_id"]),
    "dataset_user.json": ("user", ["user_id"]),
    "dataset_tip.json": ("tip", ["user_id", "business_id"]),
    "dataset_checkin.json": ("checkin", ["business_id"]),
}

_WS = re.compile(r"^\s*$")


def is_blank(line):
    return bool(_WS.match(line))


def as_object(line):
    """The parsed object when the line is exactly one JSON object, else None."""
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def feed_lines(tables_dir):
    return duckdb.sql(
        f"SELECT line_id, delivery_id, member, line_no, line FROM '{tables_dir}/feed_lines.parquet'"
    ).fetchall()


def archive_members(tables_dir):
    """(archive_id, path, member name, is_file, bytes) for every archive entry."""
    out = []
    rows = duckdb.sql(f"SELECT archive_id, path, content FROM '{tables_dir}/feed_archives.parquet'").fetchall()
    for archive_id, path, content in rows:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
            for member in tar:
                data = tar.extractfile(member).read() if member.isfile() else None
                out.append((archive_id, path, member.name, member.isfile(), data))
    return out


def archive_table_counts(tables_dir):
    """Per table: non-blank lines and distinct keys (checkin: lines) over all archives."""
    lines, keys = {}, {}
    for _, _, name, is_file, data in archive_members(tables_dir):
        if not is_file or name not in KEYS:
            continue
        table, key = KEYS[name]
        for line in data.decode("utf-8").split("\n"):
            if is_blank(line):
                continue
            lines[table] = lines.get(table, 0) + 1
            obj = json.loads(line)
            keys.setdefault(table, set()).add(tuple(obj.get(k) for k in key) if table != "checkin" else len(keys.get(table, ())))
    return lines, {t: len(k) for t, k in keys.items()}


def feed_line_outcome(tables_dir):
    """Per table: stored rows and quarantined lines of the staged-line load."""
    stored, quarantined = {}, {}
    for _, _, member, _, line in feed_lines(tables_dir):
        table, key = KEYS[member]
        if is_blank(line):
            continue
        obj = as_object(line)
        if obj is None or any(obj.get(k) is None for k in key):
            quarantined[table] = quarantined.get(table, 0) + 1
            continue
        bucket = stored.setdefault(table, set())
        bucket.add(tuple(obj.get(k) for k in key) if table != "checkin" else len(bucket))
    return {t: len(v) for t, v in stored.items()}, quarantined


def archive_objects(tables_dir):
    """(table, object) for every line of the archives, by archive path and place in the file."""
    for _, _, name, is_file, data in sorted(archive_members(tables_dir), key=lambda m: m[1]):
        if is_file and name in KEYS:
            for line in data.decode("utf-8").split("\n"):
                if not is_blank(line):
                    yield KEYS[name][0], json.loads(line)


def feed_objects(tables_dir):
    """(table, object) for every staged line that loads, by delivery and line."""
    for _, _, member, _, line in sorted(feed_lines(tables_dir), key=lambda r: (r[1], r[3])):
        table, key = KEYS[member]
        obj = as_object(line)
        if obj is not None and all(obj.get(k) is not None for k in key):
            yield table, obj


def top_reviewers(objects, k=10):
    """The best raters of the busiest city; of objects with the same key, the last one counts."""
    kept = defaultdict(dict)
    ids = {"business": "business_id", "review": "review_id", "user": "user_id"}
    for table, obj in objects:
        if table in ids:
            kept[table][obj[ids[table]]] = obj
    cities = Counter(b.get("city") for b in kept["business"].values())
    city = min(cities, key=lambda c: (-cities[c], c is None, c or ""), default=None)
    ratings = defaultdict(list)
    for r in kept["review"].values():
        business = kept["business"].get(r.get("business_id"))
        if city is not None and business and business.get("city") == city and r.get("stars") is not None:
            ratings[r.get("user_id")].append(r["stars"])
    users = kept["user"]
    rows = [(u, users[u].get("name"), sum(s) / len(s), len(s)) for u, s in ratings.items() if len(s) > 5 and u in users]
    return sorted(rows, key=lambda r: (-r[2], -r[3], r[0]))[:k]
