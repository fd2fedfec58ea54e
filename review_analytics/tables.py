"""Descriptors of the five record tables and readers for landed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """One logical table of the data set.

    name      -- logical name used by the stores and reports.
    landed    -- name of the landed Parquet table holding its records.
    member    -- file name of the table inside a delivered archive.
    key       -- primary-key columns of the keyed store.
    key_is_unique -- False when rows may share the natural key; the keyed
                 store then extends the key with a random ``key_uuid``.
    """

    name: str
    landed: str
    member: str
    key: tuple[str, ...]
    key_is_unique: bool = True

    @property
    def stored_key(self) -> tuple[str, ...]:
        return self.key if self.key_is_unique else self.key + (SURROGATE_KEY,)


SURROGATE_KEY = "key_uuid"
ORDER_COLUMN = "seq"

BUSINESS = TableSpec("business", "businesses", "dataset_business.json", ("business_id",))
REVIEW = TableSpec("review", "reviews", "dataset_review.json", ("review_id",))
USER = TableSpec("user", "reviewers", "dataset_user.json", ("user_id",))
TIP = TableSpec("tip", "tips", "dataset_tip.json", ("user_id", "business_id"))
CHECKIN = TableSpec("checkin", "checkins", "dataset_checkin.json", ("business_id",), key_is_unique=False)

# The five tables, in the order the keyed store loads them.
DATASET: tuple[TableSpec, ...] = (CHECKIN, BUSINESS, REVIEW, TIP, USER)
BY_NAME = {spec.name: spec for spec in DATASET}
BY_MEMBER = {spec.member: spec for spec in DATASET}


# Column names and types of the landed tables: the records of the five source
# files as a schema-inferring JSON reader lands them, plus ``seq`` (delivery
# position), and the two raw-delivery tables.
LANDED_SCHEMAS = {
    "businesses": (
        "business_id string, name string, neighborhood string, address string, city string, state string, "
        "postal_code string, latitude double, longitude double, stars double, review_count bigint, "
        "is_open bigint, attributes array<string>, categories array<string>, hours array<string>, "
        "type string, seq bigint"
    ),
    "reviewers": (
        "user_id string, name string, review_count bigint, member_since string, friends array<string>, "
        "useful bigint, funny bigint, cool bigint, fans bigint, elite array<string>, average_stars double, "
        "type string, seq bigint"
    ),
    "reviews": (
        "review_id string, user_id string, business_id string, stars bigint, date string, text string, "
        "useful bigint, funny bigint, cool bigint, type string, seq bigint"
    ),
    "tips": "user_id string, business_id string, text string, date string, likes bigint, type string, seq bigint",
    "checkins": "business_id string, time array<string>, type string, seq bigint",
    "feed_lines": "line_id bigint, delivery_id bigint, member string, line_no bigint, line string",
    "feed_archives": "archive_id bigint, path string, received_at timestamp, content binary",
}


def read_landed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one landed Parquet table ``<tables_dir>/<table>.parquet``.

    Known tables are read with their declared schema, so opening a table
    runs no job to read file footers; Parquet still prunes columns and pushes
    filters down as usual.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    schema = LANDED_SCHEMAS.get(table)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def read_landed_set(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five landed record tables under their logical names."""
    return {spec.name: read_landed(spark, tables_dir, spec.landed) for spec in DATASET}
