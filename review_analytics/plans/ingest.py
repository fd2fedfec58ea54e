"""Ingest pipelines: staged JSON lines and delivered archives into the stores.

Two inputs feed the same loader:

* the staged line table (one row per line of a delivered JSON-lines file,
  with delivery and line number), and
* delivered archives, unpacked on executors into a staging area.

The loader infers each table's column types from its object lines in one
aggregation, checks every table's types before it writes any table, and then
writes each keyed table once (latest delivery per key, sets for arrays, a
surrogate key for check-ins). Lines that are not single JSON objects, and
objects without their key, are quarantined instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_analytics.operators.joins import skew_join
from review_analytics.parallel import run_concurrently
from review_analytics.plans import city_questions as cq
from review_analytics.sources import archives as arc
from review_analytics.sources import files
from review_analytics.sources import json_lines as jl
from review_analytics.sources import keyed_store as ks
from review_analytics.sources.json_store import load_dataset, status_report
from review_analytics.tables import DATASET, TableSpec

NAMESPACE = "review_data"


def _member_table():
    pairs = []
    for spec in DATASET:
        pairs += [F.lit(spec.member), F.lit(spec.name)]
    return F.create_map(*pairs)


def _check_all_storable(typed: dict[str, T.StructType]) -> None:
    """Fail before any table is written if some table has a column the store cannot hold."""
    problems = []
    for name, schema in typed.items():
        for column, kind in ks.unsupported_columns(schema):
            problems.append(f"{name}.{column} ({kind})")
    if problems:
        raise ks.UnsupportedTypeError("the keyed store cannot hold column(s) " + ", ".join(problems))


def _with_keys(schema: T.StructType, spec: TableSpec) -> T.StructType:
    """The schema with the table's key columns, which no line names if the table is empty."""
    missing = [T.StructField(k, T.StringType()) for k in spec.key if k not in schema.names]
    return T.StructType([*schema.fields, *missing])


def load_lines_into_keyed_store(
    lines: DataFrame,
    root: str,
    order: Sequence[str],
    namespace: str = NAMESPACE,
    tables: Sequence[TableSpec] = DATASET,
) -> dict[str, tuple[str, DataFrame]]:
    """Write the keyed tables from object lines; ``{table: (status, stored table)}``.

    ``lines`` holds ``member``, ``line`` and the ``order`` columns, and only
    lines that should load (blank, malformed and key-less lines removed).
    Complete tables are skipped without re-reading their lines' types.
    """
    pending = [spec for spec in tables if files.write_state(ks.table_path(root, namespace, spec.name)) == "absent"]
    schemas = jl.infer_schemas(lines.where(F.col("member").isin([s.member for s in pending])), "member") if pending else {}
    typed = {spec.name: _with_keys(schemas.get(spec.member, (T.StructType([]), False))[0], spec) for spec in pending}
    _check_all_storable(typed)

    def write(spec: TableSpec) -> str:
        member_lines = lines.where(F.col("member") == spec.member).select("line", *order)
        rows = jl.parse_objects(member_lines, typed[spec.name], keep=list(order))
        return ks.write_keyed_table_with_schema(
            rows, root, namespace, spec.name, spec.key,
            order=list(order), key_is_unique=spec.key_is_unique, drop=list(order),
        )

    written = run_concurrently(write, pending, lambda spec: spec.name)
    done = {}
    for spec in tables:
        status, schema = written.get(spec.name, ("skipped", None))
        done[spec.name] = (status, ks.read_keyed_table(lines.sparkSession, root, namespace, spec.name, schema))
    return done


# Staged line table.


def _missing_key_field() -> Column:
    return F.coalesce(
        *[F.when(F.col("member") == spec.member, jl.first_missing_key(jl.VALUE, spec.key)) for spec in DATASET]
    )


def with_reason(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``reason``: NULL to load, 'malformed' or 'null_key'."""
    reason = F.when(F.col(jl.KIND) == jl.MALFORMED, F.lit("malformed")).when(_missing_key_field().isNotNull(), F.lit("null_key"))
    return parsed.withColumn("reason", reason)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines without blanks, with the ``reason`` for which they don't load.

    Also keeps the parse columns of ``json_lines.with_parsed_lines``, so
    later steps do not parse the lines again.
    """
    return with_reason(jl.with_parsed_lines(lines))


def with_quarantined(counts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """``table_name, row_count, quarantined``: the table counts with the number of each one's bad lines."""
    bad = quarantine.groupBy("member").agg(F.count(F.lit(1)).alias("quarantined"))
    bad = bad.select(_member_table()[F.col("member")].alias("table_name"), "quarantined")
    return counts.join(bad, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined")
    )


def corrupt_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines that are not blank and not exactly one JSON object, with their own columns."""
    parsed = jl.with_parsed_lines(feed_lines)
    return parsed.where(F.col(jl.KIND) == jl.MALFORMED).select("line_id", "delivery_id", "member", "line_no", "line")


def null_key_lines(feed_lines: DataFrame) -> DataFrame:
    """Object lines whose member's key field is absent or NULL, naming the first such field."""
    parsed = jl.with_parsed_lines(feed_lines)
    return (
        parsed.where(F.col(jl.KIND) == jl.OBJECT)
        .select("line_id", "delivery_id", "member", "line_no", _missing_key_field().alias("key_field"))
        .where(F.col("key_field").isNotNull())
    )


def strict_type_report(spark: SparkSession, feed_lines: DataFrame) -> DataFrame:
    """``member, field, data_type`` for every inferred field the keyed store cannot hold."""
    schemas = jl.infer_schemas(feed_lines, "member")
    rows = [
        (member, column, kind)
        for member, (schema, _) in schemas.items()
        for column, kind in ks.unsupported_columns(schema)
    ]
    return spark.createDataFrame(rows, "member string, field string, data_type string")


def json_schema_report(spark: SparkSession, feed_lines: DataFrame) -> DataFrame:
    """``member, field, data_type``: the schema each member's lines infer to."""
    return jl.schema_rows(spark, jl.infer_schemas(feed_lines, "member"), "member")


def ingest_feed_lines(spark: SparkSession, feed_lines: DataFrame, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Load the staged line table into the five keyed tables, quarantining bad lines.

    The quarantine table ``<root>/<namespace>/_quarantine`` holds ``line_id,
    member, reason``. The latest line per key by ``(delivery_id, line_no)``
    wins; check-ins keep every line. Returns ``table_name, row_count,
    quarantined``.
    """
    # The parsed lines feed the quarantine, the type inference and five table
    # writes; keeping them saves parsing every line seven times. A lost
    # block is parsed again from the source.
    classified = classify_lines(feed_lines).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine_path = files.join(root, namespace, "_quarantine")
    loadable = classified.where(F.col("reason").isNull()).select(
        "member", "line", "delivery_id", "line_no", jl.KIND, jl.VALUE
    )
    try:
        done = load_lines_into_keyed_store(loadable, root, ["delivery_id", "line_no"], namespace)
        # Last, so that a load which fails its type check leaves nothing behind.
        ks.write_parquet_once(
            classified.where(F.col("reason").isNotNull()).select("line_id", "member", "reason"), quarantine_path
        )
    finally:
        classified.unpersist()
    quarantine = ks.read_stored(spark, quarantine_path, schema=T.StructType.fromDDL("line_id bigint, member string, reason string"))
    return with_quarantined(status_report([(name, status, stored) for name, (status, stored) in done.items()]), quarantine)


# Delivered archives.


ARCHIVE_ORDER = ["__path", "archive_id", "line_no"]
QUARANTINED = ["archive_id", "member", "line_no", "line", "reason"]
_STAGED = (
    f"archive_id bigint, line string, member string, line_no bigint, {jl.KIND} string, {jl.VALUE} variant, reason string, __path string"
)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of staged members with ``line_no``, counted from 1 in each archive's member.

    A file is read in blocks, and ids rise by one with each line of a block.
    So a line's number follows from the lines in the blocks before its own,
    and no lines are sorted.
    """
    blocks = lines.groupBy("archive_id", "__block").agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("archive_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) + 1 - F.col("__first"))
    numbered = lines.join(blocks.drop("__first", "__lines"), ["archive_id", "__block"])
    return numbered.withColumn("line_no", F.col("__pos") + F.col("__before")).drop("__block", "__pos", "__before")


def staged_lines(spark: SparkSession, staging: str, archives: DataFrame) -> DataFrame:
    """Non-blank lines of every staged member with archive, number and the ``reason`` for which they don't load.

    The archive listing is one row per archive; joining it gives each line
    the path of the archive it came from.
    """
    parts = [
        numbered_lines(arc.read_staged_member(spark, staging, spec.member)).withColumn("member", F.lit(spec.member))
        for spec in DATASET
        if files.exists(files.join(staging, spec.member))
    ]
    if not parts:
        return spark.createDataFrame([], _STAGED)
    paths = archives.select("archive_id", F.col("path").alias("__path"))
    return skew_join(classify_lines(reduce(DataFrame.unionByName, parts)), paths, "archive_id")


def quarantined_archive_lines(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """``archive_id, member, line_no, line, reason``: the archive lines that an ingest set aside."""
    return ks.read_stored(spark, files.join(root, namespace, "_quarantine"))


def archive_line_audit(lines: DataFrame) -> DataFrame:
    """What became of every staged line, by archive and table.

    ``archive_id, table_name, nr_lines, malformed, null_key, superseded,
    stored``: a line that loads is superseded if a later one, by archive path,
    archive and number, has the same key.
    """
    key = F.coalesce(*[F.when(F.col("member") == s.member, F.array(*[jl.key_as_string(jl.VALUE, k) for k in s.key])) for s in DATASET])
    unique = F.col("member").isin([s.member for s in DATASET if s.key_is_unique])
    good = lines.where(F.col("reason").isNull())
    latest = good.where(unique).groupBy("member", key.alias("key")).agg(F.max(F.struct(*ARCHIVE_ORDER)).alias("last"))
    latest = latest.groupBy("member", F.col("last.archive_id").alias("archive_id")).agg(F.count(F.lit(1)).alias("latest"))
    counts = lines.groupBy("archive_id", "member").agg(
        F.count(F.lit(1)).alias("nr_lines"),
        *[F.count_if(F.coalesce(F.col("reason") == r, F.lit(False))).alias(r) for r in ("malformed", "null_key")],
    )
    loaded = F.col("nr_lines") - F.col("malformed") - F.col("null_key")
    stored = F.when(unique, F.coalesce("latest", F.lit(0))).otherwise(loaded)
    return counts.join(latest, ["member", "archive_id"], "left").select(
        "archive_id",
        _member_table()[F.col("member")].alias("table_name"),
        "nr_lines",
        "malformed",
        "null_key",
        (loaded - stored).alias("superseded"),
        stored.alias("stored"),
    )


def _load_json_copies(spark: SparkSession, lines: DataFrame, json_root: str) -> dict[str, tuple[str, DataFrame]]:
    statuses = run_concurrently(
        lambda spec: ks.write_once(
            lines.where(F.col("member") == spec.member).select("line"), files.join(json_root, spec.name), "text"
        ),
        DATASET,
        lambda spec: spec.name,
    )
    return {spec.name: (statuses[spec.name], ks.read_stored(spark, files.join(json_root, spec.name), "text")) for spec in DATASET}


@dataclass
class IngestResult:
    report: DataFrame
    manifest: DataFrame | None
    staging: str
    staging_removed: bool
    tables: dict[str, DataFrame]


def ingest_pipeline(
    spark: SparkSession,
    archives: DataFrame,
    work_dir: str,
    keyed_root: str | None = None,
    json_root: str | None = None,
    staging: str | None = None,
    extract: bool = True,
    namespace: str = NAMESPACE,
) -> IngestResult:
    """Optionally extract the archives, then load the staged tables into one or both stores.

    ``keyed_root`` receives keyed tables (latest line per key by archive path
    and line, sets, surrogate keys) and a quarantine of the lines that are no
    objects or lack their key; ``json_root`` receives JSON-lines
    directories with every non-blank line kept verbatim. Both load from the
    same staged lines, parsed once. With ``extract=False`` the given staging
    folder is loaded as it is (``archives`` still gives the archive paths
    that order the lines). Without ``staging`` a new temporary folder is made
    under ``work_dir`` and deleted at the end; a given one is kept. The
    report has ``target, table_name, status, row_count``.
    """
    if keyed_root is None and json_root is None:
        raise ValueError("name at least one target: keyed_root, json_root or both")
    if not extract and staging is None:
        raise ValueError("loading without extraction needs the staging folder to load from")
    temporary = staging is None
    staging = staging or files.join(work_dir, f"staging-{files.new_token()}")
    manifest = None
    try:
        if extract:
            manifest = arc.extract_to_staging(
                spark, archives, staging, files.join(work_dir, f"manifest-{files.new_token()}")
            )
        lines = staged_lines(spark, staging, archives).persist(StorageLevel.MEMORY_AND_DISK)
        loaded = []
        try:
            if keyed_root is not None:
                good = lines.where(F.col("reason").isNull())
                loaded.append(("keyed", load_lines_into_keyed_store(good, keyed_root, ARCHIVE_ORDER, namespace)))
                bad = lines.where(F.col("reason").isNotNull()).select(*QUARANTINED)
                ks.write_parquet_once(bad, files.join(keyed_root, namespace, "_quarantine"))
            if json_root is not None:
                loaded.append(("json", _load_json_copies(spark, lines, json_root)))
        finally:
            lines.unpersist()
        # The report reads the stores, never the staging folder, so it stays
        # valid after a temporary staging folder is removed.
        parts = [
            status_report([(name, status, stored) for name, (status, stored) in done.items()]).select(
                F.lit(target).alias("target"), "*"
            )
            for target, done in loaded
        ]
        report = parts[0] if parts else None
        for part in parts[1:]:
            report = report.unionByName(part)
    finally:
        if temporary:
            files.delete_created_dir(staging)
    tables = {name: stored for _, done in loaded[:1] for name, (_, stored) in done.items()}
    return IngestResult(report, manifest, staging, temporary, tables)


def ingest_archives(
    spark: SparkSession,
    archives: DataFrame,
    work_dir: str,
    root: str | None = None,
    staging: str | None = None,
    namespace: str = NAMESPACE,
    json_root: str | None = None,
) -> IngestResult:
    """Extract all archives, then load the five tables into one store; ``table_name, status, row_count``.

    ``root`` receives keyed tables; with ``json_root`` instead, the tables
    are copied as JSON-lines directories (see ``ingest_pipeline``).
    """
    result = ingest_pipeline(
        spark, archives, work_dir,
        keyed_root=None if json_root is not None else root,
        json_root=json_root, staging=staging, namespace=namespace,
    )
    result.report = result.report.drop("target")
    return result


@dataclass
class CityReport:
    """The four answers of the report job."""

    city_count: DataFrame
    top_cities: DataFrame
    busiest_city: DataFrame
    top_reviewers: DataFrame


def city_report(tables: dict[str, DataFrame]) -> CityReport:
    business, review, user = tables["business"], tables["review"], tables["user"]
    return CityReport(
        cq.city_count(business),
        cq.top_cities(business),
        cq.busiest_city(business),
        cq.top_reviewers_in_busiest_city(business, review, user),
    )


def stored_report(spark: SparkSession, root: str, store: str = "keyed", namespace: str = NAMESPACE) -> CityReport:
    """The four answers from a store that an earlier ingest filled: 'keyed' or 'json'."""
    return city_report(load_dataset(spark, store, root, namespace=namespace))


def load_keyed_store(tables: dict[str, DataFrame], root: str, namespace: str = NAMESPACE) -> None:
    """Write the five tables, given by name with their ``seq``, as keyed tables under ``root``."""
    run_concurrently(
        lambda spec: ks.write_keyed_table(tables[spec.name], root, namespace, spec.name, spec.key, key_is_unique=spec.key_is_unique),
        DATASET,
        lambda spec: spec.name,
    )


def report_lines(report: CityReport) -> DataFrame:
    """The four answers as one table: ``question, rank, city, user_id, name, nr, avg_rating``."""

    def lines(question: str, rows: DataFrame, order: list[Column], **columns: Column) -> DataFrame:
        kinds = {"city": "string", "user_id": "string", "name": "string", "nr": "bigint", "avg_rating": "double"}
        rank = F.row_number().over(Window.orderBy(*order))  # ten rows at most
        filled = [columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        return rows.select(F.lit(question).alias("question"), rank.alias("rank"), *filled)

    by_size = [F.desc(cq.NR_BUSINESSES), F.asc_nulls_last("city")]
    city = {"city": F.col("city"), "nr": F.col(cq.NR_BUSINESSES)}
    reviewers = report.top_reviewers.crossJoin(F.broadcast(report.busiest_city.select("city")))  # one row
    return reduce(
        DataFrame.union,
        [
            lines("city_count", report.city_count, [F.lit(1)], nr=F.col("nr_cities")),
            lines("top_cities", report.top_cities, by_size, **city),
            lines("busiest_city", report.busiest_city, by_size, **city),
            lines(
                "top_reviewers", reviewers, cq.rating_order(), nr=F.col("count_ratings"),
                **{c: F.col(c) for c in ("city", "user_id", "name", "avg_rating")},
            ),
        ],
    )


def dataset_report(spark: SparkSession, archives: DataFrame, work_dir: str, staging: str | None = None) -> CityReport:
    """Entry job: ingest every archive into the keyed store, then answer the four questions."""
    root = files.join(work_dir, "store")
    stored = ingest_archives(spark, archives, work_dir, root=root, staging=staging).tables
    schemas = {name: df.schema for name, df in stored.items()}
    return city_report(load_dataset(spark, "keyed", root, namespace=NAMESPACE, schemas=schemas))


def staged_report(spark: SparkSession, feed_lines: DataFrame, work_dir: str) -> CityReport:
    """Rerun without extraction: load the staged lines into keyed tables, then answer."""
    root = files.join(work_dir, "store")
    ingest_feed_lines(spark, feed_lines, root)
    return stored_report(spark, root)
