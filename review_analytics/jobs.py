"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

A job reads the landed Parquet tables it needs (``<tables_dir>/<name>.parquet``),
runs one question or pipeline on them and returns the result DataFrame
without collecting it. Jobs that write (stores, staging, quarantine tables,
streaming checkpoints) do so in a fresh run folder under the session's shared
work root (see ``review_analytics.workdir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_analytics.operators import graph, history, keys, quality, sketches
from review_analytics.plans import city_questions as cq
from review_analytics.plans import competitors, erasure, ingest, keywords, learning
from review_analytics.plans import review_stats as rs
from review_analytics.sources import archives as arc
from review_analytics.sources import files
from review_analytics.sources import json_lines as jl
from review_analytics.sources import json_store as js
from review_analytics.sources import keyed_store as ks
from review_analytics.sources import migration
from review_analytics.streaming import pipelines as sp
from review_analytics.streaming.runner import folder_stream, table_stream
from review_analytics.tables import BUSINESS, CHECKIN, DATASET, REVIEW, TIP, USER, read_landed
from review_analytics.workdir import new_run_dir


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_landed(spark, tables_dir, name)


# The four city questions and their steps, over the tables as delivered.


def city_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct city values the businesses have, NULL counting as one."""
    return cq.city_count(_t(spark, tables_dir, "businesses"))


def businesses_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business rows with a business_id per city, repeats counted."""
    return cq.businesses_per_city(_t(spark, tables_dir, "businesses"))


def max_businesses_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of businesses in any one city."""
    return cq.max_businesses_per_city(_t(spark, tables_dir, "businesses"))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cities with most businesses, ties to the smaller name, NULL last."""
    return cq.top_cities(_t(spark, tables_dir, "businesses"))


def busiest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one city with most businesses."""
    return cq.busiest_city(_t(spark, tables_dir, "businesses"))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's equality filter: business rows of the busiest city."""
    return cq.busiest_city_businesses(_t(spark, tables_dir, "businesses"))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's projection after its three-way join: stars, user_id, name."""
    return cq.rated_reviews_in_busiest_city(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers")
    )


def filter_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's HAVING step: every user with more than five ratings in the busiest city."""
    return cq.frequent_reviewers_in_busiest_city(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers")
    )


def top_reviewers_in_busiest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the highest average rating in the busiest city (more than five ratings)."""
    return cq.top_reviewers_in_busiest_city(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers")
    )


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and number of ratings of every reviewer."""
    return cq.user_rating_stats(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers"))


def join_business_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest city's business rows paired with their reviews."""
    return cq.join_business_reviews(_t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"))


def join_review_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Those pairs joined to the reviews' authors."""
    return cq.join_review_users(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers")
    )


# Questions over the keyed view (one row per primary key, latest delivery wins).


def keyed_businesses_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses per city after keeping the latest row per business."""
    return rs.keyed_businesses_per_city(_t(spark, tables_dir, "businesses"))


def keyed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship question over the latest row per business, review and user."""
    return rs.keyed_report(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers")
    )


def top_reviewers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every city, its ten best-rating users with more than five ratings there."""
    return rs.top_reviewers_per_city(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers")
    )


def city_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: businesses, their reviews and the mean star, over the keyed view."""
    return rs.city_rating_summary(_t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"))


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: reviews, mean star, first and last review date."""
    return rs.business_review_stats(_t(spark, tables_dir, "reviews"))


def top_cities_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cities whose businesses received most reviews."""
    return rs.top_cities_by_reviews(_t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"))


def reviews_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean star per yyyy-MM month."""
    return rs.reviews_per_month(_t(spark, tables_dir, "reviews"))


def tips_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: users who left tips (one tip each, the latest) and their likes."""
    return rs.tips_per_business(_t(spark, tables_dir, "tips"))


def checkin_rows_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: check-in rows and the distinct time slots they name."""
    return rs.checkin_rows_per_business(_t(spark, tables_dir, "checkins"))


def checkins_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per weekday and hour over all businesses."""
    return rs.checkins_by_hour(_t(spark, tables_dir, "checkins"))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct businesses and distinct cities reviewed."""
    return rs.reviewer_activity(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "businesses"))


def review_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept review with its business's city and its author's name."""
    return rs.review_star_join(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers")
    )


def city_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and star value: how many reviews gave it."""
    return rs.city_star_histogram(_t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"))


def city_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every city and category, its ten best-rated businesses with more than five ratings."""
    return rs.city_guide(_t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews"))


def stated_ratings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings that business and user records state against those of the delivered reviews."""
    return rs.stated_ratings_audit(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviewers"), _t(spark, tables_dir, "reviews")
    )


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first reviews, the share of its reviewers who write in each later month."""
    return rs.reviewer_retention(_t(spark, tables_dir, "reviews"))


def business_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each business's reviews apart from all others."""
    return keywords.business_keywords(_t(spark, tables_dir, "reviews"))


def nearest_competitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every open business, the nearest other one that shares a category."""
    return competitors.nearest_competitor(_t(spark, tables_dir, "businesses"))


def business_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each business and the span of deliveries in which it held."""
    versions = history.version_spans(_t(spark, tables_dir, "businesses"), BUSINESS.key)
    return versions.select(
        "business_id", "version", "valid_from", "valid_to", "name", "city", "stars", "review_count", "is_open"
    )


# Key handling of the keyed store.


def primary_key_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review per review_id, the latest delivery winning."""
    return keys.latest_rows(_t(spark, tables_dir, "reviews"), REVIEW.key)


def tip_key_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tip per (user_id, business_id), the latest delivery winning."""
    return keys.latest_per_key(_t(spark, tables_dir, "tips"), TIP.key)


def array_to_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses with every array column turned into the set the keyed store keeps."""
    return keys.array_columns_to_sets(_t(spark, tables_dir, "businesses"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins with a random key per row, stored once so the keys stay fixed."""
    path = files.join(new_run_dir(spark, "surrogate_key"), "checkin")
    ks.write_parquet_once(keys.with_surrogate_key(_t(spark, tables_dir, "checkins")), path)
    return ks.read_stored(spark, path)


def checkin_keyed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the check-ins as a keyed table under (business_id, key_uuid), every row kept; read it back."""
    root = new_run_dir(spark, "checkin_keyed_load")
    ks.write_keyed_table(
        _t(spark, tables_dir, "checkins"), root, ingest.NAMESPACE, CHECKIN.name, CHECKIN.key, key_is_unique=False
    )
    return ks.read_keyed_table(spark, root, ingest.NAMESPACE, CHECKIN.name)


def keyed_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the reviewers as the keyed user table (latest row per user_id, sets); read it back."""
    root = new_run_dir(spark, "keyed_table_write")
    ks.write_keyed_table(_t(spark, tables_dir, "reviewers"), root, ingest.NAMESPACE, USER.name, USER.key)
    return ks.read_keyed_table(spark, root, ingest.NAMESPACE, USER.name)


def keyed_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the businesses as a keyed table and read it back by namespace and name."""
    root = new_run_dir(spark, "keyed_table_scan")
    ks.write_keyed_table(_t(spark, tables_dir, "businesses"), root, ingest.NAMESPACE, BUSINESS.name, BUSINESS.key)
    return ks.read_keyed_table(spark, root, ingest.NAMESPACE, BUSINESS.name)


def stored_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed tables into a keyed store, then answer the four city questions from the store alone."""
    root = new_run_dir(spark, "stored_report")
    ingest.load_keyed_store(_landed_by_logical_name(spark, tables_dir), root)
    return ingest.report_lines(ingest.stored_report(spark, root))


def store_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed tables into a keyed store and copy it to an ORC store; status and rows per table."""
    root = new_run_dir(spark, "store_migration")
    ingest.load_keyed_store(_landed_by_logical_name(spark, tables_dir), root)
    return migration.migrate(spark, migration.Store(files.join(root, ingest.NAMESPACE)), migration.Store(files.join(root, "orc"), "orc"))


def user_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed tables into a keyed store and write it anew without the ten busiest reviewers."""
    root = new_run_dir(spark, "user_erasure")
    ingest.load_keyed_store(_landed_by_logical_name(spark, tables_dir), root)
    store = migration.Store(files.join(root, ingest.NAMESPACE))
    users = erasure.busiest_users(store.read(spark, "review"))
    return erasure.erase_users(spark, store, migration.Store(files.join(root, "erased")), users)


# JSON-lines store.


def json_write_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reviews as a JSON-lines directory once; read it back with the reviews schema."""
    reviews = _t(spark, tables_dir, "reviews")
    path = files.join(new_run_dir(spark, "json_write_if_absent"), "review")
    js.write_json_if_absent(reviews, path)
    return js.read_json_table(spark, path, reviews.schema)


def _landed_by_logical_name(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {spec.name: _t(spark, tables_dir, spec.landed) for spec in DATASET}


def json_dataset_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the five landed tables into JSON-lines directories; status and rows per table."""
    root = new_run_dir(spark, "json_dataset_copy")
    return js.copy_dataset_to_json(spark, _landed_by_logical_name(spark, tables_dir), root)


def dataset_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the five landed tables as JSON lines, open them as one data set and count rows."""
    root = new_run_dir(spark, "dataset_load")
    landed = _landed_by_logical_name(spark, tables_dir)
    js.copy_dataset_to_json(spark, landed, root)
    schemas = {name: df.schema for name, df in landed.items()}
    return js.dataset_row_counts(js.load_dataset(spark, "json", root, schemas=schemas))


# Staged JSON lines.


REVIEW_LINE_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, date string, "
    "text string, useful bigint, funny bigint, cool bigint, type string"
)


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged review lines parsed with a declared schema; bad lines kept in _corrupt_record."""
    lines = _t(spark, tables_dir, "feed_lines").where(F.col("member") == REVIEW.member)
    schema = jl.T.StructType.fromDDL(REVIEW_LINE_SCHEMA)
    return jl.parse_with_corrupt(lines, schema)


def json_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged member, every field and the type its lines infer to."""
    return ingest.json_schema_report(spark, _t(spark, tables_dir, "feed_lines"))


def strict_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged fields whose inferred type the keyed store cannot hold."""
    return ingest.strict_type_report(spark, _t(spark, tables_dir, "feed_lines"))


def corrupt_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines that are not single JSON objects, written to a quarantine table."""
    path = files.join(new_run_dir(spark, "corrupt_line_quarantine"), "quarantine")
    ks.write_parquet_once(ingest.corrupt_lines(_t(spark, tables_dir, "feed_lines")), path)
    return ks.read_stored(spark, path)


def null_key_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged objects without their key, written to a quarantine table."""
    path = files.join(new_run_dir(spark, "null_key_quarantine"), "quarantine")
    ks.write_parquet_once(ingest.null_key_lines(_t(spark, tables_dir, "feed_lines")), path)
    return ks.read_stored(spark, path)


def json_to_keyed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged lines into the five keyed tables, quarantining bad lines."""
    root = new_run_dir(spark, "json_to_keyed_tables")
    return ingest.ingest_feed_lines(spark, _t(spark, tables_dir, "feed_lines"), root)


def staged_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged lines into keyed tables, then answer the flagship question."""
    work = new_run_dir(spark, "staged_report")
    return ingest.staged_report(spark, _t(spark, tables_dir, "feed_lines"), work).top_reviewers


# Delivered archives.


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered archive with its path and size in bytes."""
    return arc.list_archives(_t(spark, tables_dir, "feed_archives"))


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every archive member into a fresh staging folder; the manifest of what happened."""
    work = new_run_dir(spark, "archive_extract")
    return arc.extract_to_staging(
        spark, _t(spark, tables_dir, "feed_archives"), files.join(work, "staging"), files.join(work, "manifest")
    )


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every archive and load the five keyed tables; status and rows per table."""
    work = new_run_dir(spark, "archive_ingest")
    archives = _t(spark, tables_dir, "feed_archives")
    return ingest.ingest_archives(spark, archives, work, root=files.join(work, "store")).report


def archive_to_json_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every archive and copy the five tables as JSON lines; status and rows per table."""
    work = new_run_dir(spark, "archive_to_json_store")
    archives = _t(spark, tables_dir, "feed_archives")
    return ingest.ingest_archives(spark, archives, work, json_root=files.join(work, "json")).report


def ingest_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every archive once and load both stores from it: ``target, table_name, status, row_count``."""
    work = new_run_dir(spark, "ingest_pipeline")
    archives = _t(spark, tables_dir, "feed_archives")
    return ingest.ingest_pipeline(
        spark, archives, work, keyed_root=files.join(work, "store"), json_root=files.join(work, "json")
    ).report


def ingest_rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest twice into the same staging and store; the second run reports every table skipped."""
    work = new_run_dir(spark, "ingest_rerun_after_stop")
    archives = _t(spark, tables_dir, "feed_archives")
    root, staging = files.join(work, "store"), files.join(work, "staging")
    ingest.ingest_archives(spark, archives, work, root=root, staging=staging)
    return ingest.ingest_archives(spark, archives, work, root=root, staging=staging).report


def dataset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every archive into keyed tables and answer the flagship question from them."""
    work = new_run_dir(spark, "dataset_report")
    return ingest.dataset_report(spark, _t(spark, tables_dir, "feed_archives"), work).top_reviewers


def archive_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive and table: its lines, and how many are stored, replaced by a later one, or set aside as bad."""
    work = new_run_dir(spark, "archive_line_audit")
    archives = _t(spark, tables_dir, "feed_archives")
    staging = files.join(work, "staging")
    arc.extract_to_staging(spark, archives, staging, files.join(work, "manifest"))
    lines = ingest.staged_lines(spark, staging, archives)
    ks.write_parquet_once(lines.where("reason is not null").select(*ingest.QUARANTINED), files.join(work, "quarantine"))
    return ingest.archive_line_audit(lines)


# Data-quality reports.


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key held by more than one row in the four key-unique landed tables."""
    return quality.duplicate_key_report(
        [
            (spec.landed, _t(spark, tables_dir, spec.landed), list(spec.key))
            for spec in (BUSINESS, REVIEW, USER, TIP)
        ]
    )


def keyed_store_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and array elements the keyed store would drop from each landed table."""
    return quality.keyed_store_losses(
        [(spec.name, _t(spark, tables_dir, spec.landed), list(spec.key), spec.key_is_unique) for spec in DATASET]
    )


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan reviews, written once to a side table and read back."""
    path = files.join(new_run_dir(spark, "orphan_reviews"), "orphans")
    orphans = quality.orphan_reviews(
        _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviewers")
    )
    ks.write_parquet_once(orphans, path)
    return ks.read_stored(spark, path)


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference column: rows whose id matches no business or user."""
    b, u = _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviewers")
    r, t, c = _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "tips"), _t(spark, tables_dir, "checkins")
    return quality.dangling_references(
        [
            ("reviews", "business_id", r, b, "business_id"),
            ("tips", "business_id", t, b, "business_id"),
            ("checkins", "business_id", c, b, "business_id"),
            ("reviews", "user_id", r, u, "user_id"),
            ("tips", "user_id", t, u, "user_id"),
        ]
    )


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings that differ only in case, surrounding space or Unicode form."""
    return quality.city_spelling_variants(_t(spark, tables_dir, "businesses"))


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews dated more than 30 days before the newest review delivered earlier."""
    return quality.late_reviews(_t(spark, tables_dir, "reviews"))


# Sketches.


def approx_city_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct cities."""
    return sketches.approx_city_count(_t(spark, tables_dir, "businesses"))


def approx_distinct_reviewers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per city from per-business HLL sketches."""
    return sketches.approx_distinct_reviewers_per_city(
        _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviews")
    )


def approx_top_businesses_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten businesses with most kept reviews."""
    return sketches.top_businesses_by_reviews(_t(spark, tables_dir, "reviews"))


def approx_user_rating_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of frequent reviewers' mean star."""
    return sketches.approx_user_rating_percentiles(_t(spark, tables_dir, "reviews"))


# Friend graph.


def _kept_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.latest_per_key(_t(spark, tables_dir, "reviewers").select("user_id", "friends", "seq"), USER.key)


def friend_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected community of every kept user in the friend graph."""
    users = _kept_users(spark, tables_dir)
    return graph.connected_components(users.select("user_id"), graph.friend_edges(users))


def friend_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every kept user in the directed friend graph."""
    users = _kept_users(spark, tables_dir)
    return graph.pagerank(users.select("user_id"), graph.friend_edges(users))


# Learned models.


def review_stars_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a text model of the rated reviews' stars and score every kept one."""
    return learning.review_stars_from_text(_t(spark, tables_dir, "rated_reviews"))


def rating_matrix_factorization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit user and business factors to stars and predict held-out pairs."""
    return learning.rating_matrix_factorization(_t(spark, tables_dir, "rated_reviews"))


# Streaming: each job streams the landed table (every file named like it in
# the folder), runs until all available data is processed, and returns the
# stored result read back.


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return files.join(run, "out"), files.join(run, "checkpoint")


def streaming_businesses_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running businesses-per-city counts over a stream of business records."""
    out, checkpoint = _stream_dirs(spark, "streaming_businesses_per_city")
    log = sp.businesses_per_city(table_stream(spark, tables_dir, "businesses"), out, checkpoint)
    return log.read(spark).select("city", "nr_businesses")


def streaming_review_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a stream of reviews into the keyed review table; read it back."""
    out, checkpoint = _stream_dirs(spark, "streaming_review_upsert")
    return sp.upsert(table_stream(spark, tables_dir, "reviews"), list(REVIEW.key), out, checkpoint).read(spark)


def streaming_tip_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a stream of tips under (user_id, business_id); read the table back."""
    out, checkpoint = _stream_dirs(spark, "streaming_tip_upsert")
    return sp.upsert(table_stream(spark, tables_dir, "tips"), list(TIP.key), out, checkpoint).read(spark)


def streaming_checkin_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a stream of check-ins once each, with fixed surrogate keys; read them back."""
    out, checkpoint = _stream_dirs(spark, "streaming_checkin_append")
    log = sp.append_with_surrogate_key(table_stream(spark, tables_dir, "checkins"), out, checkpoint)
    return log.read(spark)


def streaming_reviews_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review counts kept current as reviews and their edits stream in."""
    out, checkpoint = _stream_dirs(spark, "streaming_reviews_per_month")
    log = sp.reviews_per_month(table_stream(spark, tables_dir, "reviews"), out, checkpoint)
    return sp.read_reviews_per_month(spark, log)


def streaming_top_reviewers_in_busiest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship answer kept current as reviews stream in."""
    out, checkpoint = _stream_dirs(spark, "streaming_top_reviewers_in_busiest_city")
    kept = sp.top_reviewers_in_busiest_city(table_stream(spark, tables_dir, "reviews"), out, checkpoint)
    return sp.read_answer(spark, kept, _t(spark, tables_dir, "businesses"), _t(spark, tables_dir, "reviewers"))


def streaming_late_review_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per day, dropping those behind the watermark.

    The reviews arrive in four parts, in the order in which they were
    delivered, and each part is counted as it arrives.
    """
    out, checkpoint = _stream_dirs(spark, "streaming_late_review_drop")
    reviews = _t(spark, tables_dir, "reviews")
    arrivals = new_run_dir(spark, "review-arrivals")
    bounds = [float("-inf"), *reviews.approxQuantile("seq", [0.25, 0.5, 0.75], 0.01), float("inf")]
    for low, high in zip(bounds, bounds[1:]):
        reviews.where((F.col("seq") > low) & (F.col("seq") <= high)).write.mode("append").parquet(arrivals)
        log = sp.daily_counts_with_lateness(folder_stream(spark, arrivals, reviews.schema), out, checkpoint)
    return log.read(spark).select("day", "nr_reviews")


def streaming_staged_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a stream of staged lines into keyed tables, quarantining bad lines."""
    out, checkpoint = _stream_dirs(spark, "streaming_staged_ingest")
    sp.staged_ingest(table_stream(spark, tables_dir, "feed_lines"), out, checkpoint)
    return sp.staged_ingest_report(spark, out)


def streaming_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract arriving archives once each and merge their members into keyed tables."""
    out, checkpoint = _stream_dirs(spark, "streaming_archive_ingest")
    staging = files.join(out, "_staging")
    archives = table_stream(spark, tables_dir, "feed_archives", max_files_per_trigger=1)
    sp.archive_ingest(archives, out, staging, checkpoint)
    return sp.raw_line_counts(spark, out, ingest.ARCHIVE_ORDER)
