"""The nearest competitor of every business: a nearest-neighbour join on the sphere.

Businesses become points in space, and space is cut into cubes of several
sizes. Each place looks for the smallest cube that it shares with another
place of the same category. Some place in there bounds the distance, and only
the cubes of that size within the bound are searched.

At most one place in each smaller cube has to search at a given size, since
two would have met there. So a crowded cube is read by a bounded number of
places, however many it holds, and the work grows with the number of places,
not of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_analytics.operators.joins import skew_join
from review_analytics.operators.keys import latest_per_key
from review_analytics.operators.topk import top_k_per_group
from review_analytics.workdir import shared_root

EARTH_RADIUS_M = 6_371_000
#: Sides of the cubes in metres, as powers of two; one of the largest holds the whole earth.
SIZES = range(2, 25, 2)

_PLACE = ["category", "latitude", "longitude"]
_AXES = ["x", "y", "z"]
_CUBE = ["category", "size", *_AXES]


def distance_m(a_latitude: Column, a_longitude: Column, b_latitude: Column, b_longitude: Column) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    across = F.pow(F.sin(F.radians(b_latitude - a_latitude) / 2), F.lit(2))
    along = F.pow(F.sin(F.radians(b_longitude - a_longitude) / 2), F.lit(2))
    half = across + F.cos(F.radians(a_latitude)) * F.cos(F.radians(b_latitude)) * along
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _position() -> dict[str, Column]:
    """Metres along three axes from a corner of the cube around the earth."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    unit = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    return {axis: EARTH_RADIUS_M * (1 + u) for axis, u in zip(_AXES, unit)}


def _cube(metres: Column) -> Column:
    return F.floor(metres / F.pow(F.lit(2.0), F.col("size")))


def _in_cubes(places: DataFrame) -> DataFrame:
    """Each place once for every size, with the cube that it lies in."""
    sized = places.withColumn("size", F.explode(F.array(*map(F.lit, SIZES))))
    return sized.withColumns({axis: _cube(metres) for axis, metres in _position().items()})


def _bounds(places: DataFrame) -> DataFrame:
    """``category, latitude, longitude, size, bound``: where each place has to search, and how far away the nearest one is at most."""
    point = F.struct("latitude", "longitude")
    shared = _in_cubes(places).groupBy(*_CUBE).agg(F.min(point).alias("low"), F.max(point).alias("high")).where("low != high")
    met = skew_join(_in_cubes(places.where("second IS NULL")), shared, _CUBE)
    other = F.when(F.col("low") == point, F.col("high")).otherwise(F.col("low"))
    nearest = met.groupBy(*_PLACE).agg(F.min(F.struct("size", other.alias("other"))).alias("x"))
    away = distance_m(F.col("latitude"), F.col("longitude"), F.col("x.other.latitude"), F.col("x.other.longitude"))
    alone = nearest.select(*_PLACE, "x.size", away.alias("bound"))
    return alone.union(places.where("second IS NOT NULL").select(*_PLACE, F.lit(SIZES[0]), F.lit(0.0)))


def _nearest_places(places: DataFrame) -> DataFrame:
    """``category, latitude, longitude, other``: metres to the nearest other place, and the smallest id there."""
    searched = _bounds(places)
    for axis, metres in _position().items():
        # Distances that round to the same metre are ties, so one metre more is searched.
        reach = F.col("bound") + 1
        searched = searched.withColumn(axis, F.explode(F.sequence(_cube(metres - reach), _cube(metres + reach))))
    found = _in_cubes(places).withColumnsRenamed({"latitude": "b_latitude", "longitude": "b_longitude"})
    pairs = skew_join(searched, found, _CUBE).where("latitude != b_latitude OR longitude != b_longitude")
    away = distance_m(*map(F.col, ("latitude", "longitude", "b_latitude", "b_longitude")))
    best = F.min(F.struct(F.round(away).cast("bigint").alias("distance_m"), F.col("first").alias("id")))
    return pairs.groupBy(*_PLACE).agg(best.alias("other"))


def nearest_competitor(businesses: DataFrame) -> DataFrame:
    """``business_id, competitor_id, distance_m``: the nearest open business that shares a category.

    Open businesses with both coordinates take part. Ties in whole metres go
    to the smaller id. A business that shares no category gives no row.
    """
    shared_root(businesses.sparkSession)
    columns = ["business_id", "is_open", "latitude", "longitude", "categories", "seq"]
    kept = latest_per_key(businesses.select(*columns), ["business_id"]).where("is_open = 1")
    kept = kept.dropna(subset=["latitude", "longitude"])
    listed = kept.select("business_id", "latitude", "longitude", F.explode(F.array_distinct("categories")).alias("category"))
    listed = listed.where("category IS NOT NULL").checkpoint()

    two = top_k_per_group(listed, _PLACE, [F.asc("business_id")], 2, spread_by=["business_id"])
    ids = [F.min(F.when(F.col("rank") == i, F.col("business_id"))).alias(name) for i, name in ((1, "first"), (2, "second"))]
    places = two.groupBy(*_PLACE).agg(*ids).checkpoint()

    near = skew_join(places, _nearest_places(places), _PLACE, "left")
    here = F.when(F.col("business_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    same_place = F.when(here.isNotNull(), F.struct(F.lit(0).cast("bigint").alias("distance_m"), here.alias("id")))
    best = skew_join(listed, near, _PLACE).groupBy("business_id").agg(F.min(F.least(same_place, "other")).alias("x"))
    return best.where("x IS NOT NULL").select("business_id", F.col("x.id").alias("competitor_id"), "x.distance_m")


NEAREST_COMPETITOR_SQL = """
WITH kb AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1),
listed AS (
  SELECT DISTINCT business_id, latitude, longitude, unnest(categories) AS category
  FROM kb WHERE is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.business_id, b.business_id AS competitor_id, CAST(round(2 * 6371000 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) AS BIGINT) AS distance_m
  FROM listed a JOIN listed b ON a.category = b.category AND a.business_id != b.business_id)
SELECT DISTINCT ON (business_id) business_id, competitor_id, distance_m
FROM pairs ORDER BY business_id, distance_m, competitor_id
"""
