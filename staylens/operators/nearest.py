"""Nearest neighbours on the globe.

Positions are points on a sphere of radius one, cut into cubes.  A point's own
cube and the 26 around it hold everything within a cube's side of it, so if
enough neighbours lie that near, no closer one exists.  Points without enough
look again in cubes four times as wide, until all have found theirs.

Points that are still looking have few neighbours within the last side, so only
so many of them fit into a region: however dense a city is, each of its
positions is compared with a bounded number of them.  Places at one position
count as one point, so a position that many places share costs no more.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import top_k_per_group
from staylens.sources.storage import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0

_POINT = ["x", "y", "z"]
_LEVELS = list(range(18, -1, -2))  # sides of 2**-18 (24 m on the globe) to 1
_FULLEST = 100  # points in the fullest cube at which the search may begin


def _cube(level: Column | int, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cube of a point, or the one that lies so many cubes away."""
    sides = F.pow(F.lit(2.0), level if isinstance(level, Column) else F.lit(level))
    return F.struct(*[(F.floor(F.col(c) * sides) + s).alias(c) for c, s in zip(_POINT, shift, strict=True)])


def _finest_needed(points: DataFrame) -> int:
    """The widest cubes that hold few points each, or the smallest there are."""
    cubes = points.select("x", "y", "z", F.explode(F.array(*map(F.lit, _LEVELS))).alias("level"))
    counts = cubes.groupBy("level", _cube(F.col("level")).alias("cube")).agg(F.count("*").alias("n"))
    fullest = counts.groupBy("level").agg(F.max("n").alias("n")).where(F.col("n") <= _FULLEST)
    widest = fullest.agg(F.min("level")).first()[0]
    return _LEVELS[0] if widest is None else widest


def nearest_places(places: DataFrame, key: str, latitude: str, longitude: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other places of every place, however far away.

    Positions are in degrees.  Places whose latitude is not from -90 to 90 or
    whose longitude is not from -180 to 180, or where either is NULL, are left
    out.  Keys are unique; a repeated row counts once.  Returns ``place``,
    ``neighbour``, ``distance_km`` (along the surface) and ``rank`` (1, 2, 3 ...
    by distance, ties by ``neighbour``); fewer than ``k`` rows if there are
    fewer places.
    """
    ensure_checkpoint_dir(places.sparkSession)
    lat, lon = F.radians(latitude), F.radians(longitude)
    located = (
        places.where(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180))
        .select(F.col(key).alias("place"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
        .distinct()
        .checkpoint()
    )
    # A place needs k others, so of the places at one position the first k + 1 are enough.
    points = top_k_per_group(located, _POINT, ["place"], k + 1).groupBy(*_POINT).agg(F.collect_list("place").alias("places")).checkpoint()
    searching = points.select(*_POINT)
    chord = F.sqrt(reduce(Column.__add__, [F.pow(F.col(c) - F.col(f"to.{c}"), 2) for c in _POINT]))
    found = []
    for level in _LEVELS[_LEVELS.index(_finest_needed(points)) :]:
        last = level == _LEVELS[-1]
        # The widest cubes have a side of one: three around a point do not span the globe, so all of it is searched.
        around = F.explode(F.array(*[_cube(level, shift) for shift in product((-2, -1, 0, 1, 2) if last else (-1, 0, 1), repeat=3)]))
        near = searching.select(*_POINT, around.alias("cube")).join(points.select(_cube(level).alias("cube"), F.struct(*_POINT).alias("to"), "places"), "cube")
        near = near.select(*_POINT, chord.alias("chord"), "places")
        if not last:
            near = near.where(F.col("chord") <= 2.0**-level)
        ranked = top_k_per_group(near.withColumn("place", F.explode("places")), _POINT, ["chord", "place"], k + 1)
        nearest = ranked.groupBy(*_POINT).agg(F.array_sort(F.collect_list(F.struct("chord", "place"))).alias("nearest"))
        done = (nearest if last else nearest.where(F.size("nearest") > k)).checkpoint()
        found.append(done)
        searching = searching.join(done, _POINT, "left_anti").checkpoint()
        if searching.isEmpty():
            break
    others = F.slice(F.filter("nearest", lambda n: n["place"] != F.col("place")), 1, k)
    listed = located.join(reduce(DataFrame.unionByName, found), _POINT).select("place", F.posexplode(others).alias("at", "near"))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("near.chord") / 2, F.lit(1.0)))
    return listed.select("place", F.col("near.place").alias("neighbour"), distance.alias("distance_km"), (F.col("at") + 1).alias("rank"))
