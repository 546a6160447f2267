"""The nearest of many places on a sphere, found through cells of growing size.

Places are points of the unit sphere in space, so neither the 180th meridian
nor the poles are borders.  Cubes of ever smaller side form the levels of an
index; level 0 is the whole sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import fresh_folder

EARTH_RADIUS_KM = 6371.0
# Places whose distances differ by less than a millimetre are equally near.
SAME_KM = 1e-6
MAX_LEVEL = 19
STEPS = (-1, 0, 1)


def is_place(lat: str, lng: str) -> Column:
    """Whether both coordinates are there: neither NULL nor NaN, and within their ranges."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180), F.lit(False))


def _with_points(df: DataFrame, lat: str, lng: str, prefix: str) -> DataFrame:
    up, round_ = F.radians(lat), F.radians(lng)
    return (df.withColumn(f"{prefix}x", F.cos(up) * F.cos(round_))
            .withColumn(f"{prefix}y", F.cos(up) * F.sin(round_)).withColumn(f"{prefix}z", F.sin(up)))


def _distance_km() -> Column:
    """Great-circle distance between the points a and b, exact for near and for opposite ones."""
    apart = F.sqrt(sum((F.col(f"a{i}") - F.col(f"b{i}")) ** 2 for i in "xyz"))
    across = F.sqrt(sum((F.col(f"a{i}") + F.col(f"b{i}")) ** 2 for i in "xyz"))
    return 2 * EARTH_RADIUS_KM * F.atan2(apart, across)


def _cell(prefix: str, level: Column) -> Column:
    """The cube that holds a point at a level, as one number: 21 bits a side."""
    x, y, z = (F.floor((F.col(f"{prefix}{i}") + 1) * F.pow(F.lit(2.0), level - 1)) + 1 for i in "xyz")
    return (x * (1 << 21) + y) * (1 << 21) + z


def _around(cells: DataFrame) -> DataFrame:
    """Each cell with the 27 cells at and around it, as ``near``."""
    steps = F.array(*[F.lit((a * (1 << 21) + b) * (1 << 21) + c) for a in STEPS for b in STEPS for c in STEPS])
    return cells.withColumn("near", F.explode(F.transform(steps, lambda s: s + F.col("cell"))))


def nearest_places(spark: SparkSession, places: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest target of every distinct place: ``lat``, ``lng``, ``target`` and ``distance_km``.

    ``places`` holds ``lat`` and ``lng``, ``targets`` also ``target``, a unique
    id; both without missing coordinates.  Of targets that are equally near
    the smallest id wins.

    Every place looks for the smallest cells around it that hold a target.
    That bounds the distance, so the true nearest one lies in the cells
    around it two levels up, and only their targets are measured.

    A row stands in many cells, far more than its table's size tells, so the
    joins over cells sort both sides and send neither whole to every task.
    """
    # Of targets on one spot only the first can win; places on one spot share their answer.
    targets = _with_points(targets.groupBy("lat", "lng").agg(F.min("target").alias("target")), "lat", "lng", "b").drop("lat", "lng")
    folder = fresh_folder(spark, "nearest")
    targets.write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    count = targets.count()
    if not count:
        return spark.createDataFrame([], "lat double, lng double, target long, distance_km double")
    # Two levels below cells that hold one target each, were they spread evenly.
    deepest = min(MAX_LEVEL, math.ceil(math.log2(count) / 2) + 2)
    levels = F.explode(F.sequence(F.lit(0), F.lit(deepest)))
    held = targets.withColumn("level", levels).withColumn("cell", _cell("b", F.col("level")))
    reached = _around(held.select("level", "cell").distinct()).select("level", F.col("near").alias("cell")).distinct()

    points = (_with_points(places.select("lat", "lng").distinct(), "lat", "lng", "a")
              .withColumn("spot", _cell("a", F.lit(deepest))))
    # Places in one smallest cell share all larger ones, so one of them looks for the level of all.
    spots = points.groupBy("spot").agg(F.min(F.struct("ax", "ay", "az")).alias("one")).select("spot", "one.*")
    found = (spots.withColumn("level", levels).withColumn("cell", _cell("a", F.col("level")))
             .join(reached.hint("merge"), ["level", "cell"], "left_semi")
             .groupBy("spot").agg(F.greatest(F.max("level") - 2, F.lit(0)).alias("level")))
    located = points.join(found.hint("merge"), "spot").drop("spot").withColumn("cell", _cell("a", F.col("level")))
    located.write.parquet(f"{folder}/places")
    located = spark.read.parquet(f"{folder}/places")
    listed = (_around(located.select("level", "cell").distinct())
              .join(held.withColumnRenamed("cell", "near").hint("merge"), ["level", "near"]).drop("near"))
    # All targets of a place meet it in one task, so its minimum leaves that task as one row.
    least = located.join(listed.hint("merge"), ["level", "cell"]).groupBy("lat", "lng").agg(F.min(_distance_km()).alias("least"))
    least.write.parquet(f"{folder}/least")
    bounded = located.join(spark.read.parquet(f"{folder}/least"), ["lat", "lng"])
    return (bounded.join(listed.hint("merge"), ["level", "cell"]).withColumn("distance_km", _distance_km())
            .where(F.col("distance_km") <= F.col("least") + SAME_KM)
            .groupBy("lat", "lng").agg(F.min(F.struct("target", "distance_km")).alias("best"))
            .select("lat", "lng", "best.*"))
