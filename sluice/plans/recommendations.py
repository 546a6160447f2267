"""Movie recommendations: factors of users and movies learnt from all ratings."""

from __future__ import annotations

import logging
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.paging import assign_positions, chunk_records
from sluice.plans.movies import ratings_load
from sluice.session import fresh_folder
from sluice.sources.tables import read_table

log = logging.getLogger(__name__)

PLACES = 10
# The penalty keeps users and movies with few ratings close to the mean.
RANK, PENALTY, PASSES = 8, 0.3, 8
# Users that one group compares with movies, and movies of a block.
USERS_TOGETHER, MOVIES_AT_ONCE = 10_000, 256
# Blocks that every group meets at first; each further time twice as many, up to a limit that keeps groups small.
FIRST_BLOCKS, MOST_BLOCKS = 128, 2048


def usable_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid rating of each user and listed movie."""
    listed = read_table(spark, tables_dir, "films").select(F.col("id").alias("movieId")).distinct()
    return (ratings_load(spark, tables_dir).groupBy("userId", "movieId")
            .agg(F.max(F.struct("rated_at", "rating")).alias("last")).select("userId", "movieId", "last.*")
            .join(listed, "movieId", "left_semi"))


def fit_factors(ratings: DataFrame) -> tuple[ALSModel, float]:
    """A model of how ratings differ from their mean, and the mean."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    model = ALS(rank=RANK, regParam=PENALTY, maxIter=PASSES, seed=1, userCol="user", itemCol="movie", ratingCol="above")
    return model.fit(ratings.withColumn("above", F.col("rating") - mean)), mean


def holdout_error(ratings: DataFrame, share: float = 0.1) -> DataFrame:
    """Learn without the latest ratings and predict them: the root mean square errors of the model and of the mean.

    One row: ``held_out`` ratings, ``model_error`` and ``mean_error``.  Users and
    movies that only the latest ratings know are expected to rate as the mean.
    """
    at = F.unix_micros("rated_at")
    cut = ratings.agg(F.percentile(at, 1 - share)).first()[0]
    model, mean = fit_factors(ratings.where(at <= cut))
    above = F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    return model.transform(ratings.where(at > cut)).agg(
        F.count("*").alias("held_out"), error(above + mean).alias("model_error"), error(F.lit(mean)).alias("mean_error"))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _compare(places: int):
    """Compare a group of users with blocks of movies, longest factors first, and keep the best ``places`` of each user."""
    def compare(users: pa.Table, blocks: pa.Table) -> pa.Table:
        result = users.select(["user", "features", "scores", "movies"])
        if not (users.num_rows and blocks.num_rows):
            return result
        users, blocks = users.combine_chunks(), blocks.sort_by("block").combine_chunks()
        own, scores, found, seen = (users[name].chunk(0) for name in ("features", "scores", "movies", "seen"))
        own, scores, found = _matrix(own), _matrix(scores), _matrix(found).astype(np.int32)
        rows = blocks["rows"].chunk(0).flatten()
        names, factors = rows.field("movie").to_numpy(), _matrix(rows.field("features"))
        length, reach = np.linalg.norm(own, axis=1), np.linalg.norm(factors, axis=1)
        seen_by = np.repeat(np.arange(len(own)), seen.value_lengths().fill_null(0).to_numpy())
        seen_at = seen.flatten().to_numpy() - blocks["block"][0].as_py() * MOVIES_AT_ONCE
        order = np.argsort(seen_at)
        seen_by, seen_at = seen_by[order], seen_at[order]
        for start in range(0, len(names), MOVIES_AT_ONCE):
            unsettled = np.flatnonzero(length * reach[start] > scores[:, -1])
            if not len(unsettled):
                break
            guesses = own[unsettled] @ factors[start:start + MOVIES_AT_ONCE].T
            here = slice(*np.searchsorted(seen_at, [start, start + MOVIES_AT_ONCE]))
            row = np.full(len(own), -1)
            row[unsettled] = np.arange(len(unsettled))
            row, column = row[seen_by[here]], seen_at[here] - start
            guesses[row[row >= 0], column[row >= 0]] = -np.inf
            better = np.flatnonzero(guesses.max(axis=1) > scores[unsettled, -1])
            changed = unsettled[better]
            both = np.hstack([scores[changed], guesses[better]])
            best = np.argpartition(-both, places - 1, axis=1)[:, :places]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(both, best, 1), axis=1), 1)
            known = np.take_along_axis(found[changed], np.minimum(best, places - 1), 1)
            found[changed] = np.where(best < places, known, names[start + np.maximum(best - places, 0)])
            scores[changed] = np.take_along_axis(both, best, 1)
        ends = np.arange(0, scores.size + 1, places, dtype=np.int32)
        return (result.set_column(2, "scores", pa.ListArray.from_arrays(ends, scores.ravel()))
                .set_column(3, "movies", pa.ListArray.from_arrays(ends, found.ravel())))
    return compare


def best_unseen(model: ALSModel, seen: DataFrame, users: DataFrame, places: int) -> DataFrame:
    """The best ``places`` movies of each user without those in ``seen``: ``user``, ``movie``, ``prediction``, ``place``.

    A prediction is at most the product of the lengths of the user's and the movie's
    factors.  Movies are therefore taken by descending length, and a user is settled as
    soon as no movie left can beat the last one found.  Only unsettled users go on to
    the next movies, so few of all pairs are compared, yet none is missed.
    """
    spark = users.sparkSession
    folder = fresh_folder(spark, "best")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    factors = model.itemFactors.select(F.col("id").alias("movie"), "features", (-length).alias("order"))
    chunk_records(factors, "order", MOVIES_AT_ONCE, factors.columns, "block", "rows").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    at = blocks.select("block", F.posexplode("rows.movie").alias("pos", "movie"))
    (seen.join(at, "movie").select("user", "block", (F.col("block") * MOVIES_AT_ONCE + F.col("pos")).alias("position"))
     .write.parquet(f"{folder}/seen"))
    (model.userFactors.withColumnRenamed("id", "user").join(users, "user", "left_semi")
     .select("user", "features", F.array_repeat(F.lit(float("-inf")), places).alias("scores"), F.array_repeat(F.lit(-1), places).alias("movies"))
     .write.parquet(f"{folder}/users"))
    left = spark.read.parquet(f"{folder}/users")
    settled, start, size = [left.limit(0)], 0, FIRST_BLOCKS
    while count := left.count():
        groups = math.ceil(count / USERS_TOGETHER)
        within = F.col("block").between(start, start + size - 1)
        known = spark.read.parquet(f"{folder}/seen").where(within).groupBy("user").agg(F.collect_list("position").alias("seen"))
        # Comparing takes far longer than the few bytes suggest, so the number of tasks is given.
        grouped = (left.join(known, "user", "left").withColumn("group", F.pmod(F.hash("user"), F.lit(groups)))
                   .repartition(groups, "group").groupBy("group"))
        met = (blocks.where(within).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
               .repartition(groups, "group").groupBy("group"))
        grouped.cogroup(met).applyInArrow(_compare(places), left.schema).write.parquet(f"{folder}/after-{start}")
        compared = spark.read.parquet(f"{folder}/after-{start}")
        start, size = start + size, min(2 * size, MOST_BLOCKS)
        following = blocks.where(F.col("block") == start).select(F.col("rows")[0]["order"]).first()
        unbeaten = F.lit(False) if following is None else -length * following[0] > F.element_at("scores", -1)
        settled.append(compared.where(~unbeaten))
        left = compared.where(unbeaten)
    return (reduce(DataFrame.unionByName, settled).select("user", F.posexplode(F.arrays_zip("movies", "scores")))
            .where(F.col("col.scores") > float("-inf"))
            .select("user", F.col("col.movies").alias("movie"), F.col("col.scores").cast("float").alias("prediction"), (F.col("pos") + 1).alias("place")))


def _numbered(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Usable ratings with consecutive numbers for users and movies, since factors are kept by int."""
    usable_ratings(spark, tables_dir).write.parquet(f"{folder}/usable")
    ratings = spark.read.parquet(f"{folder}/usable")
    for name, key in (("user", "userId"), ("movie", "movieId")):
        numbers = assign_positions(ratings.select(key).distinct(), key, position="n")
        numbers.select(key, F.col("n").cast("int").alias(name)).write.parquet(f"{folder}/{name}")
        ratings = ratings.join(spark.read.parquet(f"{folder}/{name}"), key)
    ratings.write.parquet(f"{folder}/ratings")
    return spark.read.parquet(f"{folder}/ratings")


def movie_recommendation_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the latest tenth of the ratings is predicted from the others, beside always answering the mean."""
    return holdout_error(_numbered(spark, tables_dir, fresh_folder(spark, "recommendations")))


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user the ten movies not yet rated that they are expected to rate highest.

    The error on the latest tenth of the ratings is logged beside that of the mean.
    """
    folder = fresh_folder(spark, "recommendations")
    ratings = _numbered(spark, tables_dir, folder)
    if ratings.isEmpty():
        return spark.createDataFrame([], "userId long, place int, movieId long, predicted double")
    log.warning("errors on the latest ratings: %s", holdout_error(ratings).first().asDict())
    model, mean = fit_factors(ratings)
    users, movies = (spark.read.parquet(f"{folder}/{name}") for name in ("user", "movie"))
    # Any row links a user to a movie, even one that holds no valid rating.
    seen = (read_table(spark, tables_dir, "ratings").select("userId", "movieId").distinct()
            .join(users, "userId").join(movies, "movieId").select("user", "movie"))
    seen.write.parquet(f"{folder}/seen")
    best = best_unseen(model, spark.read.parquet(f"{folder}/seen"), users.select("user"), PLACES)
    return (best.join(users, "user").join(movies, "movie")
            .select("userId", "place", "movieId", (F.col("prediction") + mean).alias("predicted")))
