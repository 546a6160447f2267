"""Recommendations: new to the user, complete and better than the mean where tastes differ."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.plans import recommendations as R


def test_every_user_gets_ten_movies_they_have_not_rated(spark, odd_tables):
    found = R.movie_recommendations(spark, odd_tables).collect()
    ratings = R.read_table(spark, odd_tables, "ratings").collect()
    usable = R.usable_ratings(spark, odd_tables).collect()
    linked, candidates = {(r.userId, r.movieId) for r in ratings}, {r.movieId for r in usable}
    lists: dict[int, list] = {}
    for row in sorted(found, key=lambda r: (r.userId, r.place)):
        lists.setdefault(row.userId, []).append(row)
    users = {r.userId for r in usable}
    assert set(lists) <= users
    for user in users:
        rows, left = lists.get(user, []), candidates - {m for u, m in linked if u == user}
        movies = [r.movieId for r in rows]
        assert [r.place for r in rows] == list(range(1, min(10, len(left)) + 1))
        assert len(set(movies)) == len(movies) and set(movies) <= left
        assert [r.predicted for r in rows] == sorted((r.predicted for r in rows), reverse=True)


def test_tastes_are_learnt(spark):
    """Users made up for the test like the movies of their own half."""
    draw = random.Random(2)
    rows = [(u, m, 5.0 if u % 2 == m % 2 else 1.0, draw.randrange(10**6)) for u in range(60) for m in range(40) if draw.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user int, movie int, rating double, at long").withColumn("rated_at", F.timestamp_seconds("at"))
    error = R.holdout_error(ratings).first()
    assert error.held_out == pytest.approx(len(rows) / 10, rel=0.05)
    assert error.model_error < 0.6 * error.mean_error
    model, _ = R.fit_factors(ratings)
    seen = ratings.select("user", "movie").where("user <> 7 or movie > 3").unionByName(spark.createDataFrame([(9, m) for m in range(40)], "user int, movie int")).distinct()
    best = R.best_unseen(model, seen, ratings.select("user").distinct(), 3).collect()
    assert not {r.user for r in best} & {9}
    assert all(r.user % 2 == r.movie % 2 for r in best if r.place == 1 and r.prediction > 0)


def test_settled_users_meet_no_further_movies(spark, monkeypatch, tmp_path):
    """The best of all pairs are found, though most users are compared with the movies of the longest factors only."""
    monkeypatch.setattr(R, "MOVIES_AT_ONCE", 16)
    monkeypatch.setattr(R, "FIRST_BLOCKS", 1)
    monkeypatch.setattr(R, "USERS_TOGETHER", 20)
    monkeypatch.setattr(R, "fresh_folder", lambda spark, purpose: f"{tmp_path}/{purpose}")
    draw = np.random.default_rng(4)
    own, factors = draw.normal(size=(50, 3)).astype("f4"), (draw.normal(size=(300, 3)) * 0.97 ** np.arange(300)[:, None]).astype("f4")
    table = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")
    pairs = [(u, m) for u in range(50) for m in range(300) if draw.random() < 0.2] + [(7, m) for m in range(296)]
    seen = spark.createDataFrame(pairs, "user int, movie int").distinct()
    model = SimpleNamespace(userFactors=table(own), itemFactors=table(factors))
    found: dict[int, list] = {}
    for row in R.best_unseen(model, seen, seen.select("user").distinct(), 5).orderBy("user", "place").collect():
        found.setdefault(row.user, []).append((row.place, row.movie))
    scores = own.astype(float) @ factors.astype(float).T
    scores[tuple(np.array(pairs).T)] = -np.inf
    for user, row in enumerate(scores):
        best = [m for m in np.argsort(-row)[:5] if row[m] > -np.inf]
        assert found[user] == list(enumerate(best, 1))
    met = {path.name: spark.read.parquet(str(path)).count() for path in (tmp_path / "best").glob("after-*")}
    assert met.pop("after-0") == 50
    assert 0 < met["after-7"] < 10
