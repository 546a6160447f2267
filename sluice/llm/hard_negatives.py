"""Hard negatives: for each anchor and positive, similar rows of other labels, ruled out by angles before scoring.

A few rows serve as reference directions.  Every row belongs to the nearest
one and stores its angle to it.  By the triangle inequality, the angle between
an anchor and a row lies between the difference and the sum of their angles to
the same direction; with their norms this bounds the score, so only a window of
each direction's rows, sorted by angle, can hold scores of a wanted range.
Those alone are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.session import fresh_folder

SCALE = 256
# A hundred times the score of rows of larger norm would not fit 64 bits.
MAX_NORM = 2.0**28
# Rows picked by a hash of their ids, from which directions are chosen; anchors
# meet them first, which tells how high a score has to be at least.
SAMPLE_ROWS = 1000
DIRECTIONS = 12
# Vector components of the rows that one group of a direction holds: 16 MB.
GROUP_COMPONENTS = 1 << 22
ANCHORS_AT_ONCE = 64
# Angles are rounded by far less than this.
SLACK = 1e-5

ROW_SCHEMA = "vec_id long, label long, norm double, direction int, angle double, vector array<int>"
HIT_SCHEMA = "anchor_id long, range int, vec_id long, score long"
AIM_SCHEMA = "vec_id long, label long, norm double, vector array<int>, ranges array<struct<low:long,high:long>>, directions array<int>"


@dataclass
class Rows:
    """Rows of vectors in whole numbers, those of one direction sorted by their angle to it."""

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray | None = None

    def take(self, places: np.ndarray) -> Rows:
        return Rows(self.ids[places], self.labels[places], self.norms[places], self.vectors[places],
                    None if self.angles is None else self.angles[places])


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.values.to_numpy()[offsets[0]:offsets[-1]]
    return out


def _rows(table: pa.Table | pa.RecordBatch, width: int) -> Rows:
    angles = table["angle"].to_numpy(zero_copy_only=False) if "angle" in table.schema.names else None
    return Rows(*(table[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "label", "norm")), _matrix(table["vector"], width), angles)


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return vectors / np.where(lengths > 0, lengths, 1)


def _scores(a: Rows, b: Rows) -> np.ndarray:
    """Exact inner products: floating point adds whole numbers exactly up to 2**53."""
    if len(a.ids) and len(b.ids) and a.norms.max() * b.norms.max() >= 2.0**52:
        return a.vectors.astype(np.int64) @ b.vectors.astype(np.int64).T
    return a.vectors @ b.vectors.T


def choose_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors that lie far apart: each next one is the farthest from those before."""
    units = _unit(vectors)
    chosen, nearest = units[:1], units @ units[:1].T
    while len(chosen) < min(count, len(units)) and nearest.max(axis=1).min() < 1 - 1e-9:
        chosen = np.concatenate([chosen, units[[nearest.max(axis=1).argmin()]]])
        nearest = units @ chosen.T
    return chosen


def angle_window(angle: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray,
                 norms: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Angles to a direction that rows may have whose score with an anchor lies between ``low`` and ``high``.

    ``angle`` is the anchor's own, ``norms`` the smallest and largest norm of the rows.
    """
    def widest(score, loosest):
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = score / (norm * loosest)
        return np.arccos(np.clip(cosine, -1, 1))

    apart = np.where(norm * norms[0] > 0, widest(low - 1.0, np.where(low > 1, norms[1], norms[0])), np.pi)
    close = np.where(norm * norms[0] > 0, widest(high + 1.0, np.where(high > -1, norms[0], norms[1])), 0)
    return np.maximum(angle - apart, close - angle) - SLACK, angle + apart + SLACK


def best_in_ranges(anchors: Rows, rows: Rows, low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> Iterator[tuple]:
    """``(anchor places, range number, row places, scores)`` of each anchor's ``count`` best rows within each of its ranges.

    Equal scores rank by smaller id.  ``low`` and ``high`` have a column for each range; an empty one has low > high.
    """
    scores = _scores(anchors, rows)
    fits = (anchors.labels[:, None] == rows.labels) == same_label
    fits &= anchors.ids[:, None] != rows.ids
    for number in range(low.shape[1]):
        inside = fits & (scores >= low[:, [number]]) & (scores <= high[:, [number]])
        crowded = np.flatnonzero(inside.sum(axis=1) > count)
        if len(crowded):
            wanted = np.where(inside[crowded], scores[crowded], -2**62)
            inside[crowded] &= wanted >= -np.partition(-wanted, count - 1, axis=1)[:, [count - 1]]
        anchor, row = np.nonzero(inside)
        found = scores[anchor, row].astype(np.int64)
        order = np.lexsort((rows.ids[row], -found, anchor))
        anchor, row, found = anchor[order], row[order], found[order]
        first = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < count
        yield anchor[first], number, row[first], found[first]


def _ranges(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ranges as two matrices; missing ones are empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    low = np.ones((len(lists), max(1, sizes.max(initial=0))), np.int64)
    high = np.zeros_like(low)
    there = np.arange(low.shape[1]) < sizes[:, None]
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    low[there], high[there] = values.field("low").to_numpy(), values.field("high").to_numpy()
    return low, high


def _quantise(scale: int):
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = np.diff(lists.offsets.to_numpy())
            with np.errstate(over="ignore"):
                values = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
                norms = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), values**2, len(sizes)))
            fits = norms < MAX_NORM
            kept = values[np.repeat(fits, sizes)].astype(np.int32)
            vectors = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes[fits])]).astype(np.int32), kept)
            places = pa.array(np.flatnonzero(fits))
            yield pa.record_batch([batch["vec_id"].take(places), batch["label"].take(places), pa.array(norms[fits]), vectors],
                                  names=["vec_id", "label", "norm", "vector"])
    return quantise


def _place(directions: np.ndarray):
    """Give every row its nearest direction and its angle to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _unit(_matrix(batch["vector"], directions.shape[1])) @ directions.T
            nearest = cosines.argmax(axis=1)
            angles = np.arccos(np.clip(cosines[np.arange(len(nearest)), nearest], -1, 1))
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["norm"], pa.array(nearest, pa.int32()), pa.array(angles), batch["vector"]],
                                  names=["vec_id", "label", "norm", "direction", "angle", "vector"])
    return place


@dataclass
class Index:
    """The placed rows, and what is known of each direction: its norms, angles and number of groups."""

    rows: DataFrame
    sample: Rows
    directions: np.ndarray
    known: dict[int, dict]

    def search(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The best ``count`` rows of each anchor within each of its ``ranges``: ``anchor_id``, ``range``, ``vec_id``, ``score``.

        Each anchor goes to every group of rows that its windows meet; a group
        is held in memory while the anchors stream past it.
        """
        aimed = anchors.mapInArrow(_aim(self.sample, self.directions, self.known, count, same_label), AIM_SCHEMA)
        groups = F.create_map(*(F.lit(x) for k, v in self.known.items() for x in (k, v["groups"])))
        sent = (aimed.withColumn("direction", F.explode("directions"))
                .withColumn("group", F.explode(F.sequence(F.lit(0), groups[F.col("direction")] - 1))))
        rows = self.rows.withColumn("group", F.pmod(F.xxhash64("vec_id"), groups[F.col("direction")]).cast("int"))
        together = rows.unionByName(sent.drop("directions"), allowMissingColumns=True)
        # Scoring takes far longer than its few bytes suggest, so the number of tasks is given.
        tasks = 2 * sum(facts["groups"] for facts in self.known.values())
        hits = (together.repartition(tasks, "direction", "group").sortWithinPartitions("direction", "group", F.col("ranges").isNotNull())
                .mapInArrow(_meet(self.directions, count, same_label), HIT_SCHEMA))
        best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _aim(sample: Rows, directions: np.ndarray, known: dict[int, dict], count: int, same_label: bool):
    """Raise each range's lower end to what the sample already reaches, and list the directions whose rows it may meet."""
    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = _rows(batch, directions.shape[1])
            low, high = _ranges(batch["ranges"])
            for first in range(0, len(low), ANCHORS_AT_ONCE):
                some = np.arange(first, min(first + ANCHORS_AT_ONCE, len(low)))
                for anchor, number, _, found in best_in_ranges(anchors.take(some), sample, low[some], high[some], count, same_label):
                    full = np.flatnonzero(np.bincount(anchor, minlength=len(some)) == count)
                    last = np.searchsorted(anchor, full, "right") - 1
                    low[some[full], number] = found[last]
            angles = np.arccos(np.clip(_unit(anchors.vectors) @ directions.T, -1, 1))
            met = np.zeros((len(low), len(directions)), bool)
            for direction, facts in known.items():
                start, end = angle_window(angles[:, [direction]], anchors.norms[:, None], low, high, facts["norms"])
                met[:, direction] = ((low <= high) & (start <= facts["angles"][1]) & (end >= facts["angles"][0])).any(axis=1)
            bounds = np.arange(len(low) + 1, dtype=np.int32) * low.shape[1]
            ranges = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(low.ravel()), pa.array(high.ravel())], ["low", "high"]))
            listed = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(met.sum(axis=1))]).astype(np.int32), np.nonzero(met)[1].astype(np.int32))
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["norm"], batch["vector"], ranges, listed],
                                  names=["vec_id", "label", "norm", "vector", "ranges", "directions"])
    return aim


def _meet(directions: np.ndarray, count: int, same_label: bool):
    """Score anchors with the rows of their window; every group's rows come first, then the anchors sent to it."""
    width = directions.shape[1]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, rows = None, [], None
        for batch in batches:
            keys = np.stack([batch["direction"].to_numpy(), batch["group"].to_numpy(), batch["ranges"].is_valid().to_numpy(zero_copy_only=False)])
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for first, last in zip([0, *edges], [*edges, len(batch)]):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                if group != tuple(keys[:2, first]):
                    group, held, rows = tuple(keys[:2, first]), [], None
                if not keys[2, first]:
                    held.append(part)
                elif held:
                    if rows is None:
                        rows = _rows(pa.Table.from_batches(held), width)
                        rows = rows.take(np.argsort(rows.angles, kind="stable"))
                    yield from score(part, rows, directions[group[0]])

    def score(part: pa.RecordBatch, rows: Rows, direction: np.ndarray) -> Iterator[pa.RecordBatch]:
        anchors, (low, high) = _rows(part.drop_columns(["angle"]), width), _ranges(part["ranges"])
        anchors.angles = np.arccos(np.clip(_unit(anchors.vectors) @ direction, -1, 1))
        start, end = angle_window(anchors.angles[:, None], anchors.norms[:, None], low, high, (rows.norms.min(), rows.norms.max()))
        used = low <= high
        start = np.searchsorted(rows.angles, np.where(used, start, np.inf).min(axis=1), "left")
        end = np.searchsorted(rows.angles, np.where(used, end, -np.inf).max(axis=1), "right")
        # Anchors with alike windows are scored together.
        order = np.lexsort((end, start))
        for first in range(0, len(order), ANCHORS_AT_ONCE):
            some = order[first:first + ANCHORS_AT_ONCE]
            window = np.arange(start[some].min(), max(end[some].max(), start[some].min()))
            near = rows.take(window)
            for anchor, number, row, found in best_in_ranges(anchors.take(some), near, low[some], high[some], count, same_label):
                yield pa.record_batch([pa.array(anchors.ids[some][anchor]), pa.array(np.full(len(anchor), number, np.int32)),
                                       pa.array(near.ids[row]), pa.array(found)], names=["anchor_id", "range", "vec_id", "score"])
    return meet


def index_vectors(spark: SparkSession, vectors: DataFrame, folder: str, scale: int = SCALE) -> Index | None:
    """Write every usable row with its direction and angle below ``folder``; None if there is no such row."""
    usable = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
    whole = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    whole = (whole.mapInArrow(_quantise(scale), "vec_id long, label long, norm double, vector array<int>")
             .groupBy("vec_id").agg(F.min(F.struct("label", "norm", "vector")).alias("row")).select("vec_id", "row.*"))
    whole.write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    if not len(sample):
        return None
    width = max(1, whole.agg(F.max(F.size("vector"))).first()[0])
    sample = _rows(sample, width)
    directions = choose_directions(sample.vectors, DIRECTIONS)
    whole.mapInArrow(_place(directions), ROW_SCHEMA).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    facts = placed.groupBy("direction").agg(F.count("*").alias("n"), F.min("norm"), F.max("norm"), F.min("angle"), F.max("angle")).collect()
    known = {d: {"groups": -(-n * width // GROUP_COMPONENTS), "norms": norms, "angles": angles}
             for d, n, *spans in facts for norms, angles in [(tuple(spans[:2]), tuple(spans[2:]))]}
    return Index(placed, sample, directions, known)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For anchors and the rows of their label most like them, the most similar rows of other labels in a range below.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns
    are ignored.  Components count as ``floor(256 * x)`` and the score of two rows is their
    inner product; equal scores rank by smaller ``vec_id``.  Anchors are the
    rows whose ``vec_id`` is divisible by ``anchor_every``; their positives are the first
    ``positives`` other rows of the same label.  A negative's score lies between ``least_percent``
    and ``most_percent`` of the positive's.

    Rows without an id, a label, a vector or any finite component of it take no
    part, nor do vectors too long for 64-bit scores.  Of rows repeated under one
    id, the one of the smallest label, then norm, then vector counts.  Shorter vectors count as ending in zeros.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without such rows has none.
    """
    folder = fresh_folder(spark, "hard-negatives")
    index = index_vectors(spark, vectors, folder)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if index is None:
        return spark.createDataFrame([], schema)
    anchors = index.rows.where(F.col("vec_id") % anchor_every == 0).select("vec_id", "label", "norm", "vector")
    most = F.lit(np.iinfo(np.int64).max).cast("long")
    everything = F.array(F.struct((-most).alias("low"), most.alias("high")))
    (index.search(anchors.withColumn("ranges", everything), positives, True)
     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("range"))
     .write.parquet(f"{folder}/positives"))
    liked = spark.read.parquet(f"{folder}/positives")
    # Whole scores s with least * p <= 100 * s <= most * p; there are none for a negative p.
    wanted = (liked.withColumn("low", F.expr(f"if(positive_score < 0, 1, ({least_percent} * positive_score + 99) div 100)"))
              .withColumn("high", F.expr(f"if(positive_score < 0, 0, {most_percent} * positive_score div 100)"))
              .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("range", "low", "high"))).alias("ranges"))
              .withColumn("ranges", F.expr("transform(ranges, r -> struct(r.low, r.high))")))
    found = index.search(anchors.join(wanted, "vec_id"), negatives, False)
    return (found.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
            .join(liked, ["anchor_id", "range"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"))
