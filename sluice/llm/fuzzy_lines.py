"""Drop lines that nearly repeat: MinHash banding over character shingles, exact checks, one line kept per component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.components import connected_components
from sluice.llm.near_duplicates import groups_to_compare, link_table
from sluice.llm.words import SPACE, TextSlice, mix, running_hashes, text_slices
from sluice.session import fresh_folder, table_path

SHINGLE = 8
PERCENT = 75
# Lines of similarity 0.75 share all rows of one band or more with a chance of 99%.
BANDS, ROWS = 12, 4
MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)

# Lines a task remembers, to sign one it has just seen only once.
RECENT_LINES = 1 << 18

# Lines of small groups that are compared in one call.
LINES_TOGETHER = 400

LINE_SCHEMA = "doc_id long, line_no int, line_id long, bands array<long>"


def line_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word, without the white space around them: start, end, document, number in the document."""
    data = part.data
    feeds = np.flatnonzero(data == ord("\n"))
    rows = np.concatenate([np.searchsorted(part.offsets, feeds, "right") - 1, np.arange(len(part))])
    ends = np.concatenate([feeds, part.offsets[1:]])
    order = np.lexsort((ends, rows))
    rows, ends = rows[order], ends[order]
    first = np.searchsorted(rows, np.arange(len(part)))
    numbers = np.arange(len(rows)) - first[rows]
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts[first] = part.offsets[:-1]
    solid = np.flatnonzero(~SPACE[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    spoken = high > low
    return solid[low[spoken]], solid[high[spoken] - 1] + 1, rows[spoken], numbers[spoken]


def line_hashes(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per line, of its exact characters."""
    sums, shifts = running_hashes(part, lower=False)
    return mix((sums[ends] - sums[starts]) * shifts[starts] + (ends - starts).astype(np.uint64))


def character_shingles(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of SHINGLE characters in each line, and where each line's begin; short lines have one.

    A-Z count as a-z.  Repeated shingles are not removed.
    """
    sums, shifts = running_hashes(part)
    # Positions where characters, not bytes, begin.
    points = np.flatnonzero((part.data & 0xC0) != 0x80)
    points = np.append(points, len(part.data))
    low, high = np.searchsorted(points, starts), np.searchsorted(points, ends)
    counts = np.maximum(high - low - SHINGLE + 1, 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    begin = np.repeat(low - bounds[:-1], counts) + np.arange(bounds[-1])
    close = np.minimum(begin + SHINGLE, np.repeat(high, counts))
    begin, close = points[begin], points[close]
    return mix((sums[close] - sums[begin]) * shifts[begin]), bounds


def band_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key per line and band, from the smallest value of each row's permutation."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(bounds) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(bounds) - 1, band + 1, np.uint64)
        for row in range(ROWS):
            least = np.minimum.reduceat(short * MULTIPLIERS[band * ROWS + row], bounds[:-1])
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        keys[:, band] = key
    return keys


def _unseen(line_ids: np.ndarray, recent: np.ndarray) -> np.ndarray:
    """Marks the lines that neither stand earlier in the array nor in ``recent``, and remembers all of them there."""
    unseen = np.zeros(len(line_ids), bool)
    unseen[np.unique(line_ids, return_index=True)[1]] = True
    slots = line_ids % np.uint64(len(recent))
    unseen &= recent[slots] != line_ids
    recent[slots] = line_ids
    return unseen


def _sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line, and the band values of those that the task has not just signed."""
    recent = np.zeros(RECENT_LINES, np.uint64)
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64())
        for part in text_slices(batch.column("text"), 1 << 18):
            starts, ends, rows, numbers = line_spans(part)
            if not len(starts):
                continue
            whole = line_hashes(part, starts, ends)
            unseen = _unseen(whole, recent)
            keys = band_keys(*character_shingles(part, starts[unseen], ends[unseen])) if unseen.any() else np.zeros(0, np.uint64)
            bounds = np.concatenate([[0], np.cumsum(unseen * BANDS)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": ids.take(pa.array(part.first + rows)), "line_no": pa.array(numbers.astype(np.int32)),
                "line_id": pa.array(whole.view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel().view(np.int64)))})


def _shared_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``value`` and ``doc_id``, those whose value another ``doc_id`` has too, without repeats.

    A value's rows may go on in the partitions before and after, so the first
    and the last row always stay.
    """
    values, ids, matched = np.zeros(0, np.int64), np.zeros(0, np.int64), True
    for batch in batches:
        # The last row of the batch before waits here for its successor.
        values = np.concatenate([values, batch.column("value").to_numpy()])
        ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
        if not len(values):
            continue
        fresh = np.append(True, (values[1:] != values[:-1]) | (ids[1:] != ids[:-1]))
        values, ids = values[fresh], ids[fresh]
        same = values[1:] == values[:-1]
        before = np.append(matched, same)
        shared = np.flatnonzero(before[:-1] | same)
        yield pa.record_batch({"doc_id": pa.array(ids[shared]), "value": pa.array(values[shared])})
        values, ids, matched = values[-1:], ids[-1:], before[-1]
    yield pa.record_batch({"doc_id": pa.array(ids), "value": pa.array(values)})


def _overlaps(codes: np.ndarray, bounds: np.ndarray, mark: np.ndarray, line: int, others: np.ndarray) -> np.ndarray:
    """How many shingles of one line each of the others has; ``mark`` has a place per shingle and stays all False."""
    own = codes[bounds[line]:bounds[line + 1]]
    sizes = bounds[others + 1] - bounds[others]
    ends = np.cumsum(sizes)
    mark[own] = True
    found = mark[codes[np.repeat(bounds[others] - ends + sizes, sizes) + np.arange(ends[-1])]]
    mark[own] = False
    return np.add.reduceat(found, ends - sizes, dtype=np.int64)


def _compare_lines(group: pa.Table) -> pa.Table:
    """Links that join the lines of a group as all confirmed pairs that share a band would.

    A walk from each line confirms pairs on their full sets, but only with lines
    not reached yet: a pair that is joined already needs no comparison.
    """
    # A line comes once for each of the groups that are compared together.
    group = group.take(np.unique(group["doc_id"].to_numpy(), return_index=True)[1])
    ids, own = group["doc_id"].to_numpy(), group["own"].to_numpy()
    across = group["low"][0].as_py() != group["high"][0].as_py()
    keys, shingles, owners = [], [], []
    for part in text_slices(group["line"]):
        values, bounds = character_shingles(part, part.offsets[:-1], part.offsets[1:])
        keys.append(band_keys(values, bounds))
        shingles.append(values)
        owners.append(np.repeat(part.first + np.arange(len(part)), np.diff(bounds)))
    bands = np.concatenate(keys)
    values, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    lines, codes = np.divmod(np.unique(np.concatenate(owners) * len(values) + codes), len(values))
    bounds = np.searchsorted(lines, np.arange(len(ids) + 1))
    sizes, mark = np.diff(bounds), np.zeros(len(values), bool)
    links, left, queue = [], np.argsort(ids, kind="stable"), []
    # One row per band, in the order of the lines left.
    left_bands = np.ascontiguousarray(bands[left].T)
    while len(left):
        if not queue:
            queue, left, left_bands = [left[0]], left[1:], left_bands[:, 1:]
        line = queue.pop()
        likely = np.flatnonzero((left_bands == bands[line][:, None]).any(0))
        if not len(likely):
            continue
        others = left[likely]
        fits = 100 * np.minimum(sizes[others], sizes[line]) >= PERCENT * np.maximum(sizes[others], sizes[line])
        if across:
            fits &= own[others] != own[line]
        likely, others = likely[fits], others[fits]
        if not len(others):
            continue
        common = _overlaps(codes, bounds, mark, line, others)
        linked = 100 * common >= PERCENT * (sizes[others] + sizes[line] - common)
        if linked.any():
            links += [(int(ids[line]), int(ids[other])) for other in others[linked]]
            queue += others[linked].tolist()
            left, left_bands = np.delete(left, likely[linked]), np.delete(left_bands, likely[linked], axis=1)
    return link_table(links)


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the lines whose numbers come with each document.

    Rows of one ``doc_id`` may differ in text, so a line must also have the hash it was listed with.
    """
    for batch in batches:
        wanted = batch.column("wanted").to_pylist()
        for part in text_slices(batch.column("text")):
            starts, ends, rows, numbers = line_spans(part)
            whole = line_hashes(part, starts, ends).view(np.int64)
            place = {(int(r), int(n), int(h)): i for i, (r, n, h) in enumerate(zip(rows, numbers, whole))}
            found = [(w["line_id"], place[row, w["line_no"], w["line_id"]]) for row in range(len(part)) for w in wanted[part.first + row]
                     if (row, w["line_no"], w["line_id"]) in place]
            yield pa.record_batch({"doc_id": pa.array([i for i, _ in found], pa.int64()),
                                   "line": pa.array([part.data[starts[i]:ends[i]].tobytes().decode() for _, i in found], pa.string())})


def fuzzy_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group lines whose character shingle sets overlap by at least 75% of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per line with a word: ``doc_id``, ``line_no`` (from 0), ``first_doc_id``
    and ``first_line_no`` (the line its component keeps: the earliest by
    document and number), and ``kept``.

    Lines are compared without the white space around them and without regard
    to the case of A-Z; shingles are runs of eight characters, and a shorter
    line is one shingle.  NULL, empty and blank texts have no lines.  Lines of
    rows without a ``doc_id`` are left out.  Rows repeated under one ``doc_id``
    repeat its lines, and each comes back with the same answer.

    Equal lines are merged first.  The others meet in the buckets of their
    MinHash bands and are confirmed on their full sets.
    """
    folder = fresh_folder(spark, "fuzzy-lines")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    texts.mapInArrow(_sign_lines, LINE_SCHEMA).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    # One sorted pass finds the values that different lines share; a very
    # frequent value is cut by line, so no task has to take all of its rows.
    (lines.select(F.col("line_id").alias("doc_id"), F.explode("bands").alias("value"))
     .repartitionByRange("value", "doc_id").sortWithinPartitions("value", "doc_id")
     .mapInArrow(_shared_values, "doc_id long, value long").write.parquet(f"{folder}/postings"))
    postings = spark.read.parquet(f"{folder}/postings")
    # Line numbers are hashes: the largest in a bucket is a fair centre, the same one in most buckets of similar lines.
    groups_to_compare(postings.withColumn("weight", F.lit(0))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    places = lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("place"))
    wanted = (groups.select(F.col("doc_id").alias("line_id")).distinct().join(places, "line_id")
              .groupBy("place.doc_id").agg(F.collect_list(F.struct("line_id", "place.line_no")).alias("wanted")))
    # Repeated rows bring a line more than once.
    line_texts = (wanted.hint("merge").join(texts, "doc_id").mapInArrow(_line_texts, "doc_id long, line string")
                  .dropDuplicates(["doc_id"]))
    # Most groups hold very few lines, so many are compared at once.  Only lines
    # that share a band are ever paired, and those share a group already.
    bundles = groups.count() // LINES_TOGETHER + 1
    bundle = F.when(F.col("high") == 0, F.pmod(F.xxhash64("centre"), F.lit(bundles))).otherwise(F.col("centre"))
    links = (groups.withColumn("centre", bundle).hint("merge").join(line_texts, "doc_id").groupBy("centre", "low", "high").applyInArrow(_compare_lines, "a long, b long"))

    components = connected_components(spark, links)
    merged = (lines.join(components, lines.line_id == components.node, "left")
              .select("doc_id", "line_no", F.coalesce("component", "line_id").alias("component")))
    firsts = merged.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return (merged.join(firsts, "component")
            .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"))
            .withColumn("kept", F.expr("doc_id = first_doc_id and line_no = first_line_no")))


def document_fuzzy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-repeated lines in all ``documents``."""
    return fuzzy_lines(spark, spark.read.parquet(table_path(tables_dir, "documents")))
