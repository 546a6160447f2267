"""Find benchmark items in documents by greedy string tiling, so that reordered passages count too."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.words import find_words, text_slices, window_hashes, window_starts, word_hashes
from sluice.session import table_path

# The shortest run of words that counts as a match.
MIN_MATCH = 5
# An item counts as leaked when matches cover this share of its words.
MIN_COVERAGE = 0.5
# Benchmarks are sent to the tasks in blocks of about this many bytes; each block is one pass.
BLOCK_BYTES = 16 << 20

SCHEMA = "doc_id long, item_id long, coverage double, n_tiles long, tiles array<struct<start: long, words: long>>"


@dataclass
class BenchmarkIndex:
    """Word hashes of some benchmark items, and where each of their seeds begins."""

    items: list[tuple[int, np.ndarray]]
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def index_items(rows: list[tuple[int, str | None]]) -> BenchmarkIndex:
    items, seeds, owners, places = [], [], [], []
    for part in text_slices(pa.array([text for _, text in rows], pa.string())):
        words = find_words(part)
        hashes = word_hashes(part, words)
        for row in range(len(part)):
            own = hashes[words.bounds[row]:words.bounds[row + 1]]
            found = window_hashes(own, MIN_MATCH)
            seeds.append(found)
            owners.append(np.full(len(found), len(items)))
            places.append(np.arange(len(found)))
            items.append((rows[part.first + row][0], own))
    empty = [np.zeros(0, np.int64)]
    seeds, owners, places = np.concatenate(seeds or [np.zeros(0, np.uint64)]), np.concatenate(owners or empty), np.concatenate(places or empty)
    order = np.argsort(seeds, kind="stable")
    return BenchmarkIndex(items, seeds[order], owners[order], places[order])


def tile(pairs: list[tuple[int, int]], min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start, item start, words)`` from the places where a text and an item share a seed.

    Seeds in a row on one diagonal form a match.  The longest match is marked
    first; what marked words leave of a later match competes again by its own
    length.
    """
    runs: list[tuple[int, int, int]] = []
    diagonals = defaultdict(list)
    for start, place in pairs:
        diagonals[start - place].append(start)
    for shift, starts in diagonals.items():
        starts.sort()
        first = starts[0]
        for here, following in zip(starts, starts[1:] + [None]):
            if following != here + 1:
                runs.append((-(here - first + min_match), first, first - shift))
                first = following
    heapq.heapify(runs)
    marked, marked_item, tiles = set(), set(), []
    while runs:
        length, start, place = heapq.heappop(runs)
        free = [i for i in range(-length) if start + i not in marked and place + i not in marked_item]
        if len(free) == -length:
            marked.update(range(start, start - length))
            marked_item.update(range(place, place - length))
            tiles.append((start, place, -length))
            continue
        pieces = np.split(free, np.flatnonzero(np.diff(free) > 1) + 1) if free else []
        for piece in pieces:
            if len(piece) >= min_match:
                heapq.heappush(runs, (-len(piece), start + int(piece[0]), place + int(piece[0])))
    return sorted(tiles)


def leaks(texts: pa.Array, index: BenchmarkIndex) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
    """``(row, item id, coverage, tiles)`` for every text that holds enough of an item."""
    for part in text_slices(texts):
        words = find_words(part)
        starts = window_starts(words.bounds, MIN_MATCH)
        found = window_hashes(word_hashes(part, words), MIN_MATCH)
        if not len(starts) or not len(index.seeds):
            continue
        found = found[starts]
        low, high = np.searchsorted(index.seeds, found, "left"), np.searchsorted(index.seeds, found, "right")
        hits = np.flatnonzero(high > low)
        rows = np.searchsorted(words.bounds, starts[hits], "right") - 1
        shared = defaultdict(list)
        for hit, row in zip(hits, rows):
            for seed in range(low[hit], high[hit]):
                shared[int(row), int(index.owners[seed])].append((int(starts[hit] - words.bounds[row]), int(index.places[seed])))
        for (row, owner), pairs in shared.items():
            item_id, item = index.items[owner]
            tiles = tile(pairs)
            coverage = sum(length for _, _, length in tiles) / len(item)
            if coverage >= MIN_COVERAGE:
                yield part.first + row, item_id, coverage, tiles


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark's items, indexed a bounded number of bytes at a time."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct()
        yield index_items([tuple(r) for r in own.collect()])


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``coverage`` (the share of
    the item's words inside matches of five words or more, in any order) for
    pairs from 0.5 up, and the matches as word positions in the document.
    Letters A-Z match in either case.

    NULL and empty texts on either side hold nothing, and neither does an item
    of fewer than five words.  Repeated documents are each reported; repeated
    items once.
    """
    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").cast(pa.int64())
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": ids[row].as_py(), "item_id": item, "coverage": coverage, "n_tiles": len(tiles),
                      "tiles": [{"start": s, "words": n} for s, _, n in tiles]}
                     for row, item, coverage, tiles in leaks(batch.column("text"), shared.value)],
                    schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int64()),
                                      ("tiles", pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())])))]))
        return run

    texts = docs.select("doc_id", "text")
    return reduce(DataFrame.unionByName, [texts.mapInArrow(search(spark.sparkContext.broadcast(index)), SCHEMA)
                                          for index in benchmark_blocks(benchmark)])


def remove_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns stay as they are."""
    def keep(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in leaks(batch.column("text"), shared.value)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for index in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(keep(spark.sparkContext.broadcast(index)), docs.schema)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all ``documents``."""
    read = lambda name: spark.read.parquet(table_path(tables_dir, name))
    return find_leaks(spark, read("documents"), read("benchmark"))
