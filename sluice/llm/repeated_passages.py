"""Find passages that repeat across documents through a sparse suffix array.

Suffixes start only at content-selected positions: the smallest hash of 20 words
in each window of 50.  They are sorted by the words that follow, and every one is
compared with its neighbours, forward and back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.llm.words import TextSlice, find_words, span_hashes, text_slices, window_hashes, window_starts, word_hashes
from sluice.session import fresh_folder, table_path

MIN_WORDS = 50
# Equal windows of MIN_WORDS words have their smallest run of KEY_WORDS words at
# the same place, among SPAN such runs.  A suffix starts there.
KEY_WORDS = 20
SPAN = MIN_WORDS - KEY_WORDS + 1
# Words beside a key that its windows can reach, on both sides together.
REACH = SPAN - 1

SUFFIXES_AT_ONCE = 1 << 14

STRETCH_SCHEMA = "near long, whole long, doc_id long, first int, windows int, at int"
SUFFIX_SCHEMA = "near long, after binary, before binary, doc_id long, first int"
MATCH_SCHEMA = "doc_id long, first int, windows int, other long, window long"


def first_minimum(hashes: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Where the smallest hash of every ``span`` in a row stands; the first place, if it repeats."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    # Smallest from both block edges gives every window's minimum in two passes.
    size = -(-len(hashes) // span) * span
    padded = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(hashes)] = hashes
    blocks, places = padded.reshape(-1, span), np.arange(size).reshape(-1, span)
    least, fresh = np.minimum.accumulate(blocks, axis=1), np.ones(blocks.shape, bool)
    fresh[:, 1:] = blocks[:, 1:] < least[:, :-1]
    ahead = np.maximum.accumulate(np.where(fresh, places, 0), axis=1).ravel()
    blocks, places = blocks[:, ::-1], places[:, ::-1]
    least = np.minimum.accumulate(blocks, axis=1)
    fresh[:, 1:] = blocks[:, 1:] <= least[:, :-1]
    behind = np.minimum.accumulate(np.where(fresh, places, size), axis=1)[:, ::-1].ravel()
    early, late = behind[:len(hashes) - span + 1], ahead[span - 1:len(hashes)]
    return np.where(padded[early] <= padded[late], early, late)


def _slice_stretches(part: TextSlice) -> dict[str, np.ndarray]:
    """Cut the windows of each text into stretches of neighbours that hold the same suffix start."""
    words = find_words(part)
    hashes = word_hashes(part, words)
    keys, starts = window_hashes(hashes, KEY_WORDS), window_starts(words.bounds, MIN_WORDS)
    centres = first_minimum(keys)[starts] if len(starts) else starts
    edges = np.flatnonzero(np.append(True, np.diff(centres) != 0)) if len(starts) else starts
    first, windows = starts[edges], np.diff(np.append(edges, len(starts)))
    rows = np.searchsorted(words.bounds, first, "right") - 1
    return {"near": keys[centres[edges]].view(np.int64), "whole": span_hashes(hashes, first, first + windows + MIN_WORDS - 1).view(np.int64),
            "row": part.first + rows, "first": (first - words.bounds[rows]).astype(np.int32), "windows": windows.astype(np.int32),
            "at": (centres[edges] - first).astype(np.int32)}


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        for part in text_slices(batch.column("text")):
            found = _slice_stretches(part)
            yield pa.record_batch({"near": found["near"], "whole": found["whole"], "doc_id": ids[found["row"]],
                                   "first": found["first"], "windows": found["windows"], "at": found["at"]})


def _runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The hashes from each start to each end as bytes, eight for each word."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(hashes[places])])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of the stretches listed with each text: their key, and the words after and before it in the stretch."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        listed = batch.column("stretches")
        for part in text_slices(batch.column("text")):
            words = find_words(part)
            hashes = word_hashes(part, words)
            own = listed.slice(part.first, len(part))
            rows = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy(zero_copy_only=False))
            first, windows, at = (own.flatten().field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("first", "windows", "at"))
            # Rows of one doc_id may differ in text: a shorter one lacks some of the places.
            inside = np.flatnonzero(first + windows + MIN_WORDS - 1 <= words.counts()[rows])
            for some in np.split(inside, range(SUFFIXES_AT_ONCE, len(inside), SUFFIXES_AT_ONCE)):
                start = words.bounds[rows[some]] + first[some]
                key, end = start + at[some], start + windows[some] + MIN_WORDS - 1
                yield pa.record_batch({"near": span_hashes(hashes, key, key + KEY_WORDS).view(np.int64),
                                       "after": _runs(hashes, key + KEY_WORDS, end), "before": _runs(hashes, start, key),
                                       "doc_id": ids[part.first + rows[some]], "first": first[some].astype(np.int32)})


def _word_table(column: pa.Array, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each row from the key outwards, padded with 0; and how many there are."""
    _, bounds, body = column.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1] // 8
    sizes = np.diff(bounds)
    rows = np.repeat(np.arange(len(column)), sizes)
    places = np.arange(bounds[0], bounds[-1])
    table = np.zeros((len(column), REACH), np.uint64)
    columns = np.repeat(bounds[1:], sizes) - 1 - places if backwards else places - np.repeat(bounds[:-1], sizes)
    if len(places):
        table[rows, columns] = np.frombuffer(body, np.uint64, int(bounds[-1]))[places]
    return table, sizes


def _shared(table: np.ndarray, sizes: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many words, from the key outwards, each row has in common with its partner."""
    same = np.zeros((len(rows), REACH + 1), bool)
    same[:, :-1] = table[rows] == table[others]
    return np.minimum(same.argmin(axis=1), np.minimum(sizes[rows], sizes[others]))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of 50 words or more between neighbours of sorted suffixes, and single windows where others may match.

    Neighbours share the longest run of words after the key, not always the
    longest on both sides.  With two different suffixes under a key that is the
    same.  With more, or where a batch cuts a key's suffixes, and a window is
    still unmatched, all windows under the key come back too, by their hash.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        near, ids, first = (batch.column(n).to_numpy() for n in ("near", "doc_id", "first"))
        (after, n_after), (before, n_before) = _word_table(batch.column("after")), _word_table(batch.column("before"), True)
        rows, windows = np.arange(len(near)), n_before + n_after - REACH + 1
        new_key = np.append(True, near[1:] != near[:-1])
        # The closest rows of other documents, past those of the same one.
        edge = np.flatnonzero(np.append(new_key[1:] | (ids[1:] != ids[:-1]), True))
        run = np.searchsorted(edge, rows)
        low, high, gained = np.zeros((2, len(rows)), np.int64), np.zeros((2, len(rows)), np.int64), np.zeros((2, len(rows)), np.int64)
        for side, others in enumerate((np.append(-1, edge)[run], edge[run] + 1)):
            own = np.flatnonzero((others >= 0) & (others < len(near)))
            own = own[near[others[own]] == near[own]]
            back, ahead = _shared(before, n_before, own, others[own]), _shared(after, n_after, own, others[own])
            hit = back + ahead >= REACH
            own, back, ahead = own[hit], back[hit], ahead[hit]
            low[side, own], high[side, own] = n_before[own] - back, n_before[own] + ahead - REACH + 1
            gained[side, own] = high[side, own] - low[side, own]
            yield pa.record_batch({"doc_id": ids[own], "first": (first[own] + low[side, own]).astype(np.int32), "windows": gained[side, own].astype(np.int32),
                                   "other": ids[others[own]], "window": pa.nulls(len(own), pa.int64())})
        both = np.where(gained.min(0) > 0, np.maximum(high.min(0) - low.max(0), 0), 0)
        unmatched = gained.sum(0) - both < windows
        fresh = new_key.copy()
        fresh[1:] |= (n_after[1:] != n_after[:-1]) | (n_before[1:] != n_before[:-1]) | (after[1:] != after[:-1]).any(1) | (before[1:] != before[:-1]).any(1)
        group = np.cumsum(new_key) - 1
        look_up = (np.bincount(group, unmatched) > 0) & (np.bincount(group, fresh) > 2)
        look_up[[0, -1]] = True
        yield from _single_windows(np.flatnonzero(look_up[group]), near, ids, first, windows, (before, n_before), (after, n_after))


def _single_windows(rows: np.ndarray, near: np.ndarray, ids: np.ndarray, first: np.ndarray, windows: np.ndarray,
                    before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Hash every window of the given suffixes, from the key and the words beside it."""
    if not len(rows):
        return
    line = np.concatenate([before[0][rows][:, ::-1], near[rows, None].view(np.uint64), after[0][rows]], axis=1)
    counts = windows[rows]
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.arange(len(rows)) * line.shape[1] + REACH - before[1][rows], counts) + nth
    owner = np.repeat(rows, counts)
    yield pa.record_batch({"doc_id": ids[owner], "first": (first[owner] + nth).astype(np.int32), "windows": np.ones(len(owner), np.int32),
                           "other": pa.nulls(len(owner), pa.int64()), "window": span_hashes(line.ravel(), at, at + SPAN).view(np.int64)})


def _with_owners(rows: DataFrame, key: str, folder: str, how: str = "inner", **more: str) -> DataFrame:
    """Add ``low`` and ``high``, the smallest and largest document with the same ``key``, where they differ."""
    (rows.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), *(F.expr(e).alias(n) for n, e in more.items()))
     .where("low < high").write.parquet(f"{folder}/shared-{key}"))
    shared = rows.sparkSession.read.parquet(f"{folder}/shared-{key}")
    return rows.join(shared.hint("merge"), key, how)


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Runs of 50 words or more that a document shares with another one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per passage: ``doc_id``, ``start_word`` and ``end_word`` (exclusive),
    ``n_words``, and ``other_doc_id``, a document that shares 50 words of it or
    more.  Overlapping passages of a document are merged.  A-Z match a-z.

    Every window of 50 words that another document has is found.  Suffixes that
    agree as far as their windows reach are merged first; the others are sorted
    and compared with their neighbours.  Where more than two differ and
    neighbours leave a window unmatched, the windows are looked up singly.

    Passages that repeat only within one document are not reported, nor are
    repeated rows of one ``doc_id`` (they count as one document).  NULL, empty
    and short texts, and rows without a ``doc_id``, have no passages.
    """
    folder = fresh_folder(spark, "repeated-passages")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    stretches = kept(texts.mapInArrow(_stretches, STRETCH_SCHEMA), "stretches")
    likely = kept(_with_owners(stretches, "near", folder, varied="min(whole) < max(whole)")
                  .select("whole", "doc_id", "first", "windows", "at", "varied"), "likely")
    merged = kept(_with_owners(likely, "whole", folder, "left").drop("whole"), "merged")
    # Of equal suffixes, those in two documents stand for all: any third place differs from one of them.
    chosen = (merged.where("low is null or (varied and doc_id in (low, high))").groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "windows", "at")).alias("stretches")))
    suffixes = kept(texts.join(chosen.hint("merge"), "doc_id").mapInArrow(_suffixes, SUFFIX_SCHEMA), "suffixes")
    # Dealt by document too, so a frequent key is cut between tasks; the words stay out of the sample that sets the ranges.
    order = ["near", "after", "before", "doc_id", "first"]
    matches = kept(suffixes.repartitionByRange("near", "doc_id").sortWithinPartitions(*order).mapInArrow(_compare_neighbours, MATCH_SCHEMA), "matches")
    single = _with_owners(matches.where("window is not null").select("doc_id", "first", "windows", "window"), "window", folder).drop("window")
    pair = lambda rows: rows.selectExpr("doc_id", "first", "windows", "if(doc_id = low, high, low) as other")
    found = (matches.where("window is null").drop("window")
             .unionByName(pair(merged.where("low is not null"))).unionByName(pair(single)))
    return _merge_spans(found.selectExpr("doc_id", "cast(first as long) as start_word",
                                         f"cast(first + windows + {MIN_WORDS - 1} as long) as end_word", "other as other_doc_id"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Union of each document's overlapping spans."""
    earlier = Window.partitionBy("doc_id").orderBy("start_word", "end_word", "other_doc_id")
    fresh = F.coalesce(F.col("start_word") > F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (spans.withColumn("fresh", fresh.cast("int"))
            .withColumn("passage", F.sum("fresh").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other_doc_id").alias("other_doc_id"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_doc_id"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages shared between all ``documents``."""
    return repeated_passages(spark, spark.read.parquet(table_path(tables_dir, "documents")))
