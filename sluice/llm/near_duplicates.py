"""Near-duplicate documents by an inverted join of MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.components import connected_components
from sluice.llm.words import mix, shingle_sets, text_slices
from sluice.session import fresh_folder, table_path

# A signature has one coordinate for each of 24 equal ranges of hash values: the
# smallest shingle hash in that range.  Two sets of similarity 0.75 agree in 18
# coordinates on average and in fewer than 9 with a chance of 4 in 100,000.
COORDINATES = 24
MIN_SHARE = 0.375
# Documents compared in one task; a larger group is cut into blocks and every
# pair of blocks is a task of its own.
BLOCK_DOCS = 1500
COLUMNS_AT_ONCE = 4096
VALUES_AT_ONCE = 1 << 20
# Multiplications that take as long as looking up one value.
LOOKUP_COST = 2000

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_hash long, coordinates array<long>"


def needed_matches(n_coordinates):
    """Coordinates that must agree, for a signature with this many filled ones."""
    return np.maximum(1, np.floor(np.asarray(n_coordinates) * MIN_SHARE)).astype(np.int64)


def signature_coordinates(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash in each filled range, for each sorted shingle set; and where each set's begin."""
    ranges = ((values >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least = np.ones(len(values), bool)
    least[1:] = (ranges[1:] != ranges[:-1]) | (owners[1:] != owners[:-1])
    return values[least], np.searchsorted(owners[least], np.arange(len(bounds)))


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for part in text_slices(batch.column(1)):
                values, bounds = shingle_sets(part, width)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values))]).astype(np.uint64)
                least, least_bounds = signature_coordinates(values, bounds)
                coordinates = pa.ListArray.from_arrays(
                    pa.array(least_bounds.astype(np.int32)), pa.array(least.view(np.int64)))
                yield pa.record_batch({
                    "doc_id": ids.slice(part.first, len(part)),
                    "n_shingles": pa.array(np.diff(bounds).astype(np.int64)),
                    "set_hash": pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                    "coordinates": coordinates})
    return sign


def _prefix_postings(representatives: DataFrame) -> DataFrame:
    """Documents under their rarest coordinate values.

    Values that no other document has are never posted.  Of the rest, each
    document skips its most frequent ones, as many as it can without losing a
    partner: a pair that agrees in ``m`` coordinates also agrees in one outside
    the ``m - 1`` most frequent of either document.
    """
    values = representatives.select("doc_id", F.size("coordinates").alias("filled"), F.explode("coordinates").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    ranked = (values.join(shared, "value").groupBy("doc_id", "filled")
              .agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("posted")))
    skipped = F.greatest(F.lit(1), F.floor(F.col("filled") * MIN_SHARE)) - 1
    return (ranked.where(F.size("posted") > skipped)
            .select("doc_id", F.aggregate("posted", F.lit(0).cast("long"), lambda s, p: s + p.documents).alias("weight"),
                    F.explode(F.slice("posted", F.lit(1), (F.size("posted") - skipped).cast("int"))).alias("p"))
            .select("doc_id", "weight", F.col("p.value").alias("value")))


def groups_to_compare(postings: DataFrame) -> DataFrame:
    """Blocks of documents to compare: posting lists with the same heaviest document are merged.

    ``postings`` has ``doc_id``, its ``weight`` and a ``value`` it is posted under.

    Copies of one text share most lists and so one heaviest document; merging
    sends each of them to a task once instead of once per coordinate.
    """
    heaviest = postings.groupBy("value").agg(F.max(F.struct("weight", "doc_id")).alias("top"), F.count("*").alias("n")).where("n > 1")
    members = postings.join(heaviest, "value").select(F.col("top.doc_id").alias("centre"), "doc_id").distinct()
    blocks = members.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "centre").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "centre", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def _agreements(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count coordinates in which two signature tables (0: empty) agree, for all row pairs."""
    total = np.zeros((len(left), len(right)), np.uint8)
    for i in range(COORDINATES):
        total += (left[:, i, None] == right[None, :, i]) & (left[:, i, None] != 0)
    return total


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact intersection sizes of all row pairs, as products of 0/1 tables a few columns at a time."""
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(codes, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[codes]
    rows, codes = rows[keep], column[codes[keep]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(codes, [start, start + COLUMNS_AT_ONCE])
        table = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        table[rows[a:b], codes[a:b] - start] = 1
        total += table[left] @ table[right].T
    return total


def _overlaps_of_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Exact intersection sizes of the likely pairs alone, by looking up each value of one set in the other."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    # Sets are sorted, so these keys ascend.
    keys = np.repeat(np.arange(len(sets)), sizes) * len(values) + codes
    rows, columns = np.nonzero(likely)
    total = np.zeros(likely.shape, np.float32)
    step = max(1, VALUES_AT_ONCE // max(1, int(sizes.max())))
    for first in range(0, len(rows), step):
        row, column = rows[first:first + step], columns[first:first + step]
        a, b = left[row], right[column]
        pair = np.repeat(np.arange(len(a)), sizes[a])
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[a]) - sizes[a], sizes[a]) + starts[a][pair]
        wanted = b[pair] * len(values) + codes[place]
        found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
        total[row, column] = np.bincount(pair, found, len(a))
    return total


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                   likely: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the same items as all links between likely pairs would.

    ``likely`` is a table of the pairs to confirm on the full sets, one row for
    each index in ``left`` and one column for each in ``right``.
    """
    likely = likely & (left[:, None] != right[None, :])
    rows, columns = likely.any(1), likely.any(0)
    left, right, likely = left[rows], right[columns], likely[rows][:, columns]
    if not len(left):
        return []
    used = np.union1d(left, right)
    sides = [sets[i] for i in used], np.searchsorted(used, left), np.searchsorted(used, right)
    # Few likely pairs are looked up one by one; many cost less as products of whole tables.
    single = likely.sum() * LOOKUP_COST < likely.size * len(used)
    common = _overlaps_of_pairs(*sides, likely) if single else _overlaps(*sides)
    sizes = np.array([len(s) for s in sets])
    linked = likely & (100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common))
    forward = {int(a): right[row] for a, row in zip(left, linked) if row.any()}
    backward = {int(b): left[column] for b, column in zip(right, linked.T) if column.any()}
    # A walk over the links from each smallest item; only tree links leave the task.
    seen, links = np.zeros(len(sets), bool), []
    for root in np.argsort(ids, kind="stable"):
        if seen[root]:
            continue
        seen[root], queue = True, [int(root)]
        while queue:
            node = queue.pop()
            for table in (forward, backward):
                if node in table:
                    fresh = table[node][~seen[table[node]]]
                    seen[fresh] = True
                    links += [(int(ids[root]), int(ids[x])) for x in fresh]
                    queue += fresh.tolist()
    return links


def block_sides(own: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows to compare with each other: all with all in one block, else one block with the other."""
    rows = np.arange(len(own))
    return (rows, rows) if low == high else (rows[own == low], rows[own == high])


def link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _compare(width: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        ids, own = group["doc_id"].to_numpy(), group["own"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        sets: list[np.ndarray] = []
        signatures = np.zeros((len(ids), COORDINATES), np.uint64)
        for part in text_slices(group["text"]):
            values, bounds = shingle_sets(part, width)
            least, least_bounds = signature_coordinates(values, bounds)
            rows = part.first + np.repeat(np.arange(len(part)), np.diff(least_bounds))
            signatures[rows, ((least >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)] = least
            sets += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        left, right = block_sides(own, low, high)
        need = needed_matches((signatures != 0).sum(1))
        likely = _agreements(signatures[left], signatures[right]) >= np.maximum(need[left][:, None], need[right][None, :])
        return link_table(spanning_links(ids, sets, left, right, likely, percent))
    return compare


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (whether the
    document is the one its component keeps).

    A NULL, empty or blank text has no shingles and is linked with nothing, not
    even with another empty one.  Rows repeated under one ``doc_id`` each come
    back with the same component.  A NULL ``doc_id`` comes back as a component
    of its own (NULL) and is kept.  Similarities exactly at the threshold link.

    Identical sets are merged first.  One document of each distinct set is then
    posted under its signature coordinates; documents that meet in a posting
    list are compared, first by the number of coordinates that agree and then
    on their full sets.
    """
    folder = fresh_folder(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(_signatures(width), SIGNATURE_SCHEMA).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = classes.where("n > 1")
    copied = filled.join(copies, ["set_hash", "n_shingles"]).where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    representatives = filled.join(copied.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_anti")

    groups_to_compare(_prefix_postings(representatives)).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    similar = (groups.hint("merge").join(texts, "doc_id")
               .groupBy("centre", "low", "high")
               .applyInArrow(_compare(width, percent), "a long, b long"))
    components = connected_components(spark, copied.unionByName(similar))
    return (signed.join(components, signed.doc_id == components.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without all but the first of each near-duplicate group; columns stay as they are.

    Rows without a ``doc_id`` stay.  Rows repeated under a kept ``doc_id`` stay too.
    """
    dropped = near_duplicates(spark, docs).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs.doc_id == F.col("_dropped"), "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(spark, spark.read.parquet(table_path(tables_dir, "documents")))
