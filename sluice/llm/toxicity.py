"""Toxicity scores of texts whose words may be disguised.

A disguised word (``1d10t``, ``stuuupid``, ``l o s e r``) is a noisy message: each
character could stand for several letters, a repeated letter for one or two,
and a gap for nothing.  The readings form a lattice, and the Viterbi algorithm
finds the one that a model of letter sequences, counted over all documents, finds likeliest.
The restored text is then scored by the words and beginnings of words that mark toxic documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.letters import ASCII_LETTER, LEAD, letter_mask, letter_runs
from sluice.llm.near_duplicates import drop_near_duplicates
from sluice.llm.words import TextSlice, find_words, mix, running_hashes, text_slices
from sluice.session import fresh_folder, table_path

# Letters of the sequence model: 0 for all that isn't one, then a-z and à-ÿ.
ALPHABET = " abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xE0, 0x100))
SYMBOL = {letter: i for i, letter in enumerate(ALPHABET)}
SIZE = len(ALPHABET)

# What else a character can stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
GAPS = " .-_*"
# Costs of a disguise, a dropped gap and a dropped repetition, in the model's unit (natural logarithms).
DISGUISE_COST, GAP_COST, REPEAT_COST = 1.0, 0.5, 0.5

# Labelled documents that marks are learnt from, picked by a hash of their ids, and marks kept.
MAX_LABELLED = 20_000
MAX_MARKS = 20_000
# Besides whole words, their beginnings of so many bytes can be marks.
BEGINNINGS = (6, 5, 4)
# Twice the log-likelihood ratio a mark needs against chance: one in a million.
LEAST_GAIN = 24
TOXIC_FROM = 0.7


def _symbols(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The model's symbol of every character, and where each document's begin; one boundary follows each document."""
    lookup, second = np.zeros(256, np.int64), np.zeros(256, np.int64)
    for letter, symbol in SYMBOL.items():
        if symbol and letter.isascii():
            lookup[ord(letter)] = lookup[ord(letter.upper())] = symbol
        elif symbol:
            # À-Þ are written 0x20 below à-þ.
            second[ord(letter) - 0x40] = second[ord(letter) - 0x60] = symbol
    symbols = lookup[part.data]
    after = np.flatnonzero(part.data[:-1] == LEAD) + 1
    symbols[after] = second[part.data[after]]
    kept = part.data != LEAD
    bounds = np.concatenate([[0], np.cumsum(kept)])[part.offsets]
    return np.insert(symbols[kept], bounds[1:], 0), bounds + np.arange(len(bounds))


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SIZE**3, np.int64)
    for batch in batches:
        for part in text_slices(batch.column(0)):
            symbols, _ = _symbols(part)
            symbols = np.concatenate([[0, 0], symbols])
            total += np.bincount((symbols[:-2] * SIZE + symbols[1:-1]) * SIZE + symbols[2:], minlength=SIZE**3)
    found = np.flatnonzero(total)
    yield pa.record_batch([pa.array(found, pa.int64()), pa.array(total[found])], names=["letters", "n"])


def letter_costs(docs: DataFrame) -> np.ndarray:
    """Cost of each letter after each two others, from the letter sequences of all documents.

    At most one row for each three letters of the alphabet reaches the driver.
    """
    counts = np.zeros((SIZE, SIZE, SIZE))
    rows = docs.select("text").mapInArrow(_count_letters, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[rows["letters"].to_numpy()] = rows["n"].to_numpy()
    # Rare beginnings lean on the letters that follow the last one alone, and those on all letters.
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SIZE)
    pairs = counts.sum(axis=0)
    pairs = (pairs + 5 * single) / (pairs.sum(axis=1, keepdims=True) + 5)
    return -np.log((counts + 5 * pairs) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


class Restorer:
    """Reads disguised words with given costs of letter sequences."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.ravel().tolist()
        self.restore = lru_cache(maxsize=100_000)(self._restore)

    @staticmethod
    def _readings(span: str) -> Iterator[list[tuple[str, int, float]]]:
        """For each place, what it can stand for: text, symbol (-1: nothing at all) and cost."""
        spaced = len(span) > 4 and all(c in GAPS for c in span[1::2])
        for char, run in itertools.groupby(span.lower()):
            count = len(list(run))
            own = [(char, SYMBOL.get(char, 0), 0.0)]
            own += [(letter, SYMBOL[letter], DISGUISE_COST) for letter in DISGUISES.get(char, "")]
            if spaced and char in GAPS:
                yield [*own, ("", -1, GAP_COST)]
            elif count > 2 and own[-1][1]:
                yield own
                yield [("", -1, 0.0)] + [(text, symbol, cost + REPEAT_COST) for text, symbol, cost in own]
            else:
                yield from [own] * count

    def _restore(self, span: str) -> str:
        """The likeliest reading of a span that begins and ends at a gap."""
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for readings in itertools.chain(self._readings(span), [[("", 0, 0.0)]]):
            further: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (first, second), (cost, path) in paths.items():
                row = (first * SIZE + second) * SIZE
                for text, symbol, extra in readings:
                    if symbol < 0:
                        state, total, longer = (first, second), cost + extra, path
                    else:
                        state, total, longer = (second, symbol), cost + extra + self.costs[row + symbol], (path, text)
                    if state not in further or total < further[state][0]:
                        further[state] = total, longer
            paths = further
        _, path = min(paths.values(), key=lambda found: found[0])
        texts = []
        while path:
            path, text = path
            texts.append(text)
        return "".join(reversed(texts))


def disguised_spans(part: TextSlice) -> list[tuple[int, int]]:
    """Byte spans of a slice that may hold a disguised word: signs among letters, letters three times or more, spaced letters."""
    data, words = part.data, find_words(part)
    letter = letter_mask(data)
    sign = np.zeros(256, bool)
    sign[[ord(c) for c in DISGUISES if c.isascii()]] = True
    # A sign counts if a letter follows, at once or after other signs.
    following = letter.copy()
    for _ in range(3):
        following[:-1] |= sign[data[:-1]] & following[1:]
    marks = np.zeros(len(data), bool)
    marks[:-1] = sign[data[:-1]] & following[1:]
    lowered = data | np.where(ASCII_LETTER[data], np.uint8(0x20), np.uint8(0))
    marks[2:] |= letter[2:] & (lowered[2:] == lowered[1:-1]) & (lowered[1:-1] == lowered[:-2])
    marked, letters = (np.concatenate([[0], np.cumsum(m)]) for m in (marks, letter))
    odd = (marked[words.ends] > marked[words.starts]) & (letters[words.ends] > letters[words.starts])
    spans = {int(a): int(b) for a, b in zip(words.starts[odd], words.ends[odd])}
    # Three or more words of one letter each, one space apart, within one document.
    alone = (words.ends - words.starts == 1) & letter[words.starts]
    linked = alone[1:] & alone[:-1] & (words.starts[1:] == words.ends[:-1] + 1) & (words.documents()[1:] == words.documents()[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], linked.astype(np.int8), [0]])))
    for first, last in zip(edges[::2], edges[1::2]):
        if last - first >= 2:
            spans[int(words.starts[first])] = int(words.ends[last])
    return sorted(spans.items())


def restore_slice(part: TextSlice, restorer: Restorer) -> TextSlice:
    """The slice with its disguised words in plain letters."""
    spans = disguised_spans(part)
    if not spans:
        return part
    pieces, at, body = [], 0, part.data.tobytes()
    growth = np.zeros(len(part.data) + 1, np.int64)
    for start, end in spans:
        plain = restorer.restore(body[start:end].decode("utf-8", "replace")).encode()
        pieces += [body[at:start], plain]
        growth[end] += len(plain) - (end - start)
        at = end
    data = np.frombuffer(b"".join([*pieces, body[at:]]), np.uint8)
    return TextSlice(part.first, data, part.offsets + np.cumsum(growth)[part.offsets])


@dataclass
class Marks:
    """Hashes of the words and beginnings that mark toxic documents, sorted, with the evidence each one gives."""

    hashes: np.ndarray
    weights: np.ndarray
    prior: float

    def __post_init__(self):
        # Most words are no marks; 20 bits of the hash tell so for nearly all of them.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def find(self, found: list[np.ndarray]) -> np.ndarray:
        """The place of each word's mark, -1 for none: the word itself if it is one, else its longest beginning that is."""
        out = np.full(len(found[0]), -1)
        for hashes in found:
            open_places = np.flatnonzero(self.seen[hashes >> np.uint64(44)] & (out < 0))
            at = np.minimum(np.searchsorted(self.hashes, hashes[open_places]), len(self.hashes) - 1)
            out[open_places] = np.where(self.hashes[at] == hashes[open_places], at, -1)
        return out


def word_marks(part: TextSlice) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words, then of their beginnings of each length (0: the word isn't longer); and each word's document."""
    lowered, runs = letter_runs(part)
    sums, shifts = running_hashes(TextSlice(part.first, lowered, part.offsets), lower=False)
    found = [mix((sums[runs.ends] - sums[runs.starts]) * shifts[runs.starts])]
    for size in BEGINNINGS:
        ends = np.minimum(runs.starts + size, len(lowered))
        hashes = mix((sums[ends] - sums[runs.starts]) * shifts[runs.starts] + np.uint64(size))
        found.append(np.where(runs.ends - runs.starts > size, hashes, np.uint64(0)))
    return found, runs.documents()


def _count_marks(costs: Broadcast):
    """How many toxic and how many other documents hold each word and beginning."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs.value)
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for part in text_slices(batch.column(0)):
                found, owners = word_marks(restore_slice(part, restorer))
                hashes, owners = np.concatenate(found), np.tile(owners, len(found))
                order = np.lexsort((owners, hashes))
                hashes, owners = hashes[order], owners[order]
                fresh = hashes > 0
                fresh[1:] &= (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                values, codes = np.unique(hashes[fresh], return_inverse=True)
                marked = np.bincount(codes, toxic[part.first + owners[fresh]], len(values)).astype(np.int64)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(marked), pa.array(np.bincount(codes, minlength=len(values)) - marked)],
                                      names=["mark", "toxic", "other"])
    return count


def _witnesses(costs: Broadcast, candidates: Broadcast):
    """One place of each candidate in each document, told by the words around it; copies of a passage give the same one."""
    def witness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(costs.value), candidates.value
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for part in text_slices(batch.column(0)):
                found, owners = word_marks(restore_slice(part, restorer))
                marks, words = known.find(found), found[0]
                hit = np.flatnonzero(marks >= 0)
                around = np.concatenate([[np.uint64(0)], words, [np.uint64(0)]])
                around = mix(around[hit] * np.uint64(3) + words[hit]) + around[hit + 2]
                marks, owners = marks[hit], owners[hit]
                order = np.lexsort((around, marks, owners))
                marks, owners, around = marks[order], owners[order], around[order]
                first = np.ones(len(order), bool)
                first[1:] = (marks[1:] != marks[:-1]) | (owners[1:] != owners[:-1])
                yield pa.record_batch([pa.array(known.hashes[marks[first]].view(np.int64)), pa.array(around[first].view(np.int64)),
                                       pa.array(toxic[part.first + owners[first]], pa.int32())], names=["mark", "around", "toxic"])
    return witness


def _significant(counts: DataFrame, toxic: float, total: float) -> Marks:
    """Marks that are toxic far more often than chance allows; each weighs the logarithm of how much likelier it makes toxicity."""
    share = toxic / total
    both = F.col("toxic") + F.col("other")
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / both / share)
                + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / both / (1 - share))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (total - toxic + 1))
    rows = (counts.where("toxic > 1").withColumn("gain", gain).withColumn("weight", weight).where((F.col("gain") > LEAST_GAIN) & (F.col("weight") > 1))
            .orderBy(F.desc("gain"), "mark").limit(MAX_MARKS).select("mark", "weight").toArrow())
    hashes, weights = rows["mark"].to_numpy().view(np.uint64), rows["weight"].to_numpy()
    order = np.argsort(hashes)
    marks = (hashes[order], weights[order]) if len(order) else (np.zeros(1, np.uint64), np.zeros(1))
    return Marks(*marks, math.log(share / (1 - share)))


def learn_marks(labelled: DataFrame, costs: Broadcast) -> Marks:
    """What marks toxic documents, from rows of ``text`` and ``toxic`` (0 or 1).

    Candidates are counted by documents.  They are then counted again by the
    different words around them, so that a passage many documents share counts
    once, and a beginning only where the whole word is no mark already.
    """
    toxic, total = (float(n or 0) for n in labelled.agg(F.sum("toxic"), F.count("*")).first())
    if not 0 < toxic < total:
        return Marks(np.zeros(1, np.uint64), np.zeros(1), math.log((toxic + 0.5) / (total - toxic + 0.5)))
    rows = labelled.select("text", "toxic")
    counts = (rows.mapInArrow(_count_marks(costs), "mark long, toxic long, other long")
              .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    candidates = labelled.sparkSession.sparkContext.broadcast(_significant(counts, toxic, total))
    places = (rows.mapInArrow(_witnesses(costs, candidates), "mark long, around long, toxic int").distinct()
              .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")))
    return _significant(places, toxic, total)


def _score(costs: Broadcast, marks: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(costs.value), marks.value
        for batch in batches:
            evidence = np.zeros(len(batch))
            for part in text_slices(batch.column("text")):
                found, owners = word_marks(restore_slice(part, restorer))
                places = known.find(found)
                hit = np.flatnonzero(places >= 0)
                # Each mark counts once.
                owner, mark = np.unique(np.stack([owners[hit], places[hit]]), axis=1)
                evidence[part.first:part.first + len(part)] = np.bincount(owner, known.weights[mark], len(part))
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-known.prior - evidence)))], names=["doc_id", "score"])
    return score


def score_toxicity(spark: SparkSession, docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """How likely each document is toxic: ``doc_id``, ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.7.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``labelled``
    holds ``doc_id`` and ``toxic`` (0 or 1) of documents to learn from; rows
    without either are ignored, and a document labelled both ways counts as toxic.  At most
    ``max_labelled`` of them are used, one of each group of near copies.  The letter
    model counts all documents.

    NULL and empty texts get the share of toxic documents as their score.
    Repeated rows are scored one by one.
    """
    folder = fresh_folder(spark, "toxicity")
    costs = spark.sparkContext.broadcast(letter_costs(docs))
    chosen = (labelled.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_labelled"), "_labelled").limit(max_labelled))
    # The labels are at most ``max_labelled`` pairs of numbers.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).select("doc_id", "text", "toxic").write.parquet(f"{folder}/labelled")
    drop_near_duplicates(spark, spark.read.parquet(f"{folder}/labelled")).write.parquet(f"{folder}/distinct")
    marks = spark.sparkContext.broadcast(learn_marks(spark.read.parquet(f"{folder}/distinct"), costs))
    return (texts.mapInArrow(_score(costs, marks), "doc_id long, score double")
            .withColumn("predicted", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from two thirds of ``labels``; ``held_out`` tells those of the last third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out).select("doc_id", "toxic")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return (score_toxicity(spark, docs, labels).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
            .select("doc_id", "held_out", "score", "predicted"))
