"""Spelling variants: words one letter apart, grouped under the common spelling they derive from.

Near words are found by dynamic programming over sorted word lists.  All words
that begin alike share the first rows of their edit matrices, so each row is
computed once for a whole range of the list; ranges whose shared beginning is
already more than one edit away are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.letters import LEAD, character_counts, cut_out, letter_runs
from sluice.llm.words import text_slices
from sluice.session import fresh_folder

MIN_LETTERS = 7
MIN_COUNT = 2
# A form must be this many times as frequent as its variant.
FORM_RATIO = 10
# Larger groups of words with the same half are split further.
GROUP_WORDS = 20_000
# Distinct words a task remembers before it passes on their counts.
HELD_WORDS = 500_000
# Rows a task compares at once, and words looked up at once among them.
SECTION_ROWS = 200_000
LOOKUPS_AT_ONCE = 20_000
FAR = 9

COUNT_SCHEMA = "word string, n long"
NEAR_SCHEMA = "word string, n long, near string, near_n long"


def _summed(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])


def _count(min_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for part in text_slices(batch.column(0)):
                data, runs = letter_runs(part)
                long = character_counts(data, runs) >= min_letters
                found = pc.value_counts(cut_out(data, runs.starts[long], runs.ends[long]))
                held.append(pa.table({"word": found.field("values"), "n": found.field("counts")}))
                if sum(len(t) for t in held) >= 2 * HELD_WORDS:
                    held = [_summed(held)]
                    if len(held[0]) >= HELD_WORDS:
                        yield from _batches(held.pop(), COUNT_SCHEMA)
        if held:
            yield from _batches(_summed(held), COUNT_SCHEMA)
    return count


def _batches(table: pa.Table, schema: str) -> list[pa.RecordBatch]:
    """The table in batches of the types that ``schema`` names."""
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))]
    return table.cast(pa.schema(fields)).to_batches(max_chunksize=50_000)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each run of letters occurs in the column ``text``, A-Z in lower case: ``word`` and ``n``."""
    return (docs.select("text").mapInArrow(_count(min_letters), COUNT_SCHEMA)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class SortedWords:
    """A list of words grouped by a shared beginning, sorted within each group; one byte per letter."""

    def __init__(self, words: pa.Array, groups: np.ndarray):
        words = words.cast(pa.large_string())
        _, offsets, body = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]]
        # À to ÿ are C3 80 to C3 BF in UTF-8: the second byte and 0x40 make one byte a letter.
        second = np.concatenate([[False], data[:-1] == LEAD])
        first = data != LEAD
        self.letters = np.concatenate([np.where(second, data + np.uint8(0x40), data)[first], np.zeros(1, np.uint8)])
        places = np.concatenate([[0], np.cumsum(first)])[offsets - offsets[0]]
        self.starts, self.lengths = places[:-1], np.diff(places)
        self.group_starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        self.group_ends = np.append(self.group_starts[1:], len(words))
        self.group_of = np.repeat(np.arange(len(self.group_starts)), self.group_ends - self.group_starts)
        self.shared = self._shared_beginnings()

    def letter(self, rows: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The letters of some words at a place, 0 beyond their ends."""
        inside = (place < self.lengths[rows]) & (np.asarray(place) >= 0)
        return np.where(inside, self.letters[np.where(inside, self.starts[rows] + place, 0)], 0)

    def _shared_beginnings(self) -> np.ndarray:
        """Letters that each word shares with the one before it."""
        shared = np.zeros(len(self.lengths), np.int64)
        rows, place = np.arange(1, len(shared)), 0
        while len(rows):
            letters = self.letter(rows, place)
            rows = rows[(letters == self.letter(rows - 1, place)) & (letters > 0)]
            place += 1
            shared[rows] = place
        return shared

    def near(self, size: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word of ``size`` letters, word of its group one edit away); all words of a group share ``depth`` letters."""
        found, wanted = [], np.flatnonzero(self.lengths == size)
        for first in range(0, len(wanted), LOOKUPS_AT_ONCE):
            found += self._walk(wanted[first:first + LOOKUPS_AT_ONCE], size, depth)
        empty = np.zeros(0, np.int64)
        return tuple(np.concatenate([empty, *side]) for side in zip(*found)) if found else (empty, empty)

    def _walk(self, word: np.ndarray, size: int, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Go down the sorted list, a letter at a time, with one row of the edit matrix for each word and range.

        ``low`` to ``high`` is a range of words that share ``depth`` letters.
        Of its matrix row only the three cells next to the diagonal can be at most 1.
        """
        low, high = self.group_starts[self.group_of[word]], self.group_ends[self.group_of[word]]
        before, same, after = np.ones(len(word), np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        while len(word):
            # Words of a range that share exactly ``depth`` letters with their neighbour begin a new range.
            turns = np.flatnonzero(self.shared == depth)
            skip = np.searchsorted(turns, low, "right")
            parts = np.searchsorted(turns, high, "left") - skip + 1
            parent = np.repeat(np.arange(len(word)), parts)
            number = np.arange(len(parent)) - np.repeat(np.cumsum(parts) - parts, parts)
            turns = np.append(turns, 0)
            low_of = np.where(number == 0, low[parent], turns[skip[parent] + number - 1])
            high_of = np.where(number == parts[parent] - 1, high[parent], turns[np.minimum(skip[parent] + number, len(turns) - 1)])
            # A range with nothing but the word itself holds no other.
            other = (high_of - low_of > 1) | (low_of != word[parent])
            word, low, high, parent = word[parent][other], low_of[other], high_of[other], parent[other]
            before, same, after = before[parent], same[parent], after[parent]
            letter = self.letter(low, depth)
            ended = letter == 0
            distance = np.select([size == depth - 1, size == depth, size == depth + 1], [before, same, after], FAR)
            hit = ended & (distance == 1)
            yield word[hit], low[hit]
            differs = [(self.letter(word, depth + i) != letter).astype(np.int8) for i in (-1, 0, 1)]
            row = [np.minimum(before + differs[0], same + 1)]
            row.append(np.minimum(np.minimum(same + differs[1], after + 1), row[0] + 1) if depth < size else np.full(len(word), FAR, np.int8))
            row.append(np.minimum(after + differs[2], row[1] + 1) if depth + 1 < size else np.full(len(word), FAR, np.int8))
            alive = ~ended & (np.minimum.reduce(row) <= 1)
            word, low, high = word[alive], low[alive], high[alive]
            before, same, after = (np.minimum(cell[alive], FAR).astype(np.int8) for cell in row)
            depth += 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of the sorted rows ``size``, ``turned``, ``part``, ``spelling``, ``n``; a ``part`` is never cut."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(len(t) for t in held) >= SECTION_ROWS:
            table = pa.concat_tables(held).combine_chunks()
            groups = _group_numbers(table)
            whole = int(np.searchsorted(groups, groups[-1]))
            if whole:
                yield from _sections(table.slice(0, whole), groups[:whole])
            held = [table.slice(whole)]
    if held and (table := pa.concat_tables(held).combine_chunks()):
        yield from _sections(table, _group_numbers(table))


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    return pc.not_equal(column[1:], column[:-1]).to_numpy().astype(bool)


def _group_numbers(table: pa.Table) -> np.ndarray:
    changes = _changes(table["size"]) | _changes(table["turned"]) | _changes(table["part"])
    return np.concatenate([[0], np.cumsum(changes)])


def _sections(table: pa.Table, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    edges = np.flatnonzero(_changes(table["size"]) | _changes(table["turned"])) + 1
    for first, last in zip([0, *edges], [*edges, len(table)]):
        section = table.slice(first, last - first).combine_chunks()
        size, turned = section["size"][0].as_py(), section["turned"][0].as_py()
        half, spelling = size // 2, section["spelling"]
        words = SortedWords(spelling.chunk(0), groups[first:last])
        long, other = words.near(size, half)
        if turned:
            # Pairs whose first half is the same too were found without turning the words round.
            fresh = np.zeros(len(long), bool)
            for back in range(1, half + 1):
                fresh |= words.letter(long, size - back) != words.letter(other, words.lengths[other] - back)
            long, other = long[fresh], other[fresh]
        shorter = words.lengths[other] < size
        word, near = np.concatenate([long, other[shorter]]), np.concatenate([other, long[shorter]])
        if turned:
            spelling = pc.utf8_reverse(spelling)
        yield from _batches(pa.table({"word": spelling.take(word), "n": section["n"].take(word),
                                      "near": spelling.take(near), "near_n": section["n"].take(near)}), NEAR_SCHEMA)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both orders.

    ``vocabulary`` holds distinct words of four or more letters in ``word``,
    and ``n``.  One edit leaves the first or the second half of a word as it
    was, so words meet in sorted lists of those with the same half.  The words
    of a list longer than ``GROUP_WORDS`` meet in lists of those that also
    agree in the rest but for one letter.
    """
    length = F.char_length("word")
    posts = (vocabulary
             .withColumn("size", F.explode(F.array(length, length + 1)))
             .withColumn("turned", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("spelling", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")))
             .select("size", "turned", F.expr("left(spelling, cast(size / 2 as int))").alias("part"), "spelling", "n"))
    keys = ["size", "turned", "part"]
    crowded = posts.groupBy(*keys).count().where(F.col("count") > GROUP_WORDS).select(*keys)
    rest = F.expr("""array_distinct(transform(
        if(char_length(spelling) < size, array(0), sequence(char_length(part) + 1, size)),
        i -> if(i = 0, spelling, concat(left(spelling, i - 1), substr(spelling, i + 1)))))""")
    split = posts.join(crowded, keys, "left_semi").withColumn("part", F.explode(rest)).select(posts.columns)
    return (posts.join(crowded, keys, "left_anti").unionByName(split)
            .repartition(*keys).sortWithinPartitions(*keys, "spelling").mapInArrow(_compare, NEAR_SCHEMA))


def follow_forms(spark: SparkSession, forms: DataFrame, folder: str) -> DataFrame:
    """The last form reached from every ``word`` by way of its ``form``, as ``root``.

    Each pass doubles the steps taken, and a form is several times as frequent
    as its variant, so a few passes reach every end.
    """
    roots, step = forms.select("word", F.col("form").alias("root")), 0
    while True:
        roots.write.parquet(f"{folder}/roots-{step}")
        roots = spark.read.parquet(f"{folder}/roots-{step}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1


def spelling_variants(spark: SparkSession, docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Every frequent word of the documents, with the common spelling it derives from.

    ``docs`` needs ``text``; other columns are ignored, repeated rows count each
    time, and NULL or empty texts hold no words.  A word is a run of A-Z, a-z and À-ÿ
    with A-Z in lower case, of ``min_letters`` (four at least) or more, found ``min_count`` times or more.

    Returns ``word``; ``form``, the most frequent word one edit away (ties:
    the first in code-point order) if it is ``ratio`` times as frequent, else
    NULL; ``root``, the last form reached from it, or the word itself; ``n``;
    ``n_near``, the number of words one edit away; and ``form_n``.  Texts without
    such words give an empty table.
    """
    if min_letters < 4:
        raise ValueError("words of under four letters share no half with their variants")
    folder = fresh_folder(spark, "spelling")
    word_counts(docs, min_letters, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    (near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
     .withColumn("found", -F.col("best.n") >= ratio * F.col("n"))
     .select("word", "n_near", F.when(F.col("found"), F.col("best.word")).alias("form"),
             F.when(F.col("found"), -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = follow_forms(spark, forms.where("form is not null"), folder)
    return (words.join(forms, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
