"""Line-first quality rules: drop bad lines, then reject documents that lost too much text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.words import SPACE, TextSlice, find_words, mix, running_hashes, text_slices, window_hashes, window_starts, word_hashes
from sluice.session import table_path

# Documents fail outright with fewer words, or more of them in repeated windows.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A document is rejected when its bad lines hold more of its characters.
MAX_LOST_PERCENT = 50

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|>"
# Last bytes of the sentence marks that are not ASCII: ellipsis, closing
# quotes, and full stops and question marks of other scripts.
WIDE_MARKS = ["…", "”", "»", "。", "！", "？", "؟", "।"]
BOILERPLATE = (r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies|"
               r"enable javascript|licensed under the|lorem ipsum|click here to|sign up for our newsletter")

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_bad_lines long, lost_chars long, base_failed boolean, kept boolean")


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def _repeats(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another of the same owner, and which of those come after the first."""
    order = np.lexsort((hashes, owners))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    any_other, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return any_other, later


def _line_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every line; a text always has one more line than line feeds."""
    feeds = np.flatnonzero(part.data == ord("\n"))
    owners = np.concatenate([np.searchsorted(part.offsets, feeds, "right") - 1, np.arange(len(part))])
    ends = np.concatenate([feeds, part.offsets[1:]])
    order = np.lexsort((ends, owners))
    owners, ends = owners[order], ends[order]
    first = np.ones(len(owners), bool)
    first[1:] = owners[1:] != owners[:-1]
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first] = part.offsets[:-1]
    return starts, ends, owners


def bad_lines(part: TextSlice, starts: np.ndarray, ends: np.ndarray, n_words: np.ndarray, last_solid: np.ndarray) -> np.ndarray:
    """Lines with words that break a rule.

    Punctuation: no sentence mark at the end nor anywhere before, or every
    third word shouting ``!``.  Navigation: a separator for every fourth word.
    Symbols: one for every second word.  Boilerplate: a phrase of licences,
    cookie notices and sign-ups.
    """
    data = part.data
    count = lambda members: (lambda sums: sums[ends] - sums[starts])(_sums(_table(members)[data]))
    wide = {int.from_bytes(mark.encode()[-2:], "big") for mark in WIDE_MARKS}
    before = data[np.maximum(last_solid - 1, 0)].astype(np.int64) << 8
    marked = _table(b".!?:;\"')")[data[last_solid]] | np.isin(before | data[last_solid], list(wide)) if len(data) else n_words > 0
    unpunctuated = ~marked & (count(b".!?") == 0)
    bad = unpunctuated | (3 * count(b"!") > n_words) & (n_words > 3) | (4 * count(SEPARATORS) > n_words) | (2 * count(SYMBOLS) > n_words)
    return bad & (n_words > 0)


def _boilerplate_lines(texts: pa.Array, part: TextSlice, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> np.ndarray:
    rows = np.flatnonzero(pc.match_substring_regex(texts.slice(part.first, len(part)), BOILERPLATE).to_numpy(zero_copy_only=False))
    found = np.zeros(len(starts), bool)
    lines = np.flatnonzero(np.isin(owners, rows))
    if len(lines):
        own = pa.array([part.data[starts[i]:ends[i]].tobytes().decode() for i in lines], pa.string())
        found[lines] = pc.match_substring_regex(own, BOILERPLATE).to_numpy(zero_copy_only=False)
    return found


def judge(texts: pa.Array, part: TextSlice) -> tuple[dict[str, np.ndarray], list[str | None]]:
    """Counts and verdicts for a slice of documents, and the text without bad lines where there are any."""
    words = find_words(part)
    n_words, data = words.counts(), part.data
    per_document = lambda flags: (lambda sums: sums[part.offsets[1:]] - sums[part.offsets[:-1]])(_sums(flags))
    code_points = ~SPACE[data] & ((data & 0xC0) != 0x80)

    windows = window_starts(words.bounds, REPEAT_WINDOW)
    hashes = window_hashes(word_hashes(part, words, lower=False), REPEAT_WINDOW)
    owners = words.documents()
    repeated, _ = _repeats(owners[windows], hashes[windows] if len(hashes) else hashes)
    edges = np.zeros(len(words.starts) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(edges, windows[repeated], 1)
    np.add.at(edges, windows[repeated] + REPEAT_WINDOW, -1)
    covered = _sums(np.cumsum(edges)[:len(words.starts)] > 0)

    starts, ends, lines_of = _line_spans(part)
    first_word, past_word = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    line_words = past_word - first_word
    sums, shifts = running_hashes(part, lower=False)
    line_hashes = mix((sums[ends] - sums[starts]) * shifts[starts] + (ends - starts).astype(np.uint64))
    spoken = line_words > 0
    _, later = _repeats(lines_of[spoken], line_hashes[spoken])

    bad = np.zeros(len(starts), bool)
    if len(words.starts):
        last_solid = words.ends[np.maximum(past_word, 1) - 1] - 1
        bad = bad_lines(part, starts, ends, line_words, last_solid) | _boilerplate_lines(texts, part, starts, ends, lines_of) & spoken
    chars = _sums(code_points)
    lost = np.bincount(lines_of[bad], (chars[ends] - chars[starts])[bad], len(part)).astype(np.int64)

    result = {
        "n_words": n_words,
        "word_chars": per_document(code_points),
        "n_symbols": per_document(_table(SYMBOLS)[data]),
        "n_dup_lines": np.bincount(lines_of[spoken][later], minlength=len(part)),
        "n_repeat_words": covered[words.bounds[1:]] - covered[words.bounds[:-1]],
        "n_bad_lines": np.bincount(lines_of[bad], minlength=len(part)),
        "lost_chars": lost,
    }
    result["base_failed"] = (n_words < MIN_WORDS) | (100 * result["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
    result["kept"] = ~result["base_failed"] & (100 * lost <= MAX_LOST_PERCENT * result["word_chars"])

    cleaned: list[str | None] = [None] * len(part)
    rows = np.unique(lines_of[bad & result["kept"][lines_of]])
    bounds = np.searchsorted(lines_of, [rows, rows + 1])
    for row, a, b in zip(rows, *bounds):
        cleaned[row] = "\n".join(data[starts[i]:ends[i]].tobytes().decode() for i in range(a, b) if not bad[i])
    return result, cleaned


def _assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        for part in text_slices(texts):
            result, _ = judge(texts, part)
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()).slice(part.first, len(part))}
                                  | {name: pa.array(v if v.dtype == bool else v.astype(np.int64)) for name, v in result.items()})


def assess_documents(docs: DataFrame) -> DataFrame:
    """Quality counts and the verdict for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    text counts as empty, has no words and fails.  Repeated rows are judged one
    by one.  ``kept`` is false for documents with fewer than 10 words, with more
    than a fifth of their words in repeated 5-word windows, or with more than
    half of their characters in lines that break a rule (``bad_lines``).
    """
    return docs.select("doc_id", "text").mapInArrow(_assess, SCHEMA)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        for part in text_slices(texts):
            result, cleaned = judge(texts, part)
            own = batch.slice(part.first, len(part))
            text = pc.coalesce(pa.array(cleaned, pa.string()), own.column("text").cast(pa.string()))
            own = own.set_column(own.schema.get_field_index("text"), "text", text)
            yield own.filter(pa.array(result["kept"]))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their bad lines; columns stay as they are, ``n_chars`` is counted anew."""
    cleaned = docs.mapInArrow(_clean, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of all ``documents``."""
    return assess_documents(spark.read.parquet(table_path(tables_dir, "documents")))
