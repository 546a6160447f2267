"""Token files with direct access to every id, written from documents in order of their ids.

A file is a sequence of segments, each with whole documents.  A segment holds
its ids as directly addressable codes: level 0 has the low byte of every id and
a bitmap of the ids that go on; level 1 the next byte of those alone; and so on.
The number of set bits before a position, from a small directory of counts,
says where in the next level an id goes on, so any id is read from one byte per
level without decoding its neighbours.

Layout, little-endian:
  file     "DACTOKN1", segments, then for each segment (offset, first token, tokens) as int64,
           the number of segments as int64, and "DACTOKN1" again
  segment  documents, tokens, levels as int64; document ids, then document starts, as int64;
           for each level its number of entries as int64, its bytes, its bitmap and its
           directory (set bits before every 512 entries, int64)
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.llm.token_codes import encode_documents, word_encoder
from sluice.session import fresh_folder, table_path

MAGIC = b"DACTOKN1"
SEGMENT_TOKENS = 1 << 18
# Documents encoded at once.
ENCODED_DOCS = 250
RANK_STEP = 512
NULL_ID = np.iinfo(np.int64).min

MANIFEST_SCHEMA = "task int, file string, n_tokens long"
RESULT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


def write_segment(out: BinaryIO, doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> None:
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        directory = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<i8") if len(more) else counts
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8), bitmap, directory))
        rest = rest[more] >> 8
    out.write(np.array([len(doc_ids), len(ids), len(levels)], "<i8").tobytes())
    out.write(doc_ids.astype("<i8").tobytes() + starts.astype("<i8").tobytes())
    for count, low, bitmap, directory in levels:
        out.write(np.array([count], "<i8").tobytes() + low.tobytes() + bitmap.tobytes() + directory.tobytes())


class TokenFile:
    """Reads a token file; ``source`` needs ``read``, ``seek`` and ``tell``."""

    def __init__(self, source: BinaryIO):
        self.source = source
        source.seek(0, os.SEEK_END)
        size = source.tell()
        count, = np.frombuffer(self._read(size - 16, 8), "<i8")
        if self._read(size - 8, 8) != MAGIC:
            raise ValueError("not a token file")
        self.segments = np.frombuffer(self._read(size - 16 - 24 * int(count), 24 * int(count)), "<i8").reshape(-1, 3)

    def _read(self, offset: int, size: int) -> bytes:
        self.source.seek(int(offset))
        return self.source.read(int(size))

    def __len__(self) -> int:
        return int(self.segments[:, 2].sum())

    def _levels(self, offset: int) -> Iterator[tuple[int, int]]:
        """Entries of each level of a segment, and where its bytes begin."""
        documents, _, levels = np.frombuffer(self._read(offset, 24), "<i8")
        offset += 24 + 16 * int(documents)
        for _ in range(levels):
            count = int(np.frombuffer(self._read(offset, 8), "<i8")[0])
            yield count, offset + 8
            offset += 8 + count + -(-count // 8) + 8 * -(-count // RANK_STEP)

    def __getitem__(self, position: int) -> int:
        """One id, from a few bytes per level."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        row = np.searchsorted(self.segments[:, 1], position, "right") - 1
        offset, first, _ = self.segments[row]
        at, value, shift = int(position - first), 0, 0
        for count, begin in self._levels(int(offset)):
            value |= self._read(begin + at, 1)[0] << shift
            block, bitmap = at // RANK_STEP, begin + count
            bits = np.unpackbits(np.frombuffer(self._read(bitmap + block * RANK_STEP // 8, at // 8 - block * RANK_STEP // 8 + 1), np.uint8),
                                 bitorder="little")
            inside = at - block * RANK_STEP
            if not bits[inside]:
                return value
            before, = np.frombuffer(self._read(bitmap + -(-count // 8) + 8 * block, 8), "<i8")
            at, shift = int(before) + int(bits[:inside].sum()), shift + 8
        return value

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(doc_id, first token, ids)`` of every document, a segment at a time."""
        for offset, first, tokens in self.segments:
            n, _, _ = np.frombuffer(self._read(offset, 24), "<i8")
            table = np.frombuffer(self._read(offset + 24, 16 * int(n)), "<i8").reshape(2, -1)
            ids, parts = np.zeros(int(tokens), np.uint32), np.arange(int(tokens))
            for shift, (count, begin) in enumerate(self._levels(int(offset))):
                ids[parts] |= np.frombuffer(self._read(begin, count), np.uint8).astype(np.uint32) << np.uint32(8 * shift)
                more = np.unpackbits(np.frombuffer(self._read(begin + count, -(-count // 8)), np.uint8), count=count, bitorder="little")
                parts = parts[more.astype(bool)]
            for doc_id, start, end in zip(table[0], table[1], [*table[1][1:], tokens]):
                yield int(doc_id), int(first + start), ids[start:end]


def write_token_file(out: BinaryIO, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> int:
    """Write ``(doc_ids, ids, bounds)`` batches as segments of about 260,000 tokens; returns the number of tokens."""
    out.write(MAGIC)
    offset, total, table = len(MAGIC), 0, []

    def flush(held):
        nonlocal offset, total
        ids = np.concatenate([i for _, i, _ in held])
        shifts = np.cumsum([0, *(len(i) for _, i, _ in held)])
        buffer = io.BytesIO()
        write_segment(buffer, np.concatenate([d for d, _, _ in held]), np.concatenate([b[:-1] + s for (_, _, b), s in zip(held, shifts)]), ids)
        table.append((offset, total, len(ids)))
        out.write(buffer.getbuffer())
        offset, total = offset + buffer.tell(), total + len(ids)

    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append(batch)
        if sum(len(ids) for _, ids, _ in held) >= SEGMENT_TOKENS:
            flush(held)
            held = []
    if held:
        flush(held)
    out.write(np.array(table, "<i8").tobytes() + np.array([len(table)], "<i8").tobytes() + MAGIC)
    return total


def write_token_store(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode all documents and write their ids to token files below ``folder``, in ascending ``doc_id`` order.

    Returns the manifest: ``task`` (the order of the files), ``file``,
    ``n_tokens``.  Every attempt of a task writes a file of its own and only
    the one that succeeds is in the manifest, so lost executors leave no gaps
    and no repeats.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()

        def encoded():
            for batch in batches:
                for first in range(0, len(batch), ENCODED_DOCS):
                    part = batch.slice(first, ENCODED_DOCS)
                    doc_ids = part.column("doc_id").cast(pa.int64()).fill_null(int(NULL_ID)).to_numpy()
                    yield doc_ids, *encode_documents(encoder, part.column("text"), end_id)

        filesystem, path = open_filesystem(f"{folder}/files/{task:06d}-{uuid.uuid4().hex[:8]}.tokens")
        filesystem.create_dir(os.path.dirname(path), recursive=True)
        with filesystem.open_output_stream(path) as out:
            total = write_token_file(out, encoded())
        yield pa.record_batch({"task": pa.array([task], pa.int32()), "file": [os.path.basename(path)], "n_tokens": pa.array([total], pa.int64())})

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def read_token_store(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of a token store: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, from its files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, path = open_filesystem(f"{folder}/files/{row['file']}")
                with filesystem.open_input_file(path) as source:
                    rows = [(None if doc_id == NULL_ID else doc_id, row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                            for doc_id, start, ids in TokenFile(source).documents()]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file.  The number of tasks is given, so that adaptive execution doesn't merge these small rows into one.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.withColumn("before", before.cast("long"))
    return files.repartition(max(1, min(manifest.count(), 10_000))).mapInArrow(read, RESULT_SCHEMA)


def tokenize_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to a token store and read them back.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``start`` (the ids before it),
    ``n_tokens`` (with the end id) and ``ids_crc32``.

    A NULL or empty text is its end id alone.  Rows without a ``doc_id`` come
    first; rows repeated under one follow each other by text.  An empty table
    gives an empty result.  ``tokenizer`` is a file that every executor can read.
    """
    folder = folder or fresh_folder(spark, "token-store")
    return read_token_store(write_token_store(spark, docs, tokenizer, end_id, folder), folder)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The token store of all ``documents``; the tokenizer defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenize_documents(spark, spark.read.parquet(table_path(tables_dir, "documents")), tokenizer)
