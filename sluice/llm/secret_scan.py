"""Find secrets in texts: keywords first, anchored patterns only at their hits, then embedded checksums."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.session import table_path

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, n_checked long, base_sha256 string, spans string"


def crc_suffix_holds(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the ones after the prefix."""
    body, given = token[token.index("_") + 1:-6], token[-6:]
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits == given


def bech32_holds(text: str) -> bool:
    """Whether a Bech32 string carries the right checksum."""
    prefix, _, body = text.lower().rpartition("1")
    values = [ord(c) >> 5 for c in prefix] + [0] + [ord(c) & 31 for c in prefix] + [BECH32.index(c) for c in body]
    check = 1
    for value in values:
        top, check = check >> 25, (check & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate((0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)):
            check ^= term if top >> bit & 1 else 0
    return check == 1


@dataclass(frozen=True)
class SecretKind:
    """``pattern`` is tried where one of ``keywords`` (lower case) begins; a match counts if ``accept`` says so."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    accept: Callable[[re.Match[str]], bool]


# In the order in which spans with the same start are listed.
ASSIGN = SecretKind(
    "assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
    re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    lambda m: len(m[1]) >= 12)
ACCESS = SecretKind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18)
CHECKED = (
    SecretKind("platform", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
               re.compile("(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_suffix_holds(m[0])),
    SecretKind("identity", ("age-secret-key-1",), re.compile(f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}(?![A-Z0-9])"),
               lambda m: bech32_holds(m[0])),
)
KEYWORD_KINDS = (ASSIGN, ACCESS, *CHECKED)
# Hexadecimal runs have no keyword: the run itself is what to look for.
HEX_RUN = re.compile("[0-9a-f]{16,}")
ORDER = {name: i for i, name in enumerate(["assign", "access", "hex", *(k.name for k in CHECKED)])}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind in KEYWORD_KINDS:
        for word in kind.keywords:
            automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then kind; code points, end exclusive.

    Matches of one kind never overlap: the next may begin only where the last
    one ended, whether or not that one was accepted.
    """
    found = [(m.start(), m.end(), "hex") for m in HEX_RUN.finditer(text)]
    # Lowering bytes changes A-Z alone and so keeps every position.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    free: dict[str, int] = {}
    for last, (length, kind) in _automaton().iter(lowered):
        start = last - length + 1
        if start < free.get(kind.name, 0):
            continue
        if match := kind.pattern.match(text, start):
            free[kind.name] = match.end()
            if kind.accept(match):
                found.append((start, match.end(), kind.name))
    return sorted(found, key=lambda span: (span[0], ORDER[span[2]]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            spans = find_secrets(text.as_py() or "")
            listed = lambda some: ",".join(f"{kind}:{start}:{end}" for start, end, kind in some)
            base = [s for s in spans if s[2] in ("assign", "access", "hex")]
            count = lambda name: sum(kind == name for _, _, kind in spans)
            rows.append((count("assign"), count("access"), count("hex"), len(spans) - len(base),
                         hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
        columns = list(zip(*rows)) if rows else [()] * 6
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()),
                               *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                              names=["doc_id", "n_assign", "n_access", "n_hex", "n_checked", "base_sha256", "spans"])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs``: counts by kind, and all spans as ``kind:start:end``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    or empty text has no secrets.  Repeated rows are scanned one by one.
    ``base_sha256`` digests the spans of the three kinds without a checksum;
    ``n_checked`` counts tokens and keys whose embedded checksum holds.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, SCHEMA)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return scan_documents(spark.read.parquet(table_path(tables_dir, "documents")))
