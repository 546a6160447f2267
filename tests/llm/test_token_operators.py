"""Token files, separator scans and tool calls: round trips and hand-written results."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sluice.llm import separator_scan, token_codes, token_store, tool_calls

TEXTS = [None, "", "  two  words\n", "x<|endoftext|>y it's", "ÉCOLE é ΣΑΣ", "日本語 text", "long " * 30_000, "End. And, so,on... don't. É. é, İ. 5.", "<|ENDOFTEXT|>."]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_by_word_encoding_equals_whole_texts(tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    encoder, texts = token_codes.WordEncoder(tokenizer_file), [*TEXTS, *TEXTS[4:7]]
    for first, last in [(0, len(texts)), (4, 9), (8, 9)]:
        ids, bounds = encoder.encode(pa.array(texts).slice(first, last - first))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts[first:last]]


def test_forgotten_words_are_learnt_again(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_codes, "MAX_WORDS", 50)
    encoder, whole = token_codes.WordEncoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for step in range(12):
        text = "always here " * 5 + " ".join(f"word{i}x" for i in range(step * 20, step * 20 + 40))
        assert encoder.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
        assert "always" in encoder.known and len(encoder.known) <= 100


def test_token_file_round_trip_and_direct_access():
    ids = np.random.default_rng(3).choice(np.array([0, 1, 255, 256, 65_535, 65_536, 2**32 - 1], np.uint32), 5000)
    out = io.BytesIO()
    batches = [(np.array([4, 9]), ids[:3000], np.array([0, 10, 3000])), (np.array([11]), ids[3000:], np.array([0, 2000]))]
    assert token_store.write_token_file(out, iter(batches)) == 5000
    stored = token_store.TokenFile(out)
    assert len(stored) == 5000 and all(stored[i] == ids[i] for i in range(5000))
    assert [(d, s, len(x)) for d, s, x in stored.documents()] == [(4, 0, 10), (9, 10, 2990), (11, 3000, 2000)]
    with pytest.raises(IndexError):
        stored[5000]


def test_token_store_returns_every_document_in_order(spark, tokenizer_file):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    whole, start = Tokenizer.from_file(tokenizer_file), 0
    found = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_store.tokenize_documents(spark, docs, tokenizer_file).collect())
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), found):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert row == (start, doc_id, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_store.tokenize_documents(spark, docs.where("false"), tokenizer_file).count() == 0


@pytest.mark.parametrize("block_bytes", [2, 6, 64])
def test_separator_scan_stitches_blocks(spark, tmp_path, block_bytes):
    streams = {"a": [5, 2, 2, 7, 7, 7, 7, 7, 7, 7, 2], "b": [], "c": [1, 1, 1, 2, 9], "d": [3] * 12}
    for name, ids in streams.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    files = spark.createDataFrame([(str(tmp_path / n), 2 * len(ids)) for n, ids in streams.items()], "file string, bytes long")
    rows = separator_scan.count_document_tokens(spark, files, 2, block_bytes=block_bytes).collect()
    found = sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in rows)
    assert found == [("a", 0, 0, 2), ("a", 1, 2, 1), ("a", 2, 3, 8), ("c", 0, 0, 4), ("c", 1, 4, 1), ("d", 0, 0, 12)]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: "b" needs "a", "c" needs "b"; "p" and "q" need each other.
    calls = spark.createDataFrame([
        (1, 5, "b", "find", '{"q": "x", "n": 1.50}', ["a"]), (1, 1, "a", "find", '{"n":2, "q":"y"}', []), (1, 7, "c", "find", '{"z":{"b":1,"a":[]}}', ["b", "zz"]),
        (1, 1, "a", "find", '{"n":2, "q":"y"}', []), (2, 1, "a", "gone", "{}", None), (2, 2, "p", "find", "{broken", ["q"]), (2, 3, "q", "find", "[1]", ["p"]),
        (3, 1, None, "find", '{"q":"k"}', [])], "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 2, "a", "first"), (1, 3, "a", "second"), (2, 9, "orphan", "alone"), (1, 6, "b", None)],
                                    "conv_id long, turn int, call_id string, content string")
    schemas = spark.createDataFrame([("find", "q", "STRING", True), ("find", "n", "BIGINT", False)], "name string, parameter string, type string, required boolean")
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(spark, calls, results, schemas).collect()}
    assert {k: (r.step, r.answered, r.problems) for k, r in rows.items()} == {
        (1, "a"): (0, True, []), (1, "b"): (1, False, ["n is not BIGINT"]), (1, "c"): (2, False, ["missing q", "unknown z"]),
        (2, "a"): (0, False, ["unknown tool"]), (2, "p"): (None, False, ["arguments are not an object"]),
        (2, "q"): (None, False, ["arguments are not an object"]), (2, "orphan"): (None, True, ["result without a call"]), (3, None): (None, False, [])}
    assert rows[1, "a"].record == '{"arguments":{"n":2,"q":"y"},"id":"a","name":"find","result":"first"}'
    assert rows[1, "c"].record == '{"arguments":{"z":{"a":[],"b":1}},"id":"c","name":"find","result":null}'
    assert tool_calls.link_tool_calls(spark, calls.where("false"), results.where("false"), schemas).count() == 0


def _steps(needs: dict[int, set[int]]) -> dict[int, int]:
    """Longest chain below every call, found by removing calls that wait for nothing, round after round."""
    waiting, steps = {call: {n for n in own if n in needs} for call, own in needs.items()}, {}
    while free := [call for call, own in waiting.items() if own <= steps.keys()]:
        steps |= {call: 1 + max((steps[n] for n in waiting[call]), default=-1) for call in free}
        waiting = {call: own for call, own in waiting.items() if call not in steps}
    return steps


def test_call_order_equals_removal_in_rounds(spark):
    random = np.random.default_rng(7)
    graphs = [{i: {i - 1} for i in range(300)},                                     # one long chain
              {i: {i - 1, i - 2} for i in range(8)},                                # each needs the two before it
              {0: {2}, 1: {0}, 2: {1}, 3: {2}, 4: {4}, 5: {6, 7}, 6: {5, 7}, 7: {5, 6}, 8: {7}, 9: set()},  # cycles
              *[{i: set(random.integers(0, max(i, 1) + slip, random.integers(0, 4)).tolist()) for i in range(25)} for slip in (0, 0, 1, 2)]]
    rows = [(conv, str(call), [str(n) for n in own] + [None]) for conv, graph in enumerate(graphs) for call, own in graph.items()]
    got = tool_calls.order_calls(spark, spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()
    assert len(got) == len({r[:2] for r in got})
    assert {(r.conv_id, int(r.call_id)): r.step for r in got} == {(conv, call): step for conv, graph in enumerate(graphs) for call, step in _steps(graph).items()}
