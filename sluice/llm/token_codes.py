"""Turn texts into token ids, one distinct word at a time."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from sluice.llm.words import release_memory

JOINED_WORDS = 500
# Encodings hold far more than ids, so only this many exist at a time.
ENCODINGS_AT_ONCE = 20
# Words remembered per worker; when full, the half used most stays.
MAX_WORDS = 250_000
# A full stop or comma between a word and a gap.
WORD_STOP = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,])(\s|$)"
# How vocabularies write the end of a word.
WORD_END = "</w>"


def _joined(words: list[str], by: str) -> list[str]:
    return [by.join(words[i:i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]


class WordEncoder:
    """Encodes texts with a tokenizer that treats words between white space independently.

    Each distinct word is encoded once and remembered, which is many times
    faster than encoding running text.  Fit for tokenizers that drop white
    space, as the ``word_bpe`` kind does.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.mark_id, self.mark = max(special.items()) if special else (None, None)
        same = lambda a, b: self.tokenizer.encode(a, add_special_tokens=False).ids == self.tokenizer.encode(b, add_special_tokens=False).ids
        self.specials = list(special.values())
        self.plainer = same("Word", "word") and same("word.", "word .") and same("word,", "word ,")
        # Ids that end a run of letters, if the tokenizer marks them.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, int] = {}
        self.ids, self.bounds = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        self.uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the half of the words that were used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:MAX_WORDS // 2])
        ids, bounds = self.ids[0], self.bounds[0]
        counts = np.diff(bounds)
        mask = np.zeros(len(counts), bool)
        mask[kept] = True
        self.ids, self.bounds = [ids[np.repeat(mask, counts)]], [np.concatenate([[0], np.cumsum(counts[kept])])]
        # A word's number is its place among the words in the order they were learnt.
        self.known = dict(zip(itertools.compress(self.known, mask.tolist()), range(len(kept))))
        # Halving lets words that have gone out of use make room.
        self.uses = self.uses[kept] // 2

    def _encodings(self, texts: list[str]) -> Iterator[Encoding]:
        for first in range(0, len(texts), ENCODINGS_AT_ONCE):
            yield from self.tokenizer.encode_batch_fast(texts[first:first + ENCODINGS_AT_ONCE], add_special_tokens=False)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many joined to one text: those of letters alone by gaps, others by a special token that no word holds."""
        letters = [w for w in words if w.lower().isalpha()] if self.ends.any() else []
        rest = [w for w in words if not w.lower().isalpha()] if letters else words
        plain = [w for w in rest if self.mark and self.mark not in w]
        odd = [w for w in rest if not self.mark or self.mark in w]
        end = self.bounds[-1][-1]
        for encoded in self._encodings(_joined(letters, " ")):
            ids = np.array(encoded.ids, np.uint32)
            self.ids.append(ids)
            self.bounds.append(end + np.flatnonzero(self.ends[np.minimum(ids, len(self.ends) - 1)]) + 1)
            end = self.bounds[-1][-1]
        for encoded in self._encodings(_joined(plain, self.mark)):
            ids = np.array(encoded.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark_id)
            counts = np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
            self.ids.append(np.delete(ids, cuts))
            self.bounds.append(end + np.cumsum(counts))
            end = self.bounds[-1][-1]
        for encoded in self._encodings(odd):
            self.ids.append(np.array(encoded.ids, np.uint32))
            self.bounds.append(np.array([end + len(encoded.ids)]))
            end = self.bounds[-1][-1]
        self.known.update(zip(letters + plain + odd, range(len(self.known), len(self.known) + len(words))))

    def _plainer(self, texts: pa.Array) -> pa.Array:
        """Texts of the same ids with fewer distinct words: in lower case, with the stops after words apart, where the tokenizer allows it."""
        if not self.plainer:
            return texts
        # Lowering comes second, since Arrow gives wrong offsets for a slice of an array.
        plain = pc.ascii_lower(pc.replace_substring_regex(texts, WORD_STOP, r"\1 \2\3"))
        return texts if any(pc.any(pc.match_substring(plain, mark)).as_py() for mark in self.specials) else plain

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin; NULL counts as empty."""
        words = pc.ascii_split_whitespace(self._plainer(pc.fill_null(texts.cast(pa.large_string()), "")))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > MAX_WORDS:
            self._forget_rare()
        if fresh := [w for w in distinct if w not in self.known]:
            self._learn(fresh)
            self.ids, self.bounds = [np.concatenate(self.ids)], [np.concatenate(self.bounds)]
            self.uses = np.concatenate([self.uses, np.zeros(len(fresh), np.int64)])
        ids, bounds = self.ids[0], self.bounds[0]
        numbers, indices = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct)), coded.indices.to_numpy()
        self.uses[numbers] += np.bincount(indices, minlength=len(numbers))
        places = numbers[indices]
        starts, counts = bounds[places], bounds[places + 1] - bounds[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        picked = ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        del words, coded
        release_memory()
        return picked, bounds


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)


def encode_documents(encoder: WordEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode``, with ``end_id`` after each text."""
    ids, bounds = encoder.encode(texts)
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))
