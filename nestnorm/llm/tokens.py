"""Encode whole texts with a public tokenizer, encoding every distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from nestnorm.llm.hashing import buffers, byte_values, mix, rolling, slices

_LETTER = np.array([chr(x).isalpha() and x < 128 for x in range(256)])
_STOP = np.isin(np.arange(256), [ord("."), ord(",")])
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: UTF-8 of the white space characters beyond ASCII.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def spans(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All integers of the ranges [a, b), one range after the other."""
    n = b - a
    return np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)


class WordEncoder:
    """Token ids of texts, each text followed by an end id.

    The supported tokenizers never join characters across the start of a run of white
    space, nor a letter and a full stop or comma after it. So a text's ids are those of the
    words between such places. Words recur: their ids lie in one array, found by a 64-bit
    hash of the word in a sorted array, which takes far less memory than a dict. Beyond ``max_words`` only the words of the texts at hand are kept.
    """

    def __init__(self, path: str, end_id: int, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        ids = [self._tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b", "a  b")]
        self._spaced, self._max, self._end = ids[0] != ids[1], max_words, end_id
        added = self._tokenizer.get_added_tokens_decoder().items()
        self._mark = next(((k, t.content) for k, t in added if t.special and not (t.lstrip or t.rstrip or t.single_word)), None)
        self._forget()

    def _forget(self) -> None:
        # The last hash is a guard without a slot, so every search ends inside the array.
        self._hashes, self._slots = np.array([2**64 - 1], dtype=np.uint64), np.array([-1])
        self._ids, self._starts = np.array([self._end], dtype=np.int32), np.array([0, 1])  # slot 0 is the end id

    def _keep(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add words by their hashes, which must be new and ascending."""
        at = np.searchsorted(self._hashes, hashes)
        self._slots = np.insert(self._slots, at, np.arange(len(hashes)) + len(self._starts) - 1)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths, dtype=np.int64)])
        self._ids = np.concatenate([self._ids, ids])

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Slots of words, -1 for those not kept."""
        at = np.searchsorted(self._hashes, hashes)
        return np.where(self._hashes[at] == hashes, self._slots[at], -1)

    def _gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self._starts[slots], self._starts[slots + 1]
        return self._ids[spans(a, b)], b - a

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every word and the byte after its last."""
        space = _SPACE[data]
        for found in _WIDE_SPACE.finditer(data.tobytes()):
            space[found.start() : found.end()] = True
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = space[1:] & ~space[:-1] | _STOP[data[1:]] & _LETTER[data[:-1]]
        if not self._spaced:
            cut[1:] |= ~space[1:] & space[:-1]
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        if not self._spaced:
            return starts[~space[starts]], ends[~space[starts]]
        return starts, ends

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has.

        Words are encoded as one text with a special token between them, which the library
        never joins with what stands beside it.
        """
        joined = "".join(words)
        if self._mark and self._mark[1] not in joined:
            ids = np.array(self._tokenizer.encode_batch_fast([self._mark[1].join([*words, ""])], add_special_tokens=False)[0].ids, dtype=np.int32)
            marks = np.flatnonzero(ids == self._mark[0])
            if len(marks) == len(words):
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([x for ids in found for x in ids], dtype=np.int32), np.array([len(ids) for ids in found])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts that lie one after the other, and how many each text has."""
        starts, ends = self._words(data, offsets)
        hashes = mix(rolling(byte_values(data), starts, ends))
        words, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        slots = self._find(words)
        new = slots < 0
        if len(self._slots) + np.count_nonzero(new) > self._max:
            known = self._gather(slots[~new])
            self._forget()
            self._keep(words[~new], *known)
        if new.any():
            text = data.tobytes()
            texts = [text[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            for k in range(0, len(texts), 20_000):
                self._keep(words[new][k : k + 20_000], *self._encode_words(texts[k : k + 20_000]))
            slots = self._find(words)
        bounds = np.searchsorted(starts, offsets)
        ids, lengths = self._gather(np.insert(slots[word], bounds[1:], 0))
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[bounds + np.arange(len(bounds))])


@lru_cache(maxsize=2)
def _encoder(path: str, end_id: int) -> WordEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return WordEncoder(path, end_id)


def encode_texts(texts: pa.ChunkedArray, tokenizer: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and numbers of ids of runs of consecutive texts; null texts are empty."""
    data, offsets = buffers(texts)
    for a, b in slices(offsets, 2 << 20):
        yield _encoder(tokenizer, end_id).encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def runs(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of consecutive texts of about ``size`` characters; nulls become empty."""
    part, held = [], 0
    for text in texts:
        part.append(text or "")
        held += len(part[-1])
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part
