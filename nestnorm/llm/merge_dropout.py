"""SentencePiece BPE encoding with merge dropout, and decoding.

Merging works on an agenda of adjacent pairs, best score first. Each candidate is skipped
with a given probability. A hash of the seed, the text and the place of the word decides,
so every occurrence of a word is drawn anew, the same seed always gives a text the same
segmentation, and all of them decode to the text itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Container, Iterator
from functools import lru_cache
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestnorm.llm.hashing import mix
from nestnorm.llm.tokens import runs

_SPACE = "▁"  # stands for a space in pieces
# No piece joins characters across these cuts. A literal U+2581 stands alone, as bytes.
_SPLIT = re.compile(f" *[^ \n{_SPACE}]+| +|\n|{_SPACE}").findall
# Longest word whose agenda is an array row. Its n - 1 first pairs and at most two new ones
# for each merge take fewer than 64 steps, so a 64-bit integer can tell which are skipped.
_LOCKSTEP = 22
_NEVER = np.iinfo(np.int32).max
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def _merges_before_skip(state: np.ndarray, k: int | np.ndarray, dropout: float) -> np.ndarray:
    """How many steps go by between the skipped steps ``k`` - 1 and ``k`` of an occurrence."""
    chance = ((mix(state + np.asarray(k + 1, np.uint64) * _STRIDE) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
    return np.minimum(np.log(chance) / (math.log1p(-dropout) if dropout < 1 else -math.inf), 1e9).astype(np.int64)


class Pieces:
    """A BPE model's pieces, with the segmentations of words met so far.

    A segmentation follows from the word and the agenda steps that were skipped. Known ones
    are numbered: ``_whole`` finds that of a word without skipped steps, ``_after`` the one
    that comes of a known one by skipping a further step.
    """

    def __init__(self, model: str, max_known: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model)
        usual = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ids = {sp.id_to_piece(i): i for i in usual}
        self.rank = {p: -sp.get_score(i) for p, i in self.ids.items()}
        for piece in self.ids:
            if _SPACE in piece.lstrip(_SPACE) or "\n" in piece[1:] or piece[:1] == "\n" != piece:
                raise ValueError(f"piece {piece!r} crosses words")
        self.text = [b""] * sp.vocab_size()
        self.bytes = [0] * 256
        for i in range(sp.vocab_size()):
            if sp.is_byte(i):
                value = int(sp.id_to_piece(i)[1:-1], 16)
                self.text[i], self.bytes[value] = bytes([value]), i
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(_SPACE, " ").encode()
        self._max = max_known
        self._forget()
        self._letter = np.full(0x110000, -1, dtype=np.int32)
        for piece in (p for p in self.ids if len(p) == 1):
            self._letter[ord(piece)] = self.ids[piece]
        self._order = np.zeros(sp.vocab_size(), dtype=np.int32)
        self._order[list(self.ids.values())] = np.unique(list(self.rank.values()), return_inverse=True)[1]
        joined = {(left << 32) + right: i for p, i in self.ids.items() for k in range(1, len(p)) if (left := self.ids.get(p[:k])) is not None and (right := self.ids.get(p[k:])) is not None}
        self._pairs, self._joined = self._table(np.array([*joined]), np.array([*joined.values()]))

    def _forget(self) -> None:
        self._whole, self._after = {"": 0}, {}
        self._words, self._ids = [""], [b""]
        self._steps, self._skipped = np.zeros(1, np.int64), np.zeros(1, np.uint64)

    def segment(self, word: str, skipped: Container[int] = ()) -> tuple[list[int], int]:
        """Piece ids of one word without the merges of the ``skipped`` steps, and the number of steps."""
        if word == _SPACE:
            return [self.bytes[b] for b in word.encode()], 0
        word = word.replace(" ", _SPACE)
        n, rank, step = len(word), self.rank, -1
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the symbol that starts at a place
        agenda = [(rank[p], i, i + 1, i + 2) for i in range(n - 1) if (p := word[i : i + 2]) in rank]
        heapify(agenda)
        while agenda:
            _, a, b, c = heappop(agenda)
            if end[a] != b or end[b] != c:
                continue  # one of the two has been merged since
            step += 1
            if step in skipped:
                continue
            end[a], end[b] = c, 0
            if c < n:
                before[c] = a
                if (p := word[a : end[c]]) in rank:
                    heappush(agenda, (rank[p], a, c, end[c]))
            if a and (p := word[before[a] : c]) in rank:
                heappush(agenda, (rank[p], before[a], a, c))
        out, a = [], 0
        while a < n:
            found = self.ids.get(word[a : end[a]])
            out += [found] if found is not None else [self.bytes[b] for b in word[a : end[a]].encode("utf-8", "replace")]
            a = end[a]
        return out, step + 1

    def _table(self, pairs: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash table from pairs of pieces to the piece they make, mostly empty (-1). A pair
        whose place is taken lies in the next free one."""
        bits = len(pairs).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        keys, values = np.full(1 << bits, -1), np.full(1 << bits, -1, np.int32)
        at = self._place(pairs)
        while len(pairs):
            free = np.flatnonzero(keys[at] < 0)
            free = free[np.unique(at[free], return_index=True)[1]]
            keys[at[free]], values[at[free]] = pairs[free], joined[free]
            pairs, joined, at = np.delete(pairs, free), np.delete(joined, free), (np.delete(at, free) + 1) % len(keys)
        return keys, values

    def _place(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _STRIDE >> self._shift).view(np.int64)

    def _join(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each two pieces make, and its place on the agenda."""
        pair = (left.astype(np.int64) << 32) + right
        at = self._place(pair)
        found = self._pairs[at]
        away = np.flatnonzero((found != pair) & (found >= 0))
        while len(away):
            at[away] = (at[away] + 1) % len(self._pairs)
            found = self._pairs[at[away]]
            away = away[(found != pair[away]) & (found >= 0)]
        piece = self._joined[at]
        return piece, np.where(piece >= 0, self._order[piece] * _LOCKSTEP + start, _NEVER)

    def _segment_rows(self, words: list[str], size: int, skipped: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """``segment`` for words of at most ``size`` characters, one agenda step of all at a time."""
        length = np.array([len(w) for w in words])
        letters = np.array(words, f"<U{size}").view(np.uint32)
        piece, place = self._letter[np.where(letters == ord(" "), ord(_SPACE), letters)], np.tile(np.arange(size, dtype=np.int32), len(words))
        held = place < np.repeat(length, size)
        usual = ((piece >= 0) | ~held).reshape(-1, size).all(axis=1)
        after, before = place + 1, place - 1
        joined, agenda = np.full(len(piece), -1, np.int32), np.full(len(piece), _NEVER, np.int32)
        two = np.flatnonzero(held[:-1] & held[1:] & (place[1:] > 0))
        joined[two], agenda[two] = self._join(piece[two], piece[two + 1], place[two])
        steps, live = np.zeros(len(words), np.int64), np.flatnonzero(usual)
        while len(live):
            a = agenda.reshape(-1, size)[live].argmin(axis=1)
            going = agenda[live * size + a] < _NEVER
            live, a = live[going], a[going]
            row = live * size
            b = after[row + a]
            c = after[row + b]
            agenda[row + a] = _NEVER
            merged = skipped[live] >> steps[live].astype(np.uint64) & np.uint64(1) == 0
            steps[live] += 1
            row, a, b, c, n = row[merged], a[merged], b[merged], c[merged], length[live[merged]]
            piece[row + a], after[row + a] = joined[row + a], c
            agenda[row + b], held[row + b] = _NEVER, False
            more = c < n
            x, y = (row + a)[more], (row + c)[more]
            before[y] = a[more]
            joined[x], agenda[x] = self._join(piece[x], piece[y], a[more])
            more = a > 0
            y = (row + a)[more]
            x = row[more] + before[y]
            joined[x], agenda[x] = self._join(piece[x], piece[y], before[y])
        ids, ends = piece[held].astype("<i4").tobytes(), np.cumsum(held.reshape(-1, size).sum(axis=1)) * 4
        found = [ids[x:y] for x, y in zip([0, *ends.tolist()], ends.tolist())]
        for k in np.flatnonzero(~usual).tolist():
            found[k], steps[k] = self._segment_one(words[k], int(skipped[k]))
        return found, steps

    def _segment_one(self, word: str, skipped: int) -> tuple[bytes, int]:
        ids, steps = self.segment(word, {k for k in range(64) if skipped >> k & 1})
        return pack(f"<{len(ids)}i", *ids), steps

    def segment_all(self, words: list[str], skipped: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Ids and steps of many words, as ``segment`` finds them; bits of ``skipped`` stand for steps."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(length, kind="stable")
        found, steps, at = [b""] * len(words), np.zeros(len(words), np.int64), 0
        while at < len(order) and length[order[at]] <= _LOCKSTEP:
            longest = min(_LOCKSTEP, length[order[at]] + 4)
            part = order[at : at + 4096]
            part = part[length[part] <= longest]
            ids, steps[part] = self._segment_rows([words[k] for k in part.tolist()], int(length[part[-1]]), skipped[part])
            for k, x in zip(part.tolist(), ids):
                found[k] = x
            at += len(part)
        for k in order[at:].tolist():
            found[k], steps[k] = self._segment_one(words[k], int(skipped[k]))
        for k in (k for k in np.flatnonzero(length == 1).tolist() if words[k] == _SPACE):
            found[k], steps[k] = self._segment_one(_SPACE, 0)
        return found, steps

    def _learn(self, table: dict, keys: list, words: list[str], skipped: np.ndarray) -> None:
        found, steps = self.segment_all(words, skipped)
        table.update(zip(keys, range(len(self._ids), len(self._ids) + len(keys))))
        self._words += words
        self._ids += found
        self._steps, self._skipped = np.append(self._steps, steps), np.append(self._skipped, skipped)

    def _skip(self, known: np.ndarray, state: np.ndarray, dropout: float) -> None:
        """Replace segmentations without skipped steps by those that each occurrence draws."""
        rows, step, k = np.arange(len(known)), np.full(len(known), -1), 0
        while len(rows):
            step = step + 1 + _merges_before_skip(state, k, dropout)
            held = step < self._steps[known[rows]]
            rows, state, step, k = rows[held], state[held], step[held], k + 1
            keys, back = np.unique(known[rows] * 64 + step, return_inverse=True)
            new = np.array([x for x in keys.tolist() if x not in self._after], dtype=np.int64)
            before = new >> 6
            self._learn(self._after, new.tolist(), [self._words[x] for x in before.tolist()], self._skipped[before] | np.uint64(1) << (new & 63).astype(np.uint64))
            known[rows] = np.array([self._after[x] for x in keys.tolist()], dtype=np.int64)[back]

    def encode(self, texts: list[str], seed: int, dropout: float) -> list[bytes]:
        """Ids of every text, as little-endian 32-bit integers."""
        if len(self._ids) > self._max:
            self._forget()
        split = [_SPLIT(" " + t) if t else [] for t in texts]
        words, ends = list(chain.from_iterable(split)), np.cumsum([0, *map(len, split)])
        # Long words hardly ever repeat a segmentation, so theirs are not kept.
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        long = {k: words[k] for k in np.flatnonzero(lengths > _LOCKSTEP).tolist()} if dropout else {}
        for k in long:
            words[k] = ""
        new = list(set(words).difference(self._whole))
        self._learn(self._whole, new, new, np.zeros(len(new), np.uint64))
        known = np.fromiter(map(self._whole.__getitem__, words), np.int64, len(words))
        if dropout:
            key = str(seed).encode()
            text = np.array([int.from_bytes(blake2b(t.encode("utf-8", "replace"), digest_size=8, key=key).digest()) for t in texts], dtype=np.uint64)
            place = np.arange(len(words)) - np.repeat(ends[:-1], np.diff(ends))
            state = mix(np.repeat(text, np.diff(ends)) + place.astype(np.uint64) * _STRIDE)
            self._skip(known, state, dropout)
        ids = list(map(self._ids.__getitem__, known.tolist()))
        for k, word in long.items():
            skipped = np.cumsum(1 + _merges_before_skip(state[k], np.arange(3 * len(word)), dropout)) - 1
            ids[k] = np.array(self.segment(word, set(skipped.tolist()))[0], "<i4").tobytes()
        return [b"".join(ids[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def pieces(model: str) -> Pieces:
    """One set of pieces for each model file and Python worker."""
    return Pieces(model)


def encode_with_dropout(docs: DataFrame, model: str, seed: int = 1, dropout: float = 0.1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole texts as piece ids (doc_id, ids); null and empty texts have none.

    ``dropout`` 0 gives the model's own segmentation. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in runs(x.as_py() for x in batch["text"]):
                found = pieces(model).encode(texts, seed, dropout)
                offsets = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))
                yield pa.record_batch([batch["doc_id"].slice(at, len(texts)), ids], names=["doc_id", "ids"])
                at += len(texts)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, what ``ids`` spell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, 500) for batch in batches for k in range(0, batch.num_rows, 500)):
            # Through numpy, since Arrow makes an object of its own for each id of a list.
            text = [pieces(model).decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in part["ids"]]
            yield pa.record_batch([part["doc_id"], part["ids"], pa.array(text, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
