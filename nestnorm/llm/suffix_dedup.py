"""Remove byte strings that a corpus holds more than once, by sharded suffix arrays.

Texts are cut into segments around anchors: the smallest hash of the short strings in a
window names the segment that the window lies in. Equal windows have equal anchors, so
they meet in one shard, whichever documents they come from. Anchors that occur once need
no shard. Each shard sorts the suffixes of its segments and finds every window that agrees
with a neighbour in full.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from nestnorm.llm.hashing import buffers, byte_values, mix, rolling_windows, slices
from nestnorm.llm.repeats import GROUP, REPLY, REQUEST, Distinct, buckets_of, count_requests, deal, keeping_group, packet_widths
from nestnorm.llm.suffix_array import common_prefixes, suffix_array

_MOST_WINDOWS = 4096  # in a segment
_SHIPPED = "shard int, __group int, lengths binary, copies binary, segments binary"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values)
    padded = np.append(values, np.full(-n % width, np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def segments(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of every segment, and whether it may
    repeat a window within itself.

    The anchor is taken over strings of a quarter of a window. Periodic text gives one
    anchor for long stretches; these are cut into equal segments.
    """
    short, none = window // 4, np.zeros(0, np.int64)
    found = [(none, none, none.astype(np.uint64), none.astype(bool))]
    for a, b in slices(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if len(part) < window:
            continue
        hashes = mix(rolling_windows(byte_values(part), short))
        # The low half holds the place, so the least one is also the leftmost of equals.
        half = np.uint64(32)
        place = (_sliding_least((hashes >> half << half) | np.arange(len(hashes), dtype=np.uint64), window - short + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        anchor = hashes[place]
        row = np.repeat(np.arange(b - a), np.diff(own))[: len(anchor)]
        inside = np.arange(len(anchor)) + window <= own[1:][row]
        new = inside.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        if not len(first):
            continue
        count = np.add.reduceat(inside, first, dtype=np.int64)
        parts = -(-count // _MOST_WINDOWS)
        k = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, count = np.repeat(first, parts) + k * _MOST_WINDOWS, np.minimum(np.repeat(count, parts) - k * _MOST_WINDOWS, _MOST_WINDOWS)
        found.append((first + offsets[a], count, anchor[first], place[first] != place[first + count - 1]))
    return tuple(np.concatenate(x) for x in zip(*found))


class _Shipment:
    """The different segments of one group whose anchor is repeated, in a fixed order."""

    def __init__(self, table: pa.Table, replies: pa.Table, text_col: str, window: int, shards: int, width: int):
        self.data, self.offsets = buffers(table[text_col])
        first, count, anchor, periodic = segments(self.data, self.offsets, window)
        again = periodic | _anchors(anchor, shards, width).repeated(replies) if len(anchor) else periodic
        self.first, self.count, anchor = first[again], count[again], anchor[again]
        whole = self.data.tobytes()
        shard = (mix(anchor) % np.uint64(shards)).tolist()
        self.keys = [(s, whole[a : a + n + window - 1]) for s, a, n in zip(shard, self.first.tolist(), self.count.tolist())]
        self.copies = dict(sorted(Counter(self.keys).items()))


def _anchors(anchor: np.ndarray, shards: int, width: int) -> Distinct:
    return Distinct(anchor, buckets_of(mix(anchor ^ np.uint64(0x5DEECE66D)), shards), width)


def repeated_windows(texts: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each of these different strings: which of its windows occur twice or more?

    ``copies`` tells how often each string occurs.
    """
    lengths = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\xfe".join(texts) + b"\xfe\xff", np.uint8) + np.uint8(1)  # the last byte becomes 0
    before, agree = common_prefixes(joined, suffix_array(joined, 256))
    found = np.zeros(len(joined), dtype=bool)
    long = np.flatnonzero(agree >= window)
    found[long] = found[before[long]] = True
    starts = np.cumsum(lengths + 1) - lengths - 1
    return [found[a : a + n - window + 1] | (c > 1) for a, n, c in zip(starts.tolist(), lengths.tolist(), copies.tolist())]


def remove_repeated_bytes(docs: DataFrame, text_col: str = "text", window: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``window`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes; the other place may be in the same document and may overlap.
    Returns all columns, with ``text_col`` as the bytes that are left (cuts can fall
    inside a character), and adds ``n_bytes``, ``n_removed`` and ``n_spans``, the number
    of cuts (replacing columns of those names). A null text is an empty one.
    """
    if GROUP in docs.columns:
        return keeping_group(docs, lambda free: remove_repeated_bytes(free, text_col, window))
    docs = docs.drop("n_bytes", "n_removed", "n_spans")
    dealt, groups = deal(docs, text_col)
    shards = 2 * groups
    width = packet_widths(shards)[0]
    schema = StructType([StructField(f.name, BinaryType() if f.name == text_col else f.dataType) for f in docs.schema])
    schema = StructType([*schema, *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])

    def ask(table: pa.Table) -> pa.Table:
        return _anchors(segments(*buffers(table[text_col]), window)[2], shards, width).requests(table[GROUP][0].as_py())

    def ship(table: pa.Table, replies: pa.Table) -> pa.Table:
        sent = _Shipment(table, replies, text_col, window, shards, width).copies if len(table) else {}
        by_shard: dict[int, list[tuple[bytes, int]]] = {}
        for (shard, text), n in sent.items():
            by_shard.setdefault(shard, []).append((text, n))
        packer, rows = zstandard.ZstdCompressor(level=1), list(by_shard.items())
        return pa.table(
            {
                "shard": pa.array([s for s, _ in rows], pa.int32()),
                GROUP: pa.array([table[GROUP][0].as_py()] * len(rows), pa.int32()),
                "lengths": pa.array([np.array([len(t) for t, _ in r], np.int32).tobytes() for _, r in rows], pa.binary()),
                "copies": pa.array([np.array([n for _, n in r], np.int32).tobytes() for _, r in rows], pa.binary()),
                "segments": pa.array([packer.compress(b"".join(t for t, _ in r)) for _, r in rows], pa.binary()),
            }
        )

    def sort(table: pa.Table) -> pa.Table:
        opener, place, copies, rows = zstandard.ZstdDecompressor(), {}, [], []
        for packed, lengths, n in zip(*(table[c].to_pylist() for c in ("segments", "lengths", "copies"))):
            text, ends = opener.decompress(packed), np.cumsum(np.frombuffer(lengths, np.int32)).tolist()
            rows.append([])
            for a, b, c in zip([0, *ends], ends, np.frombuffer(n, np.int32).tolist()):
                k = place.setdefault(text[a:b], len(place))
                if k == len(copies):
                    copies.append(0)
                copies[k] += c
                rows[-1].append(k)
        found = repeated_windows(list(place), np.array(copies), window)
        flags = [np.packbits(np.concatenate([found[k] for k in r])).tobytes() for r in rows]
        return pa.table({GROUP: table[GROUP], "bucket": pa.array([-1 - s for s in table["shard"].to_pylist()], pa.int32()), "flags": pa.array(flags, pa.binary())})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        sent = _Shipment(table, replies, text_col, window, shards, width)
        answers, at, found = dict(zip(replies["bucket"].to_pylist(), replies["flags"].to_pylist())), {}, {}
        bits = {k: np.unpackbits(np.frombuffer(v, np.uint8)).astype(bool) for k, v in answers.items() if k < 0}
        for shard, text in sent.copies:
            a, n = at.get(shard, 0), len(text) - window + 1
            found[shard, text], at[shard] = bits[-1 - shard][a : a + n], a + n
        edges = np.zeros(len(sent.data) + 1, dtype=np.int32)
        for key, first in zip(sent.keys, sent.first.tolist()):
            starts = first + np.flatnonzero(found[key])
            edges[starts] += 1
            edges[starts + window] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        texts, removed, spans = [], [], []
        for a, b in zip(sent.offsets[:-1].tolist(), sent.offsets[1:].tolist()):
            own = gone[a:b]
            texts.append(sent.data[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum()))
        table = table.set_column(table.column_names.index(text_col), text_col, pa.array(texts, pa.binary())).drop_columns([GROUP])
        for name, column in (("n_bytes", np.diff(sent.offsets)), ("n_removed", removed), ("n_spans", spans)):
            table = table.append_column(name, pa.array(column, pa.int64()))
        return table

    replies = count_requests(dealt.groupBy(GROUP).applyInArrow(ask, REQUEST), groups, shards)
    shipped = dealt.groupBy(GROUP).cogroup(replies.groupBy(GROUP)).applyInArrow(ship, _SHIPPED)
    answers = shipped.groupBy("shard").applyInArrow(sort, REPLY).union(replies)
    return dealt.groupBy(GROUP).cogroup(answers.groupBy(GROUP)).applyInArrow(cut, schema)
