"""Find which 64-bit values occur more than once in a corpus, without a row per value.

Documents are dealt into groups of bounded size. Every group sends its distinct values,
packed and split by value range, to counting tasks; these answer with one bit per value.
A value that fills the corpus is sent once per group, so it cannot overload a task.

In a large corpus a group has only a few values for each counting task. Its packets then span
many tasks, and relays merge and split them again, in as many steps as it takes. A group or
relay sends at most ``FAN`` packets, so their number grows in proportion to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = "__group"
GROUP_BYTES = 8 << 20
FAN = 256
REQUEST = "bucket int, __group int, vals binary, sizes binary"
REPLY = "__group int, bucket int, flags binary"


def deal(docs: DataFrame, text_col: str, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """Deal documents at random, but repeatably, into groups of about ``group_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    plain = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return docs.withColumn(GROUP, F.pmod(F.xxhash64(*plain), F.lit(groups)).cast("int")), groups


def keeping_group(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that deals documents into groups to a table with a column of that name."""
    other = GROUP + "_" * max(map(len, docs.columns))
    return operator(docs.withColumnRenamed(GROUP, other)).withColumnRenamed(other, GROUP)


class Distinct:
    """The distinct (bucket, value) pairs of one group, in an order that any task rebuilds."""

    def __init__(self, vals: np.ndarray, bucket: np.ndarray, width: int):
        """A packet takes the values of ``width`` neighbouring buckets."""
        order = np.argsort(vals)
        order = order[np.argsort(bucket[order], kind="stable")]
        v, b = vals[order], bucket[order]
        new = np.ones(len(v), dtype=bool)
        new[1:] = (v[1:] != v[:-1]) | (b[1:] != b[:-1])
        self.order, self.entry, self.width = order, np.cumsum(new) - 1, width
        self.vals, self.bucket = v[new], b[new]
        self.count = np.bincount(self.entry, minlength=len(self.vals))

    def _packets(self) -> tuple[np.ndarray, list[tuple[int, int]]]:
        spans, starts = np.unique(self.bucket // self.width, return_index=True)
        return spans, list(zip(starts.tolist(), [*starts[1:].tolist(), len(self.vals)]))

    def requests(self, group: int) -> pa.Table:
        spans, cuts = self._packets()
        # Sorted values share their high bytes, which compress well once they lie together.
        packed = [self.vals[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in cuts]
        sizes = [np.bincount(self.bucket[a:b] - k * self.width, minlength=self.width).astype(np.int32).tobytes() for k, (a, b) in zip(spans.tolist(), cuts)]
        columns = [pa.array(spans, pa.int32()), pa.array([group] * len(packed), pa.int32()), pa.array(packed, pa.binary()), pa.array(sizes, pa.binary())]
        return pa.table(columns, names=["bucket", GROUP, "vals", "sizes"])

    def repeated(self, replies: pa.Table) -> np.ndarray:
        """For each value as first given: does it occur again, in this group or another?"""
        found = self.count > 1
        answers = dict(zip(replies["bucket"].to_pylist(), replies["flags"].to_pylist()))
        spans, cuts = self._packets()
        for k, (a, b) in zip(spans.tolist(), cuts):
            found[a:b] |= np.unpackbits(np.frombuffer(answers[k], np.uint8), count=b - a).astype(bool)
        out = np.empty(len(self.order), dtype=bool)
        out[self.order] = found[self.entry]
        return out


def buckets_of(other: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by an independent hash of the values, which lengthens them."""
    return ((other >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def packet_widths(buckets: int) -> list[int]:
    """How many buckets a packet spans in each step on its way, down to one."""
    steps = 1
    while FAN**steps < buckets:
        steps += 1
    return [math.ceil(buckets ** (k / steps)) for k in reversed(range(steps))]


def _values(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _answer(table: pa.Table) -> pa.Table:
    sent = [_values(v) for v in table["vals"].to_pylist()]
    merged = np.sort(np.concatenate(sent))
    again = merged[1:][merged[1:] == merged[:-1]]
    flags = []
    for v in sent:
        at = np.searchsorted(again, v)
        flags.append(np.packbits(again[np.minimum(at, len(again) - 1)] == v if len(again) else np.zeros(len(v), bool)).tobytes())
    return pa.table({GROUP: table[GROUP], "bucket": table["bucket"], "flags": pa.array(flags, pa.binary())})


def count_requests(requests: DataFrame, groups: int, buckets: int) -> DataFrame:
    """Answer every request with a bit per value: is it also in another request?"""
    return _count(requests, groups, buckets, packet_widths(buckets))


def _count(requests: DataFrame, senders: int, above: int, widths: list[int]) -> DataFrame:
    """``senders`` is the number of those that can send to one span of buckets, and ``above``
    the number of buckets that each of them sends to."""
    width, *finer = widths
    if not finer:
        return requests.groupBy("bucket").applyInArrow(_answer, REPLY)
    # As many senders share a relay as each has packets, so a relay holds what a group does.
    share = math.ceil(above / width)
    relays = math.ceil(senders / share)
    relay = F.col("bucket") * relays + F.floor((F.col(GROUP) % senders) / share)
    requests = requests.withColumn("relay", relay.cast("int"))

    def merged(table: pa.Table) -> tuple[Distinct, list[int]]:
        vals = [_values(v) for v in table["vals"].to_pylist()]
        buckets = [np.repeat(np.arange(width, dtype=np.int32) + k * width, np.frombuffer(n, np.int32)) for k, n in zip(table["bucket"].to_pylist(), table["sizes"].to_pylist())]
        return Distinct(np.concatenate(vals), np.concatenate(buckets), finer[0]), [len(v) for v in vals]

    def pass_on(table: pa.Table) -> pa.Table:
        return merged(table)[0].requests(table["relay"][0].as_py())

    def hand_back(table: pa.Table, replies: pa.Table) -> pa.Table:
        distinct, sizes = merged(table)
        flags = np.split(distinct.repeated(replies), np.cumsum(sizes)[:-1])
        return pa.table({GROUP: table[GROUP], "bucket": table["bucket"], "flags": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())})

    replies = _count(requests.groupBy("relay").applyInArrow(pass_on, REQUEST), relays, width, finer)
    return requests.groupBy("relay").cogroup(replies.groupBy(GROUP)).applyInArrow(hand_back, REPLY)
