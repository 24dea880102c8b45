"""Remove passages that a corpus holds more than once, found by hashing every word window.

A Rabin-Karp hash is taken of every run of ``window`` consecutive words; Spark counts the
hashes over all documents, and overlapping repeated windows merge into maximal intervals,
which are cut out.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nestnorm.llm.hashing import buffers, mix, rolling, word_hashes, words
from nestnorm.llm.repeats import GROUP, REQUEST, Distinct, buckets_of, count_requests, deal, keeping_group, packet_widths


def _windows(data: np.ndarray, offsets: np.ndarray, window: int, buckets: int, width: int) -> tuple[np.ndarray, np.ndarray, Distinct]:
    """The index of each row's first word, the first word of every window, their hashes."""
    hashes, bounds = word_hashes(data, offsets)
    begin = np.arange(max(0, len(hashes) - window + 1))
    end_of_row = np.repeat(bounds[1:], np.diff(bounds))
    begin = begin[begin + window <= end_of_row[: len(begin)]]
    a = rolling(hashes, begin, begin + window)
    b = mix(rolling(mix(hashes ^ np.uint64(0x5DEECE66D)), begin, begin + window))
    return bounds, begin, Distinct(mix(a), buckets_of(b, buckets), width)


def _covered(begin: np.ndarray, window: int, n: int) -> np.ndarray:
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + window, -1)
    return np.cumsum(edges[:-1]) > 0


def _kept(text: bytes, gone: np.ndarray, spacing: bool) -> bytes:
    if not spacing:
        return b" ".join(compress(text.split(), (~gone).tolist()))
    data = np.frombuffer(text, np.uint8)
    starts, _, _ = words(data, np.array([0, len(data)]))
    keep = np.ones(len(data) + 1, dtype=np.int8)
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    for a, b in zip(turns[::2], turns[1::2]):
        keep[starts[a] : starts[b] if b < len(starts) else len(data)] = 0
    return data[keep[:-1].astype(bool)].tobytes()


def remove_repeated_windows(docs: DataFrame, text_col: str = "text", window: int = 35, keep_spacing: bool = False) -> DataFrame:
    """Cut every word that lies in a repeated window of ``window`` words.

    Words are runs of characters other than space and tab to carriage return. A window is
    repeated if its words also start anywhere else, in the same document or another.
    Returns all columns, with ``text_col`` holding the kept words joined by one space, or
    with their own spacing if ``keep_spacing``, and adds ``n_words`` and ``n_removed``
    (replacing columns of those names). A null text has no words and becomes empty;
    texts shorter than a window stay whole; an empty table gives an empty table.
    """
    if GROUP in docs.columns:
        return keeping_group(docs, lambda free: remove_repeated_windows(free, text_col, window, keep_spacing))
    docs = docs.drop("n_words", "n_removed")
    dealt, groups = deal(docs, text_col)
    buckets = max(1, groups // 2)
    width = packet_widths(buckets)[0]
    schema = StructType([StructField(f.name, StringType() if f.name == text_col else f.dataType) for f in docs.schema])
    schema = StructType([*schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def ask(table: pa.Table) -> pa.Table:
        _, _, distinct = _windows(*buffers(table[text_col]), window, buckets, width)
        return distinct.requests(table[GROUP][0].as_py())

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = buffers(table[text_col])
        bounds, begin, distinct = _windows(data, offsets, window, buckets, width)
        gone = _covered(begin[distinct.repeated(replies)], window, bounds[-1])
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        whole, texts = data.tobytes(), []
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            text = whole[a:b]
            if removed[k]:
                text = _kept(text, gone[bounds[k] : bounds[k + 1]], keep_spacing)
            elif not keep_spacing:
                text = b" ".join(text.split())
            texts.append(text)
        table = table.set_column(table.column_names.index(text_col), text_col, pa.array(texts, pa.binary()).cast(pa.string()))
        return table.drop_columns([GROUP]).append_column("n_words", pa.array(np.diff(bounds))).append_column("n_removed", pa.array(removed))

    replies = count_requests(dealt.groupBy(GROUP).applyInArrow(ask, REQUEST), groups, buckets)
    return dealt.groupBy(GROUP).cogroup(replies.groupBy(GROUP)).applyInArrow(cut, schema)
