"""Pack tokenised documents into training sequences by first-fit decreasing.

Documents are dealt at random into groups, which are packed independently. Within a group
a tournament tree over the free space of the open sequences finds the first that fits.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestnorm.llm.repeats import GROUP, deal
from nestnorm.llm.tokens import encode_texts

_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

Piece = tuple[int, int, int]  # document, first token, number of tokens


class FirstFit:
    """Free space of a row of bins, with the largest of each half kept up to the root."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._most = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin that has it, and return that bin."""
        most, node = self._most, 1
        while node < self._leaves:
            node = 2 * node if most[2 * node] >= size else 2 * node + 1
        most[node] -= size
        found = node - self._leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack(lengths: list[int], capacity: int, slack: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these lengths once.

    Full-length pieces of long documents stand alone; the rests are packed. Sequences
    left with more than ``slack`` free tokens are joined and cut again: into full ones,
    then into powers of two, which need no padding.
    """
    full = [[(d, a, capacity)] for d, n in enumerate(lengths) for a in range(0, n - capacity + 1, capacity)]
    rests = sorted(((d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity), key=lambda p: -p[2])
    bins: list[list[Piece]] = [[] for _ in rests]
    tree = FirstFit(len(rests), capacity)
    for piece in rests:
        bins[tree.place(piece[2])].append(piece)
    sizes = [sum(p[2] for p in b) for b in bins]
    loose = [p for b, n in zip(bins, sizes) if n < capacity - slack for p in b]
    packed = full + [b for b, n in zip(bins, sizes) if n >= capacity - slack and b]
    left = sum(p[2] for p in loose)
    while left:
        room = min(capacity, 1 << (left.bit_length() - 1))
        sequence, left = [], left - room
        while room:
            d, a, n = loose.pop(0)
            if n > room:
                loose.insert(0, (d, a + room, n - room))
                n = room
            sequence.append((d, a, n))
            room -= n
        packed.append(sequence)
    return packed


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096, slack: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts there and where it lies in a sequence.

    Texts are encoded whole and end with ``end_id``; a null text is an empty one and gives
    that id alone. ``capacity`` must be a power of two. Rows that share an id are packed
    as separate documents. Other columns are left out; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    dealt, _ = deal(rows, "text")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        found = list(encode_texts(table["text"], tokenizer, end_id))
        ids, lengths = (np.concatenate(x) for x in zip(*found))
        starts, lengths = (np.cumsum(lengths) - lengths).tolist(), lengths.tolist()
        docs, group, data = table["doc_id"].to_pylist(), table[GROUP][0].as_py(), memoryview(ids).cast("B")
        out = []
        for k, sequence in enumerate(pack(lengths, capacity, slack)):
            offset = 0
            for d, a, n in sequence:
                at = starts[d] + a
                out.append((docs[d], a, n, zlib.crc32(data[4 * at : 4 * (at + n)]), lengths[d], (group << 32) + k, offset))
                offset += n
        names = [x.split()[0] for x in _SCHEMA.split(", ")]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, zip(*out))})

    return dealt.groupBy(GROUP).applyInArrow(run, _SCHEMA)
