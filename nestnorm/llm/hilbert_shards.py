"""Shard documents along a Hilbert curve through several metadata columns.

Every column is cut into steps that hold about equally many rows. The steps are the
coordinates of a point, and its index on the Hilbert curve orders the rows. Neighbours on
the curve are neighbours in every column, so each file covers small ranges of all of them
and a filter on any of them skips most files by their statistics. Shards are equal runs.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from nestnorm.llm.ordering import POS, TOTAL, read_numbered, write_sorted

_STATE_BITS = 8
_CODE_BYTES = 7


def _gray(x: int) -> int:
    return x ^ (x >> 1)


def curve_steps(dims: int) -> list[int]:
    """How the curve runs through the 2**dims parts of a cube, for every way to enter it.

    A state is a corner where the curve enters and the axis along which it leaves. Entry
    ``state << dims | part`` holds the next state and, in its low bits, the part's rank.
    """
    size, steps = 1 << dims, []

    def turn(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & (size - 1)

    ranks = {_gray(rank): rank for rank in range(size)}
    for axis in range(dims):
        for corner in range(size):
            for part in range(size):
                rank = ranks[turn(part ^ corner, -axis - 1)]
                entry = _gray((rank - 1) // 2 * 2) if rank else 0
                flips = rank if rank % 2 else rank - 1
                along = ((flips ^ (flips + 1)).bit_length() - 1) % dims if rank else 0
                state = (axis + along + 1) % dims * size + (corner ^ turn(entry, axis + 1))
                steps.append(state << dims | rank)
    return steps


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Index on the Hilbert curve of a point with coordinates from 0 to 2**bits - 1."""
    dims = len(levels)
    steps = F.array(*map(F.lit, curve_steps(dims)))

    def bit(level: Column, k: int, to: int) -> Column:
        return F.shiftleft(F.shiftright(level, k).bitwiseAND(F.lit(1)), to)

    parts = []
    for k in reversed(range(bits)):
        part = bit(levels[0], k, 0)
        for to, level in enumerate(levels[1:], 1):
            part = part + bit(level, k, to)
        parts.append(part)

    def descend(held: Column, part: Column) -> Column:
        state = held.bitwiseAND(F.lit((1 << _STATE_BITS) - 1)).cast("int")
        found = F.get(steps, F.shiftleft(state, dims) + part)
        index = F.shiftleft(F.shiftright(held, _STATE_BITS), dims) + found.bitwiseAND(F.lit((1 << dims) - 1))
        return F.shiftleft(index, _STATE_BITS) + F.shiftright(found, dims)

    return F.shiftright(F.aggregate(F.array(*parts), F.lit(0).cast("bigint"), descend), _STATE_BITS)


def _numbers(docs: DataFrame, by: list[str]) -> list[Column]:
    """Columns as numbers in the same order; text by seven bytes after what all values begin with."""
    texts = [c for c in by if not isinstance(docs.schema[c].dataType, NumericType)]
    ends = docs.agg(*[f(F.col(c).cast("string")) for c in texts for f in (F.min, F.max)]).first() if texts else []
    shared = {c: len(commonprefix([(x or "").encode() for x in ends[2 * k : 2 * k + 2]])) for k, c in enumerate(texts)}
    out = []
    for c in by:
        if c in shared:
            part = F.hex(F.substring(F.col(c).cast("string").cast("binary"), shared[c] + 1, _CODE_BYTES))
            out.append(F.conv(F.rpad(part, 2 * _CODE_BYTES, "0"), 16, 10).cast("bigint"))
        else:
            out.append(F.col(c).cast("double"))
    return out


def curve_column(docs: DataFrame, by: list[str], bits: int = 5) -> Column:
    """The place of every row on the curve through the columns ``by`` (at most four).

    Steps are cut at quantiles of all rows. Nulls lie in the lowest step.
    """
    if not 1 <= len(by) <= 4:
        raise ValueError("a curve runs through one to four columns")
    numbers, size = _numbers(docs, by), 1 << bits
    cuts = docs.agg(*[F.percentile_approx(x, [k / size for k in range(1, size)]) for x in numbers]).first()

    def level(x: Column, cut: list | None) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cut)), lambda c: c < x)) if cut else F.lit(0)

    levels = [level(x, cut) for x, cut in zip(numbers, cuts)]
    return hilbert_index(levels, bits)


def write_shards(docs: DataFrame, path: str, by: list[str], id_col: str = "doc_id", text_col: str = "text", bits: int = 5) -> None:
    """Write all columns of ``docs`` to Parquet files in the order of the curve.

    ``path`` must not exist yet. Rows at one point of the curve are ordered by id, then by
    a hash of their text; null ids come first. Columns named ``__curve``, ``__tie`` or
    ``__place`` are replaced. An empty table gives an empty folder of files.
    """
    rows = docs.withColumn("__curve", curve_column(docs, by, bits)).withColumn("__tie", F.xxhash64(text_col))
    write_sorted(rows, ["__curve", id_col, "__tie"], path)


def read_shards(spark: SparkSession, path: str, shards: int = 40) -> DataFrame:
    """Written documents with ``shard``, from 0 on, and ``slot``, their place in it.

    Shards are runs of the order whose row counts differ by one at most. Filters on other
    columns reach the files' statistics. Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = read_numbered(spark, path, [])
    rows = rows.withColumn("shard", F.expr(f"{POS} * {shards} div {TOTAL}").cast("int"))
    first = F.expr(f"(shard * {TOTAL} + {shards - 1}) div {shards}")
    return rows.withColumn("slot", F.col(POS) - first).drop(POS, TOTAL, "__curve", "__tie")
