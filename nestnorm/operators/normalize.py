"""Normalize nested documents into a fact table and dimension tables.

The fact table is a pure projection of the documents (no shuffle). Each dimension is the
child records of one array, deduplicated on the batch key (one shuffle, with map-side
partial aggregation so that a key held by a large share of the rows is collapsed before
it crosses the network).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestnorm.functions.arrays import first_field
from nestnorm.operators.merge import dedup
from nestnorm.spec import ChildSpec, DocumentSpec


def unnest_documents(envelopes: DataFrame, array: str = "patents", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the envelope's document array, with its 0-based position.

    Envelopes whose array is null or empty give no rows; envelope counts are dropped
    unless named in ``keep``.
    """
    return envelopes.select(*keep, F.posexplode(array).alias("position", "_doc")).select(*keep, "position", "_doc.*")


def unnest_children(docs: DataFrame, child: ChildSpec, keep: Sequence[str] = ()) -> DataFrame:
    """One row per child record, with its 0-based array index as ``child_pos``.

    Inner semantics: a null or empty array gives no row.
    """
    return docs.select(*keep, F.posexplode(child.array).alias("child_pos", "_rec")).select(*keep, "child_pos", "_rec.*")


def first_child_keys(docs: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Add ``<prefix>0_<field>`` link columns from element 0 of every child array."""
    return docs.withColumns({c.link_column: first_field(c.array, c.prefixed_link_field) for c in spec.children})


def drop_array_columns(df: DataFrame) -> DataFrame:
    """Drop every top-level column whose type is an array (tested on the type itself)."""
    return df.drop(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)])


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove a leading ``prefix`` from column names; raise if two names would collide."""
    renamed = {c: c.removeprefix(prefix) for c in df.columns}
    targets = list(renamed.values())
    clashes = sorted({t for t in targets if targets.count(t) > 1})
    if clashes:
        raise ValueError(f"removing prefix {prefix!r} makes duplicate columns: {clashes}")
    return df.withColumnsRenamed({k: v for k, v in renamed.items() if k != v})


def fact_table(docs: DataFrame, spec: DocumentSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Document scalars plus the key of the first element of each child array.

    A projection only: every array column is dropped, nothing is deduplicated, and the
    rows keep the partitioning of ``docs``.
    """
    scalars = [f.name for f in docs.schema.fields if not isinstance(f.dataType, T.ArrayType) and f.name not in keep]
    linked = first_child_keys(docs, spec)
    return linked.select(*keep, *scalars, *[c.link_column for c in spec.children])


def child_records(docs: DataFrame, child: ChildSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Child records with the prefix removed from their field names."""
    return strip_prefix(unnest_children(docs, child, keep), child.prefix)


def dimension_table(
    docs: DataFrame,
    child: ChildSpec,
    order_by: Sequence[Column] | None = None,
    keep_order_columns: Sequence[str] = (),
) -> DataFrame:
    """One record per distinct batch key of a child array, prefix removed.

    All records whose key is null form one group. When records of one key differ, the
    survivor is one whole record: the greatest by ``order_by`` (columns of ``docs`` named
    in ``keep_order_columns``, plus ``child_pos``), then by the record itself, so the
    choice is reproducible. Without ``order_by`` the record itself decides.
    """
    records = child_records(docs, child, keep_order_columns)
    fields = [c for c in records.columns if c not in keep_order_columns and c != "child_pos"]
    return dedup(records, list(child.batch_key), order_by=order_by, columns=fields)
