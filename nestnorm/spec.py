"""Table specs: how one document array becomes one relational table."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ChildSpec:
    """One child array of a document and the dimension table built from it.

    ``batch_key`` identifies a distinct record inside one batch; ``table_key`` is the key
    that must be unique in the stored table. They differ for classifications, which are
    distinct per (group, section) in a batch but keyed by group alone once stored.
    """

    table: str
    array: str
    prefix: str
    batch_key: tuple[str, ...]
    table_key: str
    link_field: str

    @property
    def link_column(self) -> str:
        """Name of the fact-table column holding the key of the array's first element."""
        return f"{self.prefix}0_{self.link_field}"

    @property
    def prefixed_link_field(self) -> str:
        return f"{self.prefix}{self.link_field}"


@dataclass(frozen=True)
class DocumentSpec:
    """The fact table built from documents, plus its child dimensions."""

    table: str
    array: str
    key: str
    children: tuple[ChildSpec, ...] = field(default_factory=tuple)

    def child(self, table: str) -> ChildSpec:
        for child in self.children:
            if child.table == table:
                return child
        raise KeyError(table)
