"""Declarative table specifications: schema and integrity rules.

A ``TableSpec`` states what a table must look like. Spark's built-in file tables do
not enforce keys, uniqueness, foreign keys or checks, so the rules are evaluated by
the data-quality operators in ``starloom.operators.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Named row rules; a row breaks one when the expression is false (null passes).
    checks: tuple[tuple[str, object], ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string, accepted by readers and createDataFrame."""
        return ", ".join(f"{name} {kind}" for name, kind in self.fields)

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def all_required(self) -> tuple[str, ...]:
        out = list(self.key)
        out += [c for c in self.required if c not in out]
        return tuple(out)

    def check_columns(self) -> list[tuple[str, Column]]:
        return [(name, build()) for name, build in self.checks]
