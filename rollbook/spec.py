"""Table specifications: columns, keys, check constraints and foreign keys.

Parquet enforces none of these. A :class:`TableSpec` declares them once, as plain configuration, and
the operators turn them into filters, aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        type: The Spark SQL type.
        max_length: The maximum string length, in code points.
        value_range: The minimum and maximum allowed values.
        default: The value used when a batch omits the column.
        stored_as: Normalizes the named column to its stored representation.
        computed: Derives the column from other columns; it is stored but never supplied as input.
        hidden: Whether the column is stored but excluded from reads unless requested.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    value_range: tuple[int, int] | None = None
    default: bool | int | str | None = None
    stored_as: Callable[[str], Column] | None = None
    computed: Callable[[], Column] | None = None
    hidden: bool = False


@dataclass(frozen=True)
class Check:
    """A named check constraint on one column. ``holds`` takes the column name; null passes."""

    name: str
    column: str
    holds: Callable[[str], Column]


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    CASCADE = auto()
    SET_NULL = auto()
    RESTRICT = auto()


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key that references the column of the same name in the ``parent`` table."""

    name: str
    column: str
    parent: str
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``key`` is the primary key; each column in ``unique`` must be unique."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        """The names of all stored columns."""
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The first column, which identifies a row in reports."""
        return self.fields[0].name

    @property
    def supplied_schema(self) -> str:
        """The DDL schema of the non-computed columns."""
        return ", ".join(
            f"{f.name} {f.type}" for f in self.fields if f.computed is None
        )

    def with_field(self, field: Field) -> TableSpec:
        """Return a copy of this spec with ``field`` appended."""
        return replace(self, fields=(*self.fields, field))

    def with_column_renamed(self, old: str, new: str) -> TableSpec:
        """Return a copy of this spec with a column renamed, including in keys and constraints."""

        def rename(column: str) -> str:
            return new if column == old else column

        return replace(
            self,
            fields=tuple(
                replace(field, name=rename(field.name)) for field in self.fields
            ),
            key=tuple(map(rename, self.key)),
            unique=tuple(map(rename, self.unique)),
            checks=tuple(
                replace(check, column=rename(check.column)) for check in self.checks
            ),
            foreign_keys=tuple(
                replace(fk, column=rename(fk.column)) for fk in self.foreign_keys
            ),
        )
