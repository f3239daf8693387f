"""Validation of source database constraints over whole tables rather than row by row."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.functions.logic import any_of
from tillwake.functions.numbers import total
from tillwake.model import SourceTable


@dataclass(frozen=True)
class TableConstraints:
    """A source table's constraints, in addition to the implicit NOT NULL on every column.

    Attributes:
        at_least: The minimum allowed value per column.
        one_of: The allowed values per column.
        unique: The natural key column, which must be unique.
        refers_to: The table referenced by each foreign key column.
    """

    at_least: Mapping[str, int] = field(default_factory=dict)
    one_of: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    unique: str | None = None
    refers_to: Mapping[str, SourceTable] = field(default_factory=dict)

    def breaches(self, columns: Iterable[str]) -> dict[tuple[str, str], Column]:
        """Return row-level violation predicates keyed by (column, rule).

        A null value violates only the ``not_null`` rule.
        """
        return {
            **{(name, "not_null"): F.col(name).isNull() for name in columns},
            **{
                (name, "range"): F.col(name) < minimum
                for name, minimum in self.at_least.items()
            },
            **{
                (name, "enum"): ~F.col(name).isin(*values)
                for name, values in self.one_of.items()
            },
        }

    def is_broken(self, columns: Iterable[str]) -> Column:
        """Return a predicate that is true for rows violating any row-level constraint."""
        return any_of(self.breaches(columns).values())


def count_violations(
    df: DataFrame, columns: Iterable[str], constraints: TableConstraints
) -> DataFrame:
    """Count violating rows per ``column_name`` and ``rule`` in a single pass over ``df``.

    All rows that share a natural key count as uniqueness violations.
    """
    predicates = constraints.breaches(columns)
    aliases = {check: "_".join(check) for check in predicates}
    counts = [
        F.count_if(predicate).alias(aliases[check])
        for check, predicate in predicates.items()
    ]
    if constraints.unique:
        is_duplicate = F.col(constraints.unique).isNotNull() & (F.count("*") > 1)
        aliases[constraints.unique, "unique"] = "shared"
        duplicate_count = F.when(is_duplicate, F.count("*")).alias("shared")
        per_key_df = df.groupBy(constraints.unique).agg(*counts, duplicate_count)
        totals_df = per_key_df.agg(
            *[total(alias).alias(alias) for alias in aliases.values()]
        )
    else:
        totals_df = df.agg(*counts)
    violation_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(alias).alias("violations"),
        )
        for (column, rule), alias in aliases.items()
    ]
    return totals_df.select(F.inline(F.array(*violation_structs)))
