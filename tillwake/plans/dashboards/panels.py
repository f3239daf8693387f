"""Dashboard panel definition and publishing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillwake.operators.frames import with_row_number
from tillwake.sources.warehouse import Table, Warehouse, replace


@dataclass(frozen=True, eq=False)
class Panel:
    """The rows and display order of a single dashboard chart or table."""

    name: str
    rows: DataFrame
    order: Sequence[Column | str] = ()

    @property
    def table(self) -> Table:
        return Table(f"panel_{self.name}")


def publish_panels(
    warehouse: Warehouse, panels: Sequence[Panel]
) -> dict[str, DataFrame]:
    """Overwrite all panels in one atomic commit so that readers never see a partial refresh.

    Returns the committed panels by name, each with a ``position`` column giving the row order.
    """
    committed = warehouse.commit(
        replace(p.table, with_row_number(p.rows, p.order)) for p in panels
    )
    return {panel.name: committed.read(panel.table) for panel in panels}
