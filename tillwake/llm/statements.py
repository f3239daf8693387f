"""DuckDB reference queries, stored alongside the operators, that define their exact results."""

from pathlib import Path


def load_statement(name: str) -> str:
    """Return the contents of ``<name>.sql``."""
    return Path(__file__).with_name(f"{name}.sql").read_text()
