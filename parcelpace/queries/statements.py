"""What the queries return, stated independently in DuckDB's SQL. Tests compare the two.

Each file in ``sql/`` is one SELECT over the source tables. A first line like
``-- uses: delivery_fact`` lets it read the results of other files under their names.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def list_statement_names() -> list[str]:
    """The names of all statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def build_statement(name: str) -> str:
    """A statement that stands alone, with those it uses as common table expressions."""
    parts = ",\n".join(
        f"{part} AS (\n{_read_sql(part)})" for part in _resolve_dependencies(name)
    )
    return f"WITH {parts}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    used = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [*(part for other in used for part in _resolve_dependencies(other)), name]
        )
    )
