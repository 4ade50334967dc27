"""Reference SQL for queries whose result plain SQL can state.

Each `<query>.sql` file is one SELECT over the common table expressions of
`layers.sql` (Bronze, Silver, Gold and the recent window, computed from the
`log_records` table).  The statements are written for DuckDB and serve as an
independent restatement of the queries in tests.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "layers.sql")


def over_layers(select: str) -> str:
    """A SELECT that may read the layers by name, as a full statement."""
    layers = "\n".join(line for line in _read("layers").splitlines() if not line.startswith("--"))
    return f"WITH {layers}\n{select}"


def statement(name: str) -> str:
    """The full statement for one query: the layer CTEs followed by its SELECT."""
    return over_layers(_read(name))
