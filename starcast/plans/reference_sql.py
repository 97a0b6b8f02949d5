"""DuckDB reference SQL for the named queries, one ``<query>.sql`` file each beside this module.

Each statement reads views named after the tables (``app_listings``,
``listing_lines``, ``export_files``) and states the query's result
independently of the Spark code, row by row where Spark uses a shortcut (the
penalty sweep refits every grid value). Shared steps live in ``*.cte.sql``
fragments; a query file lists the ones it needs on a ``-- with:`` line and
marks where they go with ``{ctes}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _fragment(name: str) -> str:
    return (_HERE / f"{name}.cte.sql").read_text().strip()


def _compose(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- with:"):
        return text
    names = [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    ctes = ",\n".join(_fragment(n) for n in names)
    return text.replace("{ctes}", ctes)


def reference_sql() -> dict[str, str]:
    """Query name to its complete SQL text."""
    out = {}
    for p in sorted(_HERE.glob("*.sql")):
        if p.name.endswith(".cte.sql"):
            continue
        out[p.stem] = _compose(p.read_text())
    return out
