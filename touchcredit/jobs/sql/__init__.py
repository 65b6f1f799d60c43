"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is a plain query over the raw tables, registered as
views under their own names. Files that need clean inputs or documented
journeys use the shared definitions of ``clean_inputs.sql``. The test-suite runs
the SQL in DuckDB and compares its rows with the Spark job's rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "clean_inputs")


def query(name: str) -> str:
    """Full SQL for ``name``, with the shared clean-input definitions in front."""
    body = _text(name).strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    head = " ".join(lines).lstrip().upper()
    joiner = "\n" if head.startswith("SELECT") else ",\n"
    return "WITH " + _text("clean_inputs").strip() + joiner + body
