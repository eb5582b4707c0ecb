"""Reference SQL for the reports, as DuckDB-compatible text.

Each report with a fixed result has a ``sql/<name>.sql`` file that states
what it returns over the raw tables (registered as views under their own
names).  The tests run it next to the Spark job and compare the results.
Files may embed the event-parsing query with the ``{{parse_events}}``
placeholder.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _body(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        lines = [ln for ln in fh.read().splitlines() if not ln.startswith("-- ")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The complete reference query for report ``name``."""
    text = _body(name)
    if "{{parse_events}}" in text:
        text = text.replace("{{parse_events}}", _body("parse_events"))
    return text


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
