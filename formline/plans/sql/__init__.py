"""DuckDB SQL stating what some jobs return.

Each ``<name>.sql`` file computes one result over the stored tables
registered as views under their table names. ``{other}`` placeholders
expand to the named file, wrapped as a subquery, so shared steps such as
landing are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def sql(name: str) -> str:
    """The expanded SQL text of ``<name>.sql``."""
    text = (_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{(\w+)\}", lambda m: sql(m.group(1)), body).strip()


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
