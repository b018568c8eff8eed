"""DuckDB statements that state what some jobs return, kept beside the jobs as ``.sql`` files.

Each file is named for the job it describes and runs over views named
after the landed tables. Tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text for every ``.sql`` file in this folder and in ``operators``."""
    out = {}
    for folder in (_HERE, _HERE.parent / "operators"):
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
