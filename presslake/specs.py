"""Reference SQL, in DuckDB's dialect, that defines each query's expected result for testing.

Each package has one file per query in its ``sql`` folder. The statements read the dataset's tables
as views and are written for clarity, not performance. A file whose name starts with an underscore
is a fragment that other files include as ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_specs(*extra_roots: Path) -> dict[str, str]:
    """Load all reference SQL, keyed by query name, with fragments expanded."""
    files = (
        path
        for root in (_PACKAGE, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    )
    templates = {path.stem: path.read_text(encoding="utf-8").strip() for path in files}

    def expand(sql: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: expand(templates[f"_{match[1]}"]), sql
        )

    return {
        name: expand(sql) for name, sql in templates.items() if not name.startswith("_")
    }
