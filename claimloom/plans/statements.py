"""Plain DuckDB statements of what the jobs return, written without regard for speed.

They document the rules in a second, independent form, and the tests hold every job to its
statement. A statement reads the raw tables by name, and other statements that it names in a
line such as `-- uses: study_claims, data_cutoff`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """The named statement with everything it uses put in front as common table expressions."""
    parts: dict[str, str] = {}

    def add(part: str) -> None:
        if part not in parts:
            text = _find_sql_files()[part].read_text(encoding="utf-8")
            for uses in _USES_PATTERN.findall(text):
                for used in uses.split(","):
                    add(used.strip())
            parts[part] = text

    add(name)
    expressions = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {expressions}\nSELECT * FROM {name}"
