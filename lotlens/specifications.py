"""Reference implementations of the jobs in plain DuckDB SQL, for tests to compare against.

Each file in a package's ``sql`` folder is one SELECT over the input tables. Lines such as
``-- uses: a, b`` declare dependencies on other files, which the query references as tables.
"""

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)


def names() -> set[str]:
    return set(_texts())


def statement(name: str) -> str:
    """Build the named query, with its transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = (
        ",".join(_USES_PATTERN.findall(_texts()[name])).replace(",", " ").split()
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@functools.cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
