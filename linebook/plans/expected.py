"""Expected results of the predefined queries, defined independently in DuckDB SQL for the tests."""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_SHARED_SQL_DIR = Path(__file__).parent / "shared"


def sql_file(query: Callable) -> Path:
    """Return the path of a query's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def expected_sql(query: Callable) -> str:
    """Load a query's reference SQL, which reads views named after the datasets. `$name` expands to `shared/name.sql`."""
    return _expand_sql_template(sql_file(query))


def _expand_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            name: _expand_sql_template(_SHARED_SQL_DIR / f"{name}.sql")
            for name in template.get_identifiers()
        }
    )
