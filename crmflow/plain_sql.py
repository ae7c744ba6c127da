"""Reference queries in plain DuckDB SQL, used to validate the output of the Spark jobs.

Each job's query is stored next to its code as ``<job name>.sql``. It reads the input tables by
name, or the views in ``sources/shared_views.sql``, and may use the macros below.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS = _PACKAGE / "sources" / "shared_views.sql"

# ``@`` is the placeholder for the macro argument, which cannot contain parentheses.
_MACROS = {
    "UTC_TIME": "make_timestamp(epoch_us(@))",
    "NUMBER_TEXT": r"""(CASE
        WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(trim(@) AS DECIMAL(38, 6))
    END)""",
    "TIME_TEXT": r"""(CASE
        WHEN regexp_full_match(
            @, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
        THEN TRY_CAST(regexp_extract(@, '[\d-]{10}([T ][\d:]{8}(\.\d{1,6})?)?') AS TIMESTAMP)
            - CAST(coalesce(nullif(regexp_extract(@, '[+-]\d\d:\d\d'), ''), '00:00')
                .replace('+', '') || ':00' AS INTERVAL)
    END)""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]+)\)")


def load_plain_sql(job_name: str) -> str:
    """Load a job's reference query as a self-contained statement with naive UTC timestamps."""
    (path,) = _PACKAGE.rglob(f"{job_name}.sql")
    return with_shared_views(path.read_text())


def with_shared_views(query: str) -> str:
    """Prepend the shared views to the query and expand all macros."""
    statement = f"{_SHARED_VIEWS.read_text()}\nSELECT * FROM (\n{query})"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]), statement
    )


def jobs_with_plain_sql() -> list[str]:
    """List the names of the jobs that have an exact SQL equivalent."""
    return sorted(
        path.stem for path in _PACKAGE.rglob("*.sql") if path != _SHARED_VIEWS
    )
