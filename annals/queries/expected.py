"""Expected query results, defined in DuckDB SQL over views named after the input tables.

The statements in ``sql`` share no logic with the Spark code and are not optimized. Each ``$name``
placeholder expands to a template variable below or to the contents of ``sql/parts/name.sql``.
"""

from pathlib import Path
from string import Template

from annals.profiles import COUNTERS, PROFILES, TRACKED_15, TRACKED_17

_SQL_DIR = Path(__file__).parent / "sql"

_TEMPLATE_VARS = {
    "open_end": "DATE '2099-12-31'",
    "profile": ", ".join(PROFILES.columns),
    "counters": ", ".join(COUNTERS),
    "tracked_names": str(list(TRACKED_17)),
    "field_names": str(PROFILES.snapshot_schema.names),
    "compared_17": f"[{', '.join(f'{c}::DOUBLE' for c in TRACKED_17)}]",
    "compared_15": f"[{', '.join(f'{c}::DOUBLE' for c in TRACKED_15)}]",
    "greatest_first": ", ".join(f"{c} DESC NULLS LAST" for c in PROFILES.attributes),
}


def expected_sql(query_name: str) -> str:
    """Load and render the reference SQL for ``query_name``."""
    return render_sql((_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8"))


def queries_with_expected_sql() -> list[str]:
    """List the names of the queries that have reference SQL for their exact result."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(sql: str) -> str:
    """Recursively expand the template variables and SQL fragments referenced by a statement."""

    def resolve_placeholder(name: str) -> str:
        if name in _TEMPLATE_VARS:
            return _TEMPLATE_VARS[name]
        return render_sql(
            (_SQL_DIR / "parts" / f"{name}.sql").read_text(encoding="utf-8")
        )

    template = Template(sql)
    return template.substitute(
        {name: resolve_placeholder(name) for name in template.get_identifiers()}
    )
