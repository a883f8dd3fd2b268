"""Reference DuckDB SQL defining the expected query results, over views named after the tables.

The statements favor clarity and use brute-force comparisons, so they are independent of the
implementations they validate. In a statement, ``$name`` refers to the result of ``name.sql``.
"""

from importlib import resources
from string import Template

_SQL_FILES = resources.files(__package__)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (_SQL_FILES / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references(_read_sql_file(name))


def expand_references(text: str) -> str:
    """Make a statement self-contained by recursively expanding its ``$name`` references into CTEs."""
    ctes: dict[str, str] = {}

    def resolve(sql: str) -> str:
        template = Template(sql)
        for name in template.get_identifiers():
            if name not in ctes:
                ctes[name] = resolve(_read_sql_file(name))
        return template.substitute({name: name for name in template.get_identifiers()})

    body = resolve(text)
    if not ctes:
        return body
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def _read_sql_file(name: str) -> str:
    return (_SQL_FILES / f"{name}.sql").read_text()
