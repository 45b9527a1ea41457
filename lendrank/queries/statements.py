"""Reference SQL in DuckDB's dialect, which the tests use to verify the query results.

Each file in `sql/` is one SELECT over the input tables, and its `-- uses:` line lists the other files that it reads
as tables. A template that applies to several tables reads from `$input` and is referenced as `<template>__<table>`.
The statements favour clarity and correctness over performance, and no job runs them.
"""

import re
from importlib.resources import files

_SQL_DIR = files("lendrank.queries") / "sql"


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def steps(name: str) -> dict[str, str]:
    """Return the named SELECT and its transitive dependencies, keyed by name in topological order."""
    template, _, table = name.partition("__")
    if not has_statement(template):
        return {}
    sql = (
        (_SQL_DIR / f"{template}.sql")
        .read_text(encoding="utf-8")
        .replace("$input", table)
    )
    dependencies = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for dep in line.split(", ")
    ]
    upstream_steps = {
        step: select
        for dep in (table, *dependencies)
        for step, select in steps(dep).items()
    }
    return upstream_steps | {name: sql}


def build_statement(name: str) -> str:
    """Build a single statement for the named SELECT, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{select})" for step, select in steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
