"""Reference implementations of selected jobs in plain DuckDB SQL. The queries assume unique ids."""

from __future__ import annotations

from importlib.resources import files


def load_sql_query(job_name: str) -> str:
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")
