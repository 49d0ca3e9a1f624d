"""Predefined queries over a directory of input tables, each a function of (spark, data_dir).

Queries that write tables use a new temporary warehouse. To persist the tables, call the
underlying job in `barmart.plans` or `barmart.streaming` with your own warehouse.
"""

from importlib.resources import files

_SQL_FOLDER = files(__name__) / "sql"


def has_reference_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates and fitted models have no SQL form."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def read_reference_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for a query, written against views of the input tables.

    The SQL favours readability over performance; the tests validate the Spark queries against it.
    """
    shared_sql, query_sql = (
        (_SQL_FOLDER / f"{stem}.sql").read_text("utf-8")
        for stem in ("shared_steps", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
