"""Reference DuckDB SQL statements used to test some of the corpus queries."""

from importlib.resources import files


def get_corpus_statement(query_name: str) -> str:
    """Return the SQL equivalent of the function named ``query_name`` in ``queries``."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text("utf-8")
