"""Reference implementations of selected jobs in plain DuckDB SQL, over views of the corpus tables."""

from importlib.resources import files


def load_query(name: str) -> str:
    """Return the query in this package's ``<name>.sql`` file."""
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
