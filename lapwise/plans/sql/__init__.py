"""Reference implementations of the jobs in plain DuckDB SQL, over views of the input tables.

The queries favour clear correctness over performance, and the tests compare the jobs' output against them.
Each file is named for what it computes and may reference another file's result as ``$name``. ``$local_name`` is the
same result evaluated over tables that the referencing file redefines. Streaming job queries are in ``streaming/sql``.
"""

from functools import cache
from importlib.resources import files
from string import Template

_FOLDERS = ("plans/sql", "streaming/sql")


@cache
def _load_templates() -> dict[str, Template]:
    resources = (
        file
        for folder in _FOLDERS
        for file in files("lapwise").joinpath(folder).iterdir()
    )
    sql_by_filename = {
        file.name: file.read_text("utf-8")
        for file in resources
        if file.name.endswith(".sql")
    }
    return {
        name.removesuffix(".sql"): Template(sql)
        for name, sql in sql_by_filename.items()
    }


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_templates())


def build_query(name: str) -> str:
    """Build a self-contained query, with its dependencies included as common table expressions."""
    templates, ctes = _load_templates(), {}

    def add_cte(cte_name: str) -> None:
        substitutions = {
            dependency: dependency
            for dependency in templates[cte_name].get_identifiers()
        }
        for dependency in substitutions:
            if dependency.startswith("local_"):
                substitutions[dependency] = (
                    f"({build_query(dependency.removeprefix('local_'))})"
                )
            else:
                add_cte(dependency)
        ctes.setdefault(cte_name, templates[cte_name].substitute(substitutions))

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
