"""Predefined queries and jobs over a directory of input tables, each a function of `(spark, data_dir)`.

Plans that write output take a third argument, `out_dir`, which defaults to a new directory under the session's
`spark.checkpoint.dir`. Plans that can be expressed in plain SQL have an equivalent DuckDB query in `sql/NAME.sql`.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__) / "sql"


def load_equivalent_sql(name: str) -> str:
    """Load a plan's equivalent DuckDB query, which reads from views named after the input tables.

    Each `$fragment` placeholder is replaced with the subquery or expression in `sql/parts/fragment.sql`.
    """
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            fragment: f"({load_equivalent_sql(f'parts/{fragment}')})"
            for fragment in template.get_identifiers()
        }
    )


def list_plans_with_sql() -> list[str]:
    """List the names of the plans supported by `load_equivalent_sql`."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
