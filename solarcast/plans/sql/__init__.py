"""Reference implementations of the jobs in DuckDB SQL. Tests compare each job's output with its query.

Queries read the input tables through views of the same names. `$as_of` is replaced with the as-of
date, and any other `$name` placeholder is expanded to the query of that name.
"""

from datetime import date
from importlib.resources import files
from string import Template

from solarcast.plans import DEFAULT_AS_OF


def load_sql(name: str, as_of: date = DEFAULT_AS_OF) -> str:
    """Load the query in `<name>.sql` and recursively substitute its placeholders."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {
        identifier: f"({load_sql(identifier, as_of)})"
        for identifier in template.get_identifiers()
        if identifier != "as_of"
    }
    return template.substitute(subqueries, as_of=f"DATE '{as_of}'")
