"""SQL helpers that make Spark evaluate an expensive expression once per row.

Catalyst's predicate pushdown inlines the projected expressions that a filter references, so a filter
on 29 parsed fields would parse the text 29 times. Catalyst does not inline expressions bound to a lambda
variable, or push predicates on a generator's output below the generator.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def let(bindings: Mapping[str, str], body: str) -> str:
    """Return SQL that evaluates ``body`` with the given bindings. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def struct_of(fields: Mapping[str, str]) -> str:
    """Return SQL for a struct of named SQL expressions."""
    return (
        f"named_struct({', '.join(f'{name!r}, {sql}' for name, sql in fields.items())})"
    )


def expand_struct(struct_sql: str) -> Column:
    """Expand a struct expression into one column per field, for use in ``select``."""
    return expr(f"inline(array({struct_sql}))")
