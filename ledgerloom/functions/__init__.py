"""Helpers for building column expressions.

They take and return Spark SQL strings, so the same definition works in `selectExpr`,
`where`, aggregations and SQL views. All expressions run in the JVM, without Python UDFs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from `name="SQL expression"` pairs, for `agg`, `select` and `observe`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
