"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_col(value: ColumnOrName) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


def lookup(key: Column, table: dict, default=None) -> Column:
    """CASE lookup of ``key`` in a small literal table, ``default`` when absent.

    The table is folded into the generated code as constants, so the lookup
    stays inside whole-stage codegen.
    """
    expr = None
    for k, v in table.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr
