"""Carrying a table's own columns past an operator, whatever their names are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame) -> Column:
    """All columns of ``table`` as one, named ``row``."""
    return F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("row")


def unpacked(table: DataFrame, *added: str) -> list[Column]:
    """The columns of ``table`` out of ``row``, but for those that the operator adds under the same name."""
    return [F.col(f"row.`{c}`") for c in table.columns if c not in added]
