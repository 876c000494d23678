"""Schema contracts: verdicts from the schema, offending-row counts from one pass over the data.

A contract is a ``StructType``. The checks run in a fixed order and the first failure decides
the verdict:

1. ``COLUMN MISMATCH`` - names differ in order, count or case;
2. ``TYPE MISMATCH`` - some position holds a different kind of type (precision, scale and
   element types are ignored: decimal(10,2) matches decimal(38,0), array<int> matches
   array<string>);
3. ``NULLABILITY MISMATCH`` - some nullable flag differs, in either direction;
4. ``PASS``.

``require_contract`` raises ``ValueError`` at the first failed check; ``contract_report`` never
raises and adds, per contract column, NULL and uncastable row counts computed in one
aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASS = "PASS"
COLUMN_MISMATCH = "COLUMN MISMATCH"
TYPE_MISMATCH = "TYPE MISMATCH"
NULLABILITY_MISMATCH = "NULLABILITY MISMATCH"


def audit_columns(actual: T.StructType, expected: T.StructType) -> str | None:
    """A message when the column names differ (order, count or case), else None."""
    found, wanted = [f.name for f in actual.fields], [f.name for f in expected.fields]
    if found != wanted:
        return f"{COLUMN_MISMATCH}: expected {wanted}, found {found}"
    return None


def audit_types(actual: T.StructType, expected: T.StructType) -> str | None:
    """A message when a position holds another kind of type, else None."""
    found = [type(f.dataType).__name__ for f in actual.fields]
    wanted = [type(f.dataType).__name__ for f in expected.fields]
    if found != wanted:
        return (
            f"{TYPE_MISMATCH}: expected {[f.dataType.simpleString() for f in expected.fields]}, "
            f"found {[f.dataType.simpleString() for f in actual.fields]}"
        )
    return None


def audit_nullability(actual: T.StructType, expected: T.StructType) -> str | None:
    """A message when a nullable flag differs, else None."""
    found, wanted = [f.nullable for f in actual.fields], [f.nullable for f in expected.fields]
    if found != wanted:
        return f"{NULLABILITY_MISMATCH}: expected {wanted}, found {found}"
    return None


_CHECKS = [audit_columns, audit_types, audit_nullability]


def verdict(actual: T.StructType, expected: T.StructType) -> str:
    """The label of the first failed check, or PASS."""
    for check in _CHECKS:
        message = check(actual, expected)
        if message:
            return message.split(":", 1)[0]
    return PASS


def require_contract(df: DataFrame, expected: T.StructType) -> None:
    """Raise ``ValueError`` naming the first failed check with expected and found values."""
    for check in _CHECKS:
        message = check(df.schema, expected)
        if message:
            raise ValueError(message)


Converter = Callable[[Column], Column]


def contract_report(df: DataFrame, expected: T.StructType, converters: dict[str, Converter] | None = None) -> DataFrame:
    """One row per contract column: name, position, expected and found type, verdict, counts.

    ``null_rows`` counts NULLs in the table's column of that name; ``uncastable_rows`` counts
    non-NULL values that do not convert to the contract type (``try_cast``, or a converter
    given for the column). All counts come from a single aggregate over the table.
    """
    converters = converters or {}
    label = verdict(df.schema, expected)
    found = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for pos, field in enumerate(expected.fields, start=1):
        name = field.name
        if name in found:
            c = F.col(name)
            convert = converters.get(name)
            if convert is not None:
                converted = convert(c)
            elif found[name] == field.dataType:
                converted = c
            else:
                converted = c.try_cast(field.dataType)
            aggs += [
                F.count(F.when(c.isNull(), 1)).alias(f"n{pos}"),
                F.count(F.when(c.isNotNull() & converted.isNull(), 1)).alias(f"u{pos}"),
            ]
            null_c, bad_c = F.col(f"n{pos}"), F.col(f"u{pos}")
            found_type = found[name].simpleString()
        else:
            null_c = bad_c = F.lit(None).cast("long")
            found_type = None
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(pos).alias("position"),
                F.lit(field.dataType.simpleString()).alias("expected_type"),
                F.lit(found_type).cast("string").alias("found_type"),
                F.lit(label).alias("verdict"),
                null_c.alias("null_rows"),
                bad_c.alias("uncastable_rows"),
            )
        )
    counted = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return counted.select(F.inline(F.array(*rows)))
