"""Schema contract verdicts, built on in-memory frames (file sources make every column nullable)."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from cadenza.operators.contracts import (
    COLUMN_MISMATCH,
    NULLABILITY_MISMATCH,
    PASS,
    TYPE_MISMATCH,
    contract_report,
    require_contract,
    verdict,
)


def s(*fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


BASE = s(("a", T.StringType(), True), ("b", T.LongType(), False))


@pytest.mark.parametrize(
    "actual,label",
    [
        (BASE, PASS),
        (s(("a", T.StringType(), True)), COLUMN_MISMATCH),
        (s(("a", T.StringType(), True), ("b", T.LongType(), False), ("c", T.StringType(), True)), COLUMN_MISMATCH),
        (s(("b", T.LongType(), False), ("a", T.StringType(), True)), COLUMN_MISMATCH),
        (s(("A", T.StringType(), True), ("b", T.LongType(), False)), COLUMN_MISMATCH),
        (s(("a", T.LongType(), True), ("b", T.LongType(), False)), TYPE_MISMATCH),
        (s(("a", T.StringType(), False), ("b", T.LongType(), False)), NULLABILITY_MISMATCH),
        (s(("a", T.StringType(), True), ("b", T.LongType(), True)), NULLABILITY_MISMATCH),
        (s(("x", T.LongType(), True), ("b", T.LongType(), False)), COLUMN_MISMATCH),
    ],
)
def test_verdicts_in_order(actual, label):
    assert verdict(actual, BASE) == label


def test_precision_and_element_types_are_ignored():
    dec = s(("d", T.DecimalType(10, 2), True), ("e", T.ArrayType(T.IntegerType()), True))
    want = s(("d", T.DecimalType(38, 0), True), ("e", T.ArrayType(T.StringType()), True))
    assert verdict(dec, want) == PASS


def test_require_raises_with_expected_and_found(spark):
    df = spark.createDataFrame([("x", 1)], s(("a", T.StringType(), True), ("b", T.LongType(), True)))
    with pytest.raises(ValueError, match="NULLABILITY MISMATCH.*expected.*found"):
        require_contract(df, BASE)
    require_contract(df, s(("a", T.StringType(), True), ("b", T.LongType(), True)))


def test_report_counts_nulls_and_uncastable(spark):
    # Made-up rows: one NULL and one value that is not a number.
    df = spark.createDataFrame([("1",), (None,), ("x",)], "n string")
    row = contract_report(df, s(("n", T.LongType(), False))).collect()[0]
    assert (row.verdict, row.found_type, row.expected_type, row.null_rows, row.uncastable_rows) == (
        TYPE_MISMATCH, "string", "bigint", 1, 1,
    )
