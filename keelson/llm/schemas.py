"""Schemas of operators that add columns to their input."""

from pyspark.sql.types import StructType


def extended(schema: StructType, columns: str) -> StructType:
    """A copy of ``schema`` with more columns, given as in ``CREATE TABLE``."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])
