"""Readers and writers: staged tables, TAB-separated logs and the play feed."""

from cadenza.sources.tables import PLAYS_COLUMNS, PLAYS_SCHEMA, read_table

__all__ = ["PLAYS_COLUMNS", "PLAYS_SCHEMA", "read_table"]
