"""Text keys.

Spark has no Unicode normalisation function, so the title key runs as a vectorised pandas UDF.
Callers apply it to distinct titles (after a grouped count), never to every play.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _title_key_udf():
    # Built in a closure and importing what it needs inside, so the worker receives the code
    # itself and does not need this package on its path.
    def title_keys(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda s: unicodedata.normalize("NFC", s).strip().lower(), na_action="ignore")

    return F.pandas_udf(title_keys, T.StringType())


# NFC form, outer white space removed, lower-cased: equal keys differ only cosmetically.
title_key = _title_key_udf()


# What Python's strip removes from ASCII text.
_OUTER_SPACE = r"^[\x09-\x0D\x1C-\x20]+|[\x09-\x0D\x1C-\x20]+$"


def name_key(name: str | Column) -> Column:
    """The same key as ``title_key``, for columns of any length.

    ASCII names, which are most, get their key from built-in functions; only others go through Python.
    """
    c = F.col(name) if isinstance(name, str) else name
    plain = F.octet_length(c) == F.length(c)
    return F.coalesce(F.when(plain, F.lower(F.regexp_replace(c, _OUTER_SPACE, ""))), title_key(F.when(~plain, c)))


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
