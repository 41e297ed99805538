"""Text expressions: white-space stripping, blank tests and name normal forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters Python's str.strip() removes: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, NBSP and the Unicode space separators.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

_OUTER_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove outer white space like Python's ``str.strip`` (Spark's ``trim`` strips spaces only)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_WS, "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or holds no non-white-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == F.lit(""))


def normal_name_py(value: str | None) -> str | None:
    """Normal form used to match place names: NFC, outer white space removed, case-folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Vectorized :func:`normal_name_py`; Spark has no built-in Unicode normalization."""
    return names.map(normal_name_py, na_action="ignore")
