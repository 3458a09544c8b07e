"""Name normalisation for matching spellings of the same school.

Spark has no Unicode normalisation function, so this is a small vectorised pandas
UDF.  Callers apply it to distinct names only, never to fact-sized columns.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Functions of this module run in Python workers; ship the module with them
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOOTNOTE = re.compile(r"\[[^\[\]]*\]\s*$")
_SPACES = re.compile(r"\s+")


def normalize_name_text(name: str | None) -> str | None:
    """NFC, case folded, a trailing bracketed footnote mark removed, white space collapsed, trimmed."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name).casefold()
    text = _FOOTNOTE.sub("", text)
    return _SPACES.sub(" ", text).strip()


@F.pandas_udf(StringType())
def _normalize_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalize_name(col: Column) -> Column:
    """Column form of :func:`normalize_name_text`."""
    return _normalize_name(col)
