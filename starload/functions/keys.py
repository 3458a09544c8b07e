"""Stable surrogate keys and exact composite-key comparison.

A surrogate key is derived from the dimension name and the member's natural key, so
a member gets the same key in every run, whatever the row order, the partitioning
or the scale of the input, and a dimension and its fact table can never disagree
after a recomputation.  Each field is written as ``length:value`` (or ``~`` for
null) before hashing, so ``(a, NULL)`` and ``(NULL, a)`` or ``("a|b", "c")`` and
``("a", "b|c")`` encode differently.  The key is the first 15 hexadecimal digits of
the MD5 of that text, read as a positive BIGINT (60 bits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_key(*fields: ColumnLike) -> Column:
    """Unambiguous text form of a composite key: ``len:value`` per field, ``~`` for null, joined by ``|``."""
    parts = []
    for f in fields:
        text = _col(f).cast("string")
        parts.append(
            F.when(text.isNull(), F.lit("~")).otherwise(
                F.concat(F.char_length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.concat_ws("|", *parts)


def surrogate_key(dimension: str, *fields: ColumnLike) -> Column:
    """60-bit BIGINT key of a dimension member, stable across runs and unique across dimensions."""
    text = F.concat_ws("|", F.lit(dimension), encode_key(*fields))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
