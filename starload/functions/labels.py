"""Team-label parsing: ``"Women's Track, Indoor"`` becomes gender ``F`` and sport ``Track, Indoor``.

The rule is applied exactly as the load has always applied it, quirks included:
split at the first space, a one-word label keeps the word as the sport and takes the
default gender, and only the two exact prefixes are recoded.  Matching is
case-sensitive, uses the straight apostrophe only and trims nothing, so curly
apostrophes, lower case and doubled spaces pass through and can be found later.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender prefixes of team labels and the codes the warehouse stores for them.
GENDER_CODES = {"Men's": "M", "Women's": "F"}
DEFAULT_GENDER = "M"


def split_first(col: Column, sep: str = " ") -> tuple[Column, Column]:
    """Head and tail of ``col`` split at the first ``sep``; the tail is null without one."""
    parts = F.split(col, _regex_literal(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def fill_from(col: Column, fallback: Column) -> Column:
    """``col``, or ``fallback`` where ``col`` is null."""
    return F.coalesce(col, fallback)


def set_where(col: Column, condition: Column, value: str) -> Column:
    """``value`` where ``condition`` holds, else ``col`` (a null condition keeps ``col``)."""
    return F.when(condition, F.lit(value)).otherwise(col)


def recode(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact values of ``col`` by their codes; other values, nulls included, pass through."""
    out = None
    for raw, code in mapping.items():
        out = (F.when(col == raw, F.lit(code)) if out is None else out.when(col == raw, F.lit(code)))
    return col if out is None else out.otherwise(col)


def parse_team_label(
    label: Column,
    default_gender: str = DEFAULT_GENDER,
    codes: Mapping[str, str] = GENDER_CODES,
) -> tuple[Column, Column]:
    """(gender, sport) of a team label, in the load's order of steps.

    1. split at the first space into head and tail;
    2. a null tail takes the head;
    3. where the sport equals the head, the gender becomes ``default_gender``, else the head;
    4. exact gender prefixes are recoded (``Men's`` to ``M``, ``Women's`` to ``F``).
    """
    head, tail = split_first(label)
    sport = fill_from(tail, head)
    gender = recode(set_where(head, sport == head, default_gender), codes)
    return gender, sport


def _regex_literal(text: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
