"""Column-level feature rules.

Each function returns a Spark ``Column`` built from built-in expressions, so
it stays inside whole-stage code generation.  Null handling follows the
feature definitions: a rule says explicitly what a null becomes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
# Tenure edges in years: the level is one plus the number of edges strictly exceeded.
TENURE_EDGES = (1, 5, 10, 15, 20)
# Numeric code of the two valid gender values.
GENDER_CODES = {"F": 0, "M": 1}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cap_count(x: str | Column, above: int = 3, value: int = 4) -> Column:
    """Values above ``above`` become ``value``; others, null included, are kept."""
    x = _col(x)
    return F.when(x > above, F.lit(value)).otherwise(x)


def tenure_years(day: str | Column, anchor: int) -> Column:
    """Years from an opening day to the anchor day, unrounded; null stays null."""
    return (F.lit(anchor) - _col(day)) / F.lit(float(DAYS_PER_YEAR))


def tenure_level(years: str | Column, edges: Sequence[float] = TENURE_EDGES) -> Column:
    """One plus the number of edges strictly exceeded; a null tenure gives 1."""
    years = _col(years)
    level = F.lit(1)
    for i, edge in enumerate(sorted(edges)):
        level = F.when(years > edge, F.lit(i + 2)).otherwise(level)
    return level


def recode(x: str | Column, mapping: Mapping[str, int]) -> Column:
    """Exact dictionary recode; a value outside the mapping gives null."""
    pairs: list[Column] = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(x))


def gender_code(x: str | Column) -> Column:
    """0 for exactly 'F', 1 for exactly 'M', null for anything else."""
    return recode(x, GENDER_CODES).cast("int")


def ever_flag(day: str | Column) -> Column:
    """1 if the last activity day is positive, else 0 (null gives 0)."""
    return F.when(_col(day) > 0, F.lit(1)).otherwise(F.lit(0))


def recency_years(day: str | Column, anchor: int) -> Column:
    """Years before the anchor to 2 places, ties to even, for positive days.

    Zero and negative days pass through as they are; null stays null.
    """
    day = _col(day)
    return (F.when(day > 0, F.bround((F.lit(anchor) - day) / F.lit(float(DAYS_PER_YEAR)), 2))
            .otherwise(day.cast("double")))


def any_flag(*flags: str | Column) -> Column:
    """1 if any flag equals 1; nulls count as false."""
    cond = F.lit(False)
    for f in flags:
        cond = cond | _col(f).eqNullSafe(F.lit(1))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def round_half_even(x: str | Column, places: int = 0) -> Column:
    """Round with ties to even (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(_col(x), places)


def two_way_segment(x: str | Column, at: int = 3) -> Column:
    """Segment 1 when at most ``at``, else 2; null gives 2."""
    return F.when(_col(x) <= at, F.lit(1)).otherwise(F.lit(2))


def day_between(day: str | Column, lo: int | Column, hi: int | Column) -> Column:
    """Inclusive day range; a null day is in no range."""
    return _col(day).between(lo, hi)


def fill_defaults(columns: Iterable[str], value) -> dict[str, object]:
    """A ``fillna`` mapping giving every named column the same default."""
    return {c: value for c in columns}
