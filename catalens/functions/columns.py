"""Column expressions: review dates, sales-rank rules and category paths.

All are built from Spark's own functions so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A listed review date: four-digit year, then month and day with one or two digits.
LISTED_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"


def listed_date(text: Column | str) -> Column:
    """Read a listed date such as ``2003-6-27`` (or ``2003-06-27``) as a DATE.

    Text that is not a calendar date (``2004-14-3``, ``2003-2-30``,
    ``2001-5-0``) or has another shape gives null instead of failing the
    query. The pattern check keeps the parser from accepting other layouts;
    ``M`` and ``d`` read one or two digits.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(LISTED_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def is_ranked(salesrank: Column | str) -> Column:
    """True when a product has a sales rank: not null and not the -1 marker."""
    c = F.col(salesrank) if isinstance(salesrank, str) else salesrank
    return c.isNotNull() & (c != -1)


# Sales-rank bands, bounds inclusive; -1 and any other negative rank is 'unranked'.
RANK_BANDS = [
    ("zero", 0, 0),
    ("1-1000", 1, 1000),
    ("1001-10000", 1001, 10000),
    ("10001-100000", 10001, 100000),
]


def rank_band(salesrank: Column | str) -> Column:
    c = F.col(salesrank) if isinstance(salesrank, str) else salesrank
    expr = F.when(c < 0, F.lit("unranked"))
    for name, low, high in RANK_BANDS:
        expr = expr.when(c.between(low, high), F.lit(name))
    return expr.otherwise(F.lit("100001+"))


# The leaf of a category path '|name[id]|name[id]': its last 'name[id]' segment.
CATEGORY_LEAF_PATTERN = r"\|([^|]*)\[(\d+)\]$"


def category_leaf_name(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.when(c.rlike(CATEGORY_LEAF_PATTERN), F.regexp_extract(c, CATEGORY_LEAF_PATTERN, 1))


def category_leaf_id(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.when(c.rlike(CATEGORY_LEAF_PATTERN), F.regexp_extract(c, CATEGORY_LEAF_PATTERN, 2).try_cast("bigint"))
