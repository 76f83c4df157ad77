"""Column expressions for content categories, favourite, taste and activity."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from telesight import vocab


def category_of(app_name: Column) -> Column:
    """Category of a service code: exact lookup, ``error`` for anything else or null."""
    code_to_category = {
        code: category for category, codes in vocab.CATEGORY_CODES.items() for code in codes
    }
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(code), F.lit(category)) for code, category in code_to_category.items()
    ))
    return F.coalesce(
        F.when(app_name.isNotNull(), F.try_element_at(lookup, app_name)),
        F.lit(vocab.ERROR_CATEGORY),
    )


def is_known_code(app_name: Column) -> Column:
    """True when the code belongs to one of the five categories (null is unknown)."""
    codes = [code for codes in vocab.CATEGORY_CODES.values() for code in codes]
    return F.coalesce(app_name.isin(codes), F.lit(False))


def most_watched(columns: dict[str, Column] | None = None) -> Column:
    """Label of the largest non-null category total, ties in the fixed favourite order.

    Null when all five categories are null.  ``error`` never takes part.
    """
    cols = columns or {c: F.col(c) for c in vocab.FAVOURITE_TIE_ORDER}
    ordered = [cols[c] for c in vocab.FAVOURITE_TIE_ORDER]
    top = F.greatest(*ordered)
    expr = None
    for category in vocab.FAVOURITE_TIE_ORDER:
        cond = cols[category] == top
        label = F.lit(vocab.CATEGORY_LABELS[category])
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def taste(columns: dict[str, Column] | None = None) -> Column:
    """Labels of all watched (non-null) categories in taste order, joined by ``-``."""
    cols = columns or {c: F.col(c) for c in vocab.TASTE_ORDER}
    return F.concat_ws(
        "-",
        *[F.when(cols[c].isNotNull(), F.lit(vocab.CATEGORY_LABELS[c])) for c in vocab.TASTE_ORDER],
    )


def activity_level(days: Column, threshold: int = vocab.ACTIVE_DAYS_THRESHOLD) -> Column:
    """``High`` at ``threshold`` or more active days, else ``Low``; null stays null."""
    return F.when(days >= threshold, F.lit("High")).when(days.isNotNull(), F.lit("Low"))
