"""Column expressions for genres: validation and the offline keyword rules."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from telesight import vocab


def is_valid_genre(genre: Column) -> Column:
    """True when the text is exactly one of the 14 genres (null is not)."""
    return F.coalesce(genre.isin(list(vocab.GENRES)), F.lit(False))


def valid_genre_or_other(genre: Column) -> Column:
    """The genre itself when valid, else ``Other``."""
    return F.when(is_valid_genre(genre), genre).otherwise(F.lit(vocab.FALLBACK_GENRE))


def rule_genre(keyword: Column) -> Column:
    """Genre of a keyword by the fixed offline rules; ``Other`` for null.

    1. exact, case-sensitive keywords;
    2. substrings of the lower-cased keyword, in a fixed order;
    3. otherwise ``Other``.
    """
    exact = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(g)) for k, g in vocab.EXACT_KEYWORD_GENRES.items()
    ))
    lowered = F.lower(keyword)
    expr = F.when(keyword.isNull(), F.lit(vocab.FALLBACK_GENRE))
    expr = expr.when(F.try_element_at(exact, keyword).isNotNull(), F.try_element_at(exact, keyword))
    for needle, genre in vocab.SUBSTRING_GENRES:
        expr = expr.when(lowered.contains(needle), F.lit(genre))
    return expr.otherwise(F.lit(vocab.FALLBACK_GENRE))
