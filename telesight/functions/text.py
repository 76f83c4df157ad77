"""Keyword normal form: the spelling key that merges case, accent, Unicode-form and
spacing variants of the same title.

Spark has no Unicode decomposition function, so the normal form is computed in
an Arrow-batched pandas UDF; callers apply it to distinct keywords only and join
the result back.  The UDFs are marked non-deterministic only to keep the
optimizer from copying a filter on their result across that join, which would
run Python on every raw row instead of once per distinct keyword.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form(text: str | None) -> str | None:
    """NFD, then combining marks (category Mn) removed, đ/Đ to d, lower-cased,
    and every white-space character removed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    stripped = stripped.replace("đ", "d").replace("Đ", "d")
    return "".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def _normal_form_batch(texts: pd.Series) -> pd.Series:
    return pd.Series([normal_form(t) for t in texts], dtype=object)


normal_form_udf = _normal_form_batch.asNondeterministic()


def folded_text(text: str | None) -> str | None:
    """Like :func:`normal_form` but keeping word breaks: runs of white space become
    one blank, with none at either end."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    stripped = stripped.replace("đ", "d").replace("Đ", "d")
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def _folded_text_batch(texts: pd.Series) -> pd.Series:
    return pd.Series([folded_text(t) for t in texts], dtype=object)


folded_text_udf = _folded_text_batch.asNondeterministic()
