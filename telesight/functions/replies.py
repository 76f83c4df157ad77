"""Parsing the raw text of a genre-classification model reply.

A reply should be one JSON object from each sent keyword to a genre, but may
carry prose around it.  The object is the text from the first ``{`` to the last
``}``; it is cut out with Spark string functions, and only the JSON decoding
itself runs in Python (an Arrow-batched pandas UDF over the cut-out text),
because duplicate keys must resolve to their first occurrence, which Spark's
JSON-to-map conversion does not offer.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_OBJECT_TYPE = T.StructType([
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
])


def object_text(reply: Column) -> Column:
    """Text from the first ``{`` to the last ``}`` inclusive; null if there is no such span."""
    first = F.instr(reply, "{")
    from_end = F.instr(F.reverse(reply), "}")
    last = F.length(reply) - from_end + 1
    return F.when(
        (first > 0) & (from_end > 0) & (last >= first),
        reply.substr(first, last - first + 1),
    )


def _clean(text: str) -> str:
    """Text safe for UTF-8: unpaired surrogates from JSON escapes become U+FFFD."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def decode_object(text: str | None) -> dict | None:
    """Keys in order of first occurrence with their string values (None for any
    other JSON value); None when the text is not exactly one JSON object."""
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, list):
        return None
    keys: list[str] = []
    values: list[str | None] = []
    seen: set[str] = set()
    for key, value in pairs:
        key = _clean(key)
        if key in seen:
            continue
        seen.add(key)
        keys.append(key)
        values.append(_clean(value) if isinstance(value, str) else None)
    return {"keys": keys, "values": values}


@F.pandas_udf(PARSED_OBJECT_TYPE)
def parse_json_object(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched decoding of JSON object texts into parallel key and value arrays."""
    decoded = [decode_object(t) for t in texts]
    return pd.DataFrame({
        "keys": [d["keys"] if d is not None else None for d in decoded],
        "values": [d["values"] if d is not None else None for d in decoded],
    })
