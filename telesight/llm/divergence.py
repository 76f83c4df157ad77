"""How far the sources of a language differ in their words, and in which ones.

Every source of a language gives each common term a smoothed share of its words.  Terms
that a source holds equally often have the same share there, so a source is described by
one bitmap of terms for each count.  Two sources agree or differ by whole cells: the terms
in the bitmap of one count here AND of another count there, times the difference of the
two shares.  Terms that a source lacks are the complement of all its bitmaps.  Shares are
whole billionths, so every sum is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telesight.session import cut_lineage

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Terms of a bitmap, in 64-bit words.
WORDS = 4
BITS = 64 * WORDS
#: About so many terms of a language are numbered together.
NUMBERED = 8192
#: A task passes its counts on when it holds so many.
HELD = 1_000_000

#: Terms are runs of ASCII letters, in lower case, and of anything outside ASCII.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents with it.

    Null texts, languages and sources count as ''.  A row with a null term stands for the
    group itself, so that groups without any term are there too.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurs, within = defaultdict(Counter), defaultdict(Counter)

        def held() -> pa.RecordBatch:
            rows = [(*group, term, n, within[group][term]) for group, counts in occurs.items() for term, n in counts.items()]
            rows += [(*group, None, 0, 0) for group in occurs]
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            columns[2] = columns[2].cast(pa.string())
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
                terms = text.as_py().translate(_LETTERS).split()
                occurs[lang, source].update(terms)
                within[lang, source].update(set(terms))
            if sum(map(len, occurs.values())) >= HELD:
                yield held()
                occurs.clear()
                within.clear()
        if occurs:
            yield held()

    parts = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the share in billionths of a term with ``n`` of ``total`` occurrences, rounded
    down, when every one of ``terms`` is given five more.  Decimals keep it exact."""
    return F.call_function("div", (n + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"),
                           (total + 5 * terms).cast("decimal(20,0)")) + 1


def _compare(key: tuple, levels: pd.DataFrame) -> pd.DataFrame:
    """Differences between the sources of a language over one block of terms.

    ``levels`` has a row for each source and count, with the share of that count and its
    bitmap; the row for count 0 has none yet.  Memory is bounded by the terms of a block
    for each source, and by one number for each pair of sources, as in the result.
    """
    levels = levels.sort_values(["source", "n"], ignore_index=True)
    share = levels["share"].to_numpy(np.int64)
    bits = levels[[f"bits{k}" for k in range(WORDS)]].to_numpy(np.int64).view(np.uint64)
    starts = np.flatnonzero(np.r_[True, levels["source"].to_numpy()[1:] != levels["source"].to_numpy()[:-1]])
    # The first row of each source is the one for count 0.
    bits[starts] = np.bitwise_or.reduce(bits, axis=0) & ~np.bitwise_or.reduceat(bits, starts, axis=0)
    names, ends = levels["source"].to_numpy()[starts], np.r_[starts[1:], len(levels)]
    found = []
    for k, (lo, hi) in enumerate(zip(starts[:-1], ends[:-1])):
        apart, step = np.zeros(len(levels) - hi, np.int64), max(1, 500_000 // (hi - lo))
        for at in range(hi, len(levels), step):
            other = slice(at, min(at + step, len(levels)))
            cells = np.bitwise_count(bits[lo:hi, None] & bits[None, other]).sum(axis=2, dtype=np.int64)
            apart[other.start - hi : other.stop - hi] = (cells * np.abs(share[lo:hi, None] - share[None, other])).sum(axis=0)
        found.append(pd.DataFrame({"source": names[k], "item": names[k + 1 :], "value": np.add.reduceat(apart, starts[k + 1 :] - hi)}))
    out = pd.concat(found) if found else pd.DataFrame({"source": [], "item": [], "value": []})
    return out.assign(lang=key[0])[["lang", "source", "item", "value"]]


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Terms count when at least ``min_documents`` documents of the language hold them.  Part
    ``pair``: how far each other source (``item``) lies from this one, the sum of the
    differences of all shares.  Part ``term``: the ``top_terms`` terms (``item``) that this
    source uses more than the language as a whole, by how much.  The largest value has rank
    1, ties by ``item``.  Repeated rows count again; no rows give no rows; a language
    without common terms has distances of 0.
    """
    counts = cut_lineage(count_terms(docs), "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = cut_lineage(kept.where(F.col("docs") >= min_documents).drop("docs"), "common-terms")
    # One row for each language.
    langs = F.broadcast(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total")))

    # Terms are numbered within parts of bounded size, common ones first, so that the terms
    # of a bitmap have similar counts.
    part = F.pmod(F.xxhash64("term"), F.call_function("div", F.col("terms"), F.lit(NUMBERED)) + 1).alias("part")
    number = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("lang_n"), "term")) - 1
    numbered = kept.join(langs, "lang").select("*", part).withColumn("number", number)
    numbered = numbered.withColumn("part", F.struct("part", F.floor(F.col("number") / BITS).alias("block")))
    rows = counts.where("term is not null").select("lang", "source", "term", "n").join(numbered, ["lang", "term"])
    rows = cut_lineage(rows.withColumn("number", (F.col("number") % BITS).cast("int")), "source-terms")

    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    groups = cut_lineage(groups, "sources")

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % 64)
    bitmaps = [F.bit_or(F.when(F.floor(F.col("number") / 64) == k, bit).otherwise(F.lit(0))).alias(f"bits{k}") for k in range(WORDS)]
    present = rows.groupBy("lang", "part", "source", "n", "terms").agg(*bitmaps).join(groups, ["lang", "source"])
    blocks = rows.select("lang", "part", "terms").distinct()
    absent = blocks.join(groups, "lang").withColumns({"n": F.lit(0).cast("long"), **{f"bits{k}": F.lit(0).cast("long") for k in range(WORDS)}})
    levels = present.unionByName(absent).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    apart = levels.select("lang", "part", "source", "n", "share", *[f"bits{k}" for k in range(WORDS)])
    apart = apart.groupBy("lang", "part").applyInPandas(_compare, "lang string, source string, item string, value long")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = apart.unionByName(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = pairs.join(both, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    more = rows.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        (_share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value"),
    ).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [
        pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")),
        more.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")),
    ]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")
