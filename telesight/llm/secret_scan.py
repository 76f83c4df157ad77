"""Finding secrets in texts: three fixed patterns and a character model of random strings.

The patterns find credentials by their form.  The model finds the others: two Markov
models of neighbouring characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples, and a long run of letters and digits is
a secret when the first explains it much better than the second.  All work on rows is
done by DataFrame functions; the trained model is one number per pair of characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keyword, separator and value; the value must have 8 characters or more.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run that is long enough is the same match as a run of any length checked afterwards.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: What the character model looks at: long runs that hold a letter and a digit.
OPAQUE = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<start:int,kind:int,end:int>"
#: Between separators: letters, digits, or few changes between them, as in 2019, v12, 12th or 1024x768.
PLAIN = "^([A-Za-z]*[0-9]*[A-Za-z]*|[0-9]+[A-Za-z]+[0-9]+)$"
#: Stands for characters of a secret; Unicode reserves it for use inside programs.
FILL = "\uFDD0"
#: Matches whose spans are collected together.
RUN = 256

#: Characters from '+' to 'z' have a place in the model; others share the last one.
FIRST, WIDTH = 43, 81
#: Documents whose identifiers train the model, and random strings drawn from each.
SAMPLE_DOCUMENTS = 2000
#: Natural-log odds above which a run is a secret.
MIN_LOG_ODDS = 15.0


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class _Matches:
    """The leftmost non-overlapping matches of a pattern in a text, and the text between them.

    ``split`` returns the text between the matches, so each match starts where the lengths
    before it end.  All steps take time in proportion to the text.
    """

    def __init__(self, text: Column, pattern: str, fits: Callable[[Column], Column], value_group: int = 0):
        gaps = F.split(text, pattern, -1)
        hits, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, value_group))
        zipped = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
        self.text, self.any = text, text.rlike(pattern)
        # The text after the last match has no match of its own.
        self.parts = F.transform(zipped, lambda p: F.struct(
            p["gap"].alias("gap"), F.coalesce(p["hit"], F.lit("")).alias("hit"), F.coalesce(fits(p["value"]), F.lit(False)).alias("fits")
        ))

    def spans(self, kind: int) -> Column:
        """Spans of the matches that fit, in code points, end exclusive."""
        none = F.array().cast(f"array<{SPAN}>")

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["gap"])
            end = start + F.length(part["hit"])
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(part["fits"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        def collect(runs: Column) -> Column:
            sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["hit"])))
            firsts = F.aggregate(
                sizes, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")),
                lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["all"], s["at"]).alias("all")), lambda s: s["all"],
            )
            return F.flatten(F.zip_with(runs, firsts, lambda run, first: F.aggregate(
                run, F.struct(first.alias("at"), none.alias("spans")), step, lambda s: s["spans"])))

        # An array is copied when it grows, so spans are collected in short runs of matches.
        runs = _once(self.parts, lambda parts: F.transform(
            F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int")), lambda k: F.slice(parts, k * RUN + 1, F.lit(RUN))))
        return F.when(self.any, _once(runs, collect)).otherwise(none)

    def filled(self) -> Column:
        """The text with every character of the matches that fit replaced by ``FILL``."""
        parts = F.transform(self.parts, lambda p: F.concat(p["gap"], F.when(p["fits"], F.repeat(F.lit(FILL), F.length(p["hit"]))).otherwise(p["hit"])))
        return F.when(self.any, F.array_join(parts, "")).otherwise(self.text)


def _code(char: Column) -> Column:
    code = F.ascii(char) - FIRST
    return F.when((code >= 0) & (code < WIDTH - 1), code).otherwise(WIDTH - 1)


def train_character_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each pair of neighbouring
    characters, from rows of ``value`` (string) and ``is_random`` (boolean).

    The driver receives one count per pair of characters and class, whatever the number
    of samples.  Rows with nulls and values under two characters teach nothing; without
    any sample every ratio is 0.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at")
    pairs = samples.where((F.length("value") > 1) & F.col("is_random").isNotNull()).select("value", "is_random", at)
    counted = pairs.groupBy(
        "is_random",
        _code(F.expr("substring(value, at, 1)")).alias("a"),
        _code(F.expr("substring(value, at + 1, 1)")).alias("b"),
    ).count()
    counts = {True: [[1.0] * WIDTH for _ in range(WIDTH)], False: [[1.0] * WIDTH for _ in range(WIDTH)]}
    for row in counted.collect():
        counts[row["is_random"]][row["a"]][row["b"]] += row["count"]
    share = {k: [[math.log(x / sum(line)) for x in line] for line in table] for k, table in counts.items()}
    return [share[True][a][b] - share[False][a][b] for a in range(WIDTH) for b in range(WIDTH)]


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training rows for the character model from at most ``documents`` documents.

    Ordinary: the words of these documents, as written and in capitals, without what the
    patterns find.  Random: digests of the same documents in hexadecimal and base 64,
    which are random strings by construction.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    clean = F.col("text")
    for pattern in (ASSIGN, ACCESS, HEX):
        clean = F.regexp_replace(clean, pattern, " ")
    words = texts.select(F.explode(F.regexp_extract_all(clean, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value"))
    words = words.where(~F.col("value").rlike("[0-9].*[0-9].*[0-9]"))
    ordinary = words.unionByName(words.select(F.upper("value").alias("value"))).withColumn("is_random", F.lit(False))
    digests = [F.sha2(F.concat_ws(":", F.lit(str(k)), F.col("doc_id"), F.col("text")), 256) for k in range(6)]
    forms = [*digests[:2], *[F.regexp_replace(F.base64(F.unhex(d)), "=", "") for d in digests]]
    random = texts.select(F.explode(F.array(*forms)).alias("value")).withColumn("is_random", F.lit(True))
    return ordinary.unionByName(random)


def _log_odds(value: Column, model: Column) -> Column:
    codes = F.transform(F.split(value, ""), _code)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: F.get(model, (a * WIDTH + b).cast("int")))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def find_secrets(docs: DataFrame, model: list[float], min_log_odds: float = MIN_LOG_ODDS) -> DataFrame:
    """``docs`` with three more columns: ``base_spans`` (what the patterns find),
    ``secret_spans`` (these and what the model adds), each sorted by start, then kind, and
    ``filled_text``, the text with ``FILL`` for every character in a span.

    A span has ``start``, ``kind`` (its place in ``KINDS``) and ``end``, in code points,
    end exclusive.  Spans of different kinds may overlap; the model adds none that
    touches a pattern's.  Null and empty texts have no spans.
    """
    llr = F.array(*[F.lit(x) for x in model])

    def random(value: Column) -> Column:
        # Words, numbers and the like between separators are ordinary, however many there are.
        parts = F.filter(F.split(value, "[+/_=-]+"), lambda p: ~p.rlike(PLAIN))
        score = F.aggregate(parts, F.lit(0.0), lambda total, p: total + _log_odds(p, llr))
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (score >= min_log_odds)

    text, always = F.coalesce("text", F.lit("")), lambda value: value.isNotNull()
    long_value = lambda value: F.length(value) >= 8
    base = F.concat(_Matches(text, ASSIGN, long_value, 2).spans(0), _Matches(text, ACCESS, always).spans(1), _Matches(text, HEX, always).spans(2))
    found = docs.withColumn("base_spans", F.array_sort(base)).withColumn("filled_text", _Matches(text, ASSIGN, long_value, 2).filled())
    # The 'a' of 'api_key' may be the last character of a hexadecimal run, so one less will do here.
    for pattern in (ACCESS, HEX.replace("32", "31")):
        found = found.withColumn("filled_text", _Matches(F.col("filled_text"), pattern, always).filled())
    opaque = _Matches(F.col("filled_text"), OPAQUE, random)
    return found.withColumns({"secret_spans": F.array_sort(F.concat("base_spans", opaque.spans(3))), "filled_text": opaque.filled()})


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The result of ``find_secrets`` with every span in ``text`` replaced by ``mask``
    (spans that overlap or touch by one), without the added columns.  Other texts are unchanged."""
    text = F.when(F.size("secret_spans") > 0, F.regexp_replace("filled_text", f"{FILL}+", re.sub(r"([\\$])", r"\\\1", mask))).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("base_spans", "secret_spans", "filled_text")
