"""Words that differ by one letter, and the common word that each is a variant of.

All words form a trie, and all reversed words another.  A word without its i-th letter is
a pair of nodes: that of the letters before it in the first trie, that of the letters after
it in the second.  Numbers stand for the nodes, so words one letter apart are found by
joining pairs of integers: two words that share a pair with a skipped letter differ in that
letter, and a word whose own two parts are such a pair lacks it.  At most one word for each
letter of the alphabet shares a pair, so no group is large.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.session import cut_lineage

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
#: A form is at least so many times as frequent as its variant.
DOMINANCE = 2
#: A task passes its counts on when it holds so many words.
HELD = 1_000_000
#: Letters that choose where a word's nodes are numbered.  Nodes above have their letters as number.
TOP = 3

#: Latin-1 bytes: ASCII letters in lower case and everything from U+00C0 on; the rest separates.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def split_letters(text: str) -> list[bytes]:
    """Runs of ``[A-Za-z\\u00C0-\\u00FF]`` with A-Z in lower case, one byte for each letter."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, typo_every: int | None = None) -> DataFrame:
    """``word, n``: the words of all texts and how often they occur; null texts have none.

    With ``typo_every``, words lose one letter where the crc32 of ``<doc_id>:<word>`` is
    divisible by it, at that number modulo the length: typing errors whose right form is known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, utf8 = Counter(), {}

        def held() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = split_letters(text.as_py() or "")
                if not typo_every:
                    counts.update(words)
                    continue
                prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(words).items():
                    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix)
                    if h % typo_every == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                    counts[word] += n
            if len(counts) >= HELD:
                yield held()
                counts.clear()
        if counts:
            yield held()

    parts = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return parts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def _node_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of sorted words: a word takes the numbers of the letters it shares with
    the word before it, and new ones for the rest.  The first ``TOP`` letters are part of the
    number, and counting starts again with them, so numbers don't depend on the partitions."""
    before, nodes, last = "", [], 0
    for batch in batches:
        found = []
        for word in batch["spelled"].to_pylist():
            if word[:TOP] != before[:TOP]:
                before, last = "", 0
                codes = word[:TOP].encode("latin-1")
                # One number for each sequence of up to TOP letters; none is 0.
                nodes = [int.from_bytes(codes[:k], "big") << 39 | k for k in range(len(codes) + 1)]
                shared = len(codes)
                first = int.from_bytes(codes.ljust(TOP, b"\0"), "big") << 39
            else:
                shared = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
            del nodes[shared + 1 :]
            for _ in range(len(word) - shared):
                last += 1
                nodes.append(first | last + TOP)
            before = word
            found.append(list(nodes))
        yield pa.RecordBatch.from_arrays([batch["word"], pa.array(found, pa.list_(pa.int64()))], ["word", "nodes"])


def trie_nodes(words: DataFrame, spelled: Column) -> DataFrame:
    """``word, nodes``: the number of the node after each letter of ``spelled``, root first."""
    rows = words.select("word", spelled.alias("spelled")).repartition(F.substring("spelled", 1, TOP))
    return rows.sortWithinPartitions("spelled").mapInArrow(_node_numbers, "word string, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: for each of ``words`` (``word, n``; distinct, made of Latin-1
    letters), those that differ by exactly one inserted, deleted or replaced letter."""
    forward = trie_nodes(words, F.col("word")).withColumnRenamed("nodes", "prefixes")
    backward = trie_nodes(words, F.reverse("word")).withColumnRenamed("nodes", "suffixes")
    entries = words.join(forward, "word").join(backward, "word")
    length, letter = F.length("word"), lambda i: F.substring("word", i + 1, 1)
    prefix, suffix = lambda i: F.get("prefixes", i), lambda i: F.get("suffixes", length - i)
    # Of equal letters in a row, skipping any gives the same word; only the first counts as inserted.
    skipped = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        prefix(i).alias("prefix"), suffix(i + 1).alias("suffix"), F.lit(True).alias("skips"),
        ((i == 0) | (letter(i) != letter(i - 1))).alias("first"),
    ))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        prefix(i).alias("prefix"), suffix(i).alias("suffix"), F.lit(False).alias("skips"), F.lit(True).alias("first"),
    ))
    pairs = entries.select("word", "n", F.inline(F.concat(skipped, whole)))
    pairs = cut_lineage(pairs, "word-nodes")
    other = pairs.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "prefix", "suffix",
                         F.col("skips").alias("near_skips"), F.col("first").alias("near_first"))
    differ = (F.col("word") != F.col("near")) & (
        (F.col("skips") & F.col("near_skips")) | ((F.col("skips") != F.col("near_skips")) & F.col("first") & F.col("near_first"))
    )
    return pairs.join(other, ["prefix", "suffix"]).where(differ).select("word", "near", "near_n")


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word, n``).

    ``form`` is the most frequent word one letter away (ties: the first by code points), if
    it is ``dominance`` times as frequent, else null.  ``root`` is the last form reached
    from form to form.  No words give no rows.
    """
    words = cut_lineage(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(best, "word", "left")
    fits = -F.col("best.less") >= dominance * F.col("n")
    found = cut_lineage(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"),
    ), "forms")
    # Each round doubles the steps that a root is away, so rounds grow with the logarithm of a
    # chain's length, itself at most the logarithm of the largest count.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(roots.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = moved.drop("further")
        if moved.where("further is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, typo_every: int | None = None, min_letters: int = MIN_LETTERS,
                      min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """``group_variants`` for the words of ``docs`` (``doc_id, text``) that are long and frequent enough."""
    words = count_words(docs, typo_every)
    return group_variants(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_occurrences)))
