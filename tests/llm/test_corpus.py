"""The corpus operators on small rows, against brute force, round trips and held-out rows.

All texts, credentials and pages here are made up for the tests.
"""

import collections
import functools
import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from telesight.llm import bpe, exact, language, licenses, neardup, packing, passages, secret_scan, spread, vectors, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def words(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", 0, "clash") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, ties, a repeated row and a column with a clashing name."""
    long_text = words(1, 40_000)
    near = words(2, 200)
    texts = [(1, None), (2, ""), (3, " \n"), (None, "x y"), (4, "xy"), (5, long_text), (6, long_text), (7, near),
             (7, near), (8, near + " more"), (9, "A b"), (10, words(3, 50) + " " + near[:400]), (11, "12 !?")]
    return documents(spark, texts).cache()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_exact_copies_keep_the_longest_text_then_the_smallest_id(odd):
    found = {r.doc_id: r for r in exact.mark_copies(odd).collect() if r.doc_id}
    assert found[1].keep_id == 3 and found[1].group_size == 3 and found[3].kept
    assert found[5].kept and not found[6].kept and found[4].keep_id is None
    kept = exact.drop_copies(odd)
    assert kept.columns == odd.columns and kept.count() == 8
    assert exact.mark_copies(odd.limit(0)).count() == 0 and exact.drop_copies(odd.limit(0)).count() == 0


def test_repeated_windows_equal_brute_force(odd):
    rows = odd.collect()
    split = [(r.text or "").encode().split() for r in rows]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for row, w in zip(rows, split):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((str(row.doc_id), len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    found = [(str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeats(odd).collect()]
    assert sorted(found) == sorted(expected)
    assert passages.remove_repeats(odd.limit(0)).count() == 0


def test_near_duplicates_are_one_group(odd):
    groups = {r.doc_id: r.group_id for r in neardup.group_near_duplicates(odd).collect() if r.doc_id}
    assert groups[8] == groups[7] == 7 and groups[6] == 5 and groups[10] == 10 and groups[2] == groups[3] == 1
    assert neardup.group_near_duplicates(odd.limit(0)).count() == 0


def test_large_group_of_variants_finds_its_original(spark):
    base = words(5, 300).split()
    texts = [(0, " ".join(base))]
    for i in range(1, 80):
        changed = list(base)
        for j in range(4):
            changed[(i * 37 + j * 71) % 300] = f"new{i}"
        texts.append((i, " ".join(changed)))
    found = neardup.group_near_duplicates(documents(spark, texts)).collect()
    assert {r.group_id for r in found} == {0}


def test_variants_group_as_comparing_all_pairs_does(spark):
    """More variants than a small bucket holds; many are linked only through one another."""
    random, base = np.random.default_rng(11), words(6, 300).split()
    texts = []
    for i in range(120):
        changed = list(base if i % 3 else texts[int(random.integers(len(texts)))][1].split() if texts else base)
        for j in random.integers(300, size=int(random.integers(4, 12))):
            changed[j] = f"new{i}x{j}"
        texts.append((i, " ".join(changed)))
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (t.split() for _, t in texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) / len(a | b) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 1 and max(collections.Counter(group).values()) > 2
    found = neardup.group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_common_shingles_equal_set_intersections(monkeypatch):
    monkeypatch.setattr(neardup, "WIDTH", 7)
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(40, size=n)) for n in (0, 1, 20, 30, 60)]
    common = neardup.common_shingles(pa.array(sets, pa.list_(pa.int64())), np.array([0, 2, 3]), np.array([1, 4]))
    assert common.tolist() == [[len(np.intersect1d(sets[i], sets[j])) for j in (1, 4)] for i in (0, 2, 3)]


def test_dart_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 401, dtype=np.uint64) * np.uint64(7919)
    a, b = np.full(400, 2.5), np.full(400, 1.5)
    same = np.mean([x == y for x, y in zip(neardup.dart_signature(elements, a, 2000), neardup.dart_signature(elements, b, 2000))])
    assert abs(same - 0.6) < 0.05


def test_pattern_spans_equal_a_plain_scan_and_random_strings_are_found(spark):
    secret = "Zk3nQ9xTb7LmW2vR8sYc4HdJ"
    texts = ["é password: abcdefgh1 token=x secret=token=12345678", "AKIA" + "B" * 12 + " " + "a1" * 20, f"key {secret} end", None, "",
             "an_ordinary_identifier_of_words plain text " * 30]
    docs = documents(spark, list(enumerate(texts)))
    plain = documents(spark, [(i, words(i, 300) + " ordinary identifier of some words") for i in range(40)])
    model = secret_scan.train_character_model(secret_scan.labelled_samples(plain))
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs, model).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGN, text or "", re.A) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        assert [tuple(s) for s in found[i].base_spans] == sorted(spans)
    assert [tuple(s) for s in found[2].secret_spans] == [(4, 3, 4 + len(secret))] and not found[5].secret_spans
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(secret_scan.find_secrets(docs, model)).collect()}
    assert masked[2] == "key [secret] end" and masked[3] is None and masked[5] == texts[5]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    test = F.col("doc_id") % 4 == 0
    langs, model = language.learn_languages(docs.where(~test))
    found = language.identify_language(docs.where(test), langs, model)
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = language.identify_language(documents(spark, [(1, None), (2, ""), (3, "12 !?")]), langs, model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_byte_pair_ids_equal_the_reference_tokenizer(ranks):
    encoder, decoder = bpe.Encoder(ranks), bpe.Decoder(ranks)
    known = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in ["", "a" * 3001, "ab" * 900 + "aaa", "日本語 naïve\n\n  x's", "🙂" * 50, "<|endoftext|>", words(4, 300)]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert decoder.decode(ids) == text.encode()


def test_packing_is_gapless_and_tight(odd, ranks):
    pieces = packing.tokenise(odd, ranks).cache()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    row = pieces.where("doc_id = 8").first()
    ids = tokenizer.encode(odd.where("doc_id = 8").first().text, add_special_tokens=False).ids + [2]
    assert np.frombuffer(row.token_ids, "<u4").tolist() == ids[: row.length]
    packed = packing.pack(packing.with_checksum(pieces)).orderBy("sequence_id", "offset").collect()
    assert len(packed) == pieces.count()
    end = collections.Counter()
    for r in packed:
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 1024 and len(end) <= -(-sum(end.values()) // 1024) + 1
    assert packing.pack(packing.with_checksum(packing.tokenise(odd.limit(0), ranks))).count() == 0


def test_plans_need_no_more_sequences_than_the_best_one():
    for n in (2, 1000):
        counts = {510: n, 480: n, 410: n, 400: n, 300: n, 190: n, 350: 2 * n}
        plan = packing.plan_sequences(counts, 1000)
        held = collections.Counter()
        for times, lengths in plan:
            assert sum(lengths) <= 1000
            held.update({x: times * k for x, k in collections.Counter(lengths).items()})
        assert held == counts and sum(times for times, _ in plan) == 3 * n

    @functools.cache
    def fewest(left):  # all ways to fill the sequence of the first piece
        if not left:
            return 0
        rest = left[1:]
        ways = {tuple(x for i, x in enumerate(rest) if not k >> i & 1) for k in range(1 << len(rest))
                if left[0] + sum(x for i, x in enumerate(rest) if k >> i & 1) <= 30}
        return 1 + min(map(fewest, ways))

    random = np.random.default_rng(3)
    for _ in range(60):
        pieces = tuple(sorted(random.integers(4, 20, 9).tolist(), reverse=True))
        plan = packing.plan_sequences(collections.Counter(pieces), 30)
        assert sum(times for times, _ in plan) == fewest(pieces)


def test_linked_vectors_equal_brute_force(spark):
    random = np.random.default_rng(7)
    x = random.standard_normal((300, 16))
    x[100:180] = x[100] + 0.05 * random.standard_normal((80, 16))
    x[181] = x[180]
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype("f4"))] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype("f4").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in range(300)] == near.tolist()
    assert found[181].component_id == 180 and all(found[i].kept and not found[i].n_links for i in (900, 901, 902))


def test_single_links_join_dense_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "AUDIT", 1)
    random, groups = np.random.default_rng(11), []
    for _ in range(12):  # two dense groups on either side of one linked pair
        axes = np.linalg.qr(random.standard_normal((64, 64)))[0]
        half = np.arccos(0.951) / 2
        for side in (1, -1):
            end = np.cos(half) * axes[0] + side * np.sin(half) * axes[1]
            away = np.cos(half + 0.2) * axes[0] + side * np.sin(half + 0.2) * axes[1]
            groups.append(np.vstack([end, away + 0.015 * random.standard_normal((60, 64))]))
    x = np.vstack(groups).astype("f4").astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    side = np.arange(len(x)) // 61
    assert (near & (side[:, None] != side)).sum() == 24  # one link a pair of groups, seen from both ends
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vectors.link_vectors(rows).collect()}
    assert [found[i].component_id for i in range(len(x))] == [i // 122 * 122 for i in range(len(x))]
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()


def test_archives_return_what_was_written(spark, tmp_dir):
    big = "<p>é\r\n\r\nWARC/1.1</p>" * 90
    pages = spark.createDataFrame([(1, "http://a/", big), (2, "http://b/", big), (3, None, "x"), (4, "http://c/", "x"), (5, "u", None)],
                                  "capture_id long, url string, payload string")
    warc.write_archives(pages, f"{tmp_dir}/warc")
    found, pages_by_record = {}, {}
    for r in warc.assemble_captures(warc.read_records(spark, f"{tmp_dir}/warc")).collect():
        assert len(r.requests) == len(r.metadata) == 1
        page = int(r.metadata[0]["fields"]["capture-id"])
        found[page], pages_by_record[r.capture_id] = r.response, page
    for r in pages.collect():
        raw = (r.payload or "").encode()
        response = found[r.capture_id]
        assert (response.payload_digest, response.payload_bytes) == (hashlib.sha1(raw).hexdigest(), len(raw))
        assert (response.type, pages_by_record.get(response.refers_to)) == (("revisit", 2) if r.capture_id == 1 else ("response", None))


def test_full_archives_are_followed_by_others(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    pages = spark.range(0, 100, 1, 1).select(F.col("id").alias("capture_id"), F.lit("u").alias("url"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("payload"))
    warc.write_archives(pages, f"{tmp_dir}/warc")
    records = warc.read_records(spark, f"{tmp_dir}/warc")
    assert len(list(Path(f"{tmp_dir}/warc").glob("*.gz"))) >= 5
    assert sorted(len(r.payload) for r in records.where("type = 'response'").collect()) == list(range(100))


def test_linked_vectors_rarely_miss_every_table():
    for count in (10, 10**4, 10**6, 10**8, 10**10):
        bits, number = vectors.table_shape(count)
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** number <= 0.01


def test_audit_in_parts_finds_all_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 40)
    x = np.random.default_rng(3).standard_normal((150, 8))
    x[75:] = x[:75] + 0.01
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    members = spark.createDataFrame([(i, i, v.tolist()) for i, v in enumerate(x)], "node long, component long, unit array<double>")
    found = {(r.src, r.dst) for r in vectors.missed_links(members, 150, 0.95, 0).collect()}
    assert found == {(int(a), int(b)) for a, b in np.argwhere(np.triu(x @ x.T >= 0.95, 1))}


def test_licences_come_from_the_page_or_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/index.html", "<p>Licensed under CC BY-NC 4.0.</p>"),
        ("a/b/c/d.html", "text"), ("a/x.py", None), ("a/y.py", "Licensed under the Apache License, Version 2.0."), ("z/q", ""), (None, "x"),
    ], "path string, text string")
    found = {r.path: (r.licence, r.stated_by) for r in licenses.find_licences(files).collect()}
    assert found["a/b/c/d.html"] == ("CC-BY-NC-4.0", "a/b/") and found["a/x.py"] == ("MIT", "a/")
    assert found["a/y.py"] == ("Apache-2.0", "a/y.py") and found["z/q"] == (None, None) and len(found) == 6


def test_notices_count_across_line_breaks_and_inside_paragraphs(spark):
    texts = {
        "MIT": "We measured rivers for ten years. The tables are large. Released under\nthe MIT License. Write to us.",
        "BSD": "/* Redistribution and use in source and binary\n * forms, with or without modification, are\n"
                        " * permitted provided that the following\n * conditions are met: */",
        "MPL-2.0": "# This Source Code Form is subject to the terms of\n# the Mozilla Public License, v. 2.0. If a copy",
    }
    files = spark.createDataFrame([(f"{k}/x", text) for k, text in texts.items()], "path string, text string")
    assert {r.path: r.licence for r in licenses.find_licences(files).collect()} == {f"{k}/x": k for k in texts}


def test_wrapped_headers_and_licence_files_are_told_apart(spark):
    gnu = """/* This {0} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {1}General Public
 * License as published by the Free Software Foundation; either
 * version {2} of the License, or (at your option) any later version.
 *
 * This {0} is distributed in the hope that it will be useful, */"""
    bsd = """Copyright (c) 2015, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
{0}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"""
    third = """
* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""
    texts = {
        "GPL-2.0": gnu.format("program", "", "2"), "GPL-3.0": gnu.format("program", "", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser ", "2.1"), "LGPL-3.0": gnu.format("library", "Lesser ", "3"),
        "AGPL-3.0": gnu.format("program", "Affero ", "3"), "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(third),
        "MIT": """The MIT License (MIT)

Copyright (c) 2015 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""",
        "MPL-2.0": """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        "Apache-2.0": "We measured rivers for ten years. The tables are large. Licensed under\nthe Apache Licence, Version 2.0. Write to us.",
        "CC-BY-SA-3.0": "<p>Photos by the club.</p><p>Licensed under <a href='x'>CC BY-SA 3.0</a>.</p>",
        "Proprietary": "Copyright 2015 The Authors. All rights reserved.",
        None: "She asked for permission to park. The driver's license was in the other domain, reserved for guests.",
    }
    files = [(f"{k}/LICENSE", text) for k, text in texts.items()] + [(f"{k}/src/x.c", "int x;") for k in texts]
    found = {r.path: r.licence for r in licenses.find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {path: next(k for k in texts if path.startswith(f"{k}/")) for path, _ in files}


def test_pipeline_stages_keep_the_columns_and_the_clean_documents(spark, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == odd.columns
    assert {r.doc_id for r in docs.select("doc_id").collect()} >= {5, 7, 9, 10}
    assert not {r.doc_id for r in docs.select("doc_id").collect()} & {1, 2, 3, 6, 8, 11}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_spread_join_equals_a_plain_join(spark):
    """Keys of one row to most rows, a null key, and keys missing on either side."""
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 < 2, 0).when(F.col("id") % 100 == 2, None).otherwise(F.col("id") % 50).alias("k"))
    table = spark.range(0, 60, 2).select(F.col("id").alias("k"), (F.col("id") * 7).alias("v"))
    sizes = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = spread.spread_join(rows, table, ["k"], sizes, F.col("id"))
    assert joined.where("k = 0").select("_part").distinct().count() > 8
    assert sorted(joined.select("id", "k", "v").collect()) == sorted(rows.join(table, "k").select("id", "k", "v").collect())
    kept = spread.spread_join(rows, table, ["k"], sizes, F.col("id"), "left_semi")
    assert kept.count() == rows.join(table, "k", "left_semi").count()
    assert spread.spread_join(rows.limit(0), table, ["k"], sizes.limit(0), F.col("id")).count() == 0


def test_a_passage_in_most_texts_is_removed_from_each(spark):
    """One common passage between different words: its phrase has as many surroundings as there are texts."""
    common = " ".join(f"c{i}" for i in range(40))
    texts = [(i, f"{' '.join(f'a{i}x{j}' for j in range(i % 60))} {common} {' '.join(f'b{i}x{j}' for j in range(50))}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in passages.remove_repeats(docs).collect()}
    assert found == {i: (40, " ".join(text.replace(common, "").split())) for i, text in texts}
