"""The corpus jobs on small stored tables, column by column against plain Python.

All texts, credentials and pages are made up for the tests.
"""

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from telesight.llm import bpe, queries, secret_scan

BLANKS = re.compile(r"[\x20\x09-\x0D]")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(seed: int, n: int, letters="abcdefgh") -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list(letters), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    shared = prose(1, 60)
    key = "AKIA" + "QWERTY1234567890"
    texts = [None, "", " \n", "xy", "x y", "x　y", shared, prose(2, 40) + " " + shared, shared + " " + shared, "ünï 🎉 'll  \t12345",
             f"say password = 'hunter2hunter2' and {key} or {'0123456789abcdef' * 3}", "token=short apiKey: deadbeefdeadbeef", "ends <|endoftext|> here",
             "A" * 3000, prose(3, 3000), f"é {'deadbeef' * 4}pi_key=abcdefgh1"]
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 2 else "de", "a", 0, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    big, same = "<p>é</p>" * 200, "<b>small</b>"
    pages = [(1, "http://a/x", big), (2, "http://b/", big), (3, None, same), (4, "http://c/", same), (5, "u", None), (9, "http://a/", big + "!"), (12, "http://d/", big)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def empty(spark, root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_secrets(spark, root, texts):
    found = by_id(queries.document_secrets(spark, root))
    assert set(found) == set(texts)
    for i, text in texts.items():
        spans = [("assign", m) for m in re.finditer(secret_scan.ASSIGN, text, re.A) if len(m[2]) >= 8]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        named = [f"{k}:{m.start()}:{m.end()}" for k, m in sorted(spans, key=lambda s: (s[1].start(), secret_scan.KINDS.index(s[0])))]
        n = Counter(k for k, _ in spans)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (n["assign"], n["access"], n["hex"])
        assert found[i].base_sha256 == sha(",".join(named))
        assert set(filter(None, found[i].spans.split(","))) >= set(named)


def test_ordinary_identifiers_are_no_secrets(spark):
    ordinary = ["/articles/2021/05/12/how-to-bake-bread", "wp-content/uploads/2019/07/photo-1024x768", "v1/customers/12345678/invoices/87654321",
                "release-2024-11-03-build-1187-linux", "Chapter_12_section_3_figure_07b", "org/apache/commons/lang3/StringUtils"]
    secrets = ["q7Xz9LmP2vTr8KwB4nYc6JhD", "Zk3+9fQx/7LmWv2TpR8sYb1NcHd5Jg0E", "x9Fk2LmQ8vTz4Rw7Yb-1NcHp6Dj3SuV0aKe"]
    docs = spark.createDataFrame(list(enumerate(f"see {x} there" for x in ordinary + secrets)), "doc_id long, text string")
    plain = spark.createDataFrame([(i, prose(i, 300, "etaoinshrdlu") + " read /pages/about_us or the-final-draft") for i in range(30)], "doc_id long, text string")
    model = secret_scan.train_character_model(secret_scan.labelled_samples(plain))
    masked = by_id(secret_scan.mask_secrets(secret_scan.find_secrets(docs, model)))
    assert [masked[i].text for i in range(len(docs.collect()))] == [f"see {x} there" for x in ordinary] + ["see [secret] there"] * len(secrets)


def test_many_secrets_in_one_long_text_take_seconds(spark):
    parts = [f"é{i} token={i:012} /pages/{i}/view-all-of-them {'0123456789abcdef' * 2}" for i in range(50_000)]
    text = "\n".join(parts)
    assert len(text) > 4_000_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.time()
    found = secret_scan.find_secrets(docs, [0.0] * secret_scan.WIDTH**2)
    row = found.selectExpr("size(base_spans) n", "base_spans[99999] last").first()
    masked = secret_scan.mask_secrets(found).first().text
    assert time.time() - start < 60
    assert row.n == 100_000 and text[row["last"].start : row["last"].end] == "0123456789abcdef" * 2
    assert masked == "\n".join(f"é{i} [secret] /pages/{i}/view-all-of-them [secret]" for i in range(50_000))


def test_exact_copies(spark, root, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[BLANKS.sub("", text)].append(i)
    found = by_id(queries.exact_copies(spark, root))
    for bare, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        for i in ids:
            assert tuple(found[i][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == (keep, len(ids), i == keep, sha(bare))


def test_texts_without_repeats(spark, root, texts):
    words = {i: [w for w in BLANKS.split(t) if w] for i, t in texts.items()}
    starts = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = by_id(queries.texts_without_repeats(spark, root))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if starts[tuple(w[k : k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(w), len(gone), sha(kept))


def test_languages_are_learned_from_the_other_folds(spark, tmp_dir):
    letters = {"aa": "etaoin", "bb": "bdgkmz", "cc": "éèàùçq"}
    rows = [(i, prose(i, 30, letters[lang]), lang, "a", 0, "") for i in range(150) for lang in [sorted(letters)[i % 3]]]
    rows += [(900, None, "aa", "a", 0, ""), (901, "12 !", "bb", "a", 0, "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    found = by_id(queries.document_languages(spark, tmp_dir))
    for i, _, lang, *_ in rows:
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= found[i].score <= 1
        assert found[i].lang_pred == ("und" if i >= 900 else lang)


def test_byte_bpe(spark, root, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.byte_bpe_round_trip(spark, root))
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text))


def test_packed_documents_hold_the_ids_of_the_tokenizer(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_documents(spark, root).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert 50256 in tokenizer.encode(texts[12], add_special_tokens=False).ids
    for i, text in texts.items():
        ids, at = tokenizer.encode(text, add_special_tokens=False).ids + [2], 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(part)) and (k == 0 or r.length == 1024)
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_archived_pages(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    found = by_id(queries.archived_pages(spark, root), "page_id")
    assert set(found) == set(pages)
    for i, raw in pages.items():
        response = max(k for k, other in pages.items() if other == raw) if len(raw) >= 1000 else i
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if response == i else ("revisit", response))


@pytest.mark.parametrize("job", [
    queries.document_and_page_licences, queries.document_secrets, queries.exact_copies, queries.texts_without_repeats, queries.document_languages,
    queries.near_duplicate_documents, queries.near_duplicate_vectors, queries.byte_bpe_round_trip, queries.archived_pages, queries.packed_documents, queries.document_scores,
    queries.source_differences, queries.word_variants,
])
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).count() == 0
