"""Tokens, archives, decontamination and the trained scorers, on small tables and held-out texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatwatch.llm import bpe, compression_quality, decontamination, language_id, token_codes, web_archives
from heatwatch.session import job_dir

ODD_TEXTS = [None, "", " ", "it's we've  done\n\n ok", "<|endoftext|> in a text", "日本語 é x", "a" * 5000, "  \n" * 900,
             "12 monkeys!!! 'tis"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abeth é日'\n s", min_size=1, max_size=300), st.integers(2, 40))
def test_joined_leaves_equal_one_encoding(text, leaf):
    piece = "".join(c for c in text if c.isalpha()) or "a"
    codec = bpe.codec(bpe.default_tokenizer())
    ids = Tokenizer.from_file(bpe.default_tokenizer()).encode(piece, add_special_tokens=False).ids
    assert codec.encode_unsplit(piece, leaf) == ids


def test_encoding_round_trip(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    path = bpe.default_tokenizer()
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        assert r.token_ids == library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (ODD_TEXTS[r.doc_id] or "")


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500), st.data())
def test_codes_are_read_at_any_position(ids, data):
    page = token_codes.Page(token_codes.pack(np.array(ids, np.uint32)))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert page.ids(start, stop).tolist() == ids[start:stop] and len(page) == len(ids)


def test_token_pages_keep_document_order(spark, library, monkeypatch):
    monkeypatch.setattr(token_codes, "PAGE_TOKENS", 50)
    rows = [(len(ODD_TEXTS) - i, t) for i, t in enumerate(ODD_TEXTS)]
    path = job_dir(spark, "test-pages")
    token_codes.write_token_pages(spark.createDataFrame(rows, "doc_id long, text string"), path, bpe.default_tokenizer())
    at = 0
    got = {r.doc_id: r for r in token_codes.read_token_pages(spark, path).collect()}
    for doc_id, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].token_ids) == (at, ids)
        at += len(ids)


def test_audit_finds_damaged_records(spark):
    # Made-up pages; the copy has a changed, a missing and an added one.
    pages = [(i, f"http://h/{i}", f"<p>{i}</p>") for i in range(0, 9000, 7)] + [(None, None, None), (7, "http://h/7", "<p>7</p>")]
    copy = [p if p[0] != 70 else (70, p[1], "<p>?</p>") for p in pages if p[0] != 7700] + [(5, "http://h/5", None)]
    a, b = (web_archives.archive_records(spark.createDataFrame(p, "page_id long, url string, html string")) for p in (pages, copy))
    found = web_archives.audit_replicas(a, b).collect()
    assert {(r.page_id, r.problem) for r in found} == {(70, "changed"), (7700, "missing"), (5, "unexpected")}
    changed = next(r for r in found if r.page_id == 70)
    sizes = {r.place: r.n for r in a.where("archive = 0").selectExpr("place", "octet_length(record) n").groupBy("place").sum("n")
             .toDF("place", "n").collect()}
    assert changed.start == sum(n for place, n in sizes.items() if place < 70) and changed.stop - changed.start == sizes[70]
    assert web_archives.audit_replicas(a, a).count() == 0
    assert web_archives.audit_replicas(a.limit(0), b.limit(0)).count() == 0


def test_reworded_benchmark_items_are_found(spark):
    words = [f"t{i}" for i in range(40)]
    other = " ".join(f"o{i}" for i in range(3000))
    reworded = " ".join(w if i % 8 else "changed" for i, w in enumerate(words))
    docs = [(1, other), (2, other + " " + " ".join(words).upper()), (3, reworded + " " + other), (4, None), (5, ""),
            (6, " ".join(words[:10]) + " " + other)]
    docs = spark.createDataFrame([*docs, docs[1]], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(words)), (9, " ".join(words)), (10, None), (11, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()} == {(2, 9), (3, 9)}
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(docs.limit(0), items).count() == 0


def test_short_items_are_found_in_any_text(spark):
    """Made-up items of 6 and 20 words, amid words of another item and amid unknown ones."""
    short, middle = ([f"{k}{i}" for i in range(n)] for k, n in (("s", 6), ("m", 20)))
    long = [f"l{i}" for i in range(200)]
    rows = []
    for shift in range(12):
        for around in (long[shift:], [f"u{i}" for i in range(shift, 200)]):
            for item, words in ((1, short), (2, middle)):
                rows.append((10 * len(rows) + item, " ".join([*around[:60], *words, *around[60:120]])))
    docs = spark.createDataFrame([*rows, *((-i, " ".join(short + middle)) for i in range(1, 40))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(middle)), (3, " ".join(long))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect() if r.doc_id > 0 and r.item_id < 3}
    assert found == {(doc_id, doc_id % 10) for doc_id, _ in rows}


def test_longest_common_subsequence():
    assert decontamination.common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert decontamination.common_subsequence([], list("ab")) == 0


def test_held_out_languages_and_quality(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, data_dir).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = compression_quality.document_quality(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.quality == r.predicted for r in scored) > 0.9 * len(scored)


def test_languages_of_long_texts(spark):
    """Made-up languages that use the same letters, each with other ones often; long texts have most n-grams."""
    letters, often = np.array(list("abcdefghijklmnopqrstuvwxyz ")), np.arange(1, 28) / 378
    random = np.random.default_rng(5)
    make = {"one": lambda n: "".join(random.choice(letters, n, p=often)),
            "two": lambda n: "".join(random.choice(letters, n, p=often[::-1]))}
    model = language_id.fit([make[k](2000) for k in make for _ in range(30)], [k for k in make for _ in range(30)])
    docs = spark.createDataFrame([(i, make[k](600_000)) for i, k in enumerate(make)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.predict_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(2)] == ["one", "two"] and min(r.score for r in found.values()) > 0.9


def test_every_language_of_many_is_sampled(spark):
    docs = spark.range(250 * 900).selectExpr("concat('l', id % 250) AS lang", "concat('text ', id) AS text")
    counts = {r.label: r["count"] for r in language_id.labelled_sample(docs, F.col("lang")).groupBy("label").count().collect()}
    assert len(counts) == 250 and sum(counts.values()) <= 80_000 and min(counts.values()) > 200


def test_scorers_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for texts, labels in (([], []), (["der die das", "the of and"], ["de", "en"])):
        found = {r.doc_id: r for r in language_id.predict_languages(docs, language_id.fit(texts, labels)).collect()}
        assert len(found) == len(ODD_TEXTS) and found[0].lang_pred == found[1].lang_pred == found[2].lang_pred == "und"
        model = compression_quality.fit(texts, [t == "en" for t in labels])
        assert all(0 <= r.score <= 1 for r in compression_quality.score_quality(docs, model).collect())


def test_texts_without_letters_have_no_language(spark):
    model = language_id.fit(["the cat and the dog", "le chat et le chien"] * 3, ["en", "fr"] * 3)
    texts = ["½ ² ①", None, "", "12_3 !", "the dog", "① le chat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, model).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}


def test_quality_is_learnt_from_all_parts_of_long_texts(spark):
    """Made-up texts with a long common beginning: what tells them apart comes later."""
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(
        F.repeat(F.lit("same "), 2000), F.repeat(F.concat(F.col("id").cast("string"), F.lit(" end ")), 20000)).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    parts = compression_quality.labelled_sample(docs, labels).collect()
    assert len(parts) == 40 and all(len(r.text) == compression_quality.SAMPLE_CHARS for r in parts)
    assert sum("end" in r.text for r in parts) > 30
    short = docs.withColumn("text", F.lit("ab"))
    assert {r.text for r in compression_quality.labelled_sample(short, labels).collect()} == {"ab"}
