"""Near duplicates, repeated passages and line rules against brute force, on small odd tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatwatch.llm import line_rules, near_duplicates, repeated_bytes, repeated_words, repeats
from heatwatch.llm.components import component_roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, word_hashes int"


def _text(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))


def _odd_rows():
    """Made-up documents: copies, near copies, shared passages, periodic and empty texts, clashing columns."""
    shared = _text(900, 60)
    texts = [None, "", " \n\t", "one", "One", "two words", _text(1, 200), _text(1, 200), _text(1, 190) + " end",
             _text(2, 80) + " " + shared, shared + "\n" + _text(3, 90), shared, "tick " * 150, "tick " * 90,
             "é" * 300, "é" * 150, "x" * 199, _text(4, 40) + " " + _text(4, 40), _text(5, 34), _text(5, 34),
             _text(6, 3000) + " " + shared, "a b c\x1cd"]
    rows = [(i, t, "s" if i % 3 else None, "x", 1) for i, t in enumerate(texts)]
    return [*rows, (6, texts[6], "s", "x", 1), (None, _text(7, 60), "s", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_odd_rows(), SCHEMA).repartition(3)


def _by_id(df):
    return sorted(df.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))


def _without_repeats(sequences, window):
    counts = Counter(s[i:i + window] for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        gone = set()
        for i in range(len(s) - window + 1):
            if counts[s[i:i + window]] > 1:
                gone.update(range(i, i + window))
        yield [x for i, x in enumerate(s) if i not in gone], len(gone)


@pytest.mark.parametrize("group_phrases", [8000, 1])
def test_repeated_words_and_bytes(docs, monkeypatch, group_phrases):
    monkeypatch.setattr(repeats, "GROUP_PHRASES", group_phrases)
    rows = sorted(_odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0))
    words = list(_without_repeats([tuple(WORD.findall(r[1] or "")) for r in rows], 35))
    got = _by_id(repeated_words.remove_repeated_words(docs))
    assert [(r.text, r.n_removed) for r in got] == [(" ".join(kept), n) for kept, n in words]
    raw = list(_without_repeats([(r[1] or "").encode() for r in rows], 200))
    got = _by_id(repeated_bytes.remove_repeated_bytes(docs))
    assert [(bytes(r.content), r.n_removed) for r in got] == [(bytes(kept), n) for kept, n in raw]


def test_cut_texts_keep_their_other_columns(spark, docs):
    cut = repeated_words.cut_repeated_words(spark, docs, "")
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[0] is None and texts[18] == _text(5, 34) and texts[11] == ""


def test_near_duplicate_groups(docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    groups = {i: got[i].component_id for i in got}
    assert groups[7] == groups[8] == groups[6] == 6
    assert groups[4] == 3 and groups[13] == 12 and groups[19] == 18
    assert all(groups[i] == i for i in (0, 1, 2, 5, 9, 10, 17, 20))
    assert [got[i].n_shingles for i in (0, 1, 2, 3, 5, 12)] == [0, 0, 0, 1, 1, 1]
    assert got[None].kept and not got[7].kept


def test_members_that_differ_from_their_bands_least_one_are_linked(spark):
    """A made-up chain in which each text is similar to the next one only."""
    words = _text(11, 400).split()
    rows = [(i, " ".join(words[i * 15:i * 15 + 150])) for i in (0, 4, 1, 3, 2)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_one_row_of_each_group_is_kept(spark):
    """Made-up table with repeated rows and with copies that have no doc_id."""
    a, b, c = _text(31, 80), _text(32, 80), _text(33, 80)
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, b + " end"), (3, c), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.doc_id, (r.text or "").removesuffix(" end")) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (3, c), (None, ""), (None, "")], key=str)


def test_texts_that_share_an_id_are_judged_apart(spark):
    """Made-up table in which one id stands for two texts."""
    a, b = _text(31, 80), _text(32, 80)
    docs = spark.createDataFrame([(1, a), (5, a), (5, b)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.keep_one_of_each_group(spark, docs, "").collect())) == [(1, a), (5, b)]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert component_roots(links).agg(F.count("*"), F.max("root")).first() == (61, 0)
    assert component_roots(links.limit(0)).count() == 0


def test_line_rules_count_and_judge(docs):
    for r in _by_id(line_rules.apply_line_rules(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))):
        text = _odd_rows()[r.doc_id][1] or ""
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:], strict=False)) if triples[t] > 1
                    for k in range(3)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(repeated), sum(map(len, words)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_symbols_and_repeated_lines_are_counted(spark):
    """Made-up texts; a line of white space is no line, and case and spaces tell lines apart."""
    rows = [(1, "a # b\n|x|\na # b\n \n \na # b \n<|é|>\n%"), (2, None), (3, "same\nsame\nSame\n\n"), (4, "$$ ** && no")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_symbols, r.n_dup_lines) for r in line_rules.judge_documents(docs.withColumn("source", F.lit("s"))).collect()}
    assert got == {1: (10, 1), 2: (0, 0), 3: (0, 1), 4: (6, 0)}


def test_common_statements_of_code_stay(spark):
    """Made-up host of source files, and one banner that all of them have."""
    rows = [(i, f"generated by our tool\nvalue {i} = compute({i})\nreturn x\n}}", "code") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in line_rules.apply_line_rules(docs).collect()}
    assert texts == {i: f"value {i} = compute({i})\nreturn x\n}}" for i in range(300)}


def test_verdicts_are_the_same_without_texts(docs):
    whole = line_rules.apply_line_rules(docs).drop("text")
    assert sorted(map(str, line_rules.judge_documents(docs).collect())) == sorted(map(str, whole.collect()))


def test_common_lines_go_and_copies_stay(spark):
    """Made-up host: a footer on many different pages, and many copies of one other page."""
    pages = [(i, _text(i, 60) + "\nSubscribe to " + "our letter".upper() * (i % 2) + "our letter" * (1 - i % 2), "host") for i in range(40)]
    menu = "\n".join([" Subscribe to our  letter"] * 2 + [_text(77, 5)])
    copies = [(100 + i, _text(500, 30) + "\n" + _text(501, 40), "host") for i in range(60)]
    docs = spark.createDataFrame([*pages, *copies, (99, menu, "host")], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.apply_line_rules(docs).collect()}
    assert all(got[i].kept and got[i].text == _text(i, 60) for i in range(40))
    assert all(got[100 + i].kept and "\n" in got[100 + i].text for i in range(60))
    assert not got[99].kept


def test_pages_of_one_template_count_each(spark):
    """Made-up host whose pages are a long template and a few words of their own."""
    template = _text(21, 30) + "\n" + _text(22, 30)
    rows = [(i, f"{template}\npage {i} of many", "host") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r.text, r.kept) for r in line_rules.apply_line_rules(docs).collect()} == {
        (f"page {i} of many", False) for i in range(20)}


def test_footers_of_a_small_part_of_a_host_go(spark):
    """Made-up host of 2400 pages, of which 110 have a footer."""
    rows = [(i, f"page {i} has words" + "\nall rights reserved" * (i < 110), "host") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.text for r in line_rules.apply_line_rules(docs).collect()} == {f"page {i} has words" for i in range(2400)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_words.remove_repeated_words(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert line_rules.apply_line_rules(none).count() == 0
