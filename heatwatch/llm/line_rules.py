"""Quality rules for documents, led by how many documents of a host share a line.

Menus, licence notes and footers are lines that many otherwise different documents
of one host repeat. Such lines are removed, and a document that mostly consisted of
them is rejected, as is one that is too short or repeats itself. All rules are
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.storage import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEATED_WINDOW_WORDS = 3
SYMBOLS = "[#*$%&|<>]+"

# A line goes if at least this many documents of its host have it, and this share of them.
MIN_LINE_DOCUMENTS = 10
MIN_LINE_SHARE = 0.05
# On so many documents it goes whatever its share, as a section's footer on a large host.
COMMON_LINE_DOCUMENTS = 100
# Shorter lines are never removed, as closing brackets and short statements are common in code.
MIN_LINE_WORDS = 3
# A document is depleted if less than this share of its words is left.
MIN_WORDS_LEFT = 0.5

VERDICT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_words_left", "base_failed", "kept"]

# As a pattern: Java's \s is the ASCII white space and no more.
_WHITE_SPACE = r"\s+"


def _words(text: Column) -> Column:
    """The runs of characters without ASCII white space."""
    return F.array_remove(F.split(text, _WHITE_SPACE), "")


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _normalised(line: Column) -> Column:
    """A line without case and white space."""
    return _without(F.lower(line), _WHITE_SPACE)


def _without_words(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\x0b\x0c\r")) == ""


def _repeated_words(windows: Column) -> Column:
    """How many words lie in 3-word windows that a text has twice or more.

    ``windows`` has a (hash, position) pair for each window in sorted order, so equal
    windows are neighbours. Each repeated window adds the words up to the next one.
    """
    last = F.size(windows) - 1
    repeated = F.filter(windows, lambda w, i: (
        (F.get(windows, i - 1)["hash"] == w["hash"]) & (i > 0)
        | (F.get(windows, i + 1)["hash"] == w["hash"]) & (i < last)))
    places = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    added = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-REPEATED_WINDOW_WORDS).alias("last")),
                        lambda s, at: F.struct(
                            (s["n"] + F.least(at - s["last"], F.lit(REPEATED_WINDOW_WORDS))).alias("n"),
                            at.alias("last")))
    return added["n"]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules of a single text need; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    step = REPEATED_WINDOW_WORDS - 1
    # Each step is a column of its own, so that later steps read it instead of repeating it.
    hashed = (docs.withColumn("word_hashes", F.transform(_words(text), lambda w: F.xxhash64(w)))
              .withColumn("n_words", F.size("word_hashes").cast("long")))
    windows = F.transform(
        F.slice("word_hashes", F.lit(1), F.greatest(F.size("word_hashes") - step, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get("word_hashes", i + k) for k in range(1, step + 1))))
    # Most texts repeat no window, and need no sorting to tell.
    some = F.size(F.array_distinct("window_hashes")) < F.size("window_hashes")
    placed = F.transform("window_hashes", lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
    lines = F.filter(F.split(text, "\n"), lambda line: ~_without_words(line))
    return (hashed.withColumn("window_hashes", windows)
            .withColumn("windows", F.when(some, F.sort_array(placed)))
            .withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).cast("long"))
            .withColumn("line_hashes", F.transform(lines, lambda line: F.xxhash64(line)))
            .withColumn("n_dup_lines",
                        (F.size("line_hashes") - F.size(F.array_distinct("line_hashes"))).cast("long"))
            .withColumn("word_chars", F.length(_without(text, _WHITE_SPACE)).cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"))
            .drop("word_hashes", "window_hashes", "windows", "line_hashes"))


def _host(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """(host, document, common, common_words): which lines of a document too many others of its host share.

    ``document`` is the hash of a whole text, so exact copies count once and their own
    lines stay; ``common`` has the hashes of normalised lines, and ``common_words`` says how many words of
    the document are in such lines. Texts without them have no row.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.size(_words(line)).alias("words"), line.alias("line"))), lambda line: line["words"] >= MIN_LINE_WORDS)
    hashed = F.transform(lines, lambda line: F.struct(F.xxhash64(_normalised(line["line"])).alias("line"), line["words"].alias("words")))
    # Copies are dropped while each document is one row, before its lines become rows.
    named = stored(docs.where(~_without_words(F.col("text"))).groupBy(
        _host(host).alias("host"), F.xxhash64("text").alias("document")).agg(F.first(hashed).alias("lines")), "document-lines")
    seen = named.select("host", "document", F.explode(F.array_distinct("lines.line")).alias("line"))
    hosts = named.groupBy("host").agg(F.count("*").alias("all_documents"))
    counts = seen.groupBy("host", "line").agg(F.count("*").alias("documents")).where(
        F.col("documents") >= MIN_LINE_DOCUMENTS)
    common = stored(counts.join(hosts, "host").where(
        (F.col("documents") >= COMMON_LINE_DOCUMENTS)
        | (F.col("documents") >= MIN_LINE_SHARE * F.col("all_documents"))).select("host", "line"), "common-lines")
    every = named.select("host", "document", F.explode("lines").alias("found")).select("host", "document", "found.*")
    return every.join(common, ["host", "line"]).groupBy("host", "document").agg(
        F.collect_set("line").alias("common"), F.sum("words").alias("common_words"))


def _with_verdicts(counted: DataFrame) -> DataFrame:
    """Judge documents by their counts and by how many of their words common lines have."""
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    depleted = F.col("n_words_left") < MIN_WORDS_LEFT * F.col("n_words")
    return (counted.withColumn("n_words_left", F.col("n_words") - F.coalesce("common_words", F.lit(0)))
            .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~depleted))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The counts and verdicts of ``apply_line_rules`` without texts, which stay where they are read."""
    common = stored(common_lines(docs, host).drop("common"), "words-in-common-lines")
    own = docs.select("doc_id", "text", _host(host).alias("host"), F.xxhash64("text").alias("document"))
    judged = _with_verdicts(with_text_statistics(own).drop("text").join(common, ["host", "document"], "left"))
    return judged.select("doc_id", *VERDICT_COLUMNS)


def _judged(docs: DataFrame, host: str) -> DataFrame:
    """Every row in column ``row``, with its counts, its verdicts and its text without common lines."""
    common = stored(common_lines(docs, host), "documents-with-common-lines")
    own = docs.select(F.struct("*").alias("row"), "text", _host(host).alias("host"), F.xxhash64("text").alias("document"))
    judged = _with_verdicts(with_text_statistics(own.join(common, ["host", "document"], "left")))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(
        "common", F.xxhash64(_normalised(line))) | (F.size(_words(line)) < MIN_LINE_WORDS)), "\n")
    return judged.withColumn("text", F.when(F.col("common").isNull(), F.col("text")).otherwise(left))


def apply_line_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every document and remove its host's common lines.

    Returns (doc_id, text, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_words_left, base_failed, kept), a row for each row. ``text`` is
    without the common lines; the counts are of the text as given. Null and empty texts have no
    words and fail. Rows without a host are judged together as one host.
    """
    return _judged(docs, host).select("row.doc_id", "text", *VERDICT_COLUMNS)


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_documents_that_pass(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the rules keep, without common lines; all columns stay."""
    judged = _judged(docs, "source")
    # Spark would move a filter below the steps it depends on and repeat them for every
    # word. It can't move one past a generator.
    passed = judged.select(F.explode(F.array(F.struct("row", "text", "kept"))).alias("found")).where("found.kept")
    return passed.select(*((F.col("found.text") if c == "text" else F.col("found.row")[c]).alias(c) for c in docs.columns))
