"""Delete passages that occurred before, wherever in a line they start or end.

A passage counts when it holds ``min_words`` words, so all that repeats is covered by
windows of just that many words that occur again.  To compare all windows would cost a
row per word.  Texts are therefore cut into spans, at places that their words alone
decide:

1. **Anchors.**  Each window names the pair of words with the smallest hash among those
   early in it; doubling the reach finds it for all windows at once.  Neighbours mostly
   share their anchor, and those that do form a span.  Equal windows have equal anchors,
   so only spans whose anchors are followed by the same words can share a window.
2. **Whole spans.**  Of spans that read alike from end to end, all but the first are
   copies.  Most of a repeated passage is settled here, a row per span.
3. **Edges.**  Spans that start like others but differ further on lie where a copy begins,
   ends or was changed.  Of each kind the first is compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.graph import written
from cohortlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def _with_words(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select("doc", *keep, F.split(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), SPACE).alias("words"))


def _power_of_2(most: int) -> int:
    return 1 << max(most, 1).bit_length() - 1


def _hash_of(first: Column, count: Column | int) -> Column:
    """Hash of ``count`` words from ``first`` (from 0) on."""
    return F.xxhash64(F.slice("words", first + 1, count))


def anchored_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc, name, whole, a, b): windows ``a`` to ``b``, by their first words, share an anchor.

    ``name`` stands for the words from the anchor on that all these windows hold, and
    ``whole`` for all words of the span.
    """
    short = _power_of_2(min_words // 3)
    reach = _power_of_2(min_words - short + 1)
    rows = _with_words(docs)
    # hash and place in one number: of equal hashes, the one further up is smaller
    pair = lambda word, j: F.hash(word, F.get("words", j + 1)) if short > 1 else F.hash(word)
    rows = rows.withColumn("h", F.transform("words", lambda word, j: F.shiftleft(pair(word, j).cast("long"), 32).bitwiseOR(j.cast("long"))))
    k = 1
    while k < reach:
        rows = rows.withColumn("h", F.zip_with("h", F.slice("h", k + 1, F.size("h")), lambda x, y: F.least(x, y)))
        k *= 2
    last = F.size("words") - min_words
    rows = rows.withColumn("anchors", F.array_distinct(F.slice("h", 1, F.greatest(last + 1, F.lit(0)))))
    place = lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")

    def start(x: Column, k: Column) -> Column:
        """An anchor's first window: it comes into reach as the smallest, or the one before is left behind."""
        before = F.get("anchors", k - 1)
        return F.when(x < before, place(x) - (reach - 1)).otherwise(F.coalesce(place(before) + 1, F.lit(0)))

    rows = rows.withColumn("starts", F.transform("anchors", lambda x, k: F.struct(start(x, k).alias("a"), place(x).alias("at"))))
    ranges = F.transform("starts", lambda x, k: F.struct(x["a"].alias("a"), (F.coalesce(F.get("starts", k + 1)["a"], last + 1) - 1).alias("b"), x["at"].alias("at")))
    rows = rows.withColumn("ranges", ranges)
    spans = F.transform("ranges", lambda x: F.struct(
        _hash_of(x["at"], short).alias("name"), _hash_of(x["a"], x["b"] - x["a"] + min_words).alias("whole"), x["a"].alias("a"), x["b"].alias("b")))
    return rows.select("doc", F.inline(spans))


def _later(place: str, min_words: int) -> Column:
    """Whether a copy lies behind its ``first``; copies that overlap it don't count."""
    return (F.col("doc") > F.col("first.doc")) | ((F.col("doc") == F.col("first.doc")) & (F.col(place) >= F.col("first.at") + min_words))


def _firsts(rows: DataFrame, keys: list[str], place: str) -> DataFrame:
    """The first row of each group of several."""
    return rows.groupBy(*keys).agg(F.min(F.struct("doc", F.col(place).alias("at"))).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")


def repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    """(doc, starts, ends): word ranges, in order, that lie in a later copy of a window."""
    spans = written(spark, anchored_spans(docs, min_words), "spans")
    names = spans.groupBy("name").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1").drop("n")
    # stored first: a very common name is then joined by several tasks
    spans = written(spark, spans.join(written(spark, names, "span-names"), "name"), "repeated-spans")
    alike = ["name", "whole"]
    firsts = written(spark, _firsts(spans, alike, "a"), "first-spans")
    judged = spans.join(firsts, alike, "left").withColumn("copy", F.coalesce(_later("a", min_words), F.lit(False)))
    judged = written(spark, judged.where("copy or mixed").select("doc", "name", "a", "b", "copy"), "judged-spans")

    edges = judged.where("not copy").groupBy("doc").agg(F.collect_set(F.struct("name", "a", "b")).alias("edges"))
    rows = _with_words(docs.join(edges.hint("shuffle_hash"), "doc"), "edges")
    places = F.flatten(F.transform("edges", lambda x: F.transform(F.sequence(x["a"], x["b"]), lambda i: F.struct(x["name"].alias("name"), i.alias("i")))))
    rows = rows.withColumn("places", places)
    windows = F.transform("places", lambda x: F.struct(x["name"].alias("name"), _hash_of(x["i"], min_words).alias("whole"), x["i"].alias("i")))
    windows = written(spark, rows.select("doc", F.inline(windows)), "windows")
    copies = windows.join(written(spark, _firsts(windows, alike, "i"), "first-windows"), alike).where(_later("i", min_words))

    found = judged.where("copy").select("doc", "a", "b").union(copies.select("doc", "i", "i"))
    found = found.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("a", "b"))).alias("at"))
    starts = F.filter("at", lambda x, k: (k == 0) | (x["a"] > F.get("at", k - 1)["b"] + min_words))
    ends = F.filter("at", lambda x, k: (k == F.size("at") - 1) | (F.get("at", k + 1)["a"] > x["b"] + min_words))
    return found.select("doc", starts["a"].alias("starts"), F.transform(ends, lambda x: x["b"] + min_words).alias("ends"))


def _without(text: Column, starts: Column, ends: Column) -> Column:
    """The text without these word ranges and the white space after them, or before one at its end."""
    words = F.regexp_extract_all(text, F.lit(f"(?:^{SPACE})?{WORD}(?:{SPACE})?"), F.lit(0))
    stops = F.concat(starts, F.array(F.size(words)))
    left = F.zip_with(F.concat(F.array(F.lit(0)), ends), stops, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    rest = F.array_join(F.transform(left, lambda x: F.array_join(F.slice(words, x["a"] + 1, x["b"] - x["a"]), "")), "")
    return F.when(F.element_at(ends, -1) == F.size(words), F.regexp_replace(rest, SPACE + r"\z", "")).otherwise(rest)


def drop_repeated_runs(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50, count_column: str | None = None
) -> DataFrame:
    """The documents without the passages that repeat one from before; their other columns stay.

    A passage is a run of at least ``min_words`` words; white space between them may
    differ.  The copy in the document with the smallest id, or else the one furthest up
    in it, stays whole unless a part of it is itself a copy.  Copies that overlap their
    original in one document stay.  Documents may end up empty; none is dropped.  Null
    texts and those without repeats come back as they are.  Rows that repeat both id and
    text count as one document and are cut alike.  ``count_column`` adds, under that
    name, how many fewer lines with words the text has.
    """
    row = docs.select(F.struct("*").alias("row"))
    row = row.withColumn("text", F.col("row")[text_column])
    row = row.withColumn("doc", F.struct(F.col("row")[id_column].alias("id"), F.xxhash64("text").alias("hash")))
    gone = repeated_passages(spark, row.where("text is not null").select("doc", "text"), min_words)
    text = F.when(F.col("starts").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("starts"), F.col("ends")))
    cut = row.join(gone.hint("shuffle_hash"), "doc", "left").withColumn("cut", text)
    columns = [F.col("cut").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    if count_column:
        lines = lambda c: F.regexp_count(c, F.lit(WORD + r"[^\n]*"))
        columns.append(F.when(F.col("starts").isNull(), 0).otherwise(lines("text") - lines("cut")).alias(count_column))
    return cut.select(*columns)


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages from before, and how many lines it lost."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(spark, docs, count_column="lines_deleted")
