"""Weigh documents so that the corpus meets target shares of its domains.

Domains overlap: a naive Bayes classifier, trained on a labelled table, gives every
document a probability for each domain.  A document then has a rate, the number of
times it is expected in the mix.  Projected gradient descent fits nonnegative rates by
least squares, so that the expected words of each domain come to the targets.  A step
needs only one sum per domain from all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.graph import written
from cohortlens.sources.tables import read_table

WORD_BUCKETS = 1 << 14
STEPS_AT_ONCE = 8
LANGUAGE_TARGETS = {"en": 0.55, "fr": 0.17, "de": 0.17, "es": 0.11}


def _word_rows(docs: DataFrame, *keep: str) -> DataFrame:
    """A row per word, as the bucket that it hashes to; a text without words gives a null bucket."""
    words = docs.select(*keep, F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    return words.select(*keep, F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))).alias("bucket"))


def train_word_model(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(bucket, m0, m1, ...): how much a word speaks for each domain, as log likelihood about their mean.

    ``labelled`` has ``text`` and ``domain``; rows of other or null domains are passed
    over.  The table has at most ``WORD_BUCKETS`` rows.
    """
    rows = _word_rows(labelled.where(F.col("domain").isin(domains)), "domain").where("bucket is not null")
    counts = rows.groupBy("bucket").agg(*(F.sum((F.col("domain") == d).cast("double")).alias(f"c{k}") for k, d in enumerate(domains)))
    totals = counts.agg(*(F.coalesce(F.sum(f"c{k}"), F.lit(0.0)).alias(f"t{k}") for k in range(len(domains)))).first()
    logs = [F.log((F.col(f"c{k}") + 0.1) / (totals[k] + 0.1 * WORD_BUCKETS)) for k in range(len(domains))]
    mean = sum(logs[1:], logs[0]) / len(domains)
    return counts.select("bucket", *((x - mean).alias(f"m{k}") for k, x in enumerate(logs)))


def domain_posteriors(docs: DataFrame, model: DataFrame, n_domains: int) -> DataFrame:
    """(doc, words, p0, p1, ...): words and domain probabilities per document of ``doc``, ``text``.

    Words of a text aren't independent, so the evidence grows with the root of their
    number.  A text without known words belongs to all domains alike.
    """
    scored = _word_rows(docs, "doc").join(F.broadcast(model), "bucket", "left")
    sums = scored.groupBy("doc").agg(F.count("bucket").alias("words"), *(F.coalesce(F.sum(f"m{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(n_domains)))
    scale = F.sqrt(F.greatest(F.col("words"), F.lit(1)))
    top = F.greatest(*(f"s{k}" for k in range(n_domains))) if n_domains > 1 else F.col("s0")
    sums = sums.select("doc", "words", *(F.exp((F.col(f"s{k}") - top) / scale).alias(f"e{k}") for k in range(n_domains)))
    total = reduce(Column.__add__, (F.col(f"e{k}") for k in range(n_domains)))
    return sums.select("doc", "words", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in range(n_domains)))


def fit_rates(spark: SparkSession, posteriors: DataFrame, weights: list[float], total: float | None = None, tolerance: float = 1e-6, most_steps: int = 400) -> DataFrame:
    """The posteriors with ``rate``, fitted until every reachable target is met to ``tolerance`` or steps stop helping.

    ``total``: words in the mix.  By default no rate falls below 1, so that no document is
    lost but those that mostly belong to domains of weight 0, and the total rises until no
    domain has more than its share.  A domain that no document belongs to can't be met and
    is left out; weights needn't sum to 1.
    """
    ps = [F.col(f"p{k}") for k in range(len(weights))]

    def expected(rows: DataFrame) -> list[float]:
        sums = rows.agg(*(F.sum(F.col("words") * F.col("rate") * p) for p in ps)).first()
        return [x or 0.0 for x in sums]

    rows = posteriors.withColumn("rate", F.lit(1.0))
    start = now = expected(rows)
    share = [w / sum(weights) for w in weights]
    needed = lambda sums: max((s / w for s, w in zip(sums, share) if w > 0), default=0.0)
    grows, least = total is None, F.lit(0.0)
    if grows:
        total = needed(now)
        least = F.when(sum((p for p, w in zip(ps, share) if w == 0), F.lit(0.0)) <= 0.5, 1.0).otherwise(0.0)
    miss = lambda sums: max((abs(s - w * total) / max(total, 1) for s, w, a in zip(sums, share, start) if a > 0), default=0.0)
    steps, error = 0, miss(now)
    while error > tolerance and steps < most_steps:
        last, close = rows, error
        for _ in range(STEPS_AT_ONCE):
            pull = [(s - w * total) / a if a > 0 else 0.0 for s, w, a in zip(now, share, start)]
            step = reduce(Column.__add__, (p * g for p, g in zip(ps, pull)))
            rows = rows.withColumn("rate", F.greatest(F.col("rate") - step, least))
            now, steps = expected(rows), steps + 1
            far, close = close, miss(now)
            if close <= tolerance or grows and close > 0.9 * far:
                break
        rows = written(spark, rows, "mixing-rates")
        before, error = error, miss(now)
        if error > 0.999 * before:
            return last if grows else rows
        if grows and error > tolerance:
            total = max(total, needed(now))
    return rows


def _sample(docs: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` documents, picked by a hash of their key."""
    return docs.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(max(1, docs.count()))) < rows)


def mixing_rates(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, text_hash, words, p0, ..., rate, copies) of every document.

    ``labelled`` has ``text`` and ``domain``; ``targets`` maps domains to weights.
    ``copies`` rounds the rate up or down by chance, fixed per document, so that it is
    right on average.  Null texts count as empty: they belong to all domains alike, and
    have no words to weigh.  Rows that repeat id and text are one document that weighs as
    much as all of them.
    """
    domains = list(targets)
    text = F.coalesce(docs[text_column], F.lit(""))
    keyed = docs.select(F.struct(docs[id_column].alias("id"), F.xxhash64(text).alias("text_hash")).alias("doc"), text.alias("text"))
    model = written(spark, train_word_model(labelled, domains), "word-model")
    posteriors = written(spark, domain_posteriors(keyed, model, len(domains)), "domain-posteriors")
    rates = fit_rates(spark, posteriors, list(targets.values()))
    chance = F.pmod(F.xxhash64("doc", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return rates.select(F.col("doc.id").alias(id_column), "doc.text_hash", "words", *(f"p{k}" for k in range(len(domains))), "rate",
                        F.floor(F.round("rate", 5) + chance).cast("int").alias("copies"))


def mix_documents(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents as often as the mix has them, with all their columns."""
    rates = mixing_rates(spark, docs, labelled, targets, id_column, text_column)
    rates = rates.select(F.col(id_column).alias("id"), F.col("text_hash").alias("hash"), "copies")
    row = docs.select(F.struct("*").alias("row"))
    row = row.withColumns({"id": F.col("row")[id_column], "hash": F.xxhash64(F.coalesce(F.col("row")[text_column], F.lit("")))})
    same = row["id"].eqNullSafe(rates["id"]) & (row["hash"] == rates["hash"])
    mixed = row.join(rates.hint("shuffle_hash"), same)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def labelled_languages(docs: DataFrame, rows: int = 20_000) -> DataFrame:
    """A labelled table for language domains: about ``rows`` documents whose language is known."""
    return _sample(docs, "doc_id", rows).select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language probabilities and its rate in a mix with ``LANGUAGE_TARGETS``."""
    docs = read_table(spark, sf_dir, "documents")
    named = {f"p{k}": f"p_{d}" for k, d in enumerate(LANGUAGE_TARGETS)}
    return mixing_rates(spark, docs, labelled_languages(docs), LANGUAGE_TARGETS).withColumnsRenamed(named)
