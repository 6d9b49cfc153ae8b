"""Judge page addresses by rules and, where none fits, by how they are spelt.

Addresses that a rule accepts or rejects train two character models.  Each gives the
next character from the five before it, and leans on shorter contexts the less it has
seen of the longer one.  An address passes when its log likelihood per character under
the accepted model, less that under the rejected one, reaches a limit: halfway between
the typical accepted and the typical rejected address.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.graph import written
from cohortlens.sources.tables import read_table

#: Verdict and rule: a host, and the start of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

#: Characters from which the models tell the next one.
CONTEXT = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits as (verdict, rule), or null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def _spelling(url: Column) -> Column:
    """An address as it is, with marks for the start, one per character of context, and the end."""
    return F.concat(F.lit("\x02" * CONTEXT), F.coalesce(url, F.lit("")), F.lit("\x03"))


def _grams(rows: DataFrame, *keep: str) -> DataFrame:
    at = F.explode(F.sequence(F.lit(1), F.length("spelling") - CONTEXT))
    return rows.select(*keep, "spelling", at.alias("at")).select(*keep, F.substring("spelling", F.col("at"), F.lit(CONTEXT + 1)).alias("gram"))


def character_model(spark: SparkSession, spelt: DataFrame, strength: float = 2.0) -> DataFrame:
    """(gram, gain): log likelihood ratio of each gram's last character, for all grams in the table."""
    sides = ("allow", "block")
    counts = _grams(spelt, "label").groupBy("gram").agg(*(F.sum((F.coalesce("label", F.lit("")) == s).cast("double")).alias(s) for s in sides))
    counts = written(spark, counts, "url-grams")
    model = None
    for size in range(1, CONTEXT + 2):
        seen = counts.groupBy(F.substring("gram", CONTEXT + 2 - size, size).alias("gram")).agg(*(F.sum(s).alias(s) for s in sides))
        seen = seen.withColumns({"context": F.substring("gram", 1, size - 1), "shorter": F.substring("gram", 2, size - 1)})
        rows = seen.join(seen.groupBy("context").agg(*(F.sum(s).alias(f"{s}_context") for s in sides)), "context")
        if model is None:
            rows = rows.withColumns({f"{s}_shorter": F.lit(1 / 256) for s in sides})
        else:
            rows = rows.join(model.select(F.col("gram").alias("shorter"), *(F.col(s).alias(f"{s}_shorter") for s in sides)), "shorter")
        model = rows.select("gram", *(((F.col(s) + strength * F.col(f"{s}_shorter")) / (F.col(f"{s}_context") + strength)).alias(s) for s in sides))
    return model.select("gram", (F.log("allow") - F.log("block")).alias("gain"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) of every page.

    A null address is spelt like an empty one.  Without accepted or rejected addresses
    to learn from, the limit is 0.  Repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select(pages[id_column].alias("id"), pages[url_column].alias("url"))
    rows = rows.select("id", host.alias("host"), path.alias("path"), _spelling(F.col("url")).alias("spelling"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("label", F.col("fit.verdict"))
    model = written(spark, character_model(spark, rows.select("spelling", "label")), "url-model")
    scores = _grams(rows.select("spelling").distinct(), "spelling").join(model, "gram").groupBy("spelling").agg(F.avg("gain").alias("score"))
    scored = written(spark, rows.join(scores, "spelling"), "url-scores")
    typical = scored.where("label is not null").groupBy("label").agg(F.percentile_approx("score", 0.5, 10_000).alias("score")).collect()
    limit = sum(r["score"] for r in typical) / 2 if len(typical) == 2 else 0.0
    method = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scored.select(F.col("id").alias(id_column), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("label", method).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark, read_table(spark, sf_dir, "pages"))
