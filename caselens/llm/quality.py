"""Quality classifier with hierarchical empirical Bayes.

A logistic regression on a few format features gives each document its own
evidence.  Documents of one host, and of one path on it, tend to be alike, so
the evidence is combined with the posterior quality of both.  Posteriors are
shrunk: a path with few documents leans on its host, a host with few documents
on the whole corpus.  How strongly is read from the data, by how much more the
hosts differ than chance explains.
"""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import stored, word_count
from caselens.sources.tables import read_table

#: How often each pattern occurs, per word.
PATTERNS = {
    "symbols": r"[*$%&#@^~=<>\\{}_]{2,}+",
    "shouting": r"[\p{Lu}]{2,}+",
    "exclaims": r"[!?]{2,}+",
    "bars": r"\|",
    "repeats": r"(?<![^\s])([^\s]++)\s(?=\1(?:\s|$))",
}
FEATURES = (*PATTERNS, "word_length")
SURE = 1e-4


def features(text: Column) -> dict[str, Column]:
    """Format features of a text: roots of rates, so that little junk in a long
    document still shows."""
    words = F.greatest(word_count(text), F.lit(1))
    rates = {name: F.sqrt(F.regexp_count(text, F.lit(pattern)) / words)
             for name, pattern in PATTERNS.items()}
    rates["word_length"] = F.log1p(F.length(text) / words)
    return {name: F.coalesce(rate, F.lit(0.0)) for name, rate in rates.items()}


def fit_evidence(scored: DataFrame, labels: DataFrame, sample: int = 20_000) -> Column:
    """The logit of good quality, as an expression over ``FEATURES``.

    ``labels`` has ``key`` and ``good`` (0 or 1).  At most ``sample`` labelled
    rows are used, chosen by a hash of the key.  With labels of one kind only,
    their number alone speaks for it; without any, the logit is 0.
    """
    examples = (scored.join(labels, "key").where("good is not null")
                .orderBy(F.xxhash64("key"), "key", "good").limit(sample))
    examples = stored(examples.select(*FEATURES, F.col("good").cast("double")), "quality")
    seen = examples.agg(F.count_if(F.col("good") > 0).alias("good"),
                        F.count_if(F.col("good") <= 0).alias("bad")).first()
    if not seen.good or not seen.bad:
        return F.lit(log((seen.good + 1) / (seen.bad + 1)))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(examples)
    model = LogisticRegression(featuresCol="vector", labelCol="good", regParam=1e-4,
                               maxIter=50).fit(vectors.coalesce(2))
    logit = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        logit = logit + F.col(name) * float(weight)
    return logit


def _logit(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - SURE)), F.lit(SURE))
    return F.log(safe / (1 - safe))


def _strength(groups: DataFrame, around: Column) -> float:
    """How many documents the prior is worth, by the method of moments:
    ``groups`` has ``n``, ``good`` (sum) and ``squares`` of the evidence."""
    mean = F.col("good") / F.col("n")
    noise = F.greatest(F.col("squares") / F.col("n") - mean * mean, F.lit(0.0)) / F.col("n")
    row = groups.where("n > 1").select(
        F.avg((mean - around) ** 2 - noise).alias("between"),
        F.avg(around * (1 - around)).alias("spread")).first()
    if row.between is None or row.spread is None:
        return 10.0
    return min(max(row.spread / max(row.between, 1e-9) - 1, 1.0), 1e6)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  host: str = "source", path: str = "lang", sample: int = 20_000) -> DataFrame:
    """One row per document: ``key``, ``evidence``, ``host_quality``,
    ``path_quality``, ``quality`` (probabilities) and ``keep``.

    ``labels`` has ``key`` and ``good``.  Null hosts and paths are groups of
    their own.  Blank and null texts have quality 0, are not kept and say nothing
    about their host.  Repeated rows count as often as they occur.  Documents
    that nothing speaks against are kept.
    """
    return _judged(docs, labels, key, text, host, path, sample).drop("host", "path", "print")


def _judged(docs: DataFrame, labels: DataFrame, key: str, text: str, host: str, path: str, sample: int) -> DataFrame:
    """``score_quality`` with ``host``, ``path`` and a hash of the text, which tell rows of one key apart."""
    body = F.col(text)
    found = stored(docs.select(
        F.col(key).alias("key"), F.col(host).alias("host"), F.col(path).alias("path"), F.xxhash64(text).alias("print"),
        (word_count(body) == 0).alias("blank"),
        *[c.alias(n) for n, c in features(body).items()]), "quality")
    logit = fit_evidence(found, labels, sample)
    judged = found.select("key", "host", "path", "print", "blank", F.when(F.col("blank"), 0.0).otherwise(
        1 / (1 + F.exp(-logit))).alias("evidence"))
    # Blank texts have evidence 0, so they don't enter the sums.
    paths = stored(judged.groupBy("host", "path").agg(
        F.count_if(~F.col("blank")).alias("n"), F.sum("evidence").alias("good"),
        F.sum(F.col("evidence") ** 2).alias("squares")), "quality")
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit(float(total.good / total.n) if total.n else 0.5)

    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])
    weight = _strength(hosts, overall)
    hosts = hosts.select(F.col("host").alias("_host"), (
        (overall * weight + F.col("good")) / (F.lit(weight) + F.col("n"))).alias("host_quality"))
    nested = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    weight = _strength(nested, F.col("host_quality"))
    posteriors = nested.select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "host_quality",
        ((F.col("host_quality") * weight + F.col("good")) / (F.lit(weight) + F.col("n")))
        .alias("path_quality"))
    combined = _logit(F.col("evidence")) + _logit(F.col("path_quality")) - _logit(overall)
    quality = F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-combined)))
    return (judged.join(posteriors, F.col("host").eqNullSafe(F.col("_host"))
                        & F.col("path").eqNullSafe(F.col("_path")))
            .select(F.col("key").alias(key), "host", "path", "print", "evidence", "host_quality", "path_quality",
                    quality.alias("quality"), (F.round(quality, 9) >= 0.5).alias("keep")))


def document_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("key"), F.col("quality").alias("good"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                        host: str = "source", path: str = "lang", sample: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, columns unchanged.  Rows
    of one key are judged by their own texts."""
    kept = (_judged(docs, labels, key, text, host, path, sample).where("keep").select(
        F.col(key).alias("_key"), F.col("host").alias("_host"), F.col("path").alias("_path"),
        F.col("print").alias("_print")).distinct())
    same = (F.col(key).eqNullSafe(F.col("_key")) & F.col(host).eqNullSafe(F.col("_host"))
            & F.col(path).eqNullSafe(F.col("_path")) & (F.xxhash64(text) == F.col("_print")))
    return docs.join(kept, same, "left_semi")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its own, its host's and its path's evidence."""
    return score_quality(read_table(spark, folder, "documents"), document_labels(spark, folder))
