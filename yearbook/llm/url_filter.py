"""Rule-based URL filtering, with a fallback to logistic regression on hashed character n-grams.

Classification is a single projection of built-in functions: no shuffle, no join and no Python on the executors.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.cells import evaluate_once
from yearbook.llm.rows import lower_ascii, packed, text_or_empty
from yearbook.sources.scratch import materialize

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MAX_STEPS = 1000


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def _extract_host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


@dataclass(frozen=True)
class UrlFeatures:
    """Character n-gram features of the host and path, hashed into a fixed number of buckets (`slots`)."""

    lengths: Sequence[int] = (3, 4, 5)
    slots: int = 2**16

    def of_url(self) -> Column:
        """Return the distinct feature indices of `host` and `path`, each hashed separately with boundary markers."""

        def hash_ngrams(col_name: str) -> Column:
            padded = F.concat(F.lit("^"), col_name, F.lit("$"))
            ngrams = F.concat(
                *(
                    F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
                    for n in self.lengths
                )
            )
            return F.transform(
                ngrams,
                lambda ngram: F.pmod(F.hash(F.lit(col_name), ngram), F.lit(self.slots)),
            )

        return F.array_union(hash_ngrams("host"), hash_ngrams("path"))


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier. Its size depends on the number of hash buckets, not on the training data."""

    features: UrlFeatures
    weights: Sequence[float]
    bias: float

    def block_probability(self) -> Column:
        """Predict the probability that a URL should be blocked from its `host` and `path` columns."""
        # A single string that the optimizer constant-folds into an array is much cheaper than a literal per weight.
        weights = F.split(
            F.lit(",".join(f"{weight:.9g}" for weight in self.weights)), ","
        ).cast("array<double>")
        margin = F.aggregate(
            self.features.of_url(),
            F.lit(self.bias),
            lambda acc, index: acc + F.get(weights, index),
        )
        return 1 / (1 + F.exp(-margin))


def train_url_model(
    labelled_urls: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    max_examples: int = 20_000,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Fit a model to a table of `url` and boolean `blocked`, with L2 regularisation strength `reg_param`.

    Rows with nulls are dropped and the rest are deduplicated. At most `max_examples` rows are sampled, by hash.
    If the sample has only one class, the model always predicts that class. If it is empty, the model allows every URL.
    """
    deduplicated = labelled_urls.select("url", "blocked").dropna().distinct()
    sample = (
        deduplicated.orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .withColumns(_extract_host_and_path())
    )
    feature_indices = features.of_url().cast("array<string>")
    label = F.col("blocked").cast("double")
    examples = materialize(
        sample.select(feature_indices.alias("slots"), label.alias("label"))
    )
    min_label, max_label, max_feature_count = examples.agg(
        F.min("label"), F.max("label"), F.max(F.size("slots"))
    ).first()
    weights = [0.0] * features.slots
    if min_label == max_label or not max_feature_count:
        return UrlModel(features, weights, float("inf" if min_label else "-inf"))

    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=features.slots
    ).fit(examples)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=_MAX_STEPS
    )
    model = estimator.fit(vectorizer.transform(examples))
    if model.summary.totalIterations >= _MAX_STEPS:
        log.warning("The URL model has not settled after %d steps", _MAX_STEPS)
    for index, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray().tolist()
    ):
        weights[int(index)] = weight
    return UrlModel(features, weights, model.intercept)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule, breaking ties by longer host and then by input order."""
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name string, verdict string>")
    )


def _with_url_verdicts(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    rule = _match_longest_rule(rules)
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    scored = packed(pages, **_extract_host_and_path()).withColumn(
        "block_probability", evaluate_once(model.block_probability())
    )
    return scored.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], prediction)}
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule`, `verdict` and `block_probability` for each input row.

    The host follows the first `://` and has A-Z lowercased; the path excludes any query or fragment. A null URL, or
    one without `://`, has an empty host and path and falls back to the model. Rows are classified independently.
    """
    classified = _with_url_verdicts(
        pages.select("page_id", "url"), model, rules, threshold
    )
    return classified.select(
        "row.page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def filter_allowed_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, preserving all input columns."""
    return (
        _with_url_verdicts(pages, model, rules, threshold)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )
