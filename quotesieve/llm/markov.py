"""Short-text classifier using two byte-level variable-order Markov models, for accepted and rejected examples.

A *gram* is a byte n-gram: a byte and its preceding *context*. Each model uses Witten-Bell interpolation. If a context
was seen t times, followed by d distinct bytes and c times by the current byte, the probability is ``(c + d * p) / (t +
d)``, where p is the probability given the context without its first byte, or 1/256 as the base case. A context seen
fewer than ``min_count`` times backs off to p unchanged, so the effective order depends on the training data.

Both models share one count table that grows with the training set. Scoring joins to it and never collects it. These
joins have no hot keys, since at most 256 n-grams share a context or extend the same shorter n-gram.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.llm.steps import Materializer
from quotesieve.operators.joins import lookup_join_by_frequency

CLASS_LABELS = ("accepted", "rejected")
# Sentinel bytes that never occur in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
# Log ratios are summed as fixed-point integers so that scores don't depend on summation order.
_SCALE = 1_000_000


@dataclass(frozen=True)
class MarkovClassifier:
    """Classifier backed by ``accepted`` and ``rejected`` ``counts`` for each ``gram`` of up to ``order + 1`` bytes.

    Methods write intermediate tables with ``materialize``, and results are valid only while those tables exist.
    """

    counts: DataFrame
    order: int
    min_count: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        materialize: Materializer,
        order: int = 4,
        min_count: int = 2,
    ) -> Self:
        """Count the n-grams in each example's ``text`` per class, using ``is_rejected`` as the label."""
        if order < 0 or min_count < 1:
            raise ValueError(
                "the order must not be negative, and min_count must be at least 1"
            )
        is_rejected = F.col("is_rejected")
        by_ngram = _explode_ngrams(
            examples.dropna(subset=["text", "is_rejected"]), order
        ).groupBy("gram")
        counts = by_ngram.agg(
            F.count_if(~is_rejected).alias("accepted"),
            F.count_if(is_rejected).alias("rejected"),
        )
        return cls(
            materialize(_sum_by_ngram(_explode_suffixes(counts, order))),
            order,
            min_count,
        )

    def log_ratios(self, texts: DataFrame, materialize: Materializer) -> DataFrame:
        """Return ``(key, score)`` for rows with a short, unique ``key`` and a ``text``. Scans the input three times.

        The score is the text's log-likelihood under the rejected model minus that under the accepted model, divided
        by its length in bytes. The end-of-text marker is also predicted and counts as one byte.
        """
        ngrams = _explode_ngrams(texts, self.order).select("key", "gram")
        query_ngrams = materialize(
            ngrams.groupBy("gram").agg(F.count("*").alias("n_uses"))
        )
        log_ratio = (
            F.round(_SCALE * F.log(F.col("rejected") / F.col("accepted")))
            .cast("long")
            .alias("ratio")
        )
        ngram_ratios = materialize(
            self.probabilities(query_ngrams, materialize)
            .join(query_ngrams, "gram")
            .select("gram", log_ratio, "n_uses")
        )
        by_text = lookup_join_by_frequency(
            ngrams, ngram_ratios, "gram", "n_uses"
        ).groupBy("key")
        return by_text.agg((F.sum("ratio") / F.count("*") / _SCALE).alias("score"))

    def probabilities(
        self, query_ngrams: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the conditional probability of the last byte of each full-length ``gram`` under both models."""
        suffixes = _explode_suffixes(
            query_ngrams.select("gram", F.lit(1).alias("wanted")), self.order
        )
        ngram_counts = _sum_by_ngram(
            suffixes.unionByName(self.counts, allowMissingColumns=True)
        ).fillna(0)
        term_cols = [term for label in CLASS_LABELS for term in self._step(label)]
        terms = materialize(
            ngram_counts.select("gram", "wanted", *term_cols).filter("wanted > 0")
        )

        def interpolate(n_bytes: int, lower_order: DataFrame | None) -> DataFrame:
            df = terms.filter(F.length("gram") == n_bytes).withColumn(
                "ending", F.expr("substr(gram, 2)")
            )
            if lower_order is None:
                df = df.withColumns(dict.fromkeys(CLASS_LABELS, F.lit(1 / 256)))
            else:
                df = df.join(lower_order.withColumnRenamed("gram", "ending"), "ending")
            return df.select(
                "gram",
                *(
                    F.expr(f"own_{label} + left_{label} * {label}").alias(label)
                    for label in CLASS_LABELS
                ),
            )

        probabilities = None
        for n_bytes in range(1, self.order + 2):
            probabilities = interpolate(n_bytes, probabilities)
        return probabilities

    def _step(self, label: str) -> list[Column]:
        """Return one class's Witten-Bell terms: discounted probability (``own_*``) and backoff weight (``left_*``)."""
        context_window = Window.partitionBy(F.expr("substr(gram, 1, length(gram) - 1)"))
        total = F.sum(label).over(context_window)
        n_distinct = F.count_if(F.col(label) > 0).over(context_window)
        meets_min_count = total >= self.min_count
        discounted_prob = F.when(
            meets_min_count, F.col(label) / (total + n_distinct)
        ).otherwise(0.0)
        backoff_weight = F.when(
            meets_min_count, n_distinct / (total + n_distinct)
        ).otherwise(1.0)
        return [
            discounted_prob.alias(f"own_{label}"),
            backoff_weight.alias(f"left_{label}"),
        ]


def _explode_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Explode to one row per byte of ``text``, plus the end marker, with the ``gram`` ending at that position."""
    padded = df.withColumn(
        "text",
        F.concat(F.lit(_START * order), F.col("text").cast("binary"), F.lit(_END)),
    )
    exploded = padded.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("text") - order))
    )
    return exploded.withColumn("gram", F.substring("text", "place", order + 1)).drop(
        "text", "place"
    )


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode to one row per suffix of ``gram``, including the full n-gram."""
    return ngrams.withColumn(
        "gram",
        F.explode(
            F.array(*(F.expr(f"substr(gram, {n + 1})") for n in range(order + 1)))
        ),
    )


def _sum_by_ngram(ngrams: DataFrame) -> DataFrame:
    return ngrams.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in ngrams.columns if name != "gram")
    )
