"""Select documents that resemble a target dataset by importance resampling on hashed n-grams (Xie et al., 2023).

Features are word n-grams joined by a single space, and each is assigned to a bucket by its CRC-32 modulo the number of
buckets. Texts are scanned twice, once to count features and once to compute weights, and are never shuffled. Only one
count per bucket is collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.tasks import map_rows
from quotesieve.llm.corpus import deduplicate_by_key, select_texts
from quotesieve.llm.steps import materialize_table, working_tables
from quotesieve.llm.words import WORD_TRANSLATION_TABLE
from quotesieve.operators.joins import filter_by_keys
from quotesieve.operators.ordering import add_global_row_number
from quotesieve.schemas import INT, LONG, record

# Logarithms are stored as fixed-point integers (thousandths) so that sums don't depend on summation order.
SCALE = 1000
# Long texts are split into words one chunk at a time, because words take 50x their size as Python objects.
_STRETCH_BYTES = 1 << 16
_WEIGHTS_SCHEMA = record(doc_id=LONG, n_features=LONG, weight=LONG, n_words=LONG)


@dataclass(frozen=True)
class NgramFeatures:
    """Feature hasher that maps n-grams of 1 to ``max_words`` words to ``n_buckets`` buckets."""

    max_words: int = 3
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError("max_words and n_buckets must be at least 1")

    def buckets(self, data: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(n-gram length, bucket indices)`` batches that cover all features of a UTF-8 text.

        N-gram strings are never materialized: the checksum of each n-gram seeds the checksum of the (n+1)-gram.
        """
        text, n_buckets, start, overlap = (
            data.translate(WORD_TRANSLATION_TABLE) + b" ",
            self.n_buckets,
            0,
            [],
        )
        while start < len(text):
            end = text.find(b" ", min(start + _STRETCH_BYTES, len(text) - 1))
            words = overlap + text[start:end].split()
            extensions, checksums = [b" " + word for word in words], list(
                map(crc32, words)
            )
            for shift in range(self.max_words):
                if shift:
                    checksums = list(map(crc32, extensions[shift:], checksums))
                # Skip n-grams that end within the overlap; the previous chunk already emitted them.
                yield shift + 1, [
                    checksum % n_buckets
                    for checksum in checksums[max(len(overlap) - shift, 0) :]
                ]
            start, overlap = end + 1, words[max(len(words) - self.max_words + 1, 0) :]

    def count(self, texts: DataFrame) -> list[int]:
        """Count the features per bucket over all rows of the ``text`` column. Null texts have no features."""

        def count_partition(
            rows: Iterator[tuple[bytes | None]],
        ) -> Iterator[tuple[int, int]]:
            counts = Counter()
            for (data,) in rows:
                for _, buckets in self.buckets(data or b""):
                    counts.update(buckets)
            yield from counts.items()

        partial_counts = map_rows(
            texts.select(_utf8_bytes("text")),
            count_partition,
            record(bucket=INT, n=LONG),
        )
        totals = dict(partial_counts.groupBy("bucket").sum("n").collect())
        return [totals.get(bucket, 0) for bucket in range(self.n_buckets)]

    def weigh(self, texts: DataFrame, log_ratios: Sequence[int]) -> DataFrame:
        """Return ``(doc_id, n_features, weight, n_words)`` per row, where ``weight`` sums its features' log ratios."""

        def compute_weights(
            rows: Iterator[tuple[int, bytes | None]],
        ) -> Iterator[tuple[int, int, int, int]]:
            for doc_id, data in rows:
                ngram_counts, weight = Counter(), 0
                for n_words, buckets in self.buckets(data or b""):
                    ngram_counts[n_words] += len(buckets)
                    weight += sum(map(log_ratios.__getitem__, buckets))
                yield doc_id, ngram_counts.total(), weight, ngram_counts[1]

        return map_rows(
            texts.select("doc_id", _utf8_bytes("text")),
            compute_weights,
            _WEIGHTS_SCHEMA,
        )


TRIGRAMS = NgramFeatures()


def _utf8_bytes(name: str) -> Column:
    return F.col(name).cast("string").cast("binary")


def bucket_log_ratios(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return each bucket's log ratio of target to source probability in thousandths, with add-one smoothing."""
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source, target, strict=True)
    )
    return [math.floor(SCALE * math.log(ratio)) for ratio in ratios]


def gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise in thousandths, derived only from the seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: NgramFeatures = TRIGRAMS,
) -> DataFrame:
    """Return ``(doc_id, n_features, weight, score, rank, n_words)`` for every document, whether sampled or not.

    ``weight`` is the log-likelihood ratio of the document's features under ``target.text`` versus the corpus, and
    ``score`` adds Gumbel noise to it. Taking the top scores therefore samples without replacement in proportion to the
    importance weights. The sample size is ``percent`` percent of the documents with at least ``min_words`` words,
    rounded down. ``rank`` is 1-based, breaks ties by ascending id, and is null for documents outside the sample.

    Null and empty texts have no features and weight 0. Long texts are not truncated and take three times their size in
    memory. Documents with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text; the
    target needs no ids and is not deduplicated. Other columns are ignored. Empty input produces empty output, and an
    empty target is treated as a uniform distribution over the buckets.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100: {percent}")
    texts = select_texts(docs)
    log_ratios = bucket_log_ratios(features.count(texts), features.count(target))
    with working_tables(docs.sparkSession, "weights") as materialize:
        scored = materialize(
            features.weigh(texts, log_ratios).withColumn(
                "score", F.col("weight") + gumbel_noise(seed)
            )
        )
        is_eligible = F.col("n_words") >= min_words
        sample_size = scored.filter(is_eligible).count() * percent // 100
        # Number the rows with a range-partitioned sort so that no single task has to hold the entire sample.
        ordered = add_global_row_number(
            scored.filter(is_eligible), F.desc("score"), "doc_id"
        )
        all_docs = ordered.unionByName(
            scored.filter(~is_eligible), allowMissingColumns=True
        )
        rank = F.when(F.col("position") <= sample_size, F.col("position")).alias("rank")
        return materialize_table(
            all_docs.select("doc_id", "n_features", "weight", "score", rank, "n_words"),
            "importance-ranks",
        )


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the documents sampled by :func:`importance_ranks`, preserving all columns."""
    sampled_ids = (
        importance_ranks(docs, target, **options)
        .filter("rank IS NOT NULL")
        .select("doc_id")
    )
    return filter_by_keys(
        deduplicate_by_key(docs),
        sampled_ids.withColumn(
            "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)
        ),
    )
