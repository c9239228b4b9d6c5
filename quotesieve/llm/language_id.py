"""Two-stage language identification: predict the family, then classify one-vs-one among its languages.

Every classifier is a linear support vector machine over hashed byte n-grams of the full text. Each family has a
one-vs-rest classifier. Within a family, each pair of languages has its own classifier, trained only on those two so
that its weights focus on the features that distinguish them.

Labels and classifiers are stored in tables, so their number is not limited by the memory of a single process.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.tasks import column_function, map_rows
from quotesieve.llm.arrays import sliding_int_view
from quotesieve.llm.corpus import column, deduplicate_by_key, unique_column_name
from quotesieve.llm.steps import materialize_table, working_tables
from quotesieve.llm.tasks import group_round_robin, make_table_factory
from quotesieve.operators.joins import (
    filter_by_keys,
    broadcast_if_small,
    lookup_join,
    estimate_effective_rows,
)
from quotesieve.operators.ordering import add_global_row_number
from quotesieve.schemas import BINARY, DOUBLE, STRING, record

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted label is treated as its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
}

_FEATURE_BITS = 13
# Masks for the first one to four bytes of a little-endian word, and a multiplier that hashes them into the high bits.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 16
_CLASSIFIER_BATCH_SIZE = 64
_PREDICTION_SCHEMA = record(
    best=DOUBLE, family=STRING, language=STRING, runner_up=DOUBLE, margin=DOUBLE
)
# A family classifier has a null ``rival`` and stores the family's first language in ``language``. For a pairwise
# classifier, ``language`` is the positive class.
CLASSIFIER_SCHEMA = record(family=STRING, language=STRING, rival=STRING, weights=BINARY)


def has_letter() -> Column:
    """Check whether ``text`` contains a letter in any script."""
    return F.col("text").rlike(r"\p{L}")


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Return square roots of the relative n-gram frequencies plus a bias term of 1, or None if there are no letters."""
    if not any(map(str.isalpha, text or "")):
        return None
    words = sliding_int_view(f" {text.lower()}   ".encode(), "<u4")
    counts = sum(
        np.bincount(
            (
                (words[start : start + _BATCH_BYTES] & _NGRAM_MASKS) * _HASH_MULTIPLIER
                >> 32 - _FEATURE_BITS
            ).ravel(),
            minlength=(1 << _FEATURE_BITS) + 1,
        )
        for start in range(0, len(words), _BATCH_BYTES)
    )
    counts[-1] = len(words) * len(_NGRAM_MASKS)
    return np.sqrt(counts.astype(np.float32) / np.float32(counts[-1]))


def fit_svm(
    features: Sequence[np.ndarray],
    targets: np.ndarray,
    cost: float,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes have the same total weight regardless of their size.
    """
    class_fraction = np.where(targets > 0, np.mean(targets > 0), np.mean(targets < 0))
    ridge = class_fraction / cost
    curvature = ridge + [row @ row for row in features]
    duals = np.zeros(len(targets))
    weights = np.zeros_like(features[0])
    rng, violation = np.random.default_rng(0), np.inf
    while violation > tolerance:
        violation = 0
        for i in rng.permutation(len(targets)):
            gradient = targets[i] * (weights @ features[i]) - 1 + ridge[i] * duals[i]
            if step := max(-gradient / curvature[i], -duals[i]):
                duals[i] += step
                weights += np.float32(step * targets[i]) * features[i]
                violation = max(violation, abs(step) * curvature[i])
    return weights


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages and their one-vs-one classifiers (``duels``). Each pair's first language is the positive class."""

    name: str
    languages: Sequence[str]
    duels: Sequence[np.ndarray]

    def decide(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes and its minimum margin, which also breaks ties."""
        margins = np.full((len(self.languages),) * 2, np.inf)
        for (first, second), weights in zip(
            combinations(range(len(margins)), 2), self.duels, strict=True
        ):
            margins[first, second] = weights @ profile
            margins[second, first] = -margins[first, second]
        votes = (margins > 0).sum(axis=1)
        min_margins = margins.min(axis=1)
        winner = np.lexsort((-min_margins, -votes))[0]
        return self.languages[winner], min_margins[winner]


@dataclass(frozen=True)
class ModelBlock:
    """An in-memory subset of a model's ``families``, sorted by name, with one row of ``family_weights`` each."""

    families: Sequence[LanguageFamily]
    family_weights: np.ndarray

    def judge(self, text: str | None) -> tuple[float, str, str, float, float] | None:
        """Return the top family's score, name and predicted language, the runner-up score, and the language's margin."""
        profile = ngram_profile(text)
        if profile is None or not self.families:
            return None
        # Compute row by row so that a classifier's score doesn't depend on which others are in its block.
        scores = np.vecdot(self.family_weights, profile)
        runner_up, best = np.sort(np.append(scores, -np.inf))[-2:].tolist()
        family = self.families[scores.argmax()]
        language, margin = family.decide(profile)
        return best, family.name, language, runner_up, float(margin)


class LanguageIdentifier:
    """A fitted model: a ``CLASSIFIER_SCHEMA`` table at 32 KB per row, sent to tasks in blocks of about ``block_bytes``.

    If the model fits in one block (about a thousand classifiers), texts are classified without a shuffle. Otherwise
    they are scanned once per block and the best predictions are joined back. Both paths give the same result.
    """

    def __init__(self, classifiers: DataFrame, block_bytes: int = 32 << 20):
        n_bytes = F.length("weights") + F.octet_length(
            F.concat_ws("", "family", "language", "rival")
        )
        self.machines = classifiers
        self.n_blocks = math.ceil(
            (classifiers.agg(F.sum(n_bytes)).first()[0] or 0) / block_bytes
        )

    def block(self, block_id: int) -> ModelBlock:
        rows = self.machines.filter(
            F.pmod(F.xxhash64("family"), max(self.n_blocks, 1)) == block_id
        ).collect()
        rows.sort(
            key=lambda row: (row.family, row.rival is not None, row.language, row.rival)
        )
        families, family_weights = [], []
        for name, (family_row, *pair_rows) in groupby(rows, attrgetter("family")):
            languages = sorted({family_row.language, *(row.rival for row in pair_rows)})
            families.append(
                LanguageFamily(
                    name,
                    languages,
                    [np.frombuffer(row.weights, np.float32) for row in pair_rows],
                )
            )
            family_weights.append(np.frombuffer(family_row.weights, np.float32))
        return ModelBlock(families, np.array(family_weights))

    def with_prediction(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a ``(lang_pred, family, score)`` struct column, computed only from each row's full ``text``.

        The score is 0 on the decision boundary of either stage and 0.96 at the SVM margin. A text that is null or has
        no letters gets ``und`` with score 0, as does every text if the model is empty. Ties are broken alphabetically.
        """
        scored = self._with_judgement(docs, output_col)
        raw_prediction = F.col(output_col)
        confidence = F.least(
            raw_prediction["best"] - raw_prediction["runner_up"],
            2 * raw_prediction["margin"],
        )
        prediction = F.struct(
            F.coalesce(raw_prediction["language"], F.lit(UNDETERMINED)).alias(
                "lang_pred"
            ),
            raw_prediction["family"].alias("family"),
            F.tanh(F.greatest(confidence, F.lit(0.0))).alias("score"),
        )
        return scored.withColumn(output_col, prediction)

    def accepted(
        self, docs: DataFrame, min_score: float, languages: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows, unchanged, that are classified as one of ``languages`` with at least ``min_score``."""
        temp_col = unique_column_name(docs, "prediction")
        language = F.col(temp_col)["lang_pred"]
        is_allowed = (
            language != UNDETERMINED
            if languages is None
            else language.isin(list(languages))
        )
        return (
            self.with_prediction(docs, temp_col)
            .filter(is_allowed & (F.col(temp_col)["score"] >= min_score))
            .drop(temp_col)
        )

    def _with_judgement(self, docs: DataFrame, output_col: str) -> DataFrame:
        def predict(block_id: int) -> Column:
            return column_function(self.block(block_id).judge, _PREDICTION_SCHEMA)(
                "text"
            )

        if self.n_blocks <= 1:
            return docs.withColumn(output_col, predict(0))
        join_key = unique_column_name(docs, f"{output_col}_digest")
        keyed = docs.withColumn(join_key, F.sha2(F.coalesce("text", F.lit("")), 256))
        with working_tables(docs.sparkSession, "judgements") as materialize:
            per_block = [
                materialize(keyed.select(join_key, predict(i).alias("own")).distinct())
                for i in range(self.n_blocks)
            ]
            ranked = F.sort_array(
                F.collect_list(
                    F.when(
                        F.col("own").isNotNull(), F.struct(-F.col("own.best"), "own")
                    )
                )
            )
            first, second = (F.get(ranked, i)["own"] for i in (0, 1))
            merged = first.withField(
                "runner_up", F.greatest(first["runner_up"], second["best"])
            )
            by_text = materialize_table(
                reduce(DataFrame.union, per_block)
                .groupBy(join_key)
                .agg(merged.alias(output_col)),
                "judgements",
            )
        return lookup_join(keyed, by_text, [join_key]).select(
            *map(column, docs.columns), output_col
        )


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    examples_per_class: int = 1000,
    cost: float = 10.0,
) -> LanguageIdentifier:
    """Fit a model on the ``text`` and ``lang`` of the labelled documents that contain at least one letter.

    Each classifier is fitted within one task, on at most ``examples_per_class`` full documents for each of its two
    classes. That limit is split evenly across a class's families and their languages, so every label is learned and
    training time is linear in the number of labels. Documents are sampled by a hash of their id, so the model doesn't
    depend on partitioning. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    labelled = deduplicate_by_key(
        docs.select("doc_id", "text", F.col("lang").cast("string"))
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & has_letter())
    family = F.coalesce(
        *(
            F.when(F.col("lang").isin(codes.split()), name)
            for name, codes in families.items()
        ),
        "lang",
    )
    with working_tables(docs.sparkSession, "languages") as materialize:
        labels = materialize(
            labelled.groupBy("lang").count().withColumn("family", family)
        )
        sample = materialize(_sample_per_language(labelled, labels, examples_per_class))
        classifiers = _fit_family_classifiers(sample, examples_per_class, cost).union(
            _fit_pairwise_classifiers(sample, labels, cost)
        )
        return LanguageIdentifier(materialize_table(classifiers, "language-machines"))


def _sample_per_language(
    labelled: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents per language. ``place`` numbers a family's rows, round-robin by language."""
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter with slight oversampling, so the window never shuffles all of a large language into one partition.
    with_counts = labelled.join(
        broadcast_if_small(labels, estimate_effective_rows(labels)), "lang"
    )
    candidates = with_counts.filter(
        hash_fraction <= (1.2 * limit + 50) / F.col("count")
    )
    rank_in_language = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, "doc_id")
    )
    rank_in_family = F.row_number().over(
        Window.partitionBy("family").orderBy("draw", "lang")
    )
    sampled = candidates.withColumn("draw", rank_in_language).filter(
        F.col("draw") <= limit
    )
    return sampled.select("family", "lang", rank_in_family.alias("place"), "text")


def _fit_family_classifiers(sample: DataFrame, limit: int, cost: float) -> DataFrame:
    """Fit one-vs-rest classifiers. Small families share a task, and all tasks get the same bounded pool of negatives."""
    positives = sample.filter(F.col("place") <= limit)
    numbered = add_global_row_number(
        positives.groupBy("family").count(), "count", "family"
    )
    n_families, n_examples = numbered.agg(F.count("*"), F.sum("count")).first()
    n_batches = max(
        math.ceil(n_families / _CLASSIFIER_BATCH_SIZE),
        math.ceil((n_examples or 1) / limit),
    )
    negative_keys = (
        positives.select("family", "place")
        .orderBy("place", F.xxhash64("family"))
        .limit(2 * limit)
    )
    negatives = filter_by_keys(positives, negative_keys).withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1)))
    )
    batched = positives.join(
        numbered.select("family", (F.col("position") % n_batches).alias("batch")),
        "family",
    )
    examples = batched.withColumn("is_own", F.lit(True)).unionByName(
        negatives.withColumn("is_own", F.lit(False))
    )

    def fit(rows: pa.Table) -> pa.Table:
        features, (families, languages, is_positive) = _sort_examples(
            rows, "family", "lang", "is_own"
        )
        classifiers = []
        for family in np.unique(families[is_positive]):
            pos_idx, neg_idx = (
                np.flatnonzero(is_positive & (families == family)),
                np.flatnonzero(~is_positive & (families != family))[:limit],
            )
            targets = np.repeat([1, -1], [len(pos_idx), len(neg_idx)])
            weights = fit_svm(
                [features[i] for i in (*pos_idx, *neg_idx)], targets, cost
            )
            classifiers.append((family, languages[pos_idx[0]], None, weights.tobytes()))
        return make_table_factory(CLASSIFIER_SCHEMA)(
            *map(list, zip(*classifiers, strict=True))
        )

    return group_round_robin(
        _with_profiles(examples), "batch", F.col("batch"), n_batches
    ).applyInArrow(fit, CLASSIFIER_SCHEMA)


def _fit_pairwise_classifiers(
    sample: DataFrame, labels: DataFrame, cost: float
) -> DataFrame:
    """Fit one-vs-one classifiers. Only configured families have multiple languages, which bounds the number of pairs."""
    paired = sample.join(
        labels.selectExpr("family", "lang AS opponent"), "family"
    ).filter("lang != opponent")
    pair_cols = {
        "language": F.least("lang", "opponent"),
        "rival": F.greatest("lang", "opponent"),
    }

    def fit(rows: pa.Table) -> pa.Table:
        features, (example_langs, positive_langs) = _sort_examples(
            rows, "lang", "language"
        )
        weights = fit_svm(
            features, np.where(example_langs == positive_langs, 1, -1), cost
        )
        return make_table_factory(CLASSIFIER_SCHEMA)(
            *(rows[name][:1] for name in CLASSIFIER_SCHEMA.names[:-1]),
            [weights.tobytes()],
        )

    return (
        _with_profiles(paired.withColumns(pair_cols))
        .groupBy(*pair_cols)
        .applyInArrow(fit, CLASSIFIER_SCHEMA)
    )


def _with_profiles(examples: DataFrame) -> DataFrame:
    """Replace ``text`` with a fixed-size n-gram ``profile``, so that task memory doesn't depend on text length."""

    def featurize(rows: Iterable[tuple]) -> Iterator[tuple]:
        return ((*fields, ngram_profile(text).tobytes()) for *fields, text in rows)

    metadata = examples.drop("text")
    schema = record(*metadata.schema, profile=BINARY)
    return map_rows(
        examples.select(*metadata.columns, "text"), featurize, schema, batch_size=128
    )


def _sort_examples(
    rows: pa.Table, *columns: str
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return zero-copy views of the profiles and the requested columns, in an order independent of the shuffle."""
    order = pc.sort_indices(
        rows, [("place", "ascending"), ("family", "ascending")]
    ).to_numpy()
    features = [
        np.frombuffer(rows["profile"][i].as_buffer(), np.float32) for i in order
    ]
    return features, [rows[name].take(order).to_numpy() for name in columns]
