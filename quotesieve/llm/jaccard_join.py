"""Exact self-join on the Jaccard similarity of word shingles (Xiao, Wang, Lin and Yu, 2008).

When all sets are sorted in the same order, rarest shingle first, two similar sets must share a shingle in their short
prefixes. Sets are joined on prefix shingles, candidate pairs are pruned by length, positional and suffix filters, and
each remaining pair is verified with one intersection. Shingles are compared as 64-bit hashes, and thresholds use
integer arithmetic.

The suffix filter computes a lower bound on the Hamming distance of two suffixes. It uses a fixed-size signature
(Sandes, Teodoro and Melo, 2020), so it runs inside the join, before a pair is shuffled or either set is fetched.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotesieve.llm.corpus import select_texts, exclude_documents
from quotesieve.llm.shingles import ranked_shingle_sets
from quotesieve.llm.steps import Materializer, materialize_table, working_tables
from quotesieve.llm.tasks import make_table_factory
from quotesieve.operators.graphs import find_connected_components
from quotesieve.operators.joins import lookup_join, tiled_join
from quotesieve.schemas import INT, LONG, record

_SIGNATURE_WORDS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGNED_POSTINGS_SCHEMA = record(
    set_id=LONG,
    size=LONG,
    own_group=LONG,
    shingle=LONG,
    left=INT,
    signature=ArrayType(LONG),
)
_SET_BATCH_SIZE = 256


class SimilarPairs(NamedTuple):
    """``members`` holds ``(doc_id, n_shingles, set_id)``, where ``set_id`` is the smallest id with the same shingles.
    ``pairs`` holds ``(left_id, right_id, similarity)`` between set ids, with ``left_id < right_id``.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per document, using the smallest id in its connected component.

    Two documents are connected if their ``width``-word shingle sets have a Jaccard similarity of at least
    ``min_percent``. The groups are exact, but large ones are not expanded into all pairs: each set is first compared
    with one leader per prefix shingle, which connects most of a group, and then with all candidates that are still in
    a different component.

    A text with fewer than ``width`` words forms one shingle. A text that is null or has no words has no shingles and
    forms a singleton group. Long texts are not truncated. Rows with a null id are dropped, rows are deduplicated by
    id, other columns are ignored, and empty input returns no rows.
    """
    with working_tables(docs.sparkSession, "jaccard-join") as materialize:
        join = _PrefixJoin(docs, width, min_percent, materialize)
        leader_pairs = materialize(join.pairs_with_leaders())
        initial_roots = find_connected_components(
            join.verify(leader_pairs), materialize
        )
        remaining_pairs = join.pairs_across(initial_roots).join(
            leader_pairs, ["a", "b"], "left_anti"
        )
        roots = find_connected_components(
            join.verify(remaining_pairs).select("a", "b").union(initial_roots),
            materialize,
        )
        members = lookup_join(
            join.members, roots.withColumnRenamed("node", "set_id"), ["set_id"]
        )
        groups = members.select(
            "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("component_id")
        )
        return materialize_table(groups, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns."""
    return exclude_documents(
        docs, near_duplicate_groups(docs, **options).filter("doc_id != component_id")
    )


def similar_pairs(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, for callers that need more than the groups. The output can be
    quadratic in group size. Similarity and edge cases are handled as in :func:`near_duplicate_groups`.
    """
    with working_tables(docs.sparkSession, "jaccard-join") as materialize:
        join = _PrefixJoin(docs, width, min_percent, materialize)
        matches = join.verify(join.pairs_across(None))
        pairs = matches.selectExpr(
            "least(a, b) AS left_id", "greatest(a, b) AS right_id", "similarity"
        )
        return SimilarPairs(
            materialize_table(join.members, "equal-sets"),
            materialize_table(pairs, "similar-pairs"),
        )


class _PrefixJoin:
    """Candidate generation and verification for a prefix-filter join over one corpus.

    A posting ``(size, set_id, left)`` represents one prefix shingle of a set, where ``left`` is the length of the
    suffix starting at that shingle. A candidate is a pair ``(a, b)``, with the smaller set as ``a``. The filters assume
    that the join shingle is the pair's first common shingle, which holds for at least one of its joined rows.
    """

    def __init__(
        self, docs: DataFrame, width: int, min_percent: int, materialize: Materializer
    ):
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "width must be positive, and min_percent between 1 and 100"
            )
        self._percent = min_percent
        self._store = materialize
        sets = materialize(ranked_shingle_sets(select_texts(docs), width, min_percent))
        hashed_sets = sets.filter("digest IS NOT NULL")
        canonical_ids = hashed_sets.groupBy("digest").agg(
            F.min("doc_id").alias("set_id")
        )
        members = lookup_join(hashed_sets, canonical_ids, ["digest"], "inner").select(
            "doc_id", "size", "set_id"
        )
        members = members.union(
            sets.filter("digest IS NULL").select("doc_id", "size", "doc_id")
        )
        self.members = materialize(members.withColumnRenamed("size", "n_shingles"))
        joinable = sets.filter(F.size("shared") > 0).drop("digest")
        self._sets = materialize(
            exclude_documents(joinable, self.members.filter("doc_id != set_id")).toDF(
                "set_id", "size", "shared"
            )
        )

    def _postings(self, sets: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return ``(shingle, posting)`` for each shingle whose suffix is long enough to reach the threshold."""
        n_shared = F.size("shared")
        min_overlap = F.expr(f"({self._percent} * size + 99) div 100")
        prefix = F.posexplode(
            F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
        ).alias("position", "shingle")
        exploded = sets.select("*", n_shared.alias("n_shared"), prefix)
        posting = F.struct(
            "size", "set_id", (F.col("n_shared") - F.col("position")).alias("left")
        )
        return exploded.select("shingle", posting.alias("posting"), *extra_cols)

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return (100 + self._percent) * overlap.cast("long") >= self._percent * (
            size + other_size
        )

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Return the distinct pairs from ``(posting, other)`` rows that pass the length and positional filters."""
        pairs = joined.select(
            F.least("posting", "other").alias("x"),
            F.greatest("posting", "other").alias("y"),
        )
        length_filter = 100 * F.col("x.size") >= self._percent * F.col("y.size")
        positional_filter = self._enough(
            F.least("x.left", "y.left"), F.col("x.size"), F.col("y.size")
        )
        return (
            pairs.filter(length_filter & positional_filter)
            .selectExpr("x.set_id AS a", "y.set_id AS b")
            .distinct()
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Return candidate pairs between each set and the leaders of its prefix shingles.

        A shingle's leader is the set in which it has the earliest relative position. That set has the smallest
        fraction of rarer shingles, so it is likely the original.
        """
        postings = self._postings(self._sets)
        suffix_fraction = F.col("posting.left") / F.col("posting.size")
        leaders = postings.groupBy("shingle").agg(
            F.max(F.struct(suffix_fraction, "posting"))["posting"].alias("other")
        )
        return self._candidates(
            lookup_join(postings, leaders, ["shingle"], "inner").filter(
                "posting != other"
            )
        )

    def pairs_across(self, roots: DataFrame | None) -> DataFrame:
        """Return all candidate pairs whose sets are not already in the same group in ``roots`` ``(node, root)``.

        When several sets in a group share a shingle, a probe is joined to the group first and only then to its members.
        This avoids generating pairs within a group, and prunes a whole group if its best member would fail the
        positional filter. Tiled joins spread the pairs of a frequent shingle across tasks.
        """
        probes = self._store(self._contested_postings(roots))
        # The smaller set of a pair can use a shorter prefix, because the other set is at least as large.
        size = F.col("posting.size")
        suffix_len = F.col("posting.left")
        is_cross_group = F.col("own_group") != F.col("group")
        index = probes.filter(self._enough(suffix_len, size, size)).toDF(
            "shingle", "other", "group", "other_signature"
        )
        bounds = F.min("other.size").alias("least_size"), F.max("other.left").alias(
            "most_left"
        )
        groups = index.groupBy("shingle", "group").agg(
            F.count("*").alias("n_sets"), *bounds
        )
        multi_set_groups = self._store(groups.filter("n_sets > 1"))
        min_size = F.col("least_size")
        group_filter = (
            is_cross_group
            & (min_size <= size)
            & self._enough(F.least(suffix_len, "most_left"), size, min_size)
        )
        group_probes = self._store(
            tiled_join(probes, multi_set_groups, ["shingle"])
            .filter(group_filter)
            .select(*probes.columns, "group")
        )
        singletons = self._store(
            index.join(multi_set_groups, ["shingle", "group"], "left_anti")
        )
        joined = tiled_join(probes, singletons, ["shingle"]).unionByName(
            tiled_join(group_probes, index, ["shingle", "group"])
        )

        hamming_sql = " + ".join(
            f"bit_count(signature[{i}] ^ other_signature[{i}])"
            for i in range(_SIGNATURE_WORDS)
        )
        max_overlap = F.expr(f"(posting.left + other.left - ({hamming_sql})) div 2")
        suffix_filter = self._enough(max_overlap, size, F.col("other.size"))
        return self._candidates(
            joined.filter(
                is_cross_group & (F.col("other") < F.col("posting")) & suffix_filter
            )
        )

    def _contested_postings(self, roots: DataFrame | None) -> DataFrame:
        """Return ``(shingle, posting, own_group, signature)`` for prefix shingles that occur in multiple groups."""
        sets = self._sets.withColumn("root", F.col("set_id"))
        if roots is not None:
            sets = self._sets.join(
                roots.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
        postings = self._postings(sets, F.coalesce("root", "set_id").alias("own_group"))
        shingles = postings.groupBy("shingle").agg(
            (F.min("own_group") != F.max("own_group")).alias("is_contested")
        )
        cross_group = lookup_join(
            postings, shingles.filter("is_contested"), ["shingle"], "inner"
        )
        by_set = cross_group.groupBy("posting.set_id", "own_group").agg(
            F.collect_list("posting.left").alias("lefts")
        )
        with_signatures = by_set.join(self._sets, "set_id").mapInArrow(
            _build_signed_postings, _SIGNED_POSTINGS_SCHEMA
        )
        return with_signatures.select(
            "shingle",
            F.struct("size", "set_id", "left").alias("posting"),
            "own_group",
            "signature",
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return ``(a, b, similarity)`` for the candidates that meet the threshold."""
        for side in "ab":
            candidates = candidates.join(
                self._sets.toDF(side, f"size_{side}", f"shared_{side}"), side
            )
        # Spark can't push the filter below a generator, so exploding avoids computing the intersection twice.
        intersection = F.array_intersect("shared_a", "shared_b")
        with_overlap = candidates.withColumn(
            "overlap", F.explode(F.array(F.size(intersection)))
        )
        overlap, size_a, size_b = map(F.col, ("overlap", "size_a", "size_b"))
        matches = with_overlap.filter(self._enough(overlap, size_a, size_b))
        return matches.select(
            "a", "b", (overlap / (size_a + size_b - overlap)).alias("similarity")
        )


def suffix_signatures(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a bitmap signature for each suffix length in the ascending ``lengths``. Each shingle toggles one bit.

    A shingle shared by two suffixes toggles the same bit in both, so the Hamming distance between their signatures is
    a lower bound on the number of shingles in which they differ.
    """
    hashes = shingles[::-1][: lengths[-1]].astype(np.uint64) * _HASH_MULTIPLIER
    words, bits = np.divmod(
        ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 32) % (64 * _SIGNATURE_WORDS), 64
    )
    xor_masks = np.zeros((len(lengths), _SIGNATURE_WORDS), np.uint64)
    np.bitwise_xor.at(
        xor_masks,
        (np.searchsorted(lengths, np.arange(len(hashes)), "right"), words),
        np.uint64(1) << bits,
    )
    return np.bitwise_xor.accumulate(xor_masks)


def _build_signed_postings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_postings(row: pa.StructScalar) -> tuple[np.ndarray, ...]:
        shingles = row["shared"].values.to_numpy()
        suffix_lens = np.sort(row["lefts"].values.to_numpy())
        repeated = (
            np.full(len(suffix_lens), row[name].as_py())
            for name in ("set_id", "size", "own_group")
        )
        return (
            *repeated,
            shingles[-suffix_lens],
            suffix_lens,
            suffix_signatures(shingles, suffix_lens).view(np.int64),
        )

    for sets in (
        batch.slice(i, _SET_BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), _SET_BATCH_SIZE)
    ):
        *columns, words = map(
            np.concatenate,
            zip(*map(build_postings, sets.to_struct_array()), strict=True),
        )
        signatures = pa.ListArray.from_arrays(
            np.arange(len(words) + 1) * _SIGNATURE_WORDS, words.ravel()
        )
        yield from make_table_factory(_SIGNED_POSTINGS_SCHEMA)(
            *columns, signatures
        ).to_batches()
