"""Exact top-k BM25 search using the Best Position Algorithm.

The inverted index is partitioned by document: each block of a few megabytes of text is indexed by the task that reads
it. This needs no shuffle and avoids skew, since even the most frequent term has just one short posting list per block.
A search task merges its blocks into shards, sorts the query terms' posting lists by impact, and searches the shards in
sequence, carrying each query's top k forward so that later shards terminate earlier. Only the top hits are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotesieve.functions.tasks import map_rows
from quotesieve.llm.arrays import (
    Ragged,
    is_run_start,
    compress,
    decompress,
    concat_ranges,
)
from quotesieve.llm.best_positions import ImpactLists, Ranking
from quotesieve.llm.corpus import BLOCK_BYTES, iter_blocks, column, select_texts
from quotesieve.llm.ranking import top_k_per_query
from quotesieve.llm.steps import materialize_table, working_tables
from quotesieve.llm.tasks import sent_to_tasks, make_table_factory
from quotesieve.llm.words import WORD_TRANSLATION_TABLE, split_words
from quotesieve.operators.joins import bloom_join, lookup_join
from quotesieve.schemas import BINARY, INT, LONG, record

# One row per block: the number of documents with at least one term, the total term count, the distinct terms with
# their document frequencies, and the compressed document ids, document lengths and posting lists.
INDEX_SCHEMA = record(
    n_documents=LONG,
    n_terms=LONG,
    terms=ArrayType(BINARY),
    frequencies=ArrayType(INT),
    postings=BINARY,
)
_HITS_SCHEMA = record(query_id=LONG, doc_id=LONG, score=LONG)
# By default, Parquet would buffer a hundred blocks in memory before its first size check.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Estimated memory overhead per query term, in addition to the term's own bytes.
_TERM_BYTES = 32


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores don't depend on summation order. Defaults to k1 = 2 and b = 0.5.

    For N documents with L terms in total, a term with document frequency df has the weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms has the norm ``m = 100 - b + (b * n * N) // L``.
    A term with frequency tf in that document adds ``weight * (10**9 * tf // (1000 * tf + k1 * m))`` to its score.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        return F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * doc_freq + 1)))

    def norms(self, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
        # Use Python integers, since the product may overflow 64 bits.
        relative_lengths = [
            self.b_percent * length * n_documents // n_terms
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(relative_lengths, np.int64)

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


BM25 = Bm25()


def build_lexical_index(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Build and materialize an inverted index of the full texts, tokenized as in :func:`split_words`.

    The index stores counts rather than scores, so indexes of corpora with disjoint ids can be combined with a union.

    Null and empty texts have no terms and never match. A long text forms one block and needs thirty times its size in
    memory. Rows with a null id are dropped, rows are deduplicated by id keeping the maximum text, other columns are
    ignored, and empty input returns an empty index.
    """

    def index_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield from _build_block_index(block).to_batches()

    return materialize_table(
        select_texts(docs).mapInArrow(index_blocks, INDEX_SCHEMA),
        "lexical-index",
        **_SMALL_ROW_GROUPS,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 50,
    query_id: str = "query_id",
    scoring: Bm25 = BM25,
    shard_postings: int = 1 << 20,
    query_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``(query_id, rank, doc_id, score)`` for each query's top ``k`` documents with a positive score.

    Ranks start at 1, and ties are broken by ascending ``doc_id``. A query has an integer id and a ``text``, in which
    repeated terms count once. A query with no id, no text or no indexed term returns no rows. Queries are deduplicated
    by id, keeping the maximum text. Other columns are ignored, and an empty query table or index returns no rows.

    Queries are sent to the tasks in blocks of about ``query_block_bytes``, and the index is scanned once per block.
    A task holds about ``shard_postings`` postings in memory at a time. Neither setting affects the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1: {k}")
    spark = index.sparkSession
    n_blocks, n_documents, n_terms = index.agg(
        F.count("*"), F.sum("n_documents"), F.sum("n_terms")
    ).first()
    with working_tables(spark, "lexical-search") as materialize:
        query_texts = select_texts(
            queries.select(column(query_id).alias("doc_id"), "text")
        )
        terms = materialize(
            map_rows(query_texts, _distinct_terms, record(query_id=LONG, term=BINARY))
        )
        weight = scoring.weight(F.sum("frequency"), n_documents or 0).alias("weight")
        weights = (
            _document_frequencies(index, terms)
            .groupBy("term")
            .agg(weight)
            .filter("weight > 0")
        )
        weighted_terms = materialize(lookup_join(terms, weights, ["term"], "inner"))

        # A task also holds k ids and scores for each query.
        total_bytes = F.sum(F.length("term") + _TERM_BYTES) + 16 * k * F.count_distinct(
            "query_id"
        )
        n_query_blocks = math.ceil(
            (weighted_terms.agg(total_bytes).first()[0] or 1) / query_block_bytes
        )
        results = []
        for block_id in range(n_query_blocks):
            block = weighted_terms.filter(
                F.pmod(F.xxhash64("query_id"), n_query_blocks) == block_id
            ).toArrow()
            with sent_to_tasks(
                spark, _QueryBlock.of(block, scoring, n_documents, n_terms)
            ) as fetch:
                hits = index.mapInArrow(
                    partial(_search_partition, fetch, k, shard_postings), _HITS_SCHEMA
                )
                results.append(
                    materialize(
                        top_k_per_query(hits, "query_id", "doc_id", k, n_blocks)
                    )
                )
        return materialize_table(
            reduce(DataFrame.union, results), "search-results"
        ).withColumnRenamed("query_id", query_id)


def _build_block_index(block: pa.Table) -> pa.Table:
    """Index a block of documents as a single row, or return an empty table if the block has no terms."""
    texts = Ragged.from_arrow(block["text"])
    data = np.frombuffer(
        texts.values.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8
    )
    tokens = pc.ascii_split_whitespace(
        Ragged(data, texts.offsets).to_arrow().view(pa.string())
    )
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    token_docs = pc.list_parent_indices(tokens).to_numpy()
    # Leading or trailing whitespace produces empty tokens.
    is_term = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    codes = codes[is_term]
    token_docs = token_docs[is_term]
    if not len(codes):
        return make_table_factory(INDEX_SCHEMA)()

    occurrences = np.sort(codes.astype(np.int64) * len(block) + token_docs)
    run_starts = np.flatnonzero(is_run_start(occurrences))
    (terms, docs), term_freqs = np.divmod(occurrences[run_starts], len(block)), np.diff(
        run_starts, append=len(occurrences)
    )
    lengths = np.bincount(token_docs, minlength=len(block))
    doc_freqs = np.bincount(terms)
    term_ids = np.flatnonzero(doc_freqs)
    postings = compress(
        [
            block["doc_id"].to_numpy(),
            lengths,
            docs.astype(np.int32),
            term_freqs.astype(np.int32),
        ]
    )
    term_arrays = (
        encoded.dictionary.take(term_ids),
        pa.array(doc_freqs[term_ids], pa.int32()),
    )
    list_columns = [
        pa.ListArray.from_arrays([0, len(term_ids)], values) for values in term_arrays
    ]
    return make_table_factory(INDEX_SCHEMA)(
        [np.count_nonzero(lengths)], [len(codes)], *list_columns, [postings]
    )


def _distinct_terms(queries: Iterable[tuple[int, str]]) -> Iterator[tuple[int, bytes]]:
    return (
        (query_id, term)
        for query_id, text in queries
        for term in sorted(set(split_words(text.encode())))
    )


def _document_frequencies(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return per-block document frequencies for each query ``term``, plus a few Bloom filter false positives."""
    entries = index.select(F.posexplode("terms").alias("place", "term"), "frequencies")
    doc_freqs = entries.select(
        "term", F.get("frequencies", F.col("place")).alias("frequency")
    )
    return bloom_join(doc_freqs, query_terms.select("term"))


class _QueryBlock(NamedTuple):
    """Queries encoded as arrays of indices into a shared ``vocabulary``, with the parameters needed to score them."""

    ids: np.ndarray
    terms: list[np.ndarray]
    vocabulary: pa.BinaryArray
    weights: np.ndarray
    scoring: Bm25
    corpus_size: tuple[int, int]

    @classmethod
    def of(
        cls, weighted_terms: pa.Table, scoring: Bm25, *corpus_size: int
    ) -> "_QueryBlock":
        weighted_terms = weighted_terms.sort_by("query_id")
        encoded = weighted_terms["term"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        weights = np.zeros(len(encoded.dictionary), np.int64)
        weights[codes] = weighted_terms["weight"].to_numpy()
        ids, offsets = np.unique(
            weighted_terms["query_id"].to_numpy(), return_index=True
        )
        return cls(
            ids,
            np.split(codes, offsets)[1:],
            encoded.dictionary,
            weights,
            scoring,
            corpus_size,
        )

    def postings(self, block: pa.StructScalar) -> list[np.ndarray]:
        """Return a block's document ids, and the term, document index and impact of each posting for a query term."""
        doc_ids, lengths, docs, term_freqs = decompress(block["postings"].as_buffer())
        codes = (
            pc.index_in(block["terms"].values, self.vocabulary).fill_null(-1).to_numpy()
        )
        sizes = block["frequencies"].values.to_numpy()
        is_query_term = codes >= 0
        starts = np.cumsum(sizes) - sizes
        indices = concat_ranges(starts[is_query_term], sizes[is_query_term])
        terms = np.repeat(codes[is_query_term], sizes[is_query_term])
        norms = self.scoring.norms(lengths, *self.corpus_size)[docs[indices]]
        impacts = self.weights[terms] * self.scoring.saturation(
            term_freqs[indices].astype(np.int64), norms
        )
        return [doc_ids, terms, docs[indices], impacts]

    def shards(
        self, batches: Iterable[pa.RecordBatch], n_postings: int
    ) -> Iterator[ImpactLists]:
        """Merge a task's blocks into shards, yielding each once its postings plus documents reach ``n_postings``."""
        parts, n_docs, size = [], 0, 0
        for block in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids, terms, docs, impacts = self.postings(block)
            parts.append((doc_ids, terms, docs + n_docs, impacts))
            n_docs = n_docs + len(doc_ids)
            size = size + len(doc_ids) + len(docs)
            if size >= n_postings:
                yield self._joined(parts)
                parts, n_docs, size = [], 0, 0
        if parts:
            yield self._joined(parts)

    def _joined(self, parts: list[tuple]) -> ImpactLists:
        return ImpactLists(
            *map(np.concatenate, zip(*parts, strict=True)), len(self.vocabulary)
        )


def _search_partition(
    fetch: Callable[[], _QueryBlock],
    k: int,
    n_postings: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    queries = fetch()
    rankings = [Ranking()] * len(queries.ids)
    for shard in queries.shards(batches, n_postings):
        rankings = [
            shard.search(terms, k, ranking)
            for terms, ranking in zip(queries.terms, rankings, strict=True)
        ]
    if rankings:
        query_ids = np.repeat(
            queries.ids, [len(ranking.scores) for ranking in rankings]
        )
        yield from make_table_factory(_HITS_SCHEMA)(
            query_ids, *map(np.concatenate, zip(*rankings, strict=True))
        ).to_batches()
