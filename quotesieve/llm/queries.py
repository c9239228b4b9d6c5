"""Predefined reports that run each operator with production settings on the tables in a data directory.

Large outputs such as token ids and texts are reported as digests so that runs can be compared. Tokenizer files are
loaded from ``tokenizer_dir``, falling back to the directory given by ``TOKENIZER_DIR``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.llm.chunk_tables import count_tokens, encode_pieces
from quotesieve.llm.corpus import deduplicate_by_key, select_texts
from quotesieve.llm.exact_dedup import exact_copies
from quotesieve.llm.jaccard_join import near_duplicate_groups
from quotesieve.llm.language_id import fit_language_identifier
from quotesieve.llm.lexical_search import build_lexical_index, search
from quotesieve.llm.line_dedup import repeated_line_blocks
from quotesieve.llm.neighbours import build_index, nearest_neighbours
from quotesieve.llm.packing import pack_documents
from quotesieve.llm.resampling import importance_ranks
from quotesieve.llm.spans import bytes_outside_spans, with_spans
from quotesieve.llm.substring_dedup import repeated_spans
from quotesieve.llm.token_store import TokenStore
from quotesieve.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from quotesieve.llm.vocabularies import tokenizer_path
from quotesieve.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = deduplicate_by_key(
        _read_documents(spark, data_dir).select(
            "doc_id", "text", "lang", is_held_out.alias("held_out")
        )
    )
    predictions = fit_language_identifier(docs.filter("NOT held_out")).with_prediction(
        docs, "found"
    )
    return predictions.select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.family"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back and report each document's offset, token count and checksum."""
    docs = _read_documents(spark, data_dir)
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    store = TokenStore.write(
        docs, new_scratch_path(spark, "token-store"), tokenizer_file, END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 200-byte substrings that occur more than once in the corpus."""
    docs = _read_documents(spark, data_dir)
    return _removal_report(docs, repeated_spans(docs))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing line blocks that also occur in an earlier document."""
    docs = _read_documents(spark, data_dir)
    return _removal_report(docs, repeated_line_blocks(docs))


def _removal_report(docs: DataFrame, spans: DataFrame) -> DataFrame:
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_spans(select_texts(docs), spans).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256(bytes_outside_spans(F.col("text"), F.col("spans"))).alias(
            "kept_sha256"
        ),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and report digests of the token ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        _read_documents(spark, data_dir), model_path, and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        _sha256("ids").alias("ids_sha256"),
        _sha256("text").alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4096-token sequences and report the position of each piece."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after normalizing the whitespace between words."""
    return exact_copies(
        _read_documents(spark, data_dir), digest=_sha256
    ).withColumnRenamed("digest", "text_sha256")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def similar_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20, **options
) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        **options,
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Classify each URL in ``pages`` as allowed or blocked using ``rules``, falling back to the character models."""
    return classify_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each ``benchmark`` item, to detect possible contamination."""
    return search(
        build_lexical_index(_read_documents(spark, data_dir)),
        _read_benchmark(spark, data_dir),
        query_id="item_id",
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the ``benchmark`` texts, and its rank if in the 5% sample."""
    return importance_ranks(
        _read_documents(spark, data_dir), _read_benchmark(spark, data_dir)
    )
