"""Compute token ids or token counts by tokenizing a corpus's distinct chunks and joining the results back."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.tasks import column_function
from quotesieve.llm.arrays import Ragged, hash_values, invert_permutation
from quotesieve.llm.corpus import plan_blocks, select_texts
from quotesieve.llm.dictionary_join import EncodedBlock, dictionary_join, merge_equal
from quotesieve.llm.vocabularies import (
    TOKEN_DTYPE,
    PieceSegmenter,
    Segmenter,
    Vocabulary,
)
from quotesieve.schemas import BINARY, LONG, STRING, record

# Words repeat, so larger blocks shuffle fewer dictionary entries per byte of input.
_BLOCK_BYTES = 8 << 20
_ENCODED_SCHEMA = record(doc_id=LONG, n_tokens=LONG, ids=BINARY)


def _argsort_by_frequency(freq_bins: np.ndarray) -> np.ndarray:
    return np.argsort(-freq_bins, kind="stable")


def _encode_block(
    segmenter: Segmenter, block: pa.Table
) -> tuple[np.ndarray, Ragged, np.ndarray, Ragged]:
    """Dictionary-encode a block into chunk hashes, distinct chunks, log2 frequency bins and a row of codes per text.

    Code ``c`` refers to the chunk at ``_argsort_by_frequency(freq_bins)[c]``, so most codes are small and compress
    well.
    """
    chunks, indices = segmenter.cut(block["text"])
    hashes = hash_values(chunks)
    hash_order = np.argsort(hashes)
    freq_bins = np.log2(
        np.bincount(indices.values, minlength=len(chunks))[hash_order]
    ).astype(np.int8)
    codes = invert_permutation(hash_order[_argsort_by_frequency(freq_bins)]).astype(
        np.uint32
    )[indices.values]
    return (
        hashes[hash_order],
        Ragged.from_arrow(chunks.take(hash_order)),
        freq_bins,
        Ragged(codes, indices.offsets),
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = True,
    add_end: bool = True,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each text into ``(doc_id, n_tokens, ids)``, matching the ``sentencepiece`` library without sampling.

    If no piece in the model spans a word boundary marker, each distinct word in the corpus is segmented once and its
    ids are joined back to every occurrence. Otherwise, the same is done for whole texts. ``and_decode`` adds the
    ``text`` column of :func:`decode_pieces` in the same step, which avoids a second Python worker.

    Null or empty texts produce only the BOS and EOS ids. Long texts are encoded in full. Rows with a null id are
    dropped, rows are deduplicated by id, extra columns are ignored, and empty input produces no rows.
    """
    vocabulary = Vocabulary(docs.sparkSession, model_path)
    model = vocabulary.load()
    if not isinstance(model, PieceSegmenter):
        raise ValueError(f"not a SentencePiece model: {model_path}")
    id_type = model.id_type
    prefix = [model.library.bos_id()] * add_begin
    suffix = [model.library.eos_id()] * add_end
    if -1 in prefix + suffix:
        raise ValueError(f"the model has no begin or end id: {model_path}")

    def encode(block: pa.Table) -> EncodedBlock:
        hashes, chunks, freq_bins, codes = _encode_block(vocabulary.load(), block)
        return EncodedBlock(
            hashes,
            chunks,
            [block["doc_id"].to_numpy(), freq_bins, codes.values, codes.offsets],
        )

    def segment(chunks: pa.BinaryArray, _: int) -> Ragged:
        distinct = chunks.dictionary_encode()
        return vocabulary.load().segment(distinct.dictionary).take(distinct.indices)

    def assemble_ids(arrays: list[np.ndarray], chunk_ids: pa.BinaryArray) -> tuple:
        doc_ids, freq_bins, codes, bounds = arrays
        ids = Ragged.from_arrow(
            chunk_ids.take(_argsort_by_frequency(freq_bins)).take(codes), id_type
        )
        ids = Ragged(ids.values.astype(TOKEN_DTYPE), ids.offsets[bounds]).framed(
            prefix, suffix
        )
        columns = doc_ids, ids.sizes, ids.to_arrow()
        return (
            (*columns, [_decode_ids(vocabulary, row.as_py()) for row in columns[-1]])
            if and_decode
            else columns
        )

    texts = select_texts(docs)
    schema = record(*_ENCODED_SCHEMA, text=STRING) if and_decode else _ENCODED_SCHEMA
    return dictionary_join(
        texts,
        plan_blocks(texts, _BLOCK_BYTES),
        encode,
        merge_equal,
        segment,
        assemble_ids,
        schema,
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids`` with SentencePiece. Null ``ids`` produce null text."""
    vocabulary = Vocabulary(encoded_df.sparkSession, model_path)
    return encoded_df.withColumn(
        "text", column_function(partial(_decode_ids, vocabulary), STRING)(F.col("ids"))
    )


def _decode_ids(vocabulary: Vocabulary, ids: bytes | None) -> str | None:
    if not ids:
        return None if ids is None else ""
    return vocabulary.load().library.decode(np.frombuffer(ids, TOKEN_DTYPE).tolist())


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)``: each text's UTF-8 size and token count, excluding BOS and EOS ids.

    Each distinct pre-token in the corpus is tokenized once. Its token count is joined to its per-document frequencies
    and summed, so a document's token ids are never materialized. Special tokens in the text follow the tokenizer
    library's default handling, and no truncation or padding is applied.

    Null or empty texts have zero tokens. Long texts are counted in full. Rows with a null id are dropped, rows are
    deduplicated by id, extra columns are ignored, and empty input produces no rows.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)

    def encode(block: pa.Table) -> EncodedBlock:
        hashes, chunks, freq_bins, codes = _encode_block(vocabulary.load(), block)
        doc_code_pairs, frequencies = np.unique(
            codes.owners() << 32 | codes.values, return_counts=True
        )
        doc_columns = block["doc_id"].to_numpy(), Ragged.from_arrow(block["text"]).sizes
        return EncodedBlock(
            hashes,
            chunks,
            [*doc_columns, freq_bins, np.diff(doc_code_pairs, prepend=0), frequencies],
        )

    def count(chunks: pa.BinaryArray, _: int) -> Ragged:
        distinct = chunks.dictionary_encode()
        counts = vocabulary.load().count(distinct.dictionary)
        return Ragged(counts[distinct.indices.to_numpy()], np.arange(len(chunks) + 1))

    def sum_counts(arrays: list[np.ndarray], counts: pa.BinaryArray) -> tuple:
        doc_ids, n_bytes, freq_bins, deltas, frequencies = arrays
        doc_code_pairs = np.cumsum(deltas)
        counts_by_code = Ragged.from_arrow(counts, np.uint32).values[
            _argsort_by_frequency(freq_bins)
        ]
        bounds = np.searchsorted(doc_code_pairs, np.arange(len(doc_ids) + 1) << 32)
        return (
            doc_ids,
            n_bytes,
            Ragged(
                frequencies * counts_by_code[doc_code_pairs & 0xFFFFFFFF], bounds
            ).sums(),
        )

    texts = select_texts(docs)
    schema = record(doc_id=LONG, n_bytes=LONG, n_tokens=LONG)
    return dictionary_join(
        texts,
        plan_blocks(texts, _BLOCK_BYTES),
        encode,
        merge_equal,
        count,
        sum_counts,
        schema,
    )
