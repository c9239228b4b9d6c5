"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

Each shard is a single-row, zstd-compressed Parquet file holding its alphabet, its bit planes, and the id and length of
each document. Shards are self-contained: each can reconstruct its documents, look up the token at a position, and count
or locate a token's occurrences. The ``ranges`` table holds the global start position of each range partition of shards.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotesieve.llm.arrays import Ragged, is_run_start
from quotesieve.llm.corpus import iter_blocks, select_texts
from quotesieve.llm.tasks import make_table_factory
from quotesieve.llm.vocabularies import Vocabulary
from quotesieve.llm.wavelet import WaveletMatrix
from quotesieve.schemas import BINARY, INT, LONG, record
from quotesieve.session import create_literal_df

_BATCH_BYTES = 5 << 20
_LONG_ARRAY = ArrayType(LONG)
# ``offset`` is the number of tokens in the preceding shards of the same ``doc_id`` range partition.
_SHARDS_SCHEMA = record(
    range=INT,
    offset=LONG,
    n_tokens=LONG,
    doc_ids=_LONG_ARRAY,
    lengths=_LONG_ARRAY,
    alphabet=_LONG_ARRAY,
    planes=ArrayType(BINARY),
)
_RANGES_SCHEMA = record(range=INT, range_start=LONG)


class _Shard(NamedTuple):
    """A loaded shard. ``start`` is its first token's global position; ``offsets`` are its local document boundaries."""

    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map shard-local positions to global positions, document ids and offsets within those documents."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return (
            self.start + positions,
            self.doc_ids[doc_indices],
            positions - self.offsets[doc_indices],
        )


class TokenStore:
    """Token store at ``path``. Positions are zero-based and global across all documents, ordered by ``doc_id``."""

    def __init__(self, spark: SparkSession, path: str):
        # Small enough to broadcast: there is one range per task that wrote the store.
        ranges = F.broadcast(
            spark.read.schema(_RANGES_SCHEMA).parquet(f"{path}/ranges")
        )
        shards = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{path}/shards")
            .join(ranges, "range")
        )
        self._shards = shards.withColumn(
            "start", F.col("range_start") + F.col("offset")
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> Self:
        """Tokenize the documents, append ``end_id`` to each, and write them to ``path``, which must not hold a store.

        Documents are never split across shards. A shard has at most ``shard_tokens`` tokens before its last document,
        which can be any length. Null and empty texts are stored as just ``end_id``. Rows with a null id are dropped,
        duplicate ids are deduplicated, other columns are ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        vocabulary = Vocabulary(spark, tokenizer_path)
        make_shard_table = make_table_factory(_SHARDS_SCHEMA)

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for block in iter_blocks(batches, _BATCH_BYTES):
                ids = vocabulary.load().encode(block["text"]).framed(after=[end_id])
                range_id = block["range"][0].as_py()
                doc_ids = block["doc_id"].to_numpy()
                lengths = ids.sizes
                shard_starts = np.flatnonzero(
                    is_run_start(ids.offsets[:-1] // shard_tokens)
                )
                for rows in np.split(np.arange(len(ids)), shard_starts[1:]):
                    matrix = WaveletMatrix.build(
                        ids.values[ids.offsets[rows[0]] : ids.offsets[rows[-1] + 1]]
                    )
                    planes = [plane.data for plane in matrix.planes]
                    shard = (
                        range_id,
                        offset,
                        matrix.size,
                        doc_ids[rows],
                        lengths[rows],
                        matrix.alphabet,
                        planes,
                    )
                    yield from make_shard_table(
                        *([value] for value in shard)
                    ).to_batches()
                    offset += matrix.size

        shards = (
            select_texts(docs)
            .sort("doc_id")
            .withColumn("range", F.spark_partition_id())
            .mapInArrow(build_shards, _SHARDS_SCHEMA)
        )
        options = {
            "maxRecordsPerFile": 1,
            "compression": "zstd",
            "parquet.enable.dictionary": False,
        }
        shards.write.options(**options).parquet(f"{path}/shards")

        totals = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{path}/shards")
            .groupBy("range")
            .agg(F.sum("n_tokens"))
        )
        range_starts, start = [], 0
        for range_id, n_tokens in sorted(totals.collect()):
            range_starts.append((range_id, start))
            start += n_tokens
        create_literal_df(spark, range_starts, _RANGES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/ranges")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``: each document's position and token ids, including the end id."""

        def decode_documents(shard: _Shard) -> tuple:
            ids = Ragged(shard.matrix.tokens(), shard.offsets)
            return (
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                ids.sizes,
                ids.to_arrow(),
            )

        return _map_shards(
            self._shards,
            decode_documents,
            record(doc_id=LONG, start=LONG, n_tokens=LONG, ids=BINARY),
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, doc_id, offset, token)`` for positions in ``[start, stop)``, clipped to the corpus."""

        def read_tokens(shard: _Shard) -> tuple:
            positions = np.arange(
                max(start - shard.start, 0), min(stop - shard.start, shard.matrix.size)
            )
            return *shard.locate(positions), shard.matrix.access(positions)

        overlapping = self._shards.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        # Literal range bounds enable predicate pushdown, so the scan skips the bit planes of all other files.
        min_range, max_range = overlapping.agg(F.min("range"), F.max("range")).first()
        schema = record(position=LONG, doc_id=LONG, offset=LONG, token=LONG)
        return _map_shards(
            overlapping.filter(F.col("range").between(min_range, max_range)),
            read_tokens,
            schema,
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``(token, n)`` with the occurrence count of each given token id, using two rank queries per shard."""
        token_ids = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> tuple:
            return token_ids, shard.matrix.rank(
                token_ids, np.full(len(token_ids), shard.matrix.size)
            )

        return (
            _map_shards(self._shards, count_tokens, record(token=LONG, n=LONG))
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return ``(position, doc_id, offset)`` for every occurrence of ``token``, using wavelet select queries."""
        schema = record(position=LONG, doc_id=LONG, offset=LONG)
        return _map_shards(
            self._shards, lambda shard: shard.locate(shard.matrix.find(token)), schema
        )


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], tuple], schema: StructType
) -> DataFrame:
    make_result_table = make_table_factory(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, alphabet, planes in zip(
                *batch.columns, strict=True
            ):
                offsets = np.concatenate(([0], np.cumsum(lengths.values)))
                matrix = WaveletMatrix(
                    alphabet.values.to_numpy(), planes.as_py(), int(offsets[-1])
                )
                shard = _Shard(
                    start.as_py(), doc_ids.values.to_numpy(), offsets, matrix
                )
                yield from make_result_table(*func(shard)).to_batches()

    return shards.select(
        "start", "doc_ids", "lengths", "alphabet", "planes"
    ).mapInArrow(process_partition, schema)
