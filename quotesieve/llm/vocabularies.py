"""Load tokenizer files and split texts into chunks that can be tokenized independently.

A text's token ids are the concatenation of its chunks' ids. Chunks repeat, so each distinct chunk only needs to be
tokenized once. Texts are split only where the tokenizer's rules guarantee a token boundary. Missing a split point
costs time but does not change any id.
"""

import json
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from quotesieve.llm.arrays import Ragged
from quotesieve.llm.tasks import releasing

TOKEN_DTYPE = np.dtype("<u4")
WORD_MARKER = "▁"

# Every character that at least one tokenizer treats as a word separator.
_SEPARATOR_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\u180e",
    WORD_MARKER,
]
# Latin letters that every supported normalizer maps to a single letter without combining them.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Tokenizer settings that guarantee a token boundary between a letter and following punctuation, and between
# non-whitespace and following whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)
_LOCAL_NORMALIZERS = (
    None,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_MAX_CACHE_BYTES = 64 << 20


def _build_suffix_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by big-endian byte pair, of whether any of the characters can end in that pair."""
    is_suffix = np.zeros((256, 256), bool)
    for *lead, last in map(str.encode, characters):
        is_suffix[lead[-1] if lead else slice(None), last] = True
    return is_suffix.ravel()


class Segmenter(ABC):
    """A loaded tokenizer. Chunks start at ``separators`` after a non-separator and at ``marks`` after a letter."""

    def __init__(self, vocab_size: int, separators: str, marks: str = ""):
        self.id_type = np.dtype("<u2") if vocab_size <= 1 << 16 else TOKEN_DTYPE
        # A byte starts a chunk if its bit flags overlap with the flags of the preceding byte pair.
        self._may_begin = bytes(
            (chr(byte) in separators) + 2 * (chr(byte) in marks) for byte in range(256)
        )
        self._may_end = (
            ~_build_suffix_lookup(_SEPARATOR_CHARS)
            + 2 * _build_suffix_lookup(_PLAIN_LETTERS)
        ).astype(np.uint8)
        self._remembered = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    @abstractmethod
    def ids_of(self, chunk: str) -> list[int]:
        """Return the token ids of one chunk, without adding BOS, EOS or other special tokens."""

    def cut(self, texts: pa.ChunkedArray) -> tuple[pa.BinaryArray, Ragged]:
        """Split the texts and return the distinct chunks, plus one row of chunk indexes per text."""
        text_bytes = Ragged.from_arrow(texts)
        data = text_bytes.values
        padded = b"\0\0" + data.tobytes()
        start_flags = np.frombuffer(padded.translate(self._may_begin), np.uint8)[2:]
        padded_bytes = np.frombuffer(padded, np.uint8)
        candidates = np.flatnonzero(start_flags != 0)
        preceding_pairs = (
            padded_bytes[candidates].astype(np.uint16) << 8
            | padded_bytes[1:][candidates]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            start_flags[candidates] & self._may_end[preceding_pairs] != 0
        )
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = Ragged(data, boundaries).to_arrow().dictionary_encode()
        return encoded.dictionary, Ragged(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
        )

    def segment(self, chunks: pa.BinaryArray) -> Ragged:
        """Return the token ids of each chunk."""
        return Ragged.from_lists(map(self.ids_of, _decode_chunks(chunks)), self.id_type)

    def count(self, chunks: pa.BinaryArray) -> np.ndarray:
        """Return the number of tokens in each chunk."""
        return np.fromiter(
            (len(self.ids_of(chunk)) for chunk in _decode_chunks(chunks)),
            np.uint32,
            len(chunks),
        )

    @releasing
    def encode(self, texts: pa.ChunkedArray) -> Ragged:
        """Return each text's token ids as :data:`TOKEN_DTYPE`. Each worker caches chunks until its cache is full."""
        chunks, chunk_indexes = self.cut(texts)
        cache_hits = pc.index_in(self._remembered["chunk"], value_set=chunks)
        cached_ids = self._remembered["ids"].filter(cache_hits.is_valid())
        rows = np.full(len(chunks), -1)
        rows[cache_hits.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_chunks = chunks.filter(rows < 0)
        new_ids = self.segment(new_chunks).to_arrow()
        rows[rows < 0] = len(cached_ids) + np.arange(len(new_chunks))
        if (
            self._remembered.nbytes + new_chunks.nbytes + new_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._remembered = pa.concat_tables(
                [self._remembered, pa.table({"chunk": new_chunks, "ids": new_ids})]
            )
        ids = Ragged.from_arrow(
            pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
                rows[chunk_indexes.values]
            ),
            self.id_type,
        )
        return Ragged(
            ids.values.astype(TOKEN_DTYPE), ids.offsets[chunk_indexes.offsets]
        )


def _decode_chunks(chunks: pa.BinaryArray) -> map:
    return map(
        lambda chunk: chunk.decode(errors="replace"),
        chunks.to_numpy(zero_copy_only=False),
    )


def _pipeline_steps(config: dict | None, key: str) -> list:
    return config[key] if config and config["type"] == "Sequence" else [config]


class JsonSegmenter(Segmenter):
    """Segmenter for a ``tokenizers`` JSON file. Each chunk is the raw text of one pre-token or a short run of them.

    If the normalizer or pre-tokenizer is not recognized, each text is treated as a single chunk.
    """

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        config = json.loads(content)
        added_tokens = config["added_tokens"]
        self._cuts_at_words = (
            _pipeline_steps(config["pre_tokenizer"], "pretokenizers")
            in _WORD_PRE_TOKENIZERS
            and all(
                step in _LOCAL_NORMALIZERS
                for step in _pipeline_steps(config["normalizer"], "normalizers")
            )
            and all(
                re.fullmatch(r"[<\[]\S*", token["content"]) for token in added_tokens
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        if self._cuts_at_words:
            punctuation = set(string.punctuation).difference(
                *(token["content"] for token in added_tokens)
            )
            super().__init__(
                self._library.get_vocab_size(), string.whitespace, "".join(punctuation)
            )
            self._plain_word = re.compile(f"(?:(\n)| ?)[{_PLAIN_LETTERS}]+")
            self._spelling = {
                ord(letter): self._pre_tokenize(letter)
                for letter in " " + _PLAIN_LETTERS
            }
            self._spelling[ord("\n")] = ""
            self._line_feed = self._library.encode("\n", add_special_tokens=False).ids
        else:
            super().__init__(self._library.get_vocab_size(), "")

    def _pre_tokenize(self, text: str) -> str:
        normalizer = self._library.normalizer
        parts = self._library.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return "".join(part for part, _ in parts)

    def ids_of(self, chunk: str) -> list[int]:
        if not (
            self._cuts_at_words and (word_match := self._plain_word.fullmatch(chunk))
        ):
            return self._library.encode(chunk, add_special_tokens=False).ids
        # Fast path: a plain word is one pre-token, so call the model directly and skip the library's offset tracking.
        ids = [
            token.id for token in self._model.tokenize(chunk.translate(self._spelling))
        ]
        return self._line_feed + ids if word_match[1] else ids


class PieceSegmenter(Segmenter):
    """Segmenter for a ``sentencepiece`` model. Each chunk is a word together with its leading word markers.

    If a piece can span a word marker, or the model's normalizer rewrites text, each text is treated as a single chunk.
    """

    def __init__(self, content: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._marker_id = self.library.piece_to_id(WORD_MARKER)
        vocab_size = self.library.get_piece_size()
        sample = "  " + "".join(map(chr, range(1, 0xD800))) + " e\u0301  "
        self._cuts_at_words = (
            self.library.normalize(sample) == f" {sample}".replace(" ", WORD_MARKER)
            and not self.library.is_unknown(self._marker_id)
            and not any(
                WORD_MARKER in piece.lstrip(WORD_MARKER)
                for piece in self.library.id_to_piece([*range(vocab_size)])
            )
        )
        super().__init__(vocab_size, " " if self._cuts_at_words else "")

    def cut(self, texts: pa.ChunkedArray) -> tuple[pa.BinaryArray, Ragged]:
        if self._cuts_at_words:
            # Prepend a space because the model also adds a word marker before the first word.
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.binary_replace_slice(texts, 0, 0, " "),
            )
        return super().cut(texts)

    def ids_of(self, chunk: str) -> list[int]:
        if not self._cuts_at_words:
            return self.library.encode(chunk)
        # SentencePiece restores the leading marker, unless the rest of the chunk is empty.
        return self.library.encode(chunk[1:]) or [self._marker_id]


class Vocabulary:
    """A tokenizer file read on the driver, broadcast to the executors and loaded once per Python worker.

    ``.model`` files are read by ``sentencepiece``, all others by ``tokenizers``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._kind = PieceSegmenter if str(path).endswith(".model") else JsonSegmenter
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())
        # Per-process cache: each process gets its own copy of this list and reuses it across tasks.
        self._loaded = spark.sparkContext.broadcast([])

    def load(self) -> Segmenter:
        if not self._loaded.value:
            self._loaded.value.append(self._kind(self._content.value))
        return self._loaded.value[0]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
