"""Helpers for building small test corpora. All text is synthetic."""

import random
import struct
from functools import cache

import pyarrow as pa
import sentencepiece
import tokenizers

from quotesieve.llm.queries import PIECE_MODEL
from quotesieve.llm.vocabularies import tokenizer_path
from tests.support import rows

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = "key name row spans prediction position width size data start pool range count best a.b".split()
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  \t\n",
    "\n\n\n",
    "x",
    " leading and trailing ",
    "two  spaces,   three\tand a tab\r\nand a line\x0b\x0c",
    "It's 10:30; they'll've gone... (really?!) a_b a|b x<y 'quoted' I'M",
    "no\u00a0break \u00a0 wide\u3000 space\u2003  line\u2028 next\u0085  file\x1c  sep\u180e  end",
    "Éléphant ÇA ÿ Straße İstanbul ΟΔΥΣΣΕΥΣ e\u0301 \u0301 ﬁn a=\u0338 µ ª",
    "日本語のテキスト、句読点。 😀👍🏽 \ufffd \x00 nul",
    "a <|endoftext|> b<|endoftext|>c <|startoftext|> <s> </s> <unk> <0x41>",
    "▁marker a▁ b ▁▁ c▁▁  d ▁",
    " " * 70 + "indented" + " " * 40,
    "w" * 3000,
]


def generate_text(seed, n_words, vocabulary=5000):
    """Generate text by sampling ``n_words`` words from a fixed vocabulary."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


@cache
def word(number):
    rng = random.Random(number)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))


def make_edge_case_corpus(texts):
    """Return ``(doc_id, text)`` input rows for ``texts`` plus edge cases, and the expected documents by ID."""
    documents = {
        3 * index - 6: text for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    } | {2**40: "", 1: "second"}
    duplicates = [next(iter(documents.items())), (1, "first"), (1, None)]
    input_rows = [
        *(documents | {2**40: None}).items(),
        *duplicates,
        (None, texts[0]),
        (None, None),
    ]
    random.Random(0).shuffle(input_rows)
    return input_rows, documents


def make_docs_df(spark, input_rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding a null column for each name in ``CLASHING_COLUMNS``."""
    ids, texts = ([row[i] for row in input_rows] for i in (0, 1))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.nulls(len(input_rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)


def collect_by_id(df, *cols):
    """Collect one column, or a tuple of several, into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    records = rows(df)
    values = {
        row["doc_id"]: tuple(row[name] for name in cols) if cols[1:] else row[cols[0]]
        for row in records
    }
    assert len(values) == len(records)
    return values


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def piece_model():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@cache
def library_encoder(name):
    """Return a reference encoder that tokenizes a whole text directly with the tokenizer library."""
    if name == PIECE_MODEL:
        return piece_model().encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
