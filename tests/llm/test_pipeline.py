"""Tests that the pipeline removes defects injected into a synthetic corpus and leaves clean documents unchanged."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotesieve.llm.queries import WORD_TOKENIZER
from quotesieve.session import get_shared_folder
from tests.llm.support import (
    CLASHING_COLUMNS,
    collect_by_id,
    pack_ids,
    library_encoder,
    generate_text,
)
from tests.support import rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CLASHING_COLUMNS, pa.string())
)
PASSAGE = generate_text(100, 60)
CLEAN_DOCS = {n: generate_text(n, 200) for n in range(20)} | {
    20: generate_text(20, 9000),
    21: "жук на реке " * 5,
    22: "река и жуки",
}
DEFECTIVE_DOCS = {
    30: None,
    31: "",
    32: "12 34 56",
    40: CLEAN_DOCS[0].replace(" ", "\n"),
    50: f"{CLEAN_DOCS[1]} and a little more",
    60: f"{generate_text(60, 200)}<{PASSAGE}>",
    61: f"[{PASSAGE}]{generate_text(61, 200)}",
    62: PASSAGE,
}


def write_documents(data_dir, texts, labelled=True):
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": text and len(text) or None,
            "key": "kept",
        }
        | (
            {"lang": "ru" if doc_id in (21, 22) else "en"}
            if labelled and doc_id != 3
            else {}
        )
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect(spark, tmp_path, monkeypatch):
    input_dir = write_documents(
        tmp_path,
        [
            *(CLEAN_DOCS | DEFECTIVE_DOCS).items(),
            (5, CLEAN_DOCS[5]),
            (None, generate_text(99, 50)),
        ],
    )
    stage_inputs = {}
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == SCHEMA.names
            assert len(list(shared_dir.glob("pipeline-*/*"))) == min(
                len(stage_inputs), 1
            )
            stage_inputs[name] = rows(docs)
            return stage(spark, docs, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces = sorted(
        rows(corpus_pipeline.run(spark, input_dir)), key=lambda piece: piece["start"]
    )
    assert not list(shared_dir.glob("pipeline-*"))

    ids_per_stage = [{row["doc_id"] for row in docs} for docs in stage_inputs.values()]
    assert [before - after for before, after in pairwise(ids_per_stage)] == [
        {30, 31, 32},
        {40, None},
        {50},
        {62},
    ]
    expected = CLEAN_DOCS | {
        doc_id: DEFECTIVE_DOCS[doc_id].replace(PASSAGE, "") for doc_id in (60, 61)
    }
    assert collect_by_id(stage_inputs["packing"], "text", "n_chars", "key") == {
        n: (t, len(t), "kept") for n, t in expected.items()
    }
    for doc_id, text in expected.items():
        packed_ids = b"".join(
            piece["ids"] for piece in pieces if piece["doc_id"] == doc_id
        )
        assert packed_ids == pack_ids([*library_encoder(WORD_TOKENIZER)(text), 2])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, tmp_path, name, stage):
    input_dir = write_documents(tmp_path, [])
    assert (
        stage(
            spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
        ).count()
        == 0
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, tmp_path):
    input_dir = write_documents(
        tmp_path, [(1, "words"), (2, "123"), (3, None)], labelled=False
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    assert collect_by_id(
        corpus_pipeline.identified_language(spark, docs, input_dir), "text"
    ) == {1: "words"}
