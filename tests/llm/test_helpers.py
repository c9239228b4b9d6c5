"""Tests for helpers shared across operators: arrays, blocks, spans and working tables."""

from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotesieve.functions.tasks import map_rows
from quotesieve.llm.arrays import Ragged, compress, decompress
from quotesieve.llm.corpus import iter_blocks, deduplicate_by_key, exclude_documents
from quotesieve.llm.spans import remove_spans, merge_spans
from quotesieve.llm.steps import working_tables
from quotesieve.llm.tasks import (
    group_round_robin,
    choose_partition_count,
    sent_to_tasks,
)
from quotesieve.operators.joins import MAX_BROADCAST_ROWS_KEY
from tests.llm.support import collect_by_id, make_docs_df
from tests.support import collect_values


@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_framed_rows_round_trip_through_arrow_and_compression(lists):
    framed = Ragged.from_arrow(
        Ragged.from_lists(lists, np.uint32).framed([1], [2, 3]).to_arrow(), np.uint32
    )
    values, offsets = decompress(compress([framed.values, framed.offsets]))
    assert [row.tolist() for row in np.split(values, offsets)[1:-1]] == [
        [1, *row, 2, 3] for row in lists
    ]


@given(st.lists(st.integers(0, 300), min_size=1), st.integers(1, 9))
def test_blocks_are_bounded_and_independent_of_batch_size(sizes, batch_size):
    table = pa.table({"text": ["x" * size for size in sizes]})
    blocks = [
        block["text"].to_pylist()
        for block in iter_blocks(table.to_batches(batch_size), 200)
    ]
    assert blocks == [
        block["text"].to_pylist() for block in iter_blocks(table.to_batches(), 200)
    ]
    assert sum(blocks, []) == table["text"].to_pylist()
    assert all(len("".join(texts[:-1])) <= 200 for texts in blocks)


@pytest.mark.parametrize("limit", ["0", "100"])
def test_removes_spans_and_documents_with_and_without_broadcast(spark, limit):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_KEY, limit)
    docs = make_docs_df(session, [(1, "0123456789"), (2, "kept")])
    spans = merge_spans(
        session.sql(
            "FROM VALUES (1, 0, 3), (1, 1, 2), (1, 3, 4), (1, 5, 6) t(doc_id, start, end)"
        )
    )
    assert collect_values(spans, "start", "end") == [(0, 4), (5, 6)]
    assert collect_by_id(remove_spans(docs, spans), "text") == {1: "46789", 2: "kept"}
    assert collect_by_id(exclude_documents(docs, spans), "text") == {2: "kept"}


def test_working_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), working_tables(spark, "test") as materialize:
        path = Path(urlsplit(materialize(spark.range(1)).inputFiles()[0]).path)
        assert path.exists()
        raise KeyError
    assert not path.exists()


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    input_rows = [
        (1, "same", "de", {"a": 1}),
        (1, "same", "fr", {}),
        (1, "less", "zz", None),
    ]
    for ordering in (input_rows, input_rows[::-1]):
        docs = spark.createDataFrame(
            ordering, "doc_id long, text string, lang string, tags map<string, int>"
        ).coalesce(1)
        assert collect_values(deduplicate_by_key(docs), "lang") == ["fr"]


def test_sends_instance_of_non_importable_class_to_tasks(spark):
    class NonImportable:
        number = 7

    df = spark.range(1, numPartitions=1)
    with sent_to_tasks(spark, NonImportable()) as fetch:
        assert collect_values(
            map_rows(df, lambda rows: [(fetch().number,) for _ in rows], df.schema),
            "id",
        ) == [7]


@pytest.mark.parametrize(
    ("n_groups", "n_tasks"),
    [(5, 5), (256, 8), (257, 9), (10**6, 31_250), (10**9, 200_000)],
)
def test_partition_count_scales_with_group_count(spark, n_groups, n_tasks):
    assert choose_partition_count(spark.range(1), n_groups) == n_tasks


def test_round_robin_balances_groups_across_more_partitions_than_session_default(spark):
    groups = group_round_robin(spark.range(384), "id", F.col("id"), 384)
    task_ids_df = groups.applyInArrow(
        lambda group: pa.table({"task": [TaskContext.get().partitionId()]}), "task long"
    )
    assert sorted(collect_values(task_ids_df, "task")) == [
        task for task in range(12) for _ in range(32)
    ]
