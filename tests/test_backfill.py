"""Tests for splitting a stored table into date-range micro-batches during a streaming backfill."""

import pytest

from quotesieve.schemas import DATE, LONG, record
from quotesieve.streaming.job import StreamJob
from tests.support import stop_after


class BatchRecorder(StreamJob):
    """Streaming job that records the row IDs in each micro-batch."""

    input_schema = record(id=LONG, date=DATE)

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.batches = {}

    def process(self, batch, batch_id):
        self.batches[batch_id] = sorted(row.id for row in batch.collect())

    def result(self):
        return list(self.batches.values())


def make_dated_df(spark, offsets):
    return spark.createDataFrame(
        list(enumerate(offsets)), "id long, offset int"
    ).selectExpr("id", "date_add(DATE '2024-01-01', offset) AS date")


def get_executed_plans(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(50)
    )
    return [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]


def test_backfill_writes_batches_without_sorting(spark, tmp_path):
    assert BatchRecorder(spark, tmp_path).backfill(
        make_dated_df(spark, [9, 0, 3, 4, 6, 7]), "date"
    ) == [[1, 2], [3, 4], [0, 5]]
    write_plans = [
        plan
        for plan in get_executed_plans(spark)
        if "InsertInto" in plan and tmp_path.name in plan
    ]
    assert write_plans and not any("Sort" in plan for plan in write_plans)


@pytest.mark.parametrize(
    ("offsets", "batches"), [([0, 9], [[0], [1]]), ([5, 5], [[0, 1]])]
)
def test_interrupted_backfill_resumes_and_skips_empty_ranges(
    spark, tmp_path, offsets, batches
):
    job = BatchRecorder(spark, tmp_path)
    df = make_dated_df(spark, offsets)
    with stop_after(job, "process"):
        job.backfill(df, "date")
    assert job.backfill(df, "date") == batches
