"""Test state pruning and merging in the 52-week high stream."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from quotesieve.operators.highs import get_candidate_highs, prune_candidate_highs
from quotesieve.operators.history import PriceHistory
from quotesieve.schemas import LISTING_KEYS
from quotesieve.streaming.screening import TrailingHighStream
from tests.support import (
    assert_same_rows,
    collect_values,
    day,
    write_landing_file,
    make_df,
    quote,
    session_setting,
    find_shuffles_with_column,
)

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def test_array_pruning_matches_row_based_candidate_highs(spark):
    rng = random.Random(0)
    dates = [day("2023-01-02") + timedelta(weeks=n) for n in range(80)]
    quotes = [
        quote(rng.choice(dates), rng.randrange(9), symbol=f"S{n % 40}")
        for n in range(1000)
    ]
    quotes = make_df(spark, "stored_quotes", quotes)
    highs_df = quotes.groupBy(*LISTING_KEYS).agg(
        F.collect_list(F.struct("date", "high")).alias("highs")
    )
    assert_same_rows(
        highs_df.select(*LISTING_KEYS, F.inline(prune_candidate_highs(F.col("highs")))),
        get_candidate_highs(quotes),
    )
    assert len(find_shuffles_with_column(get_candidate_highs(quotes), "high")) == 1


def test_highs_are_merged_into_state_with_native_aggregation(spark, tmp_path):
    job = TrailingHighStream(
        spark,
        tmp_path / "job",
        PriceHistory(make_df(spark, "stored_quotes", [])).crosswalk,
    )
    first_batch = [
        quote("2023-08-31", 100),
        quote("2023-09-01", 50),
        quote("03-01", 20),
    ]
    for batch in first_batch, [
        quote("08-30", 20),
        quote("01-15", 30),
        quote("2023-01-02", 999),
    ]:
        write_landing_file(tmp_path / "landing", "stored_quotes", batch)
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "2"),
        session_setting(
            spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER
        ),
        session_setting(
            spark,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        job.run(tmp_path / "landing", max_files=1)
        candidate_highs = sorted(collect_values(job.standing(), "date", "high"))
    assert candidate_highs == [
        (day("2023-09-01"), 50),
        (day("01-15"), 30),
        (day("08-30"), 20),
    ]
    state_metadata_df = spark.read.format("state-metadata").load(f"{job.folder}/state")
    assert collect_values(state_metadata_df, "operatorName") == ["stateStoreSave"]
