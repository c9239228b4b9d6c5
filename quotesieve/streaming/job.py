"""Base class for streaming jobs: a file source, checkpointing and a micro-batch handler.

A plain ``StreamJob`` accepts arbitrarily late rows and persists its state in tables that other jobs can also
read. The jobs in ``stateful`` use Spark's state store instead.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotesieve.sources.files import Location


class StreamJob(ABC):
    """A job that stores its checkpoint and tables under ``folder``, and resumes when restarted on the same folder."""

    # The columns to read from input files. Any additional columns are ignored.
    input_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def consume(self, stream: DataFrame, interval: str | None = None) -> None:
        """Process ``stream`` at a trigger interval such as ``"5 minutes"``, or process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer.trigger(**trigger).foreachBatch(self.process).start().awaitTermination()

    def run(
        self,
        landing_path: str,
        max_files: int | None = None,
        interval: str | None = None,
    ) -> None:
        """Process the Parquet files added to ``landing_path`` since the last run, at most ``max_files`` per batch."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        self.consume(reader.parquet(str(landing_path)), interval)

    def backfill(
        self, df: DataFrame, arrival_column: str, n_batches: int = 3
    ) -> DataFrame:
        """Replay a stored table through the job in arrival order and return the result.

        The time range of ``arrival_column`` is split into equal spans. Each span is staged as files and processed
        in a separate run, so an interrupted backfill resumes from the span it had reached.
        """
        folder = Location(self.spark, self.folder)
        time = F.col(arrival_column)
        staging = folder / "waiting"
        landing = folder / "landing"
        if not (staging / "_SUCCESS").exists():
            start, end = df.agg(F.min(time), F.max(time)).first()
            boundaries = (
                [start + (end - start) * n / n_batches for n in range(1, n_batches)]
                if start
                else []
            )
            # Write each span separately: a single write partitioned by span would sort every task's entire input.
            for index in range(len(boundaries) + 1):
                span_df = df.filter(time > boundaries[index - 1]) if index else df
                span_df = (
                    span_df.filter(time <= boundaries[index])
                    if index < len(boundaries)
                    else span_df
                )
                if not span_df.isEmpty():
                    writer = span_df.select(*self.input_schema.names).write.mode(
                        "overwrite"
                    )
                    writer.parquet(str(staging / f"span={index}"))
            (staging / "_SUCCESS").write_text()
        for index in range(n_batches):
            if (staging / f"span={index}").exists():
                (staging / f"span={index}").move_to(landing / str(index))
            if (landing / str(index)).exists():
                self.run(str(landing))
        return self.result()
