"""Base classes for streaming jobs: sources, checkpointing and batch replay.

These jobs accept arbitrarily late data, so no watermark can expire their state. Most store state
in keyed tables in the output directory, where each micro-batch reads and writes only its own keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crmflow import files
from crmflow.operators.records import union_by_name
from crmflow.schemas import INPUT_SCHEMAS
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.inputs import (
    Inputs,
    get_input_folders,
    require_input,
    read_landing_stream,
)
from crmflow.sources.replay import ArchiveReplay

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """Base job over ``input_name``, whose rows are identified by ``key`` and ordered by ``arrival``.

    Spark reruns a micro-batch if the job stopped before committing it. To stay idempotent,
    ``handle`` tags every write and reads the state snapshot preceding that tag.
    """

    name: str
    input_name = "deal_updates"
    key: Sequence[str] = ("delivery_no",)
    arrival = "delivery_no"
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.warehouse = Warehouse(spark, input_dir, output_dir, streamed=True)
        replay_dir = f"{self.warehouse.folder}/replays/{self.name}"
        self._replay = ArchiveReplay(spark, input_dir, self.input_name, replay_dir)

    def set_up(self) -> None:
        """Create the tables required by the first micro-batch if they do not exist."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output ``handle`` receives in micro-batches."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the micro-batches processed so far."""

    def start(
        self,
        landing_dir: Inputs | None = None,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint, with trigger interval ``every`` or ``availableNow`` if unset.

        The checkpoint tracks the replayed archives and each landing directory, so a job must be
        resumed with the same directories in the same order.
        """
        schema = INPUT_SCHEMAS[self.input_name]
        sources = [self._replay.stream()]
        for folder_no, path in enumerate(
            self._landing_paths(landing_dir or self.input_dir)
        ):
            landing_df = read_landing_stream(
                self.spark, path, schema, max_files_per_batch
            )
            sources.append(landing_df.withColumn("folder_no", lit(folder_no)))
        self.set_up()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(union_by_name(sources))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.handle(
                    batch_df, f"{self.name}-{batch_id}"
                )
            )
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.warehouse.folder}/progress/{self.name}")
        )

    def run(
        self, every: str | None = None, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the archives, then the landing directories, and return the result.

        Archives are replayed in chunks: the query stops after each one and resumes from its
        checkpoint for the next. Landing files are newer, so they are processed afterwards.
        """
        require_input(self.spark, self.input_dir, self.input_name)
        landing_paths = self._landing_paths(self.input_dir)
        placeholder_dirs = [f"{self.warehouse.folder}/progress"] * len(landing_paths)
        for _ in self._replay.waves(
            self.key, self.arrival, REPLAY_BATCHES, max_files_per_batch
        ):
            self.start(placeholder_dirs).awaitTermination()
        if every or any(files.exists(self.spark, path) for path in landing_paths):
            self.start(self.input_dir, every, max_files_per_batch).awaitTermination()
        return self.result()

    def _landing_paths(self, inputs: Inputs) -> list[str]:
        return [
            f"{folder.path}/{self.input_name}" for folder in get_input_folders(inputs)
        ]


class PageStreamJob(StreamJob):
    """Base class for streaming jobs that read saved API pages."""

    key = ("account_id", "extract_id", "page_no")
    arrival = "landed_at"
