"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetledger.datasets import RENTALS, Dataset
from fleetledger.sources.merge_table import Batch
from fleetledger.sources.storage import join
from fleetledger.sources.uploads import stream_uploads
from fleetledger.sources.workspace import staged


class StreamJob(ABC):
    """A streaming job that reads ``input_dir`` and writes to ``output_dir/name``.

    That folder also holds the checkpoint, so a restarted job resumes where it stopped. The
    checkpoint and its tables must be kept, moved or deleted together. Reading the ``result`` does
    not require ``input_dir``. ``max_batch_bytes`` splits a backlog into batches of whole files.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None,
        output_dir: str,
        max_batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.max_batch_bytes = max_batch_bytes

    def path(self, name: str) -> str:
        return join(self.output_dir, self.name, name)

    def uploads(self, dataset: Dataset = RENTALS) -> DataFrame:
        return stream_uploads(self.spark, self.input_dir, dataset, self.max_batch_bytes)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", self.path("checkpoint"))
        return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""


class MergingStreamJob(StreamJob):
    """A streaming job that writes to merge tables, which skip batches replayed after a restart."""

    def writer(self) -> DataStreamWriter:
        return self.stream().writeStream.foreachBatch(self._take)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the batch, so that its files are parsed once however often ``merge`` reads it."""
        with staged(batch_df) as staged_df:
            self.merge(Batch("stream", batch_id), staged_df)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame with only the data that ``merge`` needs."""

    @abstractmethod
    def merge(self, batch: Batch, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the job's tables.

        The job may stop between two tables' commits, so commit order matters. If the result depends
        on a table's pre-batch state, commit that table after the result. If it needs the table to
        include the batch, commit the table first.
        """
