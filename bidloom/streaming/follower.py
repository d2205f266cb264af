"""Base classes for streaming jobs that read Parquet files from a folder and incrementally update a table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from bidloom.schema import TABLE_SCHEMAS
from bidloom.sources.batches import KeyedTable
from bidloom.sources.folders import Folder

TAG_PREFIX = "stream."
# By default Spark ignores files a week older than the newest one, and moving a file preserves its modification time.
_UNBOUNDED_DURATION = "100000d"

# State never expires, so store it on disk with a bounded cache. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamingJob(ABC):
    """Streams files from ``inbox`` and stores its tables and checkpoint together in ``output_dir``.

    Captures can arrive days late and IDs never expire, so jobs set no watermark, which could drop rows.
    Spark replays a micro-batch after a crash, so every ``write`` must be idempotent.
    """

    table_name: str
    input_schema = TABLE_SCHEMAS["captures"]
    output_mode = "append"
    # Compact a table's latest batches once it has more than this many, to bound the number of files readers open.
    max_live_batches = 64
    default_files_per_batch: int | None = None
    state_store_defaults = STATE_STORE_DEFAULTS

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        self.spark = spark
        self.inbox = inbox
        self.output = Folder(spark, output_dir)
        self.checkpoint = self.output / "checkpoints" / self.table_name

    def arrivals(self, reader: DataStreamReader) -> DataFrame:
        """Return the input streaming DataFrame."""
        return reader.parquet(self.inbox)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, tag: str) -> None:
        """Commit one micro-batch of ``transform`` output. ``tag`` is stable across replays of the batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def start(
        self,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start the query or resume it from the checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        Every micro-batch commits every state partition, so use about one per core.
        """
        reader = self.spark.readStream.schema(self.input_schema).options(
            recursiveFileLookup=True, maxFileAge=_UNBOUNDED_DURATION
        )
        if max_files_per_batch := max_files_per_batch or self.default_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            self.transform(self.arrivals(reader))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .foreachBatch(
                lambda batch_df, batch_id: self.write(
                    batch_df, f"{TAG_PREFIX}{batch_id}"
                )
            )
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in self.state_store_defaults.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _override_session_conf(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(
        self,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Process all available input, then stop."""
        self.start(
            max_files_per_batch, state_partitions, availableNow=True
        ).awaitTermination()


class UpsertStreamingJob(StreamingJob):
    """A streaming job that upserts each micro-batch into a keyed table."""

    table_schema: str
    table_key: tuple[str, ...]
    table_version = ("batch",)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.output / self.table_name,
            self.table_schema,
            self.table_key,
            self.table_version,
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        self.table.append(batch_df, tag)
        self.table.compact_if_scattered(self.max_live_batches)

    def read(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
