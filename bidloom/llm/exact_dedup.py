"""Exact deduplication as a stateful stream.

The keyed state is stored in RocksDB and never expires. For each digest it holds the ID and locator (file and row)
of the first document seen, but not its text. A later document with the same digest is a candidate duplicate: both
texts are fetched by locator and compared byte by byte, so a hash collision never produces a false duplicate.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.selection import apply_filter_decisions
from bidloom.llm.texts import whole_text
from bidloom.operators.keyed import iter_sorted_pages, look_up, prefilter_by_keys
from bidloom.sources.batches import BatchTable
from bidloom.sources.scratch import materialise, create_scratch_folder, scratch_scope
from bidloom.streaming.follower import StreamingJob

# Maximum micro-batches per table. Each one re-reads the files referenced by its candidate duplicates.
N_BATCHES = 2

# ``variant`` is empty for the text that the state references. On a hash collision it holds the differing text.
_DEDUP_LOG_SCHEMA = "doc_id bigint, locator struct<file: string, row: bigint>, digest string, variant string"


def normalised_text() -> Column:
    """Return the text with only A-Z lower-cased. ``lower`` is faster, but only safe for pure ASCII text."""
    text = whole_text()
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


class DedupStream(StreamingJob):
    """Stream Parquet files of ``(doc_id, text)`` and incrementally track which documents are duplicates.

    Files must remain in ``inbox`` unchanged, since locators reference them. A match on a missing file fails the batch.
    """

    table_name = "ledger"
    input_schema = "doc_id bigint, text string"
    output_mode = "update"
    # Limits the number of file names held on the driver and inlined into a query plan.
    files_per_fetch = 10_000

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, inbox, output_dir)
        self.digest = digest
        self.ledger = BatchTable(self.output / self.table_name, _DEDUP_LOG_SCHEMA)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Emit a row per input document and a state row per digest. Each task sends the state one row per digest."""
        hashed_docs = docs.select(
            self.digest(normalised_text()).alias("digest"), "doc_id", _row_locator()
        )
        state = (
            hashed_docs.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(F.min(F.struct("batch_time", "doc_id", "locator")).alias("first"))
            .select("digest", "first.doc_id", "first.locator")
        )
        return hashed_docs.withColumn("is_state", F.lit(False)).union(
            state.withColumn("is_state", F.lit(True))
        )

    def write(self, batch: DataFrame, tag: str) -> None:
        with scratch_scope():
            # The state store is only updated when the batch is consumed, so replayed batches must be read too.
            rows = materialise(batch, "sightings", read_by=self.spark)
            if self.ledger.batches(tag):
                return
            state = rows.filter("is_state").select(
                "digest", F.col("locator").alias("first")
            )
            docs = materialise(
                look_up(rows.filter("NOT is_state"), state, ["digest"]), "hits"
            )
            is_candidate = F.col("locator") != F.col("first")
            first_seen = docs.filter(~is_candidate).select(
                "doc_id", "locator", "digest", F.lit("").alias("variant")
            )
            self.ledger.append(
                first_seen.unionByName(self._compare_bytes(docs.filter(is_candidate))),
                tag,
            )
        self.ledger.compact_if_scattered(self.max_live_batches)

    def read(self) -> DataFrame:
        """Return one row per processed document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
        rows = self.ledger.read()
        group_keys = ["digest", "variant"]
        groups = rows.groupBy(*group_keys).agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        return look_up(rows, groups, group_keys).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
        )

    def stored(self) -> DataFrame:
        """Read the documents currently in the input directory."""
        return self.spark.read.schema(self.input_schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def _compare_bytes(self, candidates: DataFrame) -> DataFrame:
        contents = self._fetch(
            candidates.select(F.explode(F.array("locator", "first")).alias("locator"))
        )
        with_content = candidates.join(contents, "locator", "left")
        pairs = look_up(
            with_content, contents.toDF("first", "first_content"), ["first"], "left"
        )
        is_equal = F.col("content") == F.col("first_content")
        missing_error = F.raise_error(
            F.concat(F.lit("a text can no longer be read from "), F.col("first.file"))
        )
        variant = (
            F.when(is_equal, "")
            .when(~is_equal, F.concat(F.lit("="), "content"))
            .otherwise(missing_error)
        )
        return pairs.select("doc_id", "locator", "digest", variant.alias("variant"))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the texts at the given locators, reading only the referenced files, ``files_per_fetch`` at a time."""
        source_docs = self.stored()

        def read_contents(files: list[str]) -> DataFrame:
            file_rows = source_docs.filter(
                F.col("_metadata.file_path").isin(files)
            ).select(_row_locator(), "text")
            return prefilter_by_keys(file_rows, locators, ["locator"]).select(
                "locator", normalised_text().alias("content")
            )

        pages = iter_sorted_pages(
            locators.select("locator.file").distinct(), "file", self.files_per_fetch
        )
        page_contents = (
            materialise(read_contents([row.file for row in page]), "contents")
            for page in pages
        )
        return reduce(DataFrame.union, page_contents, read_contents([]).limit(0))


class _EphemeralStream(DedupStream):
    """Unload the state store after each batch. Otherwise RocksDB holds its memory well into the next job."""

    state_store_defaults = DedupStream.state_store_defaults | {
        "spark.sql.streaming.stateStore.unloadOnCommit": "true"
    }


def find_duplicates_in_files(
    spark: SparkSession, path: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream a Parquet table through a new ``DedupStream`` and return the deduplication decision for every row.

    Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty. Each group keeps the
    row with the largest ``doc_id`` (nulls sort lowest), and exactly one row if there is a tie. Texts are compared in
    full regardless of length. Other columns are not read, and empty input produces an empty result.
    """
    stream = _EphemeralStream(spark, path, create_scratch_folder(spark, "dedup"))
    n_files = len(stream.stored().inputFiles())
    stream.drain(
        -(-n_files // n_batches), state_partitions=spark.sparkContext.defaultParallelism
    )
    return stream.read()


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``find_duplicates_in_files`` on any DataFrame, staging its texts in temporary files to give them locators."""
    spark = docs.sparkSession
    result_path = f"{create_scratch_folder(spark, 'copies')}/rows"
    with scratch_scope():
        staging_path = f"{create_scratch_folder(spark, 'texts')}/rows"
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        ).write.parquet(staging_path)
        find_duplicates_in_files(spark, staging_path).write.parquet(result_path)
    return spark.read.parquet(result_path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns unchanged."""
    decisions = find_duplicates(docs).withColumnRenamed("digest", "fingerprint")
    fingerprint = sha256(normalised_text())
    return apply_filter_decisions(
        docs,
        fingerprint,
        decisions.filter("NOT kept"),
        decisions.filter("kept"),
        once=True,
    )


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
