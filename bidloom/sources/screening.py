"""Detect corrupt files in a Parquet table, so a job can continue with the valid ones."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Exceeding this suggests a file system failure rather than bad input. It also caps the list collected to the driver.
MAX_CORRUPT_FILES = 10_000
ZERO_BYTE_FILE_ERROR = "the file has no bytes"

_MAX_EMPTY_FILE_BYTES = 1 << 20
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class CorruptFile(NamedTuple):
    uri: str
    error: str


def to_literal_path(uri: str) -> str:
    """Convert a ``_metadata.file_path`` URI to a glob-escaped path that matches exactly that file."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def find_zero_byte_files(files_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each file that a ``binaryFile`` scan lists but skips. The listing stays in the JVM."""
    spark = files_df.sparkSession
    uris = Column(
        getattr(spark._jvm, "org.apache.spark.sql.functions").lit(
            files_df._jdf.inputFiles()
        )
    )
    uris_df = spark.range(1, numPartitions=1).select(F.explode(uris).alias("uri"))
    decoded_uri = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    paths_df = uris_df.select(
        F.regexp_replace(decoded_uri, "^([^/]+:)///", "$1/").alias("path")
    )
    return paths_df.join(files_df.select("path"), "path", "left_anti")


class ParquetFiles:
    """Parquet files or folders that share a declared schema."""

    def __init__(self, spark: SparkSession, paths: Sequence[str], schema: str):
        self.spark = spark
        self.paths = list(paths)
        self.schema = schema

    def read(self, without: Sequence[CorruptFile] = ()) -> DataFrame:
        """Read all files except ``without``, which are never opened. Any other corrupt file still fails the query."""
        df = self.spark.read.schema(self.schema).parquet(*self.paths)
        return (
            df.filter(
                ~F.col("_metadata.file_path").isin([file.uri for file in without])
            )
            if without
            else df
        )

    def find_damaged(self) -> list[CorruptFile]:
        """Return the files that are unreadable or yield fewer rows than their footer declares.

        Decodes every value on the executors. The whole file counts as corrupt, as its readable rows may be incomplete.
        """
        uri = F.col("_metadata.file_path").alias("uri")
        df = (
            self.spark.read.schema(self.schema)
            .option("ignoreCorruptFiles", True)
            .parquet(*self.paths)
        )
        files_df = self.spark.read.format("binaryFile").load(self.paths)
        file_stats_df = files_df.select(uri)
        for metric_df in (
            files_df.filter(F.col("length") <= _MAX_EMPTY_FILE_BYTES).select(
                uri, _has_no_rows("content").alias("empty")
            ),
            df.groupBy(uri).agg(F.count("*").alias("promised")),
            df.groupBy(uri).agg(
                F.count_if(F.pmod(F.xxhash64(*df.columns), F.lit(1)) == 0).alias(
                    "decoded"
                )
            ),
        ):
            file_stats_df = file_stats_df.unionByName(
                metric_df, allowMissingColumns=True
            )
        n_expected = F.max("promised")
        n_decoded = F.zeroifnull(F.max("decoded"))
        error = (
            F.when(F.bool_or("empty"), None)
            .when(n_expected.isNull(), "not a readable Parquet file")
            .when(
                n_decoded < n_expected,
                F.format_string(
                    "only %d of its %d rows can be read", n_decoded, n_expected
                ),
            )
        )
        corrupt_df = file_stats_df.groupBy("uri").agg(error.alias("error")).dropna()
        return [CorruptFile(*row) for row in _collect_corrupt_files(corrupt_df)]

    def find_without_bytes(self) -> list[CorruptFile]:
        """Return the zero-byte files. Scans skip these silently, so the data loss would otherwise go unnoticed."""
        files_df = self.spark.read.format("binaryFile").load(
            self.paths, recursiveFileLookup=True
        )
        return [
            CorruptFile(quote(path, ":/="), ZERO_BYTE_FILE_ERROR)
            for (path,) in _collect_corrupt_files(find_zero_byte_files(files_df))
        ]


def _collect_corrupt_files(corrupt_df: DataFrame) -> list[Row]:
    corrupt_files = corrupt_df.limit(MAX_CORRUPT_FILES + 1).collect()
    if len(corrupt_files) > MAX_CORRUPT_FILES:
        raise OSError(
            f"more than {MAX_CORRUPT_FILES} files cannot be read, such as {corrupt_files[0][0]}"
        )
    return sorted(corrupt_files)


def _has_no_rows(content_column: str) -> Column:
    """Check the Parquet footer for zero rows, since a scan cannot tell a valid empty file from an unreadable one."""

    def is_empty(content: pa.Scalar) -> bool:
        try:
            return pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows == 0
        except (pa.ArrowException, OSError):
            return False

    def flag_empty_files(contents: pa.Array) -> pa.Array:
        return pa.array(map(is_empty, contents), pa.bool_())

    return F.arrow_udf(flag_empty_files, "boolean")(content_column)
