"""Streaming reads of a party's tables and the run loop of a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tandem.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its parquet files, with the batch schema.

    A table stored as a folder streams its part files as they land; a table
    stored as one file streams from its parent folder with a file-name
    filter (a file stream needs a folder as its base).
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)


def run(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended. If one fails, stop the others and raise its failure."""
    try:
        while any([not query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
