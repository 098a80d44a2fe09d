"""Writing tables: replacement writes, typed tables with required fields, versions."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandem.session import checkpoint_dir

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Materialise a query at `path`, replacing earlier contents.

    Overwrite clears the target before the job writes; the output committer
    publishes task files only from successful tasks and marks completion with
    `_SUCCESS`. A run that fails leaves the target without that marker, and a
    rerun writes it anew. Jobs that must keep the previous contents readable
    during a rewrite write versions instead (see `latest_version`).
    """
    df.write.mode("overwrite").format(fmt).save(path)


def require_fields(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Fail the job when a required field holds NULL, naming the table and field."""
    exprs = []
    required = set(required)
    for name in df.columns:
        col = F.col(name)
        if name in required:
            msg = f"{table}.{name} is required but NULL"
            col = F.when(col.isNull(), F.raise_error(F.lit(msg))).otherwise(col)
        exprs.append(col.alias(name))
    return df.select(*exprs)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's fields in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_typed_table(df: DataFrame, path: str, schema: T.StructType, table: str) -> None:
    """Drop and recreate a table under a declared schema; required fields are checked."""
    required = [f.name for f in schema.fields if not f.nullable]
    replace_table(require_fields(cast_to_schema(df, schema), required, table), path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, replacing earlier contents; timestamps keep their microseconds."""
    df.write.mode("overwrite").option("timestampFormat", MICROSECONDS).json(path)


def load_json_lines(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Bulk-load JSON lines under a schema; a malformed line or NULL required field fails the job.

    An empty folder loads as an empty table.
    """
    df = spark.read.schema(schema).option("mode", "FAILFAST").option("timestampFormat", MICROSECONDS).json(path)
    required = [f.name for f in schema.fields if not f.nullable]
    return require_fields(df, required, table)


def row_counts(spark: SparkSession, tables: dict[str, str], label_col: str = "table_name") -> DataFrame:
    """One row per written table with its row count, read back from storage."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label_col), "row_count"
        )
        for name, path in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def version_paths(spark: SparkSession, table_root: str) -> list[tuple[int, str]]:
    """Versions of a table written as `<root>/v=<n>`, oldest first."""
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(name[2:]), status.getPath().toString()))
    return sorted(found)


def latest_version(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    versions = version_paths(spark, table_root)
    return versions[-1] if versions else None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Let readers see a version that was written in several steps."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[str]:
    """Path of an intermediate table on storage that all executors share; removed when the block ends.

    Steps that read the table several times then scan its files instead of computing it again.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    try:
        df.write.parquet(path)
        yield path
    finally:
        remove_folder(df.sparkSession, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
