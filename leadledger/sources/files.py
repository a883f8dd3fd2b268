"""Batch and streaming readers for tables stored as Parquet or ORC files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FileFormat = Literal["parquet", "orc"]


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat = "parquet",
    recursive: bool = False,
) -> DataFrame:
    """Read files, whose schemas may differ, into one DataFrame with the declared ``schema``.

    Columns are resolved by name: those missing from a file are null, and those not in ``schema`` are
    ignored. With ``recursive``, all subdirectories are read and partition discovery is disabled.
    """
    return spark.read.load(path, file_format, schema, recursiveFileLookup=recursive)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Stream files as they arrive in ``path`` or any of its subdirectories, oldest first."""
    options = {"recursiveFileLookup": True} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.load(path, file_format, schema, **options)
