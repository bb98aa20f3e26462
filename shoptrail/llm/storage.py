"""Binary files on shared storage, listed by Spark and opened inside tasks.

Tasks access them through Arrow file systems: local mounts, HDFS, S3, GCS and Azure.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return (path, size) for non-empty files under ``folder`` whose names match ``pattern``, without opening them."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS path", "length AS size")


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file, given by URI or absolute path, for random-access reads."""
    fs, file_path = FileSystem.from_uri(path)
    return fs.open_input_file(file_path)


def create_unique_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file, so that two task attempts never write to the same path.

    Writers report the path only once the file is complete, so partial files from failed attempts are never listed.
    """
    fs, parent = FileSystem.from_uri(folder)
    fs.create_dir(parent)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", fs.open_output_stream(
        f"{parent}/{name}", compression=None, buffer_size=1 << 20
    )
