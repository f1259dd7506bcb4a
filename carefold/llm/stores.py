"""Files that tasks write to the session's shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carefold.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a fresh folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def store(address: str):
    """The file system of an address, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(address)


def create(folder: str, name: str):
    """A new file for writing, and its address.  Each attempt of a task gets a name of its own."""
    files, path = store(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex[:16]}-{name}"
    return files.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def one_task_each(files: DataFrame, address: str, most: int = 50_000) -> DataFrame:
    """A written list of files, dealt evenly over as many tasks as there are files, or ``most``.

    The number is stated because Spark would merge such short rows into one task.
    """
    return files.repartitionByRange(min(max(files.count(), 1), most), address)
