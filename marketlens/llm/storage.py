"""Files that tasks write and read in a store that all machines share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from marketlens.session import shared_root


def new_folder(spark: SparkSession, label: str) -> str:
    """The address of a folder under the session's shared folder that no other run uses."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def create(folder: str, number: int, ending: str):
    """Open a new file of this task; returns its address and the open file.

    The name holds the task attempt, so a retried task never touches the files of the one before.
    Only files in the list that the job returns count; a lost attempt's files aren't in it.
    """
    task = TaskContext.get()
    uri = f"{folder}/part-{task.partitionId():06d}-{number:05d}-{task.taskAttemptId()}.{ending}"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for reading from any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
