"""Lightweight metadata operations on the file system that Spark resolves for a path."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

LISTING_SCHEMA = "path string, modificationTime timestamp"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API for directory listings and small JSON files."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def children(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def walk(self, directory: str) -> Iterator[tuple[str, datetime]]:
        """Recursively yield each file's path and modification time, including files Spark skips."""
        fs, hadoop_path = self._locate(directory)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            path = status.getPath().toString()
            if status.isDirectory():
                yield from self.walk(path)
            else:
                yield path, _EPOCH + timedelta(
                    milliseconds=status.getModificationTime()
                )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI for a path, with special characters escaped."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def same_place(self, path_a: str, path_b: str) -> bool:
        """Check whether two paths resolve to the same fully qualified path."""
        qualified_a, qualified_b = (
            fs.makeQualified(path) for fs, path in map(self._locate, (path_a, path_b))
        )
        return qualified_a.equals(qualified_b)

    @staticmethod
    def as_pattern(path: str) -> str:
        """Escape glob characters in a path, since Spark readers treat every path as a glob."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)

    def move(self, source: str, target: str) -> None:
        """Move a file to `target`, which must not already exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._hadoop.Path(source), target_path
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def concatenate(self, sources: Iterable[str], target: str) -> None:
        """Stream the source files, in order, into `target`, which must not already exist."""
        fs, target_path = self._locate(target)
        with closing(fs.create(target_path, False)) as output_stream:
            for source_fs, source_path in map(self._locate, sources):
                with closing(source_fs.open(source_path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified_at(self, path: str) -> int:
        """Return a file's modification time in milliseconds since the epoch."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def read_json(self, path: str) -> dict | None:
        """Read a small JSON file, or return None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        """Write a small JSON file via rename. It may be briefly missing, but is never partial."""
        fs, temp_path = self._locate(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(temp_path, self._hadoop.Path(path), options)

    @contextmanager
    def work_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a temporary directory and delete it when the context exits successfully.

        The directory is kept on failure, because recovery may need its contents.
        """
        temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        yield temp_dir
        fs.delete(hadoop_path, True)
