"""File operations for committing output on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark import RDD
from pyspark.sql import SparkSession

# Longer file lists are concatenated in batches to keep each file system request small.
FILES_PER_CONCAT = 500

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` of a path. Only metadata and small files pass through the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._api = spark._jvm.org.apache.hadoop.fs
        self._path = self._api.Path
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def can_concat(self, path: str) -> bool:
        """Return whether the file system natively supports concatenation."""
        return self._files.hasPathCapability(self._path(path), _CONCAT_CAPABILITY)

    def sizes_in(self, folder: str) -> dict[str, int]:
        """Return each entry's size by name, or an empty dict if the folder does not exist."""
        entries = (
            self._files.listStatus(self._path(folder))
            if self._files.exists(self._path(folder))
            else []
        )
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def size_of(self, path: str) -> int | None:
        """Return the total size of a file or folder in bytes, or None if it does not exist."""
        hadoop_path = self._path(path)
        return (
            self._files.getContentSummary(hadoop_path).getLength()
            if self._files.exists(hadoop_path)
            else None
        )

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create(self, path: str, content: bytes) -> None:
        """Write a small file that must not exist yet."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(bytearray(content))

    def concat(self, target: str, sources: Sequence[str]) -> None:
        """Concatenate non-empty files in the same folder into a new file. The sources may be deleted."""
        while len(sources) > FILES_PER_CONCAT:
            starts = range(0, len(sources), FILES_PER_CONCAT)
            batches = {
                f"{target}-{len(sources)}-{start}": sources[
                    start : start + FILES_PER_CONCAT
                ]
                for start in starts
            }
            for batch_target, batch in batches.items():
                self.concat(batch_target, batch)
            sources = list(batches)
        paths = self._gateway.new_array(self._path, len(sources))
        paths[:] = [self._path(source) for source in sources]
        # Some file systems append to the target and others overwrite it. An empty target makes both equivalent.
        self.create(target, b"")
        self._files.concat(self._path(target), paths)

    def rename(self, source: str, target: str) -> None:
        """Rename a file. The target must not exist yet."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot rename {source} to {target}.")

    def commit(self, staging_path: str, target: str) -> None:
        """Rename a staged file to ``target``, overwriting any existing file. Readers never see a partial file."""
        rename_enum = getattr(self._api, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._api.FileUtil.rename(
            self._files, self._path(staging_path), self._path(target), options
        )

    def drafts_beside(self, target: str) -> AbstractContextManager[str]:
        """Create a hidden staging folder next to ``target``. It is deleted on exit, with any uncommitted files."""
        return self.temporary_folder(
            self._files.makeQualified(self._path(target)).getParent().toString(),
            "_draft",
        )

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder and delete it recursively on exit."""
        folder = self._path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._files.delete(folder, True)

    @contextmanager
    def temporary_checkpoint(self, rows: RDD) -> Iterator[None]:
        """Checkpoint an RDD and delete the checkpoint on exit. The RDD must not be checkpointed already."""
        if rows.isCheckpointed():
            raise ValueError("The rows have a checkpoint already.")
        rows.checkpoint()
        rows.count()
        try:
            yield
        finally:
            self._files.delete(self._path(rows.getCheckpointFile()), True)
