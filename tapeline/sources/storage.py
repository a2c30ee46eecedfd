"""File operations via the Hadoop FileSystem API, so they work on any storage Spark supports."""

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain
from typing import Any

from pyspark.sql import SparkSession

# Moves are I/O-bound rather than CPU-bound.
_PARALLEL_MOVES = 16


class Storage:
    """A wrapper around the Hadoop file system for ``location``.

    It never overwrites files, and deletes only directories reserved through :meth:`own_folder`.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` as a percent-encoded URI, as it appears in Spark's file metadata."""
        return self._path(self.qualified(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    @contextmanager
    def own_folder(self, directory: str) -> Iterator[str]:
        """Reserve an unused path as a temporary directory, and delete it if the block succeeds."""
        if self.exists(directory):
            raise FileExistsError(directory)
        yield directory
        self._files.delete(self._path(directory), True)

    def children(self, directory: str) -> dict[str, bool]:
        """Map the name of each entry in ``directory`` to whether it is a subdirectory."""
        listing = self._files.listStatus(self._path(directory))
        statuses = (listing[index] for index in range(len(listing)))
        return {status.getPath().getName(): status.isDirectory() for status in statuses}

    def read_json(self, path: str) -> Any:
        """Read a small JSON file."""
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def move_files(self, relative_paths: list[str], source: str, target: str) -> None:
        """Move ``relative_paths`` from ``source`` to ``target``, skipping missing files."""

        def move(path: str) -> None:
            if self.exists(f"{source}/{path}"):
                self.make_folder(f"{target}/{path}".rpartition("/")[0])
                self.rename(f"{source}/{path}", f"{target}/{path}")

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move, relative_paths))

    def merge_tree(self, source: str, target: str) -> list[str]:
        """Move the data under ``source`` into ``target``, preserving relative paths.

        A directory missing from the target is moved with a single rename. Returns the paths
        created by this call; after an interruption, another call moves the rest.
        """
        created_paths = []

        def merge_level(directory: str) -> list[str]:
            common_dirs = []
            for name, is_dir in self.children(source + directory).items():
                child = f"{directory}/{name}"
                if not is_dir and name.startswith(("_", ".")):
                    continue
                if not self.exists(target + child):
                    self.rename(source + child, target + child)
                    created_paths.append(target + child)
                elif is_dir:
                    common_dirs.append(child)
            return common_dirs

        pending_dirs = merge_level("")
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            while pending_dirs:
                pending_dirs = list(
                    chain.from_iterable(pool.map(merge_level, pending_dirs))
                )
        return created_paths

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
