"""Lightweight file operations through Spark's Hadoop FileSystem client, so any URL scheme Spark supports works."""

import uuid
from collections.abc import Collection, Iterator

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Never occurs in a path, so a whole list can be passed to or from the JVM in one Py4J call.
_SEPARATOR = "\0\0"


class FileSystemClient:
    """Client for the file system containing ``root``. Intended for listings and small metadata files, not bulk data."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("hadoop.fs.Path")
        self._client = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URL, in the same form as directory listings."""
        return self._client.makeQualified(self._path(path)).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._client.makeQualified(self._path(path)).toUri().getPath()

    def resolved(self, path: str) -> str:
        """Resolve an existing path through any mount table to its underlying URL."""
        return self._client.resolvePath(self._path(path)).toString()

    def size(self, directory: str) -> int:
        return self._client.getContentSummary(self._path(directory)).getLength()

    def matches_any(self, pattern: str) -> bool:
        return bool(self._client.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, sorted by name."""
        return self._paths_of(self._client.globStatus(self._path(pattern)))

    def last_match(self, pattern: str) -> str | None:
        """Return the matching path that sorts last by name, or None if nothing matches."""
        statuses = self._client.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def other_files(
        self, directory: str, known_urls: Collection[str]
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the URL, size and modification time of files under a qualified directory, except ``known_urls``."""
        known_dirs, pending_dirs = set(), [directory]
        for url in known_urls:
            while (url := url.rpartition("/")[0]) and url not in known_dirs:
                known_dirs.add(url)
        while pending_dirs:
            dir_urls = self._java("commons.lang3.StringUtils").splitByWholeSeparator(
                _SEPARATOR.join(pending_dirs), _SEPARATOR
            )
            statuses = self._client.listStatus(
                self._java("hadoop.util.StringUtils").stringToPath(dir_urls)
            )
            pending_dirs = []
            for index, url in enumerate(self._paths_of(statuses)):
                if url in known_urls:
                    continue
                if url in known_dirs or (status := statuses[index]).isDirectory():
                    pending_dirs.append(url)
                elif not self._is_checksum(url):
                    yield url, status.getLen(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        return self.read_head(path, 2**31 - 1).decode()

    def read_head(self, path: str, n_bytes: int, decompress: bool = False) -> bytes:
        """Read the first ``n_bytes`` of a file, optionally decompressing it based on its extension."""
        if decompress:
            stream = self._java("spark.io.HadoopCodecStreams").createInputStream(
                self._settings, self._path(path)
            )
        else:
            stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._client.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create ``path`` atomically. Fails if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_path, text.encode())
        self.move(temp_path, path)

    def copy(self, source: str, target: str) -> None:
        """Stream a file to a new path on any file system."""
        source_path = self._path(self.resolved(source))
        target_path = self._path(target)
        source_fs = source_path.getFileSystem(self._settings)
        # A ChecksumFileSystem cannot open names containing a colon, so use the raw file system.
        if self._keeps_checksums(source_fs):
            source_fs = source_fs.getRawFileSystem()
        target_fs = target_path.getFileSystem(self._settings)
        self._java("hadoop.fs.FileUtil").copy(
            source_fs, source_path, target_fs, target_path, False, self._settings
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Fails if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._client.mkdirs(self._path(path))

    def modified(self, path: str) -> int:
        return self._client.getFileStatus(self._path(path)).getModificationTime()

    def set_modified(self, path: str, time_ms: int) -> None:
        self._client.setTimes(self._path(path), time_ms, -1)

    def remove_tree(self, path: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._client.delete(self._path(path), True)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.{class_name}")

    def _paths_of(self, statuses) -> list[str]:
        if not statuses:
            return []
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
            .split(_SEPARATOR)
        )

    def _keeps_checksums(self, fs) -> bool:
        return is_instance_of(
            self._spark.sparkContext._gateway,
            fs,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        )

    def _is_checksum(self, url: str) -> bool:
        """Check whether the URL is a ``.crc`` checksum sidecar file maintained by the local file system."""
        name = url.rpartition("/")[2]
        if not (name.startswith(".") and name.endswith(".crc")):
            return False
        return self._keeps_checksums(
            self._path(self.resolved(url)).getFileSystem(self._settings)
        )
