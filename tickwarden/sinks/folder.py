"""File system helpers for any Hadoop-compatible storage that Spark can access."""

import fnmatch
import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted, non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern such as `*/day=*`, excluding hidden entries."""
        names = [""]
        for part in pattern.split("/"):
            entries = {
                name: self.names_in(name or ".") if "*" in part else [part]
                for name in names
            }
            names = [
                posixpath.join(name, entry)
                for name in names
                for entry in fnmatch.filter(entries[name], part)
            ]
        return names

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.move(temp_name, name)
        except FileExistsError:
            self.discard(temp_name)
            raise

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises `FileExistsError` instead of overwriting the destination."""
        self._files.mkdirs(self._entry(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(self.child(new_name))

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass paths they generated and wrote in this run."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._path_class(self.child(name))
