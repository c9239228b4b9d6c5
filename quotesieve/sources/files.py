"""Folder listings and small marker files on any Hadoop-compatible file system."""

import json
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> "Location":
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return Location(self._spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Fetch all entries as one string; fetching them individually would take five Py4J calls each.
        jvm = self._spark._jvm
        entries = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(path)
        )
        lines = jvm.scala.Predef.genericWrapArray(entries).mkString("\n").split("\n")
        return sorted(line.rpartition("/")[2] for line in lines if line)

    def make_folder(self) -> None:
        """Create this folder and any missing parents. Does nothing if it already exists."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if the file is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return ""
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small file, creating parent folders as needed."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target`` on the same file system."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created during the current run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)


class JsonMetadataFile:
    """A small JSON object in a folder. Writes alternate between two files, so a crash leaves the last version intact."""

    def __init__(self, folder: Location):
        self._files = [folder / "even.json", folder / "odd.json"]

    def read(self) -> dict:
        """Return the latest fully written version, or ``{"version": -1}`` if there is none."""
        versions = [{"version": -1}]
        for file in self._files:
            with suppress(json.JSONDecodeError):
                versions.append(json.loads(file.read_text()))
        return max(versions, key=lambda content: content["version"])

    def write(self, content: dict) -> None:
        """Write ``content`` as the next version. Dates are serialized as strings."""
        version = self.read()["version"] + 1
        self._files[version % 2].write_text(
            json.dumps(content | {"version": version}, default=str)
        )
