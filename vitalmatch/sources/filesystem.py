"""Basic file operations built on the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(str(path))
        self._configuration = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._configuration)

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def hidden_sibling(self) -> "Location":
        """Return a unique path in the same directory that Spark's readers ignore."""
        parent_dir = self._files.makeQualified(self._path).getParent().toString()
        return Location(self._spark, parent_dir) / f"_pending-{uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def first_line(self, max_bytes: int = 1 << 14) -> bytes:
        """Read the first line of the file, up to ``max_bytes`` bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(max_bytes)).partition(b"\n")[0]
        finally:
            stream.close()

    def write_bytes(self, content: bytes, replace: bool = False) -> None:
        """Write a small file atomically, so readers never see partial content."""
        temp_file = self.hidden_sibling()
        try:
            stream = self._files.create(temp_file._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()
            temp_file.move_to(self, replace)
        finally:
            temp_file.remove()

    def move_to(self, target: "Location", replace: bool = False) -> None:
        """Rename this file to ``target``, overwriting an existing file if ``replace`` is set."""
        if target.exists() and not (replace and target.is_file()):
            raise FileExistsError(f"{target} is in the way")
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._configuration
        )
        context.rename(self._path, target._path, options)

    def remove(self) -> None:
        """Recursively delete a file or directory. Use only on paths created by the current job."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
