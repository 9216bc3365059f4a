"""Small files in shared folders, through Hadoop's file system interface."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedFiles:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._at(path)
        return fs.exists(p)

    def names(self, folder: str) -> list[str]:
        """The names in a folder, in order; none when it doesn't exist."""
        p, fs = self._at(folder)
        return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []

    def read(self, path: str) -> str:
        p, fs = self._at(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> bool:
        """Create a file of ASCII text; False when the path is taken."""
        p, fs = self._at(path)
        try:
            stream = fs.create(p, False)
        except Exception:
            if fs.exists(p):
                return False
            raise
        stream.writeBytes(text)
        stream.close()
        return True

    def move(self, path: str, target: str) -> bool:
        """Give a file its final name in one step; False when that is taken."""
        p, fs = self._at(path)
        to = self._jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(to.getParent())
        return not fs.exists(to) and fs.rename(p, to)

    def modified(self, path: str) -> float:
        """When a file was last written, in seconds since 1970."""
        p, fs = self._at(path)
        return fs.getFileStatus(p).getModificationTime() / 1000

    def set_modified(self, path: str, seconds: float) -> None:
        p, fs = self._at(path)
        fs.setTimes(p, int(seconds * 1000), -1)


def path_exists(spark: SparkSession, path: str) -> bool:
    return SharedFiles(spark).exists(path)
