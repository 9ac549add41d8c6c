"""Small file-system calls made from the Spark driver through Hadoop's FileSystem API.

They work for any scheme the cluster understands (hdfs://, file://, object
stores) and are used only for metadata: listing partition directories, moving
whole directories at commit time and writing small marker files. Row data is
always read and written by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPaths:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``; ``dst`` must not exist, its parent is created."""
        d = self._path(dst)
        self._fs.mkdirs(d.getParent())
        if not self._fs.rename(self._path(src), d):
            raise OSError(f"could not move {src} to {dst}")

    def move(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst`` when the parent of ``dst`` is known to exist."""
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def remove(self, path: str) -> None:
        """Delete a file or folder; only for those that the caller's own run has made."""
        if not self._fs.delete(self._path(path), True):
            raise OSError(f"could not delete {path}")

    def list_names(self, path: str, dirs_only: bool = False) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        out = []
        for status in self._fs.listStatus(p):
            if dirs_only and not status.isDirectory():
                continue
            out.append(status.getPath().getName())
        return sorted(out)

    def write_text(self, path: str, text: str) -> None:
        """Write a small file by writing a sibling and moving it into place."""
        tmp = self._path(path + ".writing")
        stream = self._fs.create(tmp, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        target = self._path(path)
        if self._fs.exists(target):
            raise FileExistsError(path)
        if not self._fs.rename(tmp, target):
            raise OSError(f"could not write {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def content_summary(self, path: str) -> tuple[int, int]:
        """(number of files, total bytes) below ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return int(summary.getFileCount()), int(summary.getLength())
