"""Small file-system operations through Hadoop's FileSystem, so they work on any cluster store.

Used for run markers and for switching which version of a table readers see.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

POINTER = "_CURRENT."


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker, that readers see whole or not at all.

    A file that exists is absent for a moment while it is replaced; what
    readers must always find belongs in `set_current`.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in `folder`; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the pointer files in `folder`, ascending."""
    return sorted(int(n[len(POINTER):]) for n in names(spark, folder) if n.startswith(POINTER) and n[len(POINTER):].isdigit())


def set_current(spark: SparkSession, folder: str, target: str) -> None:
    """Make `target` the version that readers of `folder` see.

    Each switch adds a pointer file with the next number and touches no
    earlier one, so a stop at any moment leaves the old version or the new one current.
    """
    number = (_versions(spark, folder) or [0])[-1] + 1
    write_text(spark, f"{folder.rstrip('/')}/{POINTER}{number}", target)


def get_current(spark: SparkSession, folder: str) -> str | None:
    """The version named by the pointer file with the highest number, if there is one."""
    versions = _versions(spark, folder)
    return read_text(spark, f"{folder.rstrip('/')}/{POINTER}{versions[-1]}") if versions else None


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """True when a Parquet folder was fully committed (Spark writes _SUCCESS last)."""
    return exists(spark, table_path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Stable digest of the files under `folder` (names, sizes, modification times)."""
    import hashlib

    fs, p = _fs(spark, folder)
    it = fs.listFiles(p, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:16]
