"""Small text files and existence tests through Hadoop's file systems.

Every path is resolved as Spark resolves it, so one without a scheme lies on
the cluster's default file system, beside the tables that Spark writes there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """The file system of ``path`` and its full form on it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system, system.makeQualified(found)


def exists(spark: SparkSession, path: str) -> bool:
    system, found = _resolve(spark, path)
    return bool(system.exists(found))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small file, or None where there is none."""
    system, found = _resolve(spark, path)
    if not system.exists(found):
        return None
    stream = system.open(found)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers see the old content or the new
    one, also when the writer stops half-way."""
    system, target = _resolve(spark, path)
    fresh = target.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = system.create(fresh, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), system.getConf()).rename(fresh, target, options)


def stored_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Size of all files under ``paths``; a path that does not exist has none."""
    found = [_resolve(spark, path) for path in paths]
    return sum(system.getContentSummary(path).getLength() for system, path in found if system.exists(path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made earlier in the same job."""
    system, found = _resolve(spark, path)
    system.delete(found, True)


def parquet_columns(spark: SparkSession, path: str) -> Iterator[tuple[str, set[str]]]:
    """Every Parquet file under ``path`` with the names of its columns, read from its footer alone."""
    system, found = _resolve(spark, path)
    parquet, entries, listing = spark._jvm.org.apache.parquet.hadoop, [], system.listFiles(found, True)
    while listing.hasNext():
        entry = listing.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            entries.append(entry)

    def columns(entry) -> tuple[str, set[str]]:
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromStatus(entry, system.getConf()))
        try:
            return entry.getPath().toString(), {f.getName() for f in reader.getFileMetaData().getSchema().getFields()}
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=16) as pool:
        yield from pool.map(columns, entries)


def signature(spark: SparkSession, folder: str) -> tuple:
    """Name, time, size and number of files of everything in ``folder``, which change with its content."""
    system, found = _resolve(spark, folder)
    if not system.exists(found):
        return ()
    entries = []
    for entry in system.listStatus(found):
        total = system.getContentSummary(entry.getPath())
        entries.append((entry.getPath().getName(), entry.getModificationTime(), total.getLength(), total.getFileCount()))
    return tuple(sorted(entries))
