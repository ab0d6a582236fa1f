"""Output names and sinks: one censored file per document, and reports.

Writing a file per document happens on the executors (``foreachPartition``)
into a shared folder.  Each file is written under a temporary name in the
same folder and renamed into place, so a retried or speculative task never
leaves a partial file, and a rerun overwrites with identical bytes.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROOT = "/data/maildir/"
TEMP_SUFFIX = ".partial"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def stem(name: Column) -> Column:
    """The file name without its last extension; a leading dot is no extension."""
    return F.regexp_replace(name, r"(?s)(?<=.)\.[^.]*$", "")


def output_name(path: Column) -> Column:
    return F.concat(stem(file_name(path)), F.lit(".censored"))


def output_path(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """Path below ``root`` with the file name replaced by its output name."""
    relative = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    folder = F.regexp_extract(relative, r"(?s)^(.*/)[^/]*$", 1)
    return F.concat(folder, output_name(path))


def output_file_names(paths: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """path, output_name, output_path, n_paths_same_name for distinct paths."""
    distinct = paths.select("path").distinct()
    named = distinct.select("path", output_name(F.col("path")).alias("output_name"), output_path(F.col("path"), root).alias("output_path"))
    counts = named.groupBy("output_name").agg(F.count("*").alias("n_paths_same_name"))
    return named.join(counts, "output_name").select("path", "output_name", "output_path", "n_paths_same_name")


def output_name_collisions(paths: DataFrame) -> DataFrame:
    """output_name, n_paths, paths for names that two or more paths would write."""
    named = paths.select("path").distinct().select("path", output_name(F.col("path")).alias("output_name"))
    shared = named.groupBy("output_name").agg(F.count("*").alias("n_paths")).where(F.col("n_paths") >= 2)
    return named.join(shared, "output_name").groupBy("output_name", "n_paths").agg(F.sort_array(F.collect_list("path")).alias("paths"))


class OutputCollision(RuntimeError):
    """Two documents would be written to the same output file."""


def check_collisions(rows: DataFrame, key: str = "output_path", most: int = 1) -> None:
    """Raise before anything is written when more than ``most`` rows share an output key."""
    clash = rows.groupBy(key).count().where(F.col("count") > most).limit(5).collect()
    if clash:
        raise OutputCollision("output collision: " + ", ".join(f"{r[key]} x{r['count']}" for r in clash))


def _complete(target: str, data: bytes) -> bool:
    try:
        if os.path.getsize(target) != len(data):
            return False
        with open(target, "rb") as handle:
            return handle.read() == data
    except OSError:
        return False


def _write_partition(folder: str, skip_complete: bool = False):
    def write(rows) -> None:
        for row in rows:
            target = os.path.join(folder, row["output_path"])
            data = (row["redacted"] or "").encode("utf-8")
            if skip_complete and _complete(target, data):
                continue
            directory = os.path.dirname(target)
            os.makedirs(directory, exist_ok=True)
            fd, temp = tempfile.mkstemp(prefix=".", suffix=TEMP_SUFFIX, dir=directory)
            with os.fdopen(fd, "wb") as handle:
                handle.write(data)
            os.replace(temp, target)

    return write


def write_files(rows: DataFrame, folder: str) -> None:
    """Write ``redacted`` of each row to ``folder/output_path``; see :func:`check_collisions`."""
    rows.select("output_path", "redacted").foreachPartition(_write_partition(folder))


def write_censored_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``redacted`` of each row to ``folder/output_path``; return sizes.

    ``rows`` needs output_path, doc_id and redacted.  Fails before writing
    when two rows share an output path.  Files hold exactly the UTF-8 bytes
    of the text.  Returns output_path, doc_id, n_bytes.
    """
    check_collisions(rows)
    write_files(rows, folder)
    return rows.select("output_path", "doc_id", F.octet_length("redacted").cast("bigint").alias("n_bytes"))


def remove_partial_files(folder: str) -> int:
    """Delete temporary files this writer left behind in ``folder``.

    Only names the writer itself creates (a leading dot and the partial
    suffix) are removed.
    """
    removed = 0
    for directory, _, files in os.walk(folder):
        for name in files:
            if name.startswith(".") and name.endswith(TEMP_SUFFIX):
                os.remove(os.path.join(directory, name))
                removed += 1
    return removed


def write_reports(rows: DataFrame, destination: str | None) -> None:
    """Save every document's report as text lines in a new folder; no destination writes nothing."""
    if destination is None:
        return
    rows.select("report").write.text(destination)
