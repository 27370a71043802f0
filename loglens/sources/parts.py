"""Stored tables whose parts are replaced one by one.

A table has a part per value of one column. Rows are always written to new
folders; a small list names the folder of each part, and publishing the next
version of that list replaces all changed parts at once. Until then readers
see the table as it was, so a run that stops halfway loses nothing. Replaced
folders stay on storage until :func:`unused_folders` are removed by whoever
owns the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loglens.sources.tables import publish_table, published_or, write_table

_LISTED = "part string, folder string"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jpath)
    return [status.getPath().getName() for status in found if status.isDirectory()]


def _listed(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each part, relative to the table's rows; one entry per part."""
    listed = published_or(spark, f"{path}/parts", spark.createDataFrame([], _LISTED))
    return {row["part"]: row["folder"] for row in listed.collect()}


def replace_parts(rows: DataFrame, path: str, column: str, replaced: Iterable = ()) -> None:
    """Make ``rows`` the content of their parts, and of all parts named in ``replaced``.

    ``rows`` may be computed from the table itself. A part in ``replaced``
    without rows disappears; all others keep their files. ``column`` must not
    be NULL. A table takes one writer at a time.
    """
    spark, write = rows.sparkSession, f"write=w{uuid.uuid4().hex}"
    parts = _listed(spark, path)
    write_table(rows, f"{path}/rows/{write}", [column], mode="errorifexists")
    for value in replaced:
        parts.pop(f"{column}={value}", None)
    parts |= {name: f"{write}/{name}" for name in _folders(spark, f"{path}/rows/{write}") if name.startswith(f"{column}=")}
    publish_table(spark.createDataFrame(sorted(parts.items()), _LISTED).coalesce(1), f"{path}/parts")


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table as last published, with the columns of ``schema``; empty before the first write."""
    folders = [f"{path}/rows/{folder}" for folder in _listed(spark, path).values()]
    if not folders:
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders)
    return found.select(*spark.createDataFrame([], schema).columns)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that hold replaced parts, or parts of runs that did not finish."""
    used = set(_listed(spark, path).values())
    written = [f"{write}/{part}" for write in _folders(spark, f"{path}/rows") for part in _folders(spark, f"{path}/rows/{write}")]
    return [f"{path}/rows/{folder}" for folder in sorted(written) if folder not in used]
