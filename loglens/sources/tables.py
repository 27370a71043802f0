"""Stored tables, one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet gives pushdown and pruning."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` as Parquet to a folder this run owns.

    ``overwrite`` is for folders the job itself created (run folders, a
    retried micro-batch); tables named by a caller are written with
    :func:`publish_table`, which never removes earlier files.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file or folder, on whatever file system it is."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _versions(spark: SparkSession, path: str, committed: bool = True) -> list[int]:
    """Version numbers under ``path``, listed through Hadoop's file system; by default only committed ones."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            if not committed or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[8:]))
    return sorted(out)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write a new version of the table at ``path`` and return its folder.

    Versions are folders ``version=<n>`` under ``path``; a rerun adds the
    next version, so readers of :func:`read_published` see the new table
    replace the old one as a whole, and nothing written before is deleted.
    A version counts once Spark has committed it (its ``_SUCCESS`` marker);
    the number of a write that crashed is passed over.
    """
    spark = df.sparkSession
    versions = _versions(spark, path, committed=False)
    target = f"{path.rstrip('/')}/version={(versions[-1] + 1) if versions else 1}"
    write_table(df, target, partition_by, mode="errorifexists", fmt=fmt)
    return target


def reread(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``path`` and read that version."""
    return df.sparkSession.read.parquet(publish_table(df, path))


def published_or(spark: SparkSession, path: str | None, first: DataFrame) -> DataFrame:
    """The newest version of the table at ``path``, or ``first`` while there is none."""
    return read_published(spark, path) if path and _versions(spark, path) else first


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a table written by :func:`publish_table`."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}")
