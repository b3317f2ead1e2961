"""Parquet input tables and the shared work folder for job outputs."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters push into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Headered CSV; with no ``schema`` the column types are inferred (one extra pass)."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def register_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> None:
    """Make DataFrames queryable from ``spark.sql`` under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def combine(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Union of frames by column name; ``distinct=True`` gives SQL ``UNION`` semantics."""
    if not frames:
        raise ValueError("combine needs at least one DataFrame")
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.distinct() if distinct else out


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from ``spark.checkpoint.dir``.

    Jobs write tables, stream sinks and stream checkpoints below this folder so
    that every executor can reach them and lineage can be cut by re-reading a
    written table.  The setting must name storage that all nodes share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        # In local mode driver and executors share one machine, so a private
        # folder made for this session is shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halyard-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` run over ``inputs`` in this application.

    Within one Spark application the same job over the same inputs maps to
    the same folder, which is what makes reruns idempotent (they replace or
    merge into their own output, and streams resume from their checkpoint).
    A new application starts from a fresh folder.
    """
    key = hashlib.sha1("|".join(inputs).encode("utf-8")).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return posixpath.join(work_root(spark), "halyard", app, job, key)
