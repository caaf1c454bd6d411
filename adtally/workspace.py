"""Where jobs keep their own tables, checkpoints and staged files.

Intermediate tables and streaming checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``, so they survive the loss of any
executor.  Jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when the cluster names none."""
    for get in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = get()
        except Exception:
            value = None
        if value:
            return value.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write their own tables need a shared folder"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/adtally/{name}-{uuid.uuid4().hex[:12]}"


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet.

    Any other failure to read is raised: taking it for a missing table would redo or lose work.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
