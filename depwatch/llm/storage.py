"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from depwatch.session import CHECKPOINT_CONF, ensure_checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps read the files, so a lost executor costs no recomputation and
    the planner knows the table's size.  The folder is new for each call, under
    ``spark.checkpoint.dir``, which every executor shares.
    """
    spark = df.sparkSession
    root = spark.conf.get(CHECKPOINT_CONF, None) or ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
