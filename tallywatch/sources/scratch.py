"""Scratch space for intermediate results, on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.tables import resolve_hadoop_path, write_parquet

# Per-thread stack of scratch directory lists, one list per active ``materialize_and_clean_up`` call.
_INTERMEDIATES: dict[int, list[list[str]]] = {}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/tallywatch/{purpose}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, purpose: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage and survive executor loss."""
    scratch_path = new_scratch_path(frame.sparkSession, purpose)
    materialized = write_parquet(frame, scratch_path, options)
    if scopes := _INTERMEDIATES.get(get_ident()):
        scopes[-1].append(scratch_path)
    return materialized


def materialize_and_clean_up(
    build_fn: Callable[[], DataFrame],
    purpose: str,
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it created."""
    scopes = _INTERMEDIATES.setdefault(get_ident(), [])
    scopes.append([])
    try:
        frame = build_fn()
    finally:
        intermediate_dirs = scopes.pop()
    materialized = materialize_fn(frame, purpose)
    for intermediate_dir in intermediate_dirs:
        file_system, path = resolve_hadoop_path(frame.sparkSession, intermediate_dir)
        file_system.delete(path, True)
    return materialized


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with tasks in the driver process."""
    return spark.conf.get("spark.master").split("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallywatch-"))
    return context.getCheckpointDir()
