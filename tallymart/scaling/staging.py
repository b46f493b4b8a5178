"""Helpers to materialize intermediate results and run independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymart import folders, settings

Result = TypeVar("Result")


def materialize(df: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives downstream
    steps column pruning and accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    location = folders.join(staging_dir or folders.scratch(spark, "stage"), "rows")
    df.write.parquet(location, compression=settings.get_parquet_codec(spark))
    return spark.read.schema(df.schema).parquet(location)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that one job's small final stages do not leave the cluster idle.

    All jobs run to completion. Results are returned in input order; the first failure is raised.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
    return [future.result() for future in futures]
