"""Helpers for caching query results across tests and inspecting query plans."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from areastat.plans.registry import get_all_queries

# Physical operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it reflects adaptive query execution (AQE) changes."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(operator in plan for operator in FORBIDDEN_OPERATORS), plan


@contextmanager
def guarded_checkpoints() -> Iterator[None]:
    """Validate the plan before each checkpoint, since lineage truncation hides it from the final query plan."""
    original_checkpoint = ClassicDataFrame.checkpoint

    def validate_and_checkpoint(df: DataFrame) -> DataFrame:
        assert_scalable(df)
        return original_checkpoint(df)

    with patch.object(ClassicDataFrame, "checkpoint", validate_and_checkpoint):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle records written by its jobs, including checkpoint jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


class QueryResultCache:
    """Cache query results by input directory and query name. Queries requested together run concurrently."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(6)
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, data_dir: str, names: Iterable[str]) -> None:
        for name in names:
            if (data_dir, name) not in self._started:
                self._started[data_dir, name] = self._pool.submit(
                    self._run, data_dir, name
                )

    def table(self, data_dir: str, name: str) -> pa.Table:
        self.start(data_dir, [name])
        return self._started[data_dir, name].result()

    def frames(self, data_dir: str, *names: str) -> list[pd.DataFrame]:
        self.start(data_dir, names)
        return [self.table(data_dir, name).to_pandas() for name in names]

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, data_dir: str, name: str) -> pa.Table:
        df = get_all_queries()[name](self._spark, data_dir)
        assert_scalable(df)
        return df.toArrow()
