"""Resumable batch loading for a corpus that is too large to load reliably in a single run."""

import json
from datetime import datetime
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx

from clearshelf.functions.times import DEFAULT_RUN_TIME
from clearshelf.operators.merging import deduplicate_documents
from clearshelf.plans.inputs import (
    load_cache_rules,
    load_validated_files,
    union_with_label,
)
from clearshelf.sources.storage import Location, unique_work_path
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import Versions, publish

BATCH_BYTES = 1 << 40
MIN_BATCHES = 3


class BatchedLoad:
    """A batched load of ``xml_files``. All progress is stored in ``output_dir``, so any process can resume it.

    Version 0 of ``output_dir/batches`` stores the ``file_id`` range of each batch, which allows scan pruning.
    Version n holds the documents and rejected rows of the n-th range, and is ignored until it is committed.
    """

    def __init__(
        self, tables: Tables, output_dir: str, run_time: datetime = DEFAULT_RUN_TIME
    ):
        self.tables = tables
        self.output_dir = output_dir
        self.run_time = run_time
        self.batches = Versions(tables.spark, f"{output_dir}/batches")

    def advance(self, max_batches: int | None = None) -> bool:
        """Load pending batches, up to ``max_batches`` if given. Return True when all batches are committed."""
        bounds = [None, *self._cuts(), None]
        committed = dict(self.batches.newest_first())
        pending = [
            batch_id for batch_id in range(1, len(bounds)) if batch_id not in committed
        ]
        for batch_id in pending[:max_batches]:
            lower_bound, upper_bound = bounds[batch_id - 1 : batch_id + 1]
            files = (
                self._screened
                if lower_bound is None
                else self._screened.where(col("file_id") > lower_bound)
            )
            with self.batches.commit(batch_id) as batch:
                batch.write_screened(
                    "docs",
                    (
                        files
                        if upper_bound is None
                        else files.where(col("file_id") <= upper_bound)
                    ),
                )
        return pending[:max_batches] == pending

    def finish(self) -> DataFrame:
        """Load pending batches, publish the latest file per public id as ``docs``, and return counts by repository."""
        self.advance()
        batches = [batch for batch_id, batch in self.batches.newest_first() if batch_id]
        reader = self.tables.spark.read.schema(self._screened.schema)
        accepted, rejected = (
            reader.parquet(*[batch.path(name) for batch in batches])
            for name in ("docs", "quarantine")
        )
        latest = deduplicate_documents(accepted, col("repos_pid"), "file_id").drop(
            "problem", "reason"
        )
        with publish(self.tables, self.output_dir) as output:
            docs = output.write("docs", latest.selectExpr("file_id AS doc_id", "*"))
        dfs_by_outcome = {"accepted": accepted, "rejected": rejected, "stored": docs}
        outcomes = union_with_label(
            "outcome",
            {
                name: df.select("repo_label", "file_id")
                for name, df in dfs_by_outcome.items()
            },
        )
        return outcomes.groupBy("repo_label").agg(
            expr("count_if(outcome != 'stored') AS files"),
            expr("count_if(outcome = 'rejected') AS rejected"),
            expr(
                "count_if(outcome = 'accepted') - count_if(outcome = 'stored') AS replaced"
            ),
            expr("count_if(outcome = 'stored') AS stored"),
            expr(
                "max(file_id) FILTER (WHERE outcome = 'stored') AS last_stored_file_id"
            ),
        )

    @cached_property
    def _screened(self) -> DataFrame:
        files = self.tables.spread("xml_files", MIN_BATCHES)
        return load_validated_files(
            self.tables, load_cache_rules(self.tables), self.run_time, files
        )

    def _cuts(self) -> list[int]:
        """Return the inclusive upper ``file_id`` bound of each batch except the last, computed once and persisted."""
        spark = self.tables.spark
        input_bytes = self.tables.size("xml_files")
        plan_version = dict(self.batches.newest_first()).get(0)
        if plan_version is None:
            num_batches = max(MIN_BATCHES, ceil(input_bytes / BATCH_BYTES))
            quantiles = percentile_approx(
                "file_id", [i / num_batches for i in range(1, num_batches)]
            )
            upper_bounds = sorted(
                set(self.tables["xml_files"].agg(quantiles).first()[0] or [])
            )
            with self.batches.commit(0) as plan_version:
                Location(spark, f"{plan_version.folder}/plan.json").create(
                    json.dumps({"bytes": input_bytes, "cuts": upper_bounds})
                )
        plan = json.loads(
            Location(spark, f"{plan_version.folder}/plan.json").read_text()
        )
        if plan["bytes"] != input_bytes:
            raise ValueError(
                f"{self.output_dir} holds the progress of a load of other files"
            )
        return plan["cuts"]


def corpus_load_resume(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    batches_per_run: int = 2,
) -> DataFrame:
    """Load XML files ``batches_per_run`` batches at a time, resuming each run from the persisted progress."""
    if batches_per_run < 1:
        raise ValueError("a run must load at least one batch")
    output_dir = output_dir or unique_work_path(spark)
    while True:
        load = BatchedLoad(Tables(spark, data_dir), output_dir)
        if load.advance(batches_per_run):
            return load.finish()
