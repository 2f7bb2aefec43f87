"""Reads configured through option maps instead of code."""

from __future__ import annotations

import logging
import string
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    isnotnull,
    map_from_entries,
    max_by,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StringType

from keyslice.functions.literals import create_literal_df
from keyslice.operators.balance import balanced_plan, plan_ranges
from keyslice.operators.buckets import NullKeyError
from keyslice.operators.filters import MatchCondition, filter_match
from keyslice.operators.scan import MAX_PARTITIONS, repartition_by_plan
from keyslice.operators.slots import number_slots
from keyslice.plans import Plan, RangePlan, Slots
from keyslice.plans.options import OPTION_NAMES, OptionError, ReadOptions, SourceOptions
from keyslice.sources.costs import ReadCosts
from keyslice.sources.parquet import ParquetSource
from keyslice.sources.pushed import scan_pushed
from keyslice.sources.snapshots import Snapshot
from keyslice.sources.statistics import SourceStatistics

log = logging.getLogger(__name__)


def open_collection(
    collections: Mapping[str, DataFrame], read: ReadOptions
) -> DataFrame:
    """Return the configured collection. Raise ``OptionError`` if it or its string key is missing."""
    df = collections.get(read.collection)
    if df is None:
        raise OptionError(
            f"collection must be one of {list(collections)}, not {read.collection!r}"
        )
    if read.key not in df.columns or df.schema[read.key].dataType != StringType():
        raise OptionError(
            f"{read.collection} has no top-level string column {read.key!r}"
        )
    return df


def scan_configured(
    collections: Mapping[str, DataFrame],
    options: Mapping[str, str],
    match: MatchCondition = None,
) -> DataFrame:
    """Read the configured collection and partition it with the configured strategy.

    Raises:
        OptionError: if the options are invalid. Raised before any data is read.
        NullKeyError: if range partitioning is requested and any row has a null key.
        LayoutError: if the number of slices exceeds Spark's partition limit.
    """
    return repartition_by_plan(
        *_labelled(collections, ReadOptions.parse(options), match)
    )


class ConfiguredSource:
    """A data source defined by an option map and opened with its reader options.

    Attributes:
        rows: The rows that match the configured filter.

    Raises:
        OptionError: if the key is not a top-level string column of the source.
    """

    def __init__(self, spark: SparkSession, options: SourceOptions) -> None:
        self._options = options
        self._key = options.read.key
        path = options.path
        reader_options = options.reader_options
        if options.version is not None:
            self._parquet = Snapshot(
                spark, path, options.version, options=reader_options
            )
        elif options.format == "parquet":
            self._parquet = ParquetSource(
                spark, path, options.schema, options=reader_options
            )
        if options.format == "parquet":
            df = self._parquet.rows_near(options.match)
        else:
            df = spark.read.options(**reader_options).load(
                path, options.format, options.schema
            )
        open_collection({options.read.collection: df}, options.read)
        self.rows = filter_match(df, options.match)

    def profile(self) -> dict[str, int | str | None]:
        """Return the row count and the minimum and maximum key of the matching rows."""
        if self._options.statistics:
            stats = (self._statistics.count(), *self._statistics.key_bounds())
        else:
            stats = self.rows.agg(
                count("*"), F.min(self._key), F.max(self._key)
            ).first()
        return dict(zip(("n_rows", "min_key", "max_key"), stats))

    def plan(self) -> Plan:
        """Return the partition plan for the configured strategy."""
        strategy = self._options.read.strategy
        return (
            strategy
            if isinstance(strategy, Slots)
            else RangePlan.from_table(self.plan_table())
        )

    def plan_table(self) -> DataFrame:
        """Return the slices with their row counts, as ``plan_ranges`` or ``number_slots`` does."""
        strategy = self._options.read.strategy
        if isinstance(strategy, Slots):
            return number_slots(self.rows, self._key, strategy)
        if self._options.statistics:
            return self._statistics.plan_ranges(strategy)
        return plan_ranges(self.rows, self._key, strategy)

    def scan(self) -> DataFrame:
        """Plan the read and return each row in the partition given by its ``partition_id``."""
        plan = self.plan()
        if self._is_pushed(plan):
            return scan_pushed(self._parquet, self._key, plan, self._options.match)
        assign_partitions = plan.select if isinstance(plan, Slots) else plan.label
        return repartition_by_plan(assign_partitions(self.rows, self._key), plan)

    def _is_pushed(self, plan: Plan) -> bool:
        if self._options.pushdown is not None or self._options.format != "parquet":
            return bool(self._options.pushdown)
        costs = ReadCosts(self._parquet, self._key, plan, self._options.match)
        log.info(
            "pushed, a row of %s is read %.1f times",
            self._options.path,
            costs.amplification,
        )
        return costs.beats_a_shuffle

    @cached_property
    def _statistics(self) -> SourceStatistics:
        return SourceStatistics(self._parquet, self._key, self._options.match)


def load_configured(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Run an end-to-end read from one option map: open the source, filter, plan and partition.

    The map holds the partitioner options, the ``SourceOptions`` and any options to pass through to
    Spark's reader. Raises the same errors as ``scan_configured``.
    """
    return ConfiguredSource(spark, SourceOptions.parse(options)).scan()


def count_configured(
    collections: Mapping[str, DataFrame],
    options: Mapping[str, str],
    match: MatchCondition = None,
) -> int:
    """Count the rows of ``scan_configured``, even if the plan exceeds Spark's partition limit."""
    labelled_df, plan = _labelled(collections, ReadOptions.parse(options), match)
    return (
        repartition_by_plan(labelled_df, plan)
        if plan.count <= MAX_PARTITIONS
        else labelled_df
    ).count()


def load_and_print_count(
    collections: Mapping[str, DataFrame],
    options: Mapping[str, str],
    match: MatchCondition = None,
) -> int:
    """Load the configured collection, then print and return its row count."""
    n_rows = count_configured(collections, options, match)
    print(n_rows)
    return n_rows


def run_read_jobs(
    collections: Mapping[str, DataFrame], options_df: DataFrame, concurrency: int = 4
) -> DataFrame:
    """Run every job in an option table. A rejected job is logged and does not stop the others.

    Args:
        options_df: ``job_name``, ``option_name``, ``option_value`` and ``option_id``. Duplicate
            options resolve to the value with the highest id.
        concurrency: The maximum number of reads submitted to Spark at once.

    Returns:
        One row per job: ``job_name``, ``accepted``, and either ``tasks`` and ``n_rows`` or the
        ``reason`` for the rejection.
    """
    spark = options_df.sparkSession

    @inheritable_thread_target(spark)
    def run_job(job: Row) -> dict:
        try:
            n_rows = count_configured(collections, job.options)
        except (OptionError, NullKeyError) as error:
            log.warning("read job %s rejected: %s", job.job_name, error)
            return {"job_name": job.job_name, "accepted": False, "reason": str(error)}
        tasks = ReadOptions.parse(job.options).tasks
        return {
            "job_name": job.job_name,
            "accepted": True,
            "tasks": tasks,
            "n_rows": n_rows,
        }

    with ThreadPoolExecutor(concurrency) as pool:
        results = list(
            pool.map(run_job, _resolve_job_options(options_df).toLocalIterator())
        )
    schema = (
        "job_name string, accepted boolean, tasks bigint, n_rows bigint, reason string"
    )
    return create_literal_df(spark, results, schema)


def _labelled(
    collections: Mapping[str, DataFrame], read: ReadOptions, match: MatchCondition
) -> tuple[DataFrame, Plan]:
    """Plan a read and return the selected rows, labelled with ``partition_id``, and the plan."""
    filtered_df = filter_match(open_collection(collections, read), match)
    if isinstance(read.strategy, Slots):
        return read.strategy.select(filtered_df, read.key), read.strategy
    plan = balanced_plan(filtered_df, read.key, read.strategy)
    return plan.label(filtered_df, read.key), plan


def _resolve_job_options(options_df: DataFrame) -> DataFrame:
    """Return one row per job with a map of the latest value of each recognized option."""
    normalized_name = translate(
        "option_name", string.ascii_uppercase, string.ascii_lowercase
    )
    known_name = when(
        normalized_name.isin([option.lower() for option in OPTION_NAMES]),
        normalized_name,
    )
    entry = when(isnotnull("name"), struct("name", "value"))
    return (
        options_df.groupBy("job_name", known_name.alias("name"))
        .agg(max_by("option_value", "option_id").alias("value"))
        .groupBy("job_name")
        .agg(map_from_entries(collect_list(entry)).alias("options"))
    )
