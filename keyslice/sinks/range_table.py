"""Persistent range-partitioned tables that support shuffle-free joins and aggregations by key.

::

    <path>/layout.json
    <path>/appends/0000000001.json
    <path>/data/append_id=<random>/*.parquet

Hash bucketing is the only on-disk distribution that Spark tracks. Each row therefore carries a
*routing key*, a salt that hashes it into a bucket of its range; see ``functions.steering``. Spark
then knows that equal keys are co-located, even with its default configuration.

Each bucket is read by one task, so large ranges are split into multiple buckets by key hash. With
``n`` buckets per range, bucket ``i`` contains only keys from range ``i div n``.

The table directory is self-describing. Opening it registers it in the session catalog, so no
metastore is needed. Spark allows 100,000 buckets unless
``spark.sql.sources.bucketing.maxBuckets`` is raised.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from keyslice.files import Journal, write_json_atomic, read_json, resolve_path
from keyslice.functions.keys import resolve_string_key
from keyslice.functions.steering import with_hash_salt
from keyslice.plans import RangePlan
from keyslice.sinks.export import VerificationError

ROUTING_KEY = "range_steer"
# Approximate upper limit on planned rows per bucket.
ROWS_PER_BUCKET = 2**17

_APPEND_ID = "append_id"
_MAX_BUCKETS = 100_000


class PlanMismatchError(ValueError):
    """The tables in a co-partitioned join have different range boundaries or bucket counts."""


@dataclass(frozen=True)
class PartitionedRows:
    """Rows partitioned by a range plan. All methods preserve the partitioning.

    Attributes:
        steered: The rows with their ``ROUTING_KEY`` column, which determines each key's bucket.
    """

    steered: DataFrame
    key: str
    plan: RangePlan
    buckets_per_range: int = 1

    def where(self, condition: Column | str) -> PartitionedRows:
        """Filter rows by a condition."""
        return replace(self, steered=self.steered.where(condition))

    def select(self, *columns: Column | str) -> PartitionedRows:
        """Select the key and the given columns."""
        return replace(
            self, steered=self.steered.select(self.key, ROUTING_KEY, *columns)
        )

    def per_key(self, *aggregates: Column) -> PartitionedRows:
        """Aggregate to one row per key."""
        return replace(
            self, steered=self.steered.groupBy(self.key, ROUTING_KEY).agg(*aggregates)
        )

    def join(self, other: PartitionedRows, how: str = "inner") -> PartitionedRows:
        """Run a co-partitioned join on the key. Callers should pre-aggregate a side with hot keys.

        Raises:
            PlanMismatchError: if the two sides have different ranges or bucket counts.
        """
        if self.plan.cuts != other.plan.cuts:
            raise PlanMismatchError(
                "the tables are cut at different keys; store both by one plan"
            )
        if self.buckets_per_range != other.buckets_per_range:
            raise PlanMismatchError(
                "the tables differ in buckets_per_range; store both alike"
            )
        right_df = other.steered.withColumnRenamed(other.key, self.key).hint("merge")
        return replace(
            self, steered=self.steered.join(right_df, [self.key, ROUTING_KEY], how)
        )

    def rows(self) -> DataFrame:
        """Return the rows with their ``partition_id``."""
        partition_id = (F.hash(self.key, ROUTING_KEY) / self.buckets_per_range).cast(
            "int"
        )
        return self.steered.withColumn("partition_id", partition_id).drop(ROUTING_KEY)


class RangeTable:
    """A snapshot of a stored table and its plan, taken on open. Only one job may append at a time.

    Attributes:
        key: The top-level column used for range partitioning. Null keys go to partition 0.
        buckets_per_range: The number of buckets, and therefore tasks, per range.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        layout = read_json(spark, f"{path}/layout.json")
        self.key: str = layout["key"]
        self.buckets_per_range: int = layout.get("buckets_per_range", 1)
        self.plan = RangePlan(**layout["plan"])
        self.schema = StructType.fromJson(layout["schema"])
        self._journal = Journal(spark, f"{path}/appends")
        self._appends = list(
            map(self._journal.read, range(self._journal.last_number() + 1))
        )
        self._name = self._enter_in_catalog(uuid.UUID(layout["id"]))

    @classmethod
    def create(
        cls,
        template_df: DataFrame,
        key: str,
        plan: RangePlan,
        path: str,
        *,
        buckets_per_range: int | None = None,
    ) -> RangeTable:
        """Create an empty table with the given plan and the schema of ``template_df``.

        Args:
            buckets_per_range: Must match across tables that will be joined. The default depends
                only on the plan's partition sizes.
        """
        resolve_string_key(template_df, key)
        if key not in template_df.columns or {
            ROUTING_KEY,
            _APPEND_ID,
            "partition_id",
        } & set(template_df.columns):
            raise ValueError(
                f"the key must be a column, and none may be {ROUTING_KEY}, {_APPEND_ID} or partition_id"
            )
        layout = {
            "key": key,
            "plan": asdict(plan),
            "schema": template_df.schema.toNullable().jsonValue(),
        }
        layout["buckets_per_range"] = buckets_per_range or _buckets_per_range(plan)
        write_json_atomic(
            template_df.sparkSession,
            f"{path}/layout.json",
            layout | {"id": uuid.uuid4().hex},
        )
        return cls(template_df.sparkSession, path)

    @property
    def n_rows(self) -> int:
        """The total row count across all appends."""
        return sum(append["n_rows"] for append in self._appends)

    def read(self) -> PartitionedRows:
        """Read the table, with one task per bucket."""
        is_committed = col(_APPEND_ID).isin([append["id"] for append in self._appends])
        committed_df = self.spark.table(self._name).where(is_committed).drop(_APPEND_ID)
        return PartitionedRows(
            committed_df, self.key, self.plan, self.buckets_per_range
        )

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Atomically append rows as new files, partitioned by the stored plan.

        Args:
            batch: An idempotency key. Appending an already committed batch is a no-op.

        Raises:
            VerificationError: if Spark wrote any row to the wrong bucket.
        """
        if batch is not None and any(
            append["batch"] == batch for append in self._appends
        ):
            return
        # The letter prefix stops Spark from inferring a numeric type for the partition value.
        append_id = f"a{uuid.uuid4().hex}"
        key = col(self.key)
        rebalanced_df = self._labelled(df.select(*self.schema.names)).hint(
            "rebalance", "__bucket"
        )
        salted_df = with_hash_salt(rebalanced_df, ROUTING_KEY, key, col("__bucket"))
        salted_df.select(
            *self.schema.names, ROUTING_KEY, lit(append_id)
        ).write.insertInto(self._name)

        written_df = self._labelled(
            self.spark.table(self._name).where(col(_APPEND_ID) == append_id)
        )
        is_misrouted = F.hash(key, ROUTING_KEY) != col("__bucket")
        n_rows, n_misrouted = written_df.agg(count("*"), count_if(is_misrouted)).first()
        if n_misrouted:
            raise VerificationError(
                f"{n_misrouted} rows are not in the bucket of their range"
            )
        record = {"id": append_id, "batch": batch, "n_rows": n_rows}
        self._journal.publish(len(self._appends), record)
        self._appends.append(record)

    def _labelled(self, df: DataFrame) -> DataFrame:
        labeled_df = self.plan.label(df, self.key).fillna({"partition_id": 0})
        bucket_offset = pmod(xxhash64(self.key), lit(self.buckets_per_range))
        bucket_id = col("partition_id") * self.buckets_per_range + bucket_offset
        return labeled_df.withColumn("__bucket", bucket_id).drop("partition_id")

    def _enter_in_catalog(self, table_id: uuid.UUID) -> str:
        """Register the files as an external bucketed table and return its name."""
        file_system, location = resolve_path(self.spark, f"{self.path}/data")
        data_uri = file_system.makeQualified(location).toString()
        table_name = f"keyslice_{uuid.uuid5(table_id, data_uri).hex}"
        bucket_columns = f"`{self.key}`, {ROUTING_KEY}"
        escaped_uri = data_uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}, {ROUTING_KEY} INT) USING parquet
            PARTITIONED BY ({_APPEND_ID} STRING)
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns})
                INTO {max(self.plan.count, 1) * self.buckets_per_range} BUCKETS
            LOCATION '{escaped_uri}'""")
        if self._appends:
            partition_specs = " ".join(
                f"PARTITION ({_APPEND_ID} = '{append['id']}')"
                for append in self._appends
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )
        return table_name


def _buckets_per_range(plan: RangePlan) -> int:
    target_buckets = math.ceil(max(plan.sizes, default=0) / ROWS_PER_BUCKET)
    return max(1, min(target_buckets, _MAX_BUCKETS // max(plan.count, 1)))
