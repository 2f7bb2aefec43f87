"""Jobs that reconcile and repair the replica of the members table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyslice.jobs import sql
from keyslice.jobs.shop import load_table
from keyslice.operators import replica
from keyslice.operators.balance import balanced_plan
from keyslice.plans import Budget
from keyslice.sinks.export import Export
from keyslice.sinks.maintenance import repair
from keyslice.workspace import scratch_folder

REPLICATED_COLUMNS = ("display_name", "tier", "points")


def _load_members_and_replica(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = ("members", "member_replica")
    return [
        load_table(spark, data_dir, name).select("_id", *REPLICATED_COLUMNS)
        for name in tables
    ]


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replica's missing, extra, duplicated and changed members per key range."""
    members, replica_df = _load_members_and_replica(spark, data_dir)
    return replica.reconcile(
        members, replica_df, "_id", REPLICATED_COLUMNS, balanced_plan(members, "_id")
    )


RECONCILE_REPLICA_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("members", "_id")},
compared AS (
    SELECT _id, count(m._id) > 0 AS in_source, count(r._id) AS copies,
        bool_or(m.display_name IS DISTINCT FROM r.display_name OR m.tier IS DISTINCT FROM r.tier
            OR m.points IS DISTINCT FROM r.points) AS differs
    FROM members m FULL JOIN member_replica r USING (_id) GROUP BY _id)
SELECT partition_id, count(*) FILTER (in_source) AS n_source, sum(copies)::BIGINT AS n_replica,
    count(*) FILTER (copies = 0) AS n_missing, count(*) FILTER (NOT in_source) AS n_extra,
    count(*) FILTER (copies > 1) AS n_repeated,
    count(*) FILTER (in_source AND copies > 0 AND differs) AS n_changed,
    n_missing + n_extra + n_repeated + n_changed = 0 AS is_equal
FROM compared JOIN plan ON {sql.holds("_id")} GROUP BY partition_id
"""


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the replica in small partitions, rewrite mismatched ones, and return the result."""
    members, replica_df = _load_members_and_replica(spark, data_dir)
    plan = balanced_plan(members, "_id", Budget.of_tasks(200))
    export = Export.create(replica_df, "_id", plan, scratch_folder(spark, "replica"))
    export.commit(export.write(export.place(replica_df), run_no=1))
    recopied = col("partition_id").isin(repair(export, members)).alias("recopied")
    return export.read().select(*replica_df.columns, "partition_id", recopied)


REPAIR_REPLICA_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("members", "_id", target="sum(w) // 200")},
source AS (SELECT _id, display_name, tier, points FROM members),
copied AS (SELECT _id, display_name, tier, points FROM member_replica),
damaged AS (
    SELECT partition_id
    FROM ((FROM source EXCEPT ALL FROM copied) UNION ALL (FROM copied EXCEPT ALL FROM source))
    JOIN plan ON {sql.holds("_id")})
SELECT source.*, partition_id, partition_id IN (FROM damaged) AS recopied
FROM source JOIN plan ON {sql.holds("_id")}
"""


def missing_key_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the member ID ranges missing from the replica, so only those need to be re-read."""
    return replica.missing_key_runs(*_load_members_and_replica(spark, data_dir), "_id")


MISSING_KEY_RUNS_SQL = """
SELECT min(_id) AS lo, max(_id) AS max_key, last(following ORDER BY _id) AS hi, count(*) AS n_rows
FROM (
    SELECT *, lead(_id) OVER (ORDER BY _id) AS following,
        count(*) FILTER (kept) OVER (ORDER BY _id) AS run
    FROM (SELECT _id, _id IN (SELECT _id FROM member_replica) AS kept FROM members))
WHERE NOT kept GROUP BY run
"""
