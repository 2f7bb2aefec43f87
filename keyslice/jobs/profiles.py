"""Jobs that profile key bounds, common prefixes and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyslice.jobs import sql
from keyslice.jobs.shop import load_table
from keyslice.operators import profile, skew
from keyslice.plans import Budget

CANDIDATE_KEYS = ("_id", "store_id", "member_id", "sku", "status", "ship.postal")


def key_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max receipt id per store, both overall and within ['68', '69')."""
    receipts = load_table(spark, folder, "receipts")
    return profile.key_bounds(receipts, "_id", by=["store_id"], within=("68", "69"))


KEY_BOUNDS_SQL = """
SELECT store_id, min(_id) AS min_key, max(_id) AS max_key,
    min(_id) FILTER (_id >= '68' AND _id < '69') AS range_min,
    max(_id) FILTER (_id >= '68' AND _id < '69') AS range_max
FROM receipts GROUP BY store_id
"""


def common_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest common prefix of the asset paths for each tenant and media type."""
    return profile.common_prefix(
        load_table(spark, folder, "assets"), "_id", by=["tenant", "media"]
    )


COMMON_PREFIX_SQL = f"""
SELECT tenant, media, left(a, lcp) AS prefix, lcp
FROM (
    SELECT *, {sql.common_prefix_length("a", "z")} AS lcp
    FROM (SELECT tenant, media, min(_id) AS a, max(_id) AS z FROM assets GROUP BY ALL))
"""


def covering_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return one half-open range per home store that covers all of its member names."""
    members = load_table(spark, folder, "members")
    return profile.covering_range(members, "display_name", by=["home_store"])


COVERING_RANGE_SQL = f"""
SELECT home_store, min(display_name) AS lo, {sql.key_upper_bound("max(display_name)")} AS hi
FROM members WHERE display_name IS NOT NULL GROUP BY home_store
"""


def prefix_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count assets by the first character after the common path prefix, including empty buckets."""
    return profile.prefix_histogram(
        load_table(spark, folder, "assets"), "_id", dense=True
    )


PREFIX_HISTOGRAM_SQL = f"""
WITH shared AS (
    SELECT left(a, {sql.common_prefix_length("a", "z")}) AS p
    FROM (SELECT min(_id) AS a, max(_id) AS z FROM assets)),
used AS (SELECT p, left(_id, length(p) + 1) AS prefix FROM assets, shared),
span AS (
    SELECT p, unnest(generate_series(unicode(min(prefix)[-1]), unicode(max(prefix)[-1]))) AS point
    FROM used WHERE prefix <> p GROUP BY p)
SELECT prefix, sum(n)::BIGINT AS n_rows
FROM (
    SELECT prefix, 1 AS n FROM used
    UNION ALL
    SELECT p || chr(point::INT), 0 FROM span WHERE point NOT BETWEEN 55296 AND 57343)
GROUP BY prefix
"""


def rank_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the receipt string columns as partition keys by how finely each can split the data."""
    return profile.rank_candidate_keys(
        load_table(spark, folder, "receipts"), CANDIDATE_KEYS
    )


RANK_CANDIDATE_KEYS_SQL = f"""
WITH names AS (SELECT unnest({list(CANDIDATE_KEYS)}) AS key_name),
counts AS (
    SELECT key_name, v, count(*) AS n
    FROM (
        SELECT unnest({list(CANDIDATE_KEYS)}) AS key_name,
            unnest([{", ".join(CANDIDATE_KEYS)}]) AS v
        FROM receipts)
    GROUP BY ALL)
SELECT key_name,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS n_empty,
    count(v) AS n_distinct,
    coalesce(max(length(v)), 0)::INT AS max_length,
    coalesce(max(n), 0) AS largest_group,
    row_number() OVER (ORDER BY largest_group, key_name)::INT AS key_rank
FROM names LEFT JOIN counts USING (key_name) GROUP BY key_name
"""


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stores whose receipt count exceeds the target partition size."""
    return skew.hot_keys(load_table(spark, folder, "receipts"), "store_id")


HOT_KEYS_SQL = """
SELECT store_id AS key_value, count(*) AS n_rows FROM receipts WHERE store_id IS NOT NULL
GROUP BY store_id HAVING count(*) > (SELECT greatest(1, count(*) // 20) FROM receipts)
"""


def split_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Split stores that exceed the target size for 64 tasks into even ranges of receipt ids."""
    receipts = load_table(spark, folder, "receipts")
    subranges = skew.split_hot_keys(receipts, "store_id", "_id", Budget.of_tasks(64))
    return subranges.withColumnRenamed("key_value", "store_id")


SPLIT_HOT_KEYS_SQL = """
SELECT store_id, (r * ((n + target - 1) // target) // n)::INT AS piece,
    min(_id) AS min_id, max(_id) AS max_id, count(*) AS n_rows
FROM (
    SELECT store_id, _id, row_number() OVER (PARTITION BY store_id ORDER BY _id) - 1 AS r,
        count(*) OVER (PARTITION BY store_id) AS n, greatest(1, count(*) OVER () // 64) AS target
    FROM receipts)
WHERE store_id IS NOT NULL AND n > target GROUP BY ALL
"""


def equal_depth_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKU quantiles that split the receipts into 64 equal-depth buckets."""
    return skew.equal_depth_cuts(load_table(spark, folder, "receipts"), "sku", 64)


EQUAL_DEPTH_CUTS_SQL = """
SELECT cut_no::INT AS cut_no, sku AS cut_key, rows_below, rows_equal
FROM (
    SELECT sku, row_number() OVER (ORDER BY sku) AS place, count(*) OVER () AS n,
        rank() OVER (ORDER BY sku) - 1 AS rows_below, count(*) OVER (PARTITION BY sku) AS rows_equal
    FROM receipts WHERE sku IS NOT NULL)
JOIN range(1, 64) cuts(cut_no) ON place = (cut_no * n + 63) // 64
"""


def heavy_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tree of path prefixes whose asset count exceeds the target partition size."""
    return skew.heavy_prefixes(load_table(spark, folder, "assets"), "_id")


HEAVY_PREFIXES_SQL = f"""
WITH heavy AS (
    SELECT left(_id, len) AS prefix, count(*) AS n_rows, min(_id) AS a, max(_id) AS z
    FROM (SELECT _id, unnest(range(length(_id) + 1)) AS len FROM assets)
    GROUP BY prefix HAVING count(*) > (SELECT greatest(1, count(*) // 20) FROM assets)),
points AS (SELECT prefix, n_rows FROM heavy WHERE length(prefix) = {sql.common_prefix_length("a", "z")}),
owners AS (
    SELECT max(prefix) AS prefix FROM assets JOIN points ON starts_with(_id, prefix) GROUP BY _id)
SELECT prefix, n_rows,
    (SELECT count(*) - 1 FROM points up WHERE starts_with(p.prefix, up.prefix))::INT AS depth,
    (SELECT count(*) FROM owners WHERE owners.prefix = p.prefix) AS own_rows
FROM points p
"""
