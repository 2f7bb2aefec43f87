"""Jobs that run partitioned reads of collections."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from keyslice.functions.keys import compound_key
from keyslice.functions.literals import create_literal_df
from keyslice.jobs import sql
from keyslice.jobs.shop import PAID, SCHEMAS, STORE_SLOTS, load_table, total_amount
from keyslice.operators import scan
from keyslice.operators.balance import balanced_plan
from keyslice.operators.slots import fill_empty_slots
from keyslice.plans import Slots
from keyslice.plans.options import ReadOptions, SourceOptions
from keyslice.sinks.ordered import store_in_key_order
from keyslice.sources import configured, pushed
from keyslice.workspace import materialize, scratch_folder

READABLE_COLLECTIONS = ("receipts", "assets", "members")

STORE_COUNT_OPTIONS = {
    "collection": "receipts",
    "partitioner": "numbers",
    "partitionKey": "store_id",
    "lowestNumber": "1",
    "highestNumber": "5",
}

PUSHDOWN_READ_OPTIONS = (
    {"partitioner": "ranges", "approxDocsPerSecond": "20000"},
    {
        "partitioner": "numbers",
        "partitionKey": "store_id",
        "lowestNumber": "1",
        "highestNumber": "5",
    },
)

TSV_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def store_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load receipts for stores 1 to 5, one partition per store, and print the row count."""
    collections = {"receipts": load_table(spark, folder, "receipts")}
    result = {
        "n_partitions": ReadOptions.parse(STORE_COUNT_OPTIONS).tasks,
        "n_rows": configured.load_and_print_count(collections, STORE_COUNT_OPTIONS),
    }
    return create_literal_df(spark, [result], "n_partitions int, n_rows bigint")


STORE_COUNT_JOB_SQL = """
SELECT 5 AS n_partitions, count(*) AS n_rows
FROM receipts WHERE store_id IN ('1', '2', '3', '4', '5')
"""


def scan_string_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Read paid receipts in balanced id ranges."""
    return scan.scan_string_ranges(load_table(spark, folder, "receipts"), match=PAID)


SCAN_STRING_RANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes(f"receipts WHERE {PAID}", "_id")}
SELECT receipts.*, partition_id FROM receipts JOIN plan ON {sql.holds("_id")} WHERE {PAID}
"""


def scan_compound_key(spark: SparkSession, folder: str) -> DataFrame:
    """Read all receipts in (store_id, _id) ranges so that large stores do not cause task skew."""
    receipts = load_table(spark, folder, "receipts").select("_id", "store_id", "amount")
    return scan.scan_string_ranges(
        receipts, compound_key("store_id", "_id"), report=None
    )


SCAN_COMPOUND_KEY_SQL = f"""
WITH RECURSIVE keyed AS (
    SELECT _id, store_id, amount,
        concat('=' || replace(store_id, chr(0), chr(0) || chr(1)), chr(0), chr(0),
            '=' || replace(_id, chr(0), chr(0) || chr(1))) AS compound
    FROM receipts),
{sql.plan_ctes("keyed", "compound")}
SELECT _id, store_id, amount, partition_id FROM keyed JOIN plan ON {sql.holds("compound")}
"""


def scan_string_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Read paid receipts for stores 1 to 200, one partition per store."""
    paid_receipts = scan.scan_string_numbers(
        load_table(spark, folder, "receipts"), "store_id", STORE_SLOTS, PAID
    )
    return paid_receipts.select("_id", "store_id", "amount", "partition_id")


SCAN_STRING_NUMBERS_SQL = f"""
SELECT _id, store_id, amount, partition_id
FROM receipts JOIN {sql.slots(1, 200)} ON store_id = key_value WHERE {PAID}
"""


def scan_configured(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and run each read job in the options table, and return its row count."""
    collections = {
        name: load_table(spark, folder, name) for name in READABLE_COLLECTIONS
    }
    results = configured.run_read_jobs(
        collections, load_table(spark, folder, "read_options")
    )
    return results.drop("reason")


_PARSE_INT_TEMPLATE = (
    "if(regexp_full_match({0}, '[+-]?[0-9]+'), try_cast({0} AS INT)::BIGINT, NULL)"
)

SCAN_CONFIGURED_SQL = f"""
WITH maps AS (
    SELECT job_name, map(list(name), list(value)) AS o
    FROM (
        SELECT job_name, if(strlen(option_name) = length(option_name), lower(option_name), '') name,
            arg_max(option_value, option_id) AS value
        FROM read_options GROUP BY ALL)
    GROUP BY job_name),
jobs AS (
    SELECT job_name, o['collection'] AS collection, o['partitioner'] AS partitioner,
        coalesce(o['partitionkey'], if(partitioner = 'ranges', '_id', NULL)) AS field,
        {_PARSE_INT_TEMPLATE.format("coalesce(o['approxdocspersecond'], '1000')")} AS rate,
        {_PARSE_INT_TEMPLATE.format("coalesce(o['readbatchsize'], '50')")} AS batch,
        {_PARSE_INT_TEMPLATE.format("o['lowestnumber']")} AS lowest,
        {_PARSE_INT_TEMPLATE.format("o['highestnumber']")} AS highest
    FROM maps),
fields AS (
    SELECT collection, unnest(names) AS field, generate_subscripts(names, 1) AS place
    FROM (VALUES
        ('receipts', ['_id', 'store_id', 'member_id', 'sku', 'status', 'note']),
        ('assets', ['_id', 'tenant', 'media']),
        ('members', ['_id', 'display_name', 'home_store', 'tier'])) known(collection, names)),
texts(collection, strings) AS (
    SELECT 'receipts', [_id, store_id, member_id, sku, status, note] FROM receipts
    UNION ALL SELECT 'assets', [_id, tenant, media] FROM assets
    UNION ALL SELECT 'members', [_id, display_name, home_store, tier] FROM members),
reads AS (
    SELECT jobs.*, place, count(strings) AS n_all, count(strings[place]) AS n_keyed,
        count(*) FILTER (try_cast(strings[place] AS INT)::VARCHAR = strings[place]
            AND try_cast(strings[place] AS INT) BETWEEN lowest AND highest) AS n_in_slots
    FROM jobs LEFT JOIN fields USING (collection, field) LEFT JOIN texts USING (collection)
    GROUP BY ALL)
SELECT job_name,
    coalesce(place IS NOT NULL AND CASE partitioner
        WHEN 'ranges' THEN batch BETWEEN 1 AND rate AND n_all = n_keyed
        WHEN 'numbers' THEN lowest + highest IS NOT NULL
    END, false) AS accepted,
    CASE WHEN accepted
        THEN if(partitioner = 'ranges', rate // batch, greatest(0, highest - lowest + 1))
    END AS tasks,
    CASE WHEN accepted THEN if(partitioner = 'ranges', n_all, n_in_slots) END AS n_rows
FROM reads
"""


def scan_pushed_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Write members sorted by name, then read them back with one task per name range."""
    members = load_table(spark, folder, "members").select("_id", "display_name")
    path = scratch_folder(spark, "members-by-name")
    name_filter = "display_name IS NOT NULL"
    sorted_table = store_in_key_order(members, "display_name", "_id", path)
    plan = balanced_plan(sorted_table.rows(name_filter), "display_name")
    return pushed.scan_pushed(sorted_table, "display_name", plan, name_filter)


SCAN_PUSHED_RANGES_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("members WHERE display_name IS NOT NULL", "display_name")}
SELECT _id, display_name, partition_id FROM members JOIN plan ON {sql.holds("display_name")}
"""


def scan_pushed_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Write receipts sorted by store, then aggregate refunds with one read task per store."""
    receipts = load_table(spark, folder, "receipts").select(
        "_id", "store_id", "status", "amount"
    )
    path = scratch_folder(spark, "receipts-by-store")
    store_slots = Slots(-1, 20)
    sorted_table = store_in_key_order(receipts, "store_id", "_id", path)
    refunds = pushed.scan_pushed(
        sorted_table, "store_id", store_slots, "status = 'refunded'"
    )
    totals = refunds.groupBy("partition_id").agg(
        count("*").alias("n_rows"), total_amount()
    )
    return fill_empty_slots(totals, store_slots)


SCAN_PUSHED_SLOTS_SQL = f"""
SELECT partition_id, key_value, count(_id) AS n_rows,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM {sql.slots(-1, 20)} LEFT JOIN receipts ON store_id = key_value AND status = 'refunded'
GROUP BY ALL
"""


def pushed_read_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read paid receipts by id range and by store, using option maps with predicate pushdown.

    Each read uses its own copy of the receipts, sorted by its partition key.
    """
    receipts = load_table(spark, folder, "receipts").select(
        "_id", "store_id", "status", "amount"
    )

    def read_with_pushdown(partition_options: dict[str, str]) -> DataFrame:
        options = partition_options | {
            "path": scratch_folder(spark, "receipts"),
            "pushdown": "true",
        }
        source_options = SourceOptions.parse(options)
        store_in_key_order(
            receipts, source_options.read.key, "_id", source_options.path
        )
        df = configured.load_configured(spark, options | {"match": PAID}).drop("status")
        return df.select(lit(partition_options["partitioner"]).alias("strategy"), "*")

    by_ranges, by_stores = map(read_with_pushdown, PUSHDOWN_READ_OPTIONS)
    return by_ranges.union(by_stores)


PUSHED_READ_JOB_SQL = f"""
WITH RECURSIVE {sql.plan_ctes(f"receipts WHERE {PAID}", "_id", target="sum(w) // 400")}
SELECT 'ranges' AS strategy, _id, store_id, amount, partition_id
FROM receipts JOIN plan ON {sql.holds("_id")} WHERE {PAID}
UNION ALL
SELECT 'numbers', _id, store_id, amount, partition_id
FROM receipts JOIN {sql.slots(1, 5)} ON store_id = key_value WHERE {PAID}
"""


def load_delimited_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write members as TSV files, then load them in balanced id ranges."""
    # Spark reads the null marker as null even when quoted, so it must not match any real value.
    dialect = TSV_OPTIONS | {"nullValue": f"null-{uuid.uuid4().hex}"}
    path = scratch_folder(spark, "members-text")
    members = load_table(spark, folder, "members")
    repartitioned = members.repartition(
        max(2, spark.sparkContext.defaultParallelism), "_id"
    )
    repartitioned.write.options(**dialect).csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    source_options = {
        "format": "csv",
        "path": path,
        "schema": SCHEMAS["members"],
        "partitioner": "ranges",
    }
    parser_options = {"multiLine": "true", "mode": "FAILFAST"}
    return configured.load_configured(spark, source_options | dialect | parser_options)


LOAD_DELIMITED_JOB_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("members", "_id")}
SELECT members.*, partition_id FROM members JOIN plan ON {sql.holds("_id")}
"""


def copartitioned_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join per-member receipt totals to members, with both sides co-partitioned by member id.

    Receipts are pre-aggregated so that the walk-in account, a hot key, is one row in the join.
    """
    receipts = load_table(spark, folder, "receipts").where("member_id IS NOT NULL")
    totals = receipts.groupBy("member_id").agg(
        count("*").alias("n_receipts"), total_amount()
    )
    totals = materialize(totals)
    plan = balanced_plan(totals, "member_id", weight=col("n_receipts"))
    members = load_table(spark, folder, "members").selectExpr(
        "_id AS member_id", "tier"
    )
    joined = scan.copartitioned_join(totals, members, "member_id", plan)
    return joined.select(
        "member_id", "tier", "partition_id", "n_receipts", "total_amount"
    )


COPARTITIONED_JOIN_SQL = f"""
WITH RECURSIVE {sql.plan_ctes("receipts WHERE member_id IS NOT NULL", "member_id")}
SELECT member_id, tier, partition_id, count(*) AS n_receipts,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM receipts JOIN members ON members._id = member_id JOIN plan ON {sql.holds("member_id")}
GROUP BY ALL
"""
