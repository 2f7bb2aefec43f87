"""Shared fragments for the jobs' reference SQL. They are written for clarity, not performance."""

from __future__ import annotations

# The receipts table after applying the full change feed.
CURRENT_RECEIPTS_CTE = """current_receipts AS (
    SELECT _id, store_id, status, amount FROM receipts ANTI JOIN receipt_changes USING (_id)
    UNION ALL
    SELECT _id, store_id, status, amount FROM receipt_changes
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete')"""


def plan_ctes(
    source: str,
    key: str,
    *,
    target: str = "sum(w) // 20",
    group: str = "0",
    weight: str = "1",
    name: str = "plan",
) -> str:
    """Build ``WITH RECURSIVE`` CTEs ``<name>`` and ``<name>_leaves`` by enumerating prefixes."""
    return f"""
    {name}_keys AS (
        SELECT {group} AS g, {key} AS k, count(*) AS n, sum({weight}) AS w
        FROM {source} GROUP BY 1, 2),
    {name}_targets AS (
        SELECT g, greatest(1, {target})::BIGINT AS target FROM {name}_keys GROUP BY g),
    {name}_prefixes AS (
        SELECT *, sum(w) OVER (PARTITION BY g, left(k, len)) AS prefix_weight
        FROM (SELECT *, unnest(range(length(k) + 1)) AS len FROM {name}_keys)),
    {name}_leaves AS MATERIALIZED (
        SELECT g, target, min(k) AS min_key, max(k) AS max_key,
            sum(n)::BIGINT AS n_rows, sum(w)::BIGINT AS weight,
            row_number() OVER (PARTITION BY g ORDER BY min(k)) AS leaf_no,
            sum(sum(w)) OVER (PARTITION BY g ORDER BY min(k)) AS reached
        FROM (
            SELECT g, target, k, n, w, min(len) FILTER (prefix_weight <= target) AS leaf_length
            FROM {name}_prefixes JOIN {name}_targets USING (g) GROUP BY ALL)
        GROUP BY g, target, leaf_length, coalesce(left(k, leaf_length), k)),
    {name}_jumps AS MATERIALIZED (
        SELECT a.g, a.leaf_no, greatest(a.leaf_no, b.leaf_no) + 1 AS next_start
        FROM {name}_leaves a ASOF LEFT JOIN {name}_leaves b
            ON a.g = b.g AND a.reached - a.weight + a.target >= b.reached),
    {name}_starts(g, leaf_no, partition_id) AS (
        SELECT g, 1::BIGINT, 0 FROM {name}_targets
        UNION ALL
        SELECT g, next_start, partition_id + 1
        FROM {name}_starts JOIN {name}_jumps USING (g, leaf_no)),
    {name} AS MATERIALIZED (
        SELECT g, partition_id, target,
            if(partition_id > 0, min(min_key), NULL) AS lo,
            lead(min(min_key)) OVER (PARTITION BY g ORDER BY partition_id) AS hi,
            min(min_key) AS min_key, max(max_key) AS max_key, sum(n_rows)::BIGINT AS n_rows,
            sum(weight)::BIGINT AS weight, sum(weight) > target AS oversized
        FROM {name}_leaves ASOF JOIN {name}_starts USING (g, leaf_no)
        GROUP BY g, partition_id, target)"""


def holds(key: str, lo: str = "lo", hi: str = "hi") -> str:
    """Build a predicate testing that ``key`` is in ``[lo, hi)``. A null bound means unbounded."""
    return f"({key} >= coalesce({lo}, '') AND ({hi} IS NULL OR {key} < {hi}))"


def slots(lowest: int, highest: int) -> str:
    """Build the ``slots`` subquery, with columns ``partition_id`` and ``key_value``."""
    return f"""(
        SELECT (n - ({lowest}))::INT AS partition_id, n::VARCHAR AS key_value
        FROM generate_series({lowest}, {highest}) numbers(n)) slots"""


def saved(set_name: str) -> str:
    """Build the ``ranges`` subquery for a saved range set."""
    return f"(SELECT range_id, lo, hi FROM saved_ranges WHERE set_name = '{set_name}') ranges"


def key_upper_bound(key: str) -> str:
    """Build SQL for the successor of the key's first character (no surrogates), or null if none."""
    return f"""CASE
        WHEN unicode({key}) = 55295 THEN chr(57344)
        WHEN unicode({key}) BETWEEN 0 AND 1114110 THEN chr(unicode({key}) + 1)
    END"""


def common_prefix_length(left: str, right: str) -> str:
    """Build SQL for the length of two strings' common prefix, in code points."""
    lengths = f"range(1, least(length({left}), length({right})) + 1)"
    return f"len(list_filter({lengths}, lambda n: left({left}, n) = left({right}, n)))::INT"
