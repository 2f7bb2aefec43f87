"""Test helpers for building small tables and inspecting results and query plans."""

import contextlib
import io
import os
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_keys_df(spark, keys):
    return table(spark, "k string", [(key,) for key in keys])


def rows(df, *columns):
    """Return the rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return in_order(tuple(row) for row in collected)


def in_order(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def find_misplaced_rows(df):
    """Return the rows whose ``partition_id`` differs from their physical Spark partition."""
    partition_ids = df.select("partition_id", spark_partition_id()).collect()
    return [row for row in partition_ids if row[0] != row[1]]


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def rows_read(spark, action):
    """Run ``action`` and return the number of input records read by its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def corrupt_file(path, start=0, end=None):
    """Overwrite a byte range so reads fail, preserving the file's size and timestamps."""
    file_stat = os.stat(path)
    content = bytearray(Path(path).read_bytes())
    content[start:end] = b"\xff" * len(content[start:end])
    Path(path).write_bytes(content)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def corrupt_row_groups(path, row_group_indices):
    """Corrupt the given row groups of a Parquet file, leaving the footer intact."""
    footer = pq.read_metadata(path)
    for row_group in map(footer.row_group, row_group_indices):
        for chunk in map(row_group.column, range(row_group.num_columns)):
            start = chunk.dictionary_page_offset or chunk.data_page_offset
            corrupt_file(path, start, start + chunk.total_compressed_size)


def run_duckdb_query(folder, sql):
    """Run SQL in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, folder, sql):
    def to_multiset(records):
        return Counter(
            repr([round(v, 8) if isinstance(v, float) else v for v in record.values()])
            for record in records
        )

    expected = run_duckdb_query(folder, sql)
    assert df.columns == expected.column_names
    actual_counts = to_multiset(row.asDict(True) for row in df.collect())
    expected_counts = to_multiset(expected.to_pylist())
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"on {folder}: extra {extra[:3]}, missing {missing[:3]}"
