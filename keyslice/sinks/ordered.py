"""Write tables sorted by key to enable data skipping and statistics-based planning."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from keyslice.files import exists, write_json_atomic, read_json
from keyslice.functions.keys import resolve_string_key
from keyslice.sources.blocks import record_key_bounds
from keyslice.sources.parquet import LAYOUT_FILE, ParquetSource, TimeFolders
from keyslice.workspace import default_settings

# A slice reads whole row groups, so they are kept well below the size of a typical slice.
_ROW_GROUP_BYTES = 16 * 2**20
# Spark's default Parquet timestamp type (INT96) has no min/max statistics.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def store_in_key_order(
    df: DataFrame,
    key: str,
    row_id: str,
    path: str,
    *,
    time_folders: TimeFolders | None = None,
    rows_per_block: int | None = None,
    append: bool = False,
) -> ParquetSource:
    """Write Parquet sorted by ``key``, and record the table layout and each file's key bounds.

    Args:
        row_id: A unique column, used to spread a hot key across multiple files and tasks.
        time_folders: Partition the output by time, sorting by key within each partition.
        rows_per_block: Maximum rows per row group, in addition to the 16 MB size limit.
        append: Append to the table at ``path`` if it exists.

    Raises:
        ValueError: if appending to a table with a different schema or partitioning.
    """
    spark = df.sparkSession
    layout_path = f"{path}/{LAYOUT_FILE}"
    resolve_string_key(df, key)
    partition_columns = [time_folders.name] if time_folders else []
    output_df = time_folders.label(df) if time_folders else df
    layout = {
        "schema": output_df.schema.toNullable().jsonValue(),
        "folders": time_folders and asdict(time_folders),
    }
    if (layout_exists := exists(spark, layout_path)) and read_json(
        spark, layout_path
    ) != layout:
        raise ValueError(f"{path} holds a table with other columns or folders")

    sort_columns = [*partition_columns, key, row_id]
    writer = (
        output_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .write
    )
    writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    if rows_per_block:
        writer = writer.option("parquet.block.row.count.limit", rows_per_block)
    with default_settings(spark, _TIMESTAMP_MICROS_CONF):
        writer.parquet(
            path,
            mode="append" if append else "error",
            partitionBy=partition_columns or None,
        )
    if not layout_exists:
        write_json_atomic(spark, layout_path, layout)
    source = ParquetSource(spark, path)
    record_key_bounds(source, key)
    return source
