"""Tests that memory usage when reading Parquet within a task does not scale with file size."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from keyslice.sources.footers import FileReader


def test_reads_slice_of_large_file_with_bounded_memory(tmp_path):
    keys = pa.table({"k": [f"{n:064d}" for n in range(600_000)]})
    pq.write_table(
        keys, tmp_path / "keys.parquet", row_group_size=300_000, compression="none"
    )
    file = {"direct_uri": (tmp_path / "keys.parquet").as_uri()}
    predicate = (pc.field("k") >= keys["k"][290_000]) & (
        pc.field("k") < keys["k"][310_000]
    )
    actual = []
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    for batch in FileReader(keys.schema, []).read(file, predicate):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        actual += batch["k"].to_pylist()
    assert actual == keys["k"][290_000:310_000].to_pylist()
    assert peak_bytes < keys.nbytes // 5
