"""Write a corpus as token ids in training order, so that a trainer can read it sequentially.

Documents are packed into fixed-length sequences. A keyed Feistel permutation assigns each sequence
a *slot*, its position in the training order. Each range of slots forms one *shard*: a file of
fixed-size records, whose size is the *stride*. A record is a sequence's little-endian token ids
followed by the end-of-text id. Slot ``s`` is record ``s % sequences_per_shard`` of shard
``s // sequences_per_shard``, so a reader can resume from any slot without an index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor

from keyslice.files import list_names, write_json_atomic, read_json
from keyslice.llm.arrays import sizes_to_offsets
from keyslice.llm.feistel import FeistelPermutation
from keyslice.llm.packing import token_id_dtype, pack_sequences
from keyslice.llm.scratch import ScratchSpace, eager_shuffle_cleanup
from keyslice.llm.tokenizer import load_encoding

_INDEX_SCHEMA = "slot long, sequence_no long, n_tokens int, doc_ids array<long>, doc_starts array<int>"
_RECORDS_PER_BATCH = 512


@dataclass(frozen=True)
class ShardManifest:
    """The manifest of a set of shards.

    Attributes:
        id_bytes: The size of a token id in bytes, 2 or 4.
        end_id: The end-of-text id, which terminates each document and record and is also used to
            pad incomplete sequences.
        shards_per_wave: The number of shards per write job. Shard ``n`` is the only data file in
            ``wave=W/shard=n``, where ``W`` is ``n // shards_per_wave``.
    """

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    shards_per_wave: int
    id_bytes: int
    end_id: int
    vocabulary: str
    key: str

    @property
    def stride(self) -> int:
        """The size of one record in bytes."""
        return (self.sequence_length + 1) * self.id_bytes

    @property
    def n_shards(self) -> int:
        """The number of shards. All but the last are full."""
        return math.ceil(self.n_sequences / self.sequences_per_shard)


class TokenShards:
    """Reader for a fully written set of token shards."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self._spark, self.folder = spark, root_dir
        self.layout = ShardManifest(**read_json(spark, f"{root_dir}/manifest.json"))

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the file path and byte offset of a slot's record."""
        if not 0 <= slot < self.layout.n_sequences:
            raise IndexError(f"there is no slot {slot}")
        shard, record_idx = divmod(slot, self.layout.sequences_per_shard)
        shard_dir = f"{self.folder}/shards/wave={shard // self.layout.shards_per_wave}/shard={shard}"
        (file_name,) = list_names(self._spark, shard_dir)
        return f"{shard_dir}/{file_name}", record_idx * self.layout.stride

    def index(self) -> DataFrame:
        """Return one row per ``slot``, with its ``shard``, ``byte_offset`` and sequence metadata.

        The metadata is ``sequence_no`` (position before shuffling), ``n_tokens`` (length before
        padding), ``doc_ids`` (the documents it contains) and ``doc_starts`` (their token offsets).
        """
        slot = col("slot")
        per_shard = self.layout.sequences_per_shard
        return (
            self._spark.read.schema(_INDEX_SCHEMA)
            .parquet(f"{self.folder}/index")
            .withColumn("shard", floor(slot / per_shard).cast("int"))
            .withColumn("byte_offset", slot % per_shard * self.layout.stride)
        )

    def read(self, from_slot: int = 0) -> DataFrame:
        """Return ``slot`` and binary ``tokens`` starting at ``from_slot``, pruning earlier shards."""
        manifest = self.layout
        schema = "slot long, tokens binary"
        if from_slot >= manifest.n_sequences:
            return self._spark.createDataFrame([], schema)

        def parse_records(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                    records = np.frombuffer(content.as_buffer(), "u1").reshape(
                        -1, manifest.stride
                    )
                    first_slot = shard * manifest.sequences_per_shard
                    for start in range(
                        max(from_slot - first_slot, 0), len(records), _RECORDS_PER_BATCH
                    ):
                        chunk = records[
                            start : start + _RECORDS_PER_BATCH, : -manifest.id_bytes
                        ]
                        slots = first_slot + start + np.arange(len(chunk))
                        yield pa.record_batch(
                            {"slot": slots, "tokens": list(map(bytes, chunk))}
                        )

        files_df = self._spark.read.load(f"{self.folder}/shards", "binaryFile")
        pruned_df = files_df.where(
            col("shard") >= from_slot // manifest.sequences_per_shard
        )
        return pruned_df.select("shard", "content").mapInArrow(parse_records, schema)


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    vocabulary_path: str,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 4,
) -> TokenShards:
    """Tokenize each text in full and write the sequences to ``output_dir``, shuffled by ``key``.

    Spark's built-in writer commits the files, so a lost executor leaves no partial shard. The
    manifest is written last. The same rows and arguments produce byte-identical output.

    Every row is written, including duplicates; a null id stays null in the index. A null or empty
    text produces only the end-of-text id, and a long text spans several sequences. Other columns
    are ignored. Empty input produces a manifest and no shards.

    Args:
        vocabulary_path: A local ``.tiktoken`` file, which is sent to the tasks.
        waves: The number of jobs that write the shards. Each shuffles only its share of the tokens.

    Raises:
        FileExistsError: if ``output_dir`` is not empty. Existing data is never overwritten.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError("lengths and counts must be positive")
    if list_names(spark, output_dir):
        raise FileExistsError(output_dir)
    encoding = load_encoding(vocabulary_path)
    with ScratchSpace(spark, "sequences") as scratch:
        packed = scratch.store(pack_sequences(docs, encoding, sequence_length, scratch))
        manifest = ShardManifest(
            n_sequences=packed.n_rows,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
            shards_per_wave=max(
                1, math.ceil(packed.n_rows / sequences_per_shard / waves)
            ),
            id_bytes=token_id_dtype(encoding).itemsize,
            end_id=encoding.max_token_value,
            vocabulary=encoding.name,
            key=key,
        )
        sequences_df = _assign_shuffled_slots(
            packed.df, FeistelPermutation(packed.n_rows, key)
        )
        for first_shard in range(0, manifest.n_shards, manifest.shards_per_wave):
            _write_wave(sequences_df, manifest, first_shard, f"{output_dir}/shards")
        sequences_df.drop("tokens").write.parquet(f"{output_dir}/index")
    write_json_atomic(spark, f"{output_dir}/manifest.json", asdict(manifest))
    return TokenShards(spark, output_dir)


def _assign_shuffled_slots(
    packed_df: DataFrame, permutation: FeistelPermutation
) -> DataFrame:
    """Assign global sequence numbers across bins, then permute them to get the slots.

    There are few bins, so their counts can be collected to the driver.
    """
    bin_counts = packed_df.groupBy("bin").count().toArrow().sort_by("bin")
    offset_lookup = bin_counts["bin"].to_numpy(), sizes_to_offsets(
        bin_counts["count"].to_numpy()
    )
    broadcast_lookup = packed_df.sparkSession.sparkContext.broadcast(offset_lookup)

    @arrow_udf("slot long, sequence_no long")
    def assign_slots(bins: pa.Array, local_indices: pa.Array) -> pa.Array:
        bin_ids, bin_offsets = broadcast_lookup.value
        global_indices = (
            bin_offsets[np.searchsorted(bin_ids, bins.to_numpy())]
            + local_indices.to_numpy()
        )
        slots = permutation.apply(global_indices)
        return pa.StructArray.from_arrays(
            [slots, global_indices], ["slot", "sequence_no"]
        )

    assigned_df = packed_df.withColumn(
        "place", assign_slots.asNondeterministic()("bin", "number")
    )
    return assigned_df.select("place.*", "n_tokens", "doc_ids", "doc_starts", "tokens")


def _write_wave(
    sequences_df: DataFrame, manifest: ShardManifest, first_shard: int, shards_dir: str
) -> None:
    shard = floor(col("slot") / manifest.sequences_per_shard).cast("int")
    sorted_df = (
        sequences_df.select(shard.alias("shard"), "slot", "tokens")
        .where(
            col("shard").between(
                first_shard, first_shard + manifest.shards_per_wave - 1
            )
        )
        .repartitionById(manifest.shards_per_wave, col("shard") - first_shard)
        .sortWithinPartitions("shard", "slot")
    )
    # The text writer copies each value's bytes unchanged, but requires a line separator after it.
    writer = sorted_df.select("shard", col("tokens").cast("string")).write.partitionBy(
        "shard"
    )
    path = f"{shards_dir}/wave={first_shard // manifest.shards_per_wave}"
    separator = manifest.end_id.to_bytes(manifest.id_bytes, "little").decode("latin-1")
    with eager_shuffle_cleanup(sequences_df.sparkSession):
        writer.option("encoding", "ISO-8859-1").text(
            path, compression="none", lineSep=separator
        )
