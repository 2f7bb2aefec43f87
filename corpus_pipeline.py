"""Pipeline that turns raw documents into token shards in training order.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. Its output is written as Parquet and read back by the next stage. All stages but the
last preserve the ``documents`` schema. See the operators' docstrings for edge case handling.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from keyslice.llm.decontamination import find_contamination
from keyslice.llm.jaccard import drop_near_duplicates
from keyslice.llm.jobs import (
    MIX_CONFIG,
    VOCABULARY_FILE,
    resolve_vocabulary_path,
    read_table,
    write_and_summarize_shards,
)
from keyslice.llm.line_rules import apply_quality_rules, fit_header_footer_rule
from keyslice.llm.mixing import mix_sources
from keyslice.llm.rows import unwrap_rows, wrap_rows
from keyslice.workspace import scratch_folder, temporary_workspace


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones.

    Failed lines, headers and footers are stripped from the remaining documents, and ``n_chars``
    is updated to match if the column exists.
    """
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    cleaned_row = when(size("failed_lines") > 0, row).otherwise(col("row"))
    evaluated_df = apply_quality_rules(
        wrap_rows(docs), is_frame=fit_header_footer_rule(docs)
    )
    return unwrap_rows(evaluated_df.where("kept").select(cleaned_row.alias("row")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Text with no words is never a near duplicate, and null ids sort last. Empty input produces
    empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark by 5% or more.

    Null and empty texts are kept, and an empty benchmark drops nothing. Empty input produces
    empty output.
    """
    flagged_df = find_contamination(
        wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged_df.where(~col("contaminated")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times.

    A null source is treated as a separate source, and null text counts as zero words. Empty input
    produces empty output.
    """
    return mix_sources(docs, **MIX_CONFIG)


def shard(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    to: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Write token shards, by default to the shared directory, and summarize each sequence.

    Null or empty text yields only the end-of-text token, and duplicate rows are all written.
    Empty input produces no sequences.
    """
    return write_and_summarize_shards(
        docs, to or scratch_folder(spark, "shards"), vocabulary_path
    )


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_shards", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Args:
        output: A new directory for each stage's table and the ``shards``. Defaults to a scratch
            directory under the shared directory.
        vocabulary_path: A ``.tiktoken`` file. Defaults to ``VOCABULARY_FILE`` in ``TOKENIZER_DIR``.

    Raises:
        FileNotFoundError: if the vocabulary file is missing. Raised before any stage runs.
    """
    vocabulary_path = resolve_vocabulary_path(VOCABULARY_FILE, vocabulary_path)
    output = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    shard_stage = partial(shard, to=f"{output}/shards", vocabulary_path=vocabulary_path)
    for name, stage in STAGES:
        stage_fn = shard_stage if stage is shard else stage
        stage_fn(spark, docs, sf_dir).write.parquet(f"{output}/{name}.parquet")
        docs = read_table(spark, output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the results")
    parser.add_argument(
        "--vocabulary", help=f"a .tiktoken file instead of {VOCABULARY_FILE}"
    )
    arguments = parser.parse_args()
    with temporary_workspace(session := SparkSession.builder.getOrCreate()):
        sequences = run(
            session, arguments.tables, arguments.output, arguments.vocabulary
        )
    print(f"{sequences.count()} sequences are in {arguments.output}/shards")
