"""Jobs that run each corpus operator on a dataset folder with the production settings.

The folder contains the ``documents``, ``labels``, ``benchmark`` (test items) and ``embeddings``
tables. Each job is a function of ``(spark, folder)``. Models are evaluated on a fold that is
excluded from training and flagged as ``held_out``.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
)

from keyslice.functions.literals import nested_literal
from keyslice.llm.bpe import Vocabulary, compile_lexicon, round_trip
from keyslice.llm.context_mixing import fit_context_mixer, score_texts
from keyslice.llm.decontamination import find_contamination
from keyslice.llm.fuzzy_lines import dedup_lines
from keyslice.llm.jaccard import jaccard_components
from keyslice.llm.line_rules import apply_quality_rules, fit_header_footer_rule
from keyslice.llm.mixing import plan_mix
from keyslice.llm.ranking import (
    apply_quantile_threshold,
    fit_ranker,
    build_preference_pairs,
    rank_documents,
    negative_label_fraction,
)
from keyslice.llm.repeats import remove_duplicate_substrings
from keyslice.llm.rows import Columns, pin
from keyslice.llm.shards import write_token_shards
from keyslice.llm.toxicity import fit_tagger, label_tokens, tag_toxicity
from keyslice.llm.unigram import score_unigrams
from keyslice.llm.vector_codes import compress_vectors
from keyslice.llm.vectors import filter_finite_vectors
from keyslice.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    with_deviations,
)
from keyslice.operators.joins import Lookup
from keyslice.workspace import materialize, scratch_folder

SCORE_THRESHOLD = 0.3
MIX_CONFIG = {"weights": (5, 2, 1), "total_ratio": 1.5, "max_copies": 2}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_vocabulary_path(filename: str, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of ``filename`` under ``TOKENIZER_DIR``.

    Raises:
        FileNotFoundError: If the file is missing, or neither ``path`` nor ``TOKENIZER_DIR`` is set.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"give the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if not os.path.isfile(path):
        raise FileNotFoundError(f"there is no vocabulary at {path}")
    return path


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each document line by line and flag those that pass the quality rules."""
    docs = read_table(spark, folder, "documents")
    return apply_quality_rules(docs, is_frame=fit_header_footer_rule(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share", "failed_lines"),
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def toxic_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic spans."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    tagger = fit_tagger(
        label_tokens(docs, read_table(spark, folder, "labels").where(~held_out))
    )
    return tag_toxicity(docs, tagger, threshold=SCORE_THRESHOLD).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(),
        "toxic_share",
        "spans",
    )


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping one per group of exact or near duplicates."""
    n_removed = size("removed_lines").alias("n_removed")
    return dedup_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", n_removed, "removed_lines", "kept_text"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of at least 200 bytes that occur more than once in the corpus."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents by Jaccard similarity."""
    return jaccard_components(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank documents by quality and reject a fraction equal to the negative training label rate."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, folder, "labels").where(~held_out)
    ranked = rank_documents(
        docs, fit_ranker(docs, build_preference_pairs(docs, labels))
    )
    ranked = materialize(ranked.select("doc_id", "strength"))
    return apply_quantile_threshold(
        ranked, negative_label_fraction(labels), score_at_cut=SCORE_THRESHOLD
    ).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(), "strength"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with context-mixing and unigram models trained on the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=5)
    train_df = docs.where(~held_out)
    return score_unigrams(
        score_texts(docs, fit_context_mixer(train_df)), train_df
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap with the benchmark and report the matching spans."""
    docs = read_table(spark, folder, "documents")
    benchmark_df = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark_df).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "hit_spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_table(spark, folder, "documents"), **MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def training_shards(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Write all documents as token shards to shared scratch space and summarise each sequence."""
    docs = read_table(spark, folder, "documents")
    return write_and_summarize_shards(
        docs, scratch_folder(spark, "shards"), vocabulary_path
    )


def write_and_summarize_shards(
    docs: DataFrame, to: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Write token shards and return their index with the SHA-256 of each record as read back.

    The vocabulary defaults to ``VOCABULARY_FILE`` under ``TOKENIZER_DIR``.
    """
    shards = write_token_shards(
        docs, to, resolve_vocabulary_path(VOCABULARY_FILE, vocabulary_path)
    )
    digests = shards.read().select("slot", sha2("tokens", 256).alias("tokens_sha256"))
    return shards.index().join(digests, "slot")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise each embedding to eight bytes and report the error per vector and per label."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compressed = compress_vectors(vectors)
    codebooks_csv = ",".join(map(str, compressed.codebooks.entries.ravel().tolist()))
    label_errors = compressed.codes.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    return (
        Lookup(label_errors, ["label"])
        .attach(compressed.codes)
        .select("vec_id", lower(F.hex("code")).alias("code"), "error", "label_error")
        .withColumn(
            "codebooks_sha256", lit(hashlib.sha256(codebooks_csv.encode()).hexdigest())
        )
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    vocabulary = Vocabulary(
        spark, resolve_vocabulary_path(WORD_VOCABULARY_FILE, vocabulary_path)
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = compile_lexicon(docs, vocabulary)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return round_trip(docs, vocabulary, lexicon, _token_digests, schema).drop("text")


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise embeddings in steps of 1/64, offset by one million, and whiten to 32 components."""
    quantised = expr("transform(embedding, c -> floor(64 * double(c)) + 1000000)")
    vectors = filter_finite_vectors(
        read_table(spark, folder, "embeddings"), "embedding"
    )
    vectors = pin(vectors, "vec_id", x=quantised)
    whitening = fit_whitening(vectors, "x")
    whitened_df = whiten(with_deviations(vectors, "x"), whitening, "x")
    explained = nested_literal(whitening.explained.tolist(), "array<double>")
    return (
        pin(whitened_df, "vec_id", "deviation", "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(whitening.n).cast("long").alias("n"),
            *("deviation", "whitened"),
            explained[col("place")].alias("explained"),
            lit(identity_error(whiten(vectors, whitening, "x"))).alias(
                "identity_error"
            ),
        )
    )


def _token_digests(token_ids: pa.ListArray, decoded_text: pa.Array) -> Columns:
    def hash_texts(texts: pa.Array) -> list[str]:
        return [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts]

    return {
        "n_tokens": token_ids.value_lengths(),
        "ids_sha256": hash_texts(
            pc.binary_join(token_ids.cast(pa.list_(pa.string())), " ")
        ),
        "decoded_sha256": hash_texts(decoded_text),
    }


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document belongs to ``fold``. A null ``doc_id`` belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predicted_label() -> Column:
    return (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
