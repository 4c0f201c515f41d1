"""Queries that run each operator with production settings on full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from curbside.llm.embedding_dedup import find_duplicate_vectors
from curbside.llm.line_dedup import dedup_lines
from curbside.llm.lm_scoring import train_language_model
from curbside.llm.mixing import mix_sources
from curbside.llm.near_dedup import find_near_duplicates
from curbside.llm.packing import TokenizerConfig, pack_documents
from curbside.llm.quality import apply_quality_rules
from curbside.llm.span_dedup import dedup_spans
from curbside.sources.datasets import read_dataset

TOKENIZER_FILE = "word_bpe_49k.json"

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Documents are split into folds, one of which is held out from training.
FOLDS = 7
HELD_OUT_FOLD = 2


def get_word_tokenizer_config(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the production tokenizer config. The directory defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerConfig(
        os.path.join(directory, TOKENIZER_FILE), end_id=0, by_word=True
    )


def source_weight() -> Column:
    """Return the production weight of each source as a column for `mix_sources`."""
    return lit(list(SOURCE_WEIGHTS))[col("source_number") % len(SOURCE_WEIGHTS)]


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement in a 2,048-token sequence and the CRC-32 of its token ids."""
    docs = read_dataset(spark, data_dir, "documents")
    pieces = pack_documents(docs, get_word_tokenizer_config(tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    mix = mix_sources(read_dataset(spark, data_dir, "documents"), source_weight())
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all but the held-out fold and return every document's log10 probability."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped frequent lines and its remaining text's SHA-256."""
    cleaned = dedup_lines(read_dataset(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one that stays."""
    return find_near_duplicates(read_dataset(spark, data_dir, "documents"))


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occurred in the same document or an earlier one."""
    return dedup_spans(read_dataset(spark, data_dir, "documents"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and connected component at a cosine threshold of 0.95."""
    return find_duplicate_vectors(read_dataset(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using `source` as the host."""
    return apply_quality_rules(read_dataset(spark, data_dir, "documents")).drop("text")
