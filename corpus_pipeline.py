"""Pipeline that turns raw documents into packed training sequences in five `curbside.llm` stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the `documents` schema, with `n_chars` recomputed. Their outputs are materialized
as Parquet in the cluster's shared directory, so losing an executor never reruns an earlier stage.

Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum row. Only
packing keeps every row, because source mixing upsamples documents. Null text is treated as empty,
null languages and sources stay null, other columns are dropped, and all stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, crc32, explode, length, lit, try_divide

from curbside.llm.frames import documents, materialize_lookup_table
from curbside.llm.line_dedup import dedup_lines
from curbside.llm.mixing import mix_sources
from curbside.llm.near_dedup import find_near_duplicates
from curbside.llm.packing import pack_documents
from curbside.llm.quality import apply_quality_rules
from curbside.llm.queries import source_weight, get_word_tokenizer_config
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import materialize

_PASSTHROUGH_COLUMNS = ("lang", "source")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that fail the quality rules."""
    return _select_document_columns(
        apply_quality_rules(docs, carry=_PASSTHROUGH_COLUMNS).filter("kept")
    )


def deduplicate_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping each in one document."""
    return _select_document_columns(dedup_lines(docs, carry=_PASSTHROUGH_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates."""
    duplicate_ids = materialize_lookup_table(
        find_near_duplicates(docs).filter("NOT kept").select("doc_id"), "copies"
    )
    return _select_document_columns(
        documents(docs, *_PASSTHROUGH_COLUMNS).join(
            duplicate_ids, "doc_id", "left_anti"
        )
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents by source weight, emitting zero to three rows per document.

    The document that straddles a source's target size is included in full if at least half of it
    is needed.
    """
    usage = mix_sources(docs, source_weight()).usage().filter("taken > 0")
    repeat_counts = usage.select(
        "doc_id", F.round(try_divide("taken", "size")).cast("int").alias("times")
    )
    sampled_docs = documents(docs, *_PASSTHROUGH_COLUMNS).join(
        materialize_lookup_table(repeat_counts, "times"), "doc_id"
    )
    return _select_document_columns(
        sampled_docs.withColumn("use", explode(array_repeat(lit(0), "times")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks, with their token ids, into 2,048-token sequences."""
    return pack_documents(docs, get_word_tokenizer_config()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_common_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", resample_by_source_weight),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_dataset(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        *_PASSTHROUGH_COLUMNS,
        length("text").cast("long").alias("n_chars")
    )
