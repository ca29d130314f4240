"""Turn a raw corpus into training sequences: filter, deduplicate, decontaminate and pack its documents.

Each stage takes the previous stage's output and the directory of the corpus tables. The classifiers are trained on
the labelled documents in that directory, so a text's classification does not depend on the other input rows.
Null text is treated as empty and dropped by the quality stage. Duplicate rows pass or fail the filters together and
are deduplicated by the near-duplicate stage. All stages but the last preserve the input columns, and empty input
produces empty output.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_quality import drop_low_quality
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.runtime import overwrite_parquet, scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality."""
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.GOOD_FROM
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.NEAR_DUPLICATES)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_OVERLAP
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token IDs into chunks that fill fixed-length sequences, each chunk with a checksum for the data loader."""
    chunks_df = pack_documents(
        docs, queries.load_vocabulary(), queries.SEQUENCE_LENGTH, queries.END_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back by the next stage.

    Stages alternate between two shared scratch directories, so at most two copies of the corpus are stored there.
    """
    scratch_dirs = cycle([scratch_folder(spark, "corpus") for _ in range(2)])
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = overwrite_parquet(stage(spark, docs, sf_dir), next(scratch_dirs))
    return docs
