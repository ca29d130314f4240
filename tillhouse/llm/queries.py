"""Run the operators with their production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url). Each model excludes one fold of the documents from training. That fold
is marked ``held_out`` in the result and can be used for evaluation.
"""

from dataclasses import dataclass
from os import environ

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import MatchConfig, find_contamination
from tillhouse.llm.language_model import fit_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_quality import LineQualityModel, fit_line_quality
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.pigeonring import RingConfig
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)


@dataclass(frozen=True)
class Fold:
    """A hash-based split: documents where the CRC-32 of the id string, modulo ``folds``, equals ``remainder``."""

    remainder: int
    folds: int

    def holds(self) -> Column:
        """Return whether a row's ``doc_id`` belongs to this fold. False for null ids."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


TOXICITY_FOLD = Fold(2, 4)
QUALITY_FOLD = Fold(0, 5)
LANGUAGE_MODEL_FOLD = Fold(2, 7)
TOXICITY_THRESHOLD = GOOD_FROM = 0.3
SHINGLE_WORDS = 4
NEAR_DUPLICATES = RingConfig(max_distance=4)
BENCHMARK_OVERLAP = MatchConfig(window_words=10)
VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_ID = 1
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(
    file_name: str = VOCABULARY_FILE, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(f"{tokenizer_dir or environ['TOKENIZER_DIR']}/{file_name}")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``labels.toxic``, excluding its held-out fold."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "toxic", TOXICITY_FOLD),
    )


def quality_model(spark: SparkSession, data_dir: str) -> LineQualityModel:
    """Train the quality classifier on ``labels.quality``, excluding its held-out fold."""
    return fit_line_quality(
        read_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "quality", QUALITY_FOLD),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``held_out`` flag, ``score`` (probability of being toxic) and ``predicted`` label."""
    score = toxicity_model(spark, data_dir).score()
    return _predictions(
        read_table(spark, data_dir, "documents"),
        score,
        TOXICITY_FOLD,
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``held_out`` flag, ``score`` (expected fraction of good text) and ``predicted`` label."""
    score = quality_model(spark, data_dir).score()
    return _predictions(
        read_table(spark, data_dir, "documents"), score, QUALITY_FOLD, GOOD_FROM
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``fingerprint`` as 16 hex digits and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_DUPLICATES
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts and log10 probability under the unigram and maximum-entropy models."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = LANGUAGE_MODEL_FOLD.holds()
    model = fit_language_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive family, and the matched sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap the benchmark, and the count and digest of matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark, BENCHMARK_OVERLAP).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching URL rule, falling back to models trained on rule-labeled URLs."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    ).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each packed piece's position in its document and sequence, and the CRC-32 of its token ids."""
    vocabulary = load_vocabulary(tokenizer_dir=tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary, SEQUENCE_LENGTH, END_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _training_labels(
    spark: SparkSession, data_dir: str, column: str, test_fold: Fold
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~test_fold.holds())
        .select("doc_id", F.col(column).alias("label"))
    )


def _predictions(
    documents: DataFrame, score: Column, test_fold: Fold, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", test_fold.holds().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
