"""Two character-level variable-order Markov models, one for accepted URLs and one for rejected URLs.

Orders are interpolated with Witten-Bell smoothing. Rare contexts are pruned, so the effective order varies from
character to character. Training and scoring use only DataFrame operations, and both models are stored in one table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.joins import lookup

CLASSES = ("accepted", "rejected")
# Printable ASCII minus uppercase and the digits 1-9, plus the end-of-URL space and an out-of-vocabulary placeholder.
ALPHABET_SIZE = 94 - 26 - 9 + 2


def spelling(url: Column) -> Column:
    """Normalize a URL for the models: strip the scheme, lowercase it and replace digits with 0. Null becomes empty."""
    address = F.lower(
        F.regexp_replace(
            F.coalesce(url, F.lit("")), r"\A[A-Za-z][A-Za-z0-9+.-]*://", ""
        )
    )
    return F.regexp_replace(F.regexp_replace(address, "[1-9]", "0"), "[^!-~]", "\x7f")


def count_contexts(examples: DataFrame, order: int, min_count: int) -> DataFrame:
    """Count transitions from each context of up to ``order`` characters in ``examples`` (``spelling``, ``accepted``).

    Returns one row per ``context``, with each class's ``total`` count and number of distinct next characters
    (``kinds``). ``followers`` maps each next character to its per-class counts and is bounded by the alphabet size.
    """
    ngrams = examples.select("accepted", F.explode(_ngrams(order)).alias("gram"))
    counts = ngrams.groupBy("gram").agg(
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    transitions = (
        _with_contexts(counts, order)
        .groupBy("context", "next")
        .sum(*CLASSES)
        .toDF("context", "next", *CLASSES)
    )

    def summarize_class(label: str) -> Column:
        return F.struct(
            F.sum(label).alias("total"), F.count_if(F.col(label) > 0).alias("kinds")
        ).alias(label)

    contexts = transitions.groupBy("context").agg(
        F.map_from_entries(F.collect_list(F.struct("next", F.struct(*CLASSES)))).alias(
            "followers"
        ),
        *map(summarize_class, CLASSES),
    )
    return contexts.filter(
        F.col("accepted.total") + F.col("rejected.total") >= min_count
    )


def with_log_ratios(urls: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Add ``log_ratio``, the per-character log-likelihood ratio (accepted vs. rejected) of ``spelling``.

    Each distinct normalized URL is scored once, and each distinct n-gram is looked up once.
    """
    keyed = urls.withColumn("digest", F.unhex(F.md5("spelling")))
    ngrams = (
        keyed.select("digest", "spelling")
        .distinct()
        .select("digest", F.explode(_ngrams(order)).alias("gram"))
    )
    scored = lookup(
        ngrams,
        _ngram_log_ratios(ngrams.select("gram").distinct(), contexts, order),
        "gram",
    )
    # Sum as decimals so that the result does not depend on row order.
    means = scored.groupBy("digest").agg(
        (F.sum("ratio").cast("double") / F.count("*")).alias("log_ratio")
    )
    return (
        lookup(keyed, means, "digest")
        .drop("digest")
        .withColumn("log_ratio", coalesce_zero(F.col("log_ratio")))
    )


def _ngrams(order: int) -> Column:
    """Extract the n-gram of length ``order + 1`` ending at each character of ``spelling`` and at its end marker."""
    padded = F.concat(F.lit(" " * order), "spelling", F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)


def _with_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram to one row per ``depth``, with its last character ``next`` and the preceding ``context``."""
    contexts = F.array(
        *(F.substring("gram", order + 1 - depth, depth) for depth in range(order + 1))
    )
    return ngrams.select(
        "*",
        F.substring("gram", -1, 1).alias("next"),
        F.posexplode(contexts).alias("depth", "context"),
    )


def _ngram_log_ratios(ngrams: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Compute the log ``ratio`` of the two classes' probabilities for the last character of each n-gram."""
    matched = lookup(_with_contexts(ngrams, order), contexts, "context", "inner")
    level = F.struct(
        "depth", *CLASSES, F.try_element_at("followers", F.col("next")).alias("counts")
    )
    levels = matched.groupBy("gram").agg(
        F.sort_array(F.collect_list(level)).alias("levels")
    )

    def estimate_probability(label: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            total = level[label]["total"]
            n_types = level[label]["kinds"]
            interpolated = F.try_divide(
                coalesce_zero(level["counts"][label]) + n_types * backoff_prob,
                total + n_types,
            )
            return F.coalesce(interpolated, backoff_prob)

        return F.aggregate("levels", F.lit(1 / ALPHABET_SIZE), interpolate)

    log_ratio = F.log(
        estimate_probability("accepted") / estimate_probability("rejected")
    )
    return levels.select("gram", log_ratio.cast("decimal(8,5)").alias("ratio"))
