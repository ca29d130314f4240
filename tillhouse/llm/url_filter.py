"""Allow or block URLs using rules, falling back to trained character-level models when no rule matches."""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.url_markov import count_contexts, with_log_ratios, spelling
from tillhouse.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Examples are hashed into this many folds, one of which is held out from training for calibration.
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )


@dataclass(frozen=True)
class UrlModel:
    """Context counts for both Markov models, and the linear calibration from log ratio to log odds of acceptance."""

    contexts: DataFrame
    order: int
    slope: float
    intercept: float


def apply_rules(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Return each page (``page_id``, ``url``) with its ``host``, ``path`` and any matching ``rule`` and ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased. Host and path are empty if the URL is null or
    has no ``://``. The longest matching rule wins; ties go to the longer host, then to the block rule. Rules are
    inlined in the query plan, which scales to a few hundred of them.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def match_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    )
    best_match = F.coalesce(
        *map(match_rule, ranked),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return parsed.withColumn("winner", best_match).select(*parsed.columns, "winner.*")


def fit_url_model(examples: DataFrame, order: int = 4, min_count: int = 5) -> UrlModel:
    """Fit a model on all ``examples`` (``url``, ``verdict``) with a non-null verdict, e.g. ``apply_rules`` output.

    Examples are deduplicated by normalized URL and verdict. Contexts have up to ``order`` characters and back off to
    shorter ones if seen fewer than ``min_count`` times. With no examples, every URL is allowed with probability 0.5.
    """
    labelled = examples.filter(F.col("verdict").isNotNull())
    normalized = labelled.select(
        spelling(F.col("url")).alias("spelling"),
        (F.col("verdict") == ALLOW).alias("accepted"),
    )
    deduped = materialize(normalized.distinct(), "url-examples")
    is_holdout = F.pmod(F.xxhash64("spelling"), F.lit(CALIBRATION_FOLDS)) == 0
    contexts = materialize(
        count_contexts(deduped.filter(~is_holdout), order, min_count), "url-contexts"
    )
    return UrlModel(
        contexts,
        order,
        *_calibrate(with_log_ratios(deduped.filter(is_holdout), contexts, order)),
    )


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules``, then allow unmatched URLs whose ``accept_probability`` is at least ``threshold``.

    Every URL, regardless of length, gets that probability and the underlying ``log_ratio``. Null URLs are treated as
    empty. Each input row produces one output row, even if its id is null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    with_rules = apply_rules(pages, rules)
    scored = with_log_ratios(
        with_rules.withColumn("spelling", spelling(F.col("url"))),
        model.contexts,
        model.order,
    )
    probability = 1 / (1 + F.exp(-(F.col("log_ratio") * model.slope + model.intercept)))
    verdict = F.coalesce(
        "verdict", F.when(probability >= threshold, ALLOW).otherwise(BLOCK)
    )
    return scored.drop("spelling").withColumns(
        {"verdict": verdict, "accept_probability": probability}
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the log-odds slope and intercept, assuming each class's log ratios are Gaussian with a shared variance.

    Falls back to using the log ratio as the log odds unless the examples show accepted URLs scoring higher.
    """
    moments = scored.groupBy("accepted").agg(
        F.count("*").alias("size"),
        F.avg("log_ratio").alias("mean"),
        F.var_pop("log_ratio").alias("variance"),
    )
    class_stats = {row.accepted: row for row in moments.collect()}
    if len(class_stats) < 2 or class_stats[True].mean <= class_stats[False].mean:
        return 1.0, 0.0
    pos, neg = class_stats[True], class_stats[False]
    pooled_variance = max(
        (pos.variance * pos.size + neg.variance * neg.size) / (pos.size + neg.size),
        1e-6,
    )
    slope = (pos.mean - neg.mean) / pooled_variance
    return slope, math.log(pos.size / neg.size) - slope * (pos.mean + neg.mean) / 2
