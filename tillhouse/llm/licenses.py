"""Recognize licence notices sentence by sentence (German, Manabe and Inoue, 2010), with SQL functions alone.

A text is cut into normalized sentences, each known sentence becomes its identifier, and ordered rules are matched
against the sequence of identifiers. Mentioning a licence therefore grants nothing, and neither does a notice whose
sentences are incomplete or out of order. The scan is one pass without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.license_catalogue import (
    COMMON_LICENSES,
    FAMILIES,
    Catalogue,
    LicenseRule,
)

UNKNOWN_SENTENCE = "OTHER"


def scan_licenses(
    documents: DataFrame, catalogue: Catalogue = COMMON_LICENSES
) -> DataFrame:
    """Give every document its ``licenses``, in order of first appearance, and the ``sentences`` that it was judged by.

    ``family`` is the most restrictive one among the licences. Without any, it is ``unclear`` if the text has known
    sentences that no rule accounts for, and otherwise ``none``, as for a null or empty text. A notice is found anywhere
    in a text of any length. Every row gets its own result, even if its id is null or repeated. Other columns are
    ignored, and an empty table has no findings.
    """
    lowered = documents.select("doc_id", F.lower(sanitize_text()).alias("text"))
    has_cue = reduce(
        Column.__or__, (F.col("text").contains(cue) for cue in catalogue.cues)
    )
    identifiers = F.when(
        has_cue, _identify_sentences(F.col("text"), catalogue)
    ).otherwise(F.array())
    identified = lowered.select("doc_id", identifiers.alias("identifiers"))
    matched = identified.select(
        "doc_id",
        _match_rules(F.col("identifiers"), catalogue).alias("rules"),
        F.array_remove("identifiers", UNKNOWN_SENTENCE).alias("sentences"),
    )
    without_license = F.when(F.size("sentences") > 0, "unclear").otherwise("none")
    family = F.coalesce(
        F.get(F.lit(list(FAMILIES)), F.array_max("rules.restriction")), without_license
    )
    licenses = F.array_distinct("rules.license")
    return matched.select(
        "doc_id", licenses.alias("licenses"), family.alias("family"), "sentences"
    )


def _normalize(text: Column) -> Column:
    """Leave only words, with a line feed wherever a sentence may end and one space elsewhere."""
    ended = F.regexp_replace(text, r"[.!?:][\"')]?\s", "\n")
    spaced = F.regexp_replace(
        ended, r" ?[^a-z\p{L}\p{N} \n][^\p{L}\p{N}\n]*|  [^\p{L}\p{N}\n]*", " "
    )
    return F.btrim(F.regexp_replace(spaced, r" ?\n\s*", "\n"), F.lit(" \n"))


def _identify_sentences(text: Column, catalogue: Catalogue) -> Column:
    """The identifier of each sentence. The number of a listed clause that follows a known one is passed over.

    Notices are often wrapped and hold abbreviations, so a known sentence may run over several possible ends.
    """
    endings = defaultdict(list)
    for sentence in catalogue.sentences.values():
        opening = next(filter(sentence.startswith, catalogue.openings), "")
        endings[opening].append(sentence.removeprefix(opening))
    any_known = _sentence_pattern(
        "|".join(f"{opening}(?:{'|'.join(rest)})" for opening, rest in endings.items())
    )
    any_sentence = rf"({any_known})(?:\z|\n(?:\d+\n)?)|[^\n]+\n?"
    known_or_empty = F.regexp_extract_all(_normalize(text), F.lit(any_sentence), 1)

    identifiers = [
        (_sentence_pattern(sentence), F.lit(name))
        for name, sentence in catalogue.sentences.items()
    ]
    return F.transform(
        known_or_empty,
        lambda found: F.when(found == "", UNKNOWN_SENTENCE).otherwise(
            _first_match(found, identifiers)
        ),
    )


def _sentence_pattern(sentence: str) -> str:
    return "(?s:" + sentence.replace(" ... ", " .{0,600}?").replace(" ", r"\s") + ")"


def _match_rules(identifiers: Column, catalogue: Catalogue) -> Column:
    """The ``license`` and ``restriction`` of each rule that fits, from left to right. No sentence serves two rules."""
    outcomes = [
        (
            _rule_pattern(rule),
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(FAMILIES.index(rule.family)).alias("restriction"),
            ),
        )
        for rule in catalogue.rules
    ]
    any_rule = "(?<![^ ])(?:" + "|".join(pattern for pattern, _ in outcomes) + ")"
    stretches = F.regexp_extract_all(
        F.concat(F.array_join(identifiers, " "), F.lit(" ")), F.lit(any_rule), 0
    )
    return F.transform(stretches, lambda stretch: _first_match(stretch, outcomes))


def _rule_pattern(rule: LicenseRule) -> str:
    """A regular expression over identifiers that are each followed by a space."""
    steps = []
    for step in rule.sentences.split():
        repeats = (
            "*+" if step == UNKNOWN_SENTENCE else "?" if step.endswith("?") else ""
        )
        steps.append(f"(?:{re.escape(step.removesuffix('?'))} ){repeats}")
    return "".join(steps)


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _first_match(value: Column, outcomes: Iterable[tuple[str, Column]]) -> Column:
    return F.coalesce(
        *(F.when(_full_match(value, pattern), outcome) for pattern, outcome in outcomes)
    )
