"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

A text is split into sentences, each is normalised and mapped to the identifier of a known licence
sentence, and the sequence of identifiers is matched against ordered rules. This takes a single scan
with Spark's built-in functions and no shuffle.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS

# Licences are often wrapped and commented, so a single line break ends a sentence only before a
# word that typically starts a notice.
_SENTENCE_END_PATTERN = (
    r"[.!?:\n](?:(?<=[.!?:])(?<!\b[vV]\.|[Ii]dentifier:|[Ll]icen[cs]e:)[\"')]?\s"
    r"|(?<=\n)[ \t\r#*/;-]*+(?=\n|Copyright|Licen[cs]e[d:]|Released|SPDX|This |All [Rr]ights))"
)
# Applied in this order to a lower-cased sentence.
_NORMALISATION_RULES = (
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}©]+", " "),
    ("licenc", "licens"),
    (r"(?: version | v ?|(?<=gpl)v)(?=\d)", " "),
)
_OTHER_SENTENCE_ID = "other"


def scan_licenses(docs: DataFrame, output_col: str = "licensing") -> DataFrame:
    """Set ``output_col`` to a struct of the ``licenses`` and known ``sentences`` in ``text``.

    ``licenses`` holds sorted, distinct SPDX identifiers. A grant of an unrecognised licence is
    ``LicenseRef-Unknown``, and a rights reservation not immediately followed by a grant is
    ``LicenseRef-All-Rights-Reserved``. ``sentences`` holds the sentence ids in text order, as
    evidence. Both are empty for null or empty text. All rows and all other columns are preserved.
    Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    sentence_ids = F.transform(
        F.split("text", _SENTENCE_END_PATTERN), lambda s: _classify_sentence(F.lower(s))
    )
    sequence = F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" "))
    sequence = F.when(_bind_once(F.lower("text"), _has_keyword), sequence).otherwise("")
    return docs.withColumn(output_col, _bind_once(sequence, _apply_license_rules))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _has_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, KEYWORDS))


def _classify_sentence(lowered: Column) -> Column:
    """Return a sentence's id, or null if it is only a list number or comment marker."""

    def match_patterns(normalised: Column) -> Column:
        matches = [
            F.when(normalised.rlike(rf"(?:{p})\b"), name)
            for name, p in SENTENCE_PATTERNS.items()
        ]
        return F.coalesce(*matches, F.lit(_OTHER_SENTENCE_ID))

    def classify(sentence: Column) -> Column:
        normalised = reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            _NORMALISATION_RULES,
            sentence,
        )
        sentence_id = F.when(
            _has_keyword(sentence), _bind_once(F.trim(normalised), match_patterns)
        )
        return sentence_id.when(sentence.rlike(r"\p{L}{2}"), _OTHER_SENTENCE_ID)

    return _bind_once(lowered, classify)


def _apply_license_rules(sequence: Column) -> Column:
    """Rewrite each run of ids that matches a rule to ``<licence>``, then extract the licences."""
    rules = F.array(
        *(
            F.array(F.lit(_rule_to_regex(body)), F.lit(f" <{name}>"))
            for name, body in RULES
        )
    )
    rewritten = F.aggregate(
        rules, sequence, lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1])
    )
    sentences = F.array_remove(
        F.array_remove(F.split(sequence, " "), _OTHER_SENTENCE_ID), ""
    )
    rewritten = F.when(F.size(sentences) > 0, rewritten).otherwise("")
    licenses = F.sort_array(
        F.array_distinct(F.regexp_extract_all(rewritten, F.lit("<([^>]+)>")))
    )
    return F.struct(licenses.alias("licenses"), sentences.alias("sentences"))


def _rule_to_regex(rule: str) -> str:
    """Convert a rule to a regular expression over space-prefixed sentence ids."""
    terms = (term.partition("?") for term in rule.split())
    return "".join(
        f"(?: {re.escape(name)}(?= )){optional}" for name, optional, _ in terms
    )
