"""Rule-based license detection using only native Spark expressions.

Text is tokenised into words, so matching ignores case, punctuation and line breaks. Rules are
prefiltered with a single set intersection between their keywords and the document's words. Each
row is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.license_rules import SIGNATURES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<rule: int, label: string, pattern: string, priority: int>>>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] = SIGNATURES
) -> DataFrame:
    """Scan the full `text` of each document and add or replace the `license` struct column.

    The struct has these fields:

    - `n_words`: the document's word count.
    - `matches`: all rule matches, each with `first` and `last` (zero-based word offsets), `rule`
      (index into `rules`), `label` and `priority`.
    - `detections`: the labelled matches that are not suppressed.
    - `labels`: the distinct detection labels, sorted.
    - `score`: the highest detection priority divided by 100, or 0 if there are no detections.

    A match is suppressed by an overlapping match of higher priority, or by an equal-priority match
    that contains it. If both span and priority are equal, the earlier rule takes precedence.

    Null or empty text has no words and no matches. All rows, including duplicates, and all other
    columns are preserved. Empty input returns an empty DataFrame.
    """
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words_expr = F.regexp_extract_all(
        F.coalesce(lowercase_text, F.lit("")), F.lit(WORD_PATTERN), 0
    )
    return documents.withColumn(
        "license", _let(words_expr, lambda words: _scan_words(words, rules))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so Catalyst does not inline it in loops."""
    return F.transform(F.array(value), body)[0]


def _scan_words(words: Column, rules: Sequence[Rule]) -> Column:
    def build_result(matches: Column, detections: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            F.array_sort(F.array_distinct(detections["label"])).alias("labels"),
            (F.coalesce(F.array_max(detections["priority"]), F.lit(0)) / 100).alias(
                "score"
            ),
        )

    def resolve_matches(matches: Column) -> Column:
        return _let(
            _drop_suppressed_matches(matches),
            lambda detections: build_result(matches, detections),
        )

    return _let(
        _let(
            _filter_rules_by_keyword(words, rules),
            lambda candidates: _find_matches(words, candidates),
        ),
        resolve_matches,
    )


def _filter_rules_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules with at least one keyword in `words`."""
    rules_by_keyword: dict[str, list[dict]] = {}
    for index, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        entry = dict(
            rule=index,
            label=rule.label,
            pattern=whole_word_pattern,
            priority=rule.priority,
        )
        for keyword in rule.keywords.split():
            rules_by_keyword.setdefault(keyword, []).append(entry)
    lookup = F.from_json(F.lit(json.dumps(rules_by_keyword)), RULES_BY_KEYWORD_SCHEMA)
    matched_keywords = F.array_intersect(words, F.map_keys(lookup))
    return F.array_distinct(
        F.flatten(F.transform(matched_keywords, lambda keyword: lookup[keyword]))
    )


def _find_matches(words: Column, candidate_rules: Column) -> Column:
    """Return all matches of the candidate rules, sorted by position in the text."""

    def find_rule_matches(text: Column, rule: Column) -> Column:
        # Tokenisation strips angle brackets, so they are safe to use as match delimiters.
        marked_expr = F.split(
            F.regexp_replace(text, rule["pattern"], F.lit("<$0>")), " "
        )
        return _let(
            marked_expr,
            lambda marked_words: _extract_marked_intervals(marked_words, rule),
        )

    def scan_text(text: Column) -> Column:
        matched_rules = F.filter(
            candidate_rules, lambda rule: F.regexp_like(text, rule["pattern"])
        )
        return F.sort_array(
            F.flatten(
                F.transform(matched_rules, lambda rule: find_rule_matches(text, rule))
            )
        )

    return _let(
        F.when(F.size(candidate_rules) > 0, F.array_join(words, " ")), scan_text
    )


def _extract_marked_intervals(words: Column, rule: Column) -> Column:
    indices = F.sequence(F.lit(0), F.size(words) - 1)
    rule_fields = [rule[name].alias(name) for name in ("rule", "label", "priority")]
    return F.zip_with(
        F.filter(indices, lambda index: words[index].startswith("<")),
        F.filter(indices, lambda index: words[index].endswith(">")),
        lambda first, last: F.struct(
            first.alias("first"), last.alias("last"), *rule_fields
        ),
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    """Return the labelled matches that are not suppressed by another match.

    Each rule starts at most one match per word, so overlapping matches are at most (number of
    matched rules * longest match length) positions apart in the sorted array. Checking only that
    window keeps the cost linear in the number of matches.
    """
    max_length = F.array_max(
        F.transform(matches, lambda match: match["last"] - match["first"] + 1)
    )

    def filter_matches(radius: Column) -> Column:
        def is_detection(match: Column, index: Column) -> Column:
            neighbours = F.slice(
                matches, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return match["label"].isNotNull() & ~F.exists(
                neighbours, lambda other: _suppresses(other, match)
            )

        return F.filter(matches, is_detection)

    return _let(max_length * F.size(F.array_distinct(matches["rule"])), filter_matches)


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["first"] <= match["last"]) & (match["first"] <= other["last"])
    contains = (other["first"] <= match["first"]) & (match["last"] <= other["last"])
    is_longer = other["last"] - other["first"] > match["last"] - match["first"]
    wins_tie = contains & (is_longer | (other["rule"] < match["rule"]))
    priority_diff = other["priority"] - match["priority"]
    return (overlaps & (priority_diff > 0)) | (wins_tie & (priority_diff == 0))
