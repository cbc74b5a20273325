"""Detect licences by the Dice coefficient of word bigrams, in native Spark SQL with no shuffle.

A notice is usually a small part of a document, so templates are compared with each sentence, line
and paragraph as well as the full text. Two exact bounds prune nearly all comparisons: a passage
must contain an *anchor* word from some template, and its bigram count must be near the template's.

A notice may also be embedded in a sentence or span several paragraphs, so each template is also
compared with a *sliding window* of the same length, starting at every word. Pruning is exact here
too: a window must contain enough of the template's bigrams. Many windows overlap the same notice,
some matching similarly worded licences, so only the best match is kept.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from seafret.functions.expressions import nested_literal, let
from seafret.llm.license_templates import LicenseTemplate
from seafret.session import create_local_dataframe

MIN_DICE = 0.8

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = ("permissive", "copyleft", "restricted")

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_PASSAGE_DELIMITERS = (r"(?<=[.!?])\s|\n", r"\n", r"\n[^\p{L}\p{N}\n]*\n")
_TEMPLATE_SCHEMA = "license: string, terms: string, bigrams: array<string>, least: int, most: int, span: int"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_dice: float = MIN_DICE
) -> DataFrame:
    """Annotate ``docs`` with the licences detected in their ``text`` column.

    Each passage is matched to its closest template if the score is at least ``min_dice``; ties are
    broken by licence name. ``licenses`` lists all detected licences, sorted by name. ``license``
    and ``dice`` describe the best match, and ``terms`` is the most restrictive category found.
    Matching ignores case, punctuation and whitespace. A null, empty or unmatched text yields an
    empty list and three nulls. Rows are processed independently, and existing columns with these
    four names are overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    anchors = sorted(
        {word for template in prepared for word in _select_anchor_words(template)}
    )
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    template_array = nested_literal(prepared, f"array<struct<{_TEMPLATE_SCHEMA}>>")

    def has_anchor(words: Column) -> Column:
        return exists(words, lambda word: word.isin(anchors))

    text = col("text")
    passages = concat(
        *(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS), array(text)
    )
    candidates = F.filter(transform(array_distinct(passages), _words), has_anchor)
    passage_matches = transform(
        transform(candidates, _distinct_bigrams),
        lambda bigrams: _find_closest_template(bigrams, template_array),
    )

    def find_window_matches(bigrams: Column) -> Column:
        def match_all_templates(positions: Column) -> Column:
            return transform(
                template_array,
                lambda t: _find_matching_windows(bigrams, positions, t, min_dice),
            )

        positions = transform(
            bigrams, lambda bigram, i: when(bigram.isin(vocabulary), i)
        )
        return _resolve_overlapping_matches(
            flatten(let(array_compact(positions), match_all_templates))
        )

    def find_matches(words: Column) -> Column:
        scored = concat(
            passage_matches, let(_bigrams_in_order(words), find_window_matches)
        )
        matches = F.filter(scored, lambda match: -match["distance"] >= min_dice)
        return when(has_anchor(words), array_sort(matches)).otherwise(array())

    detected = col("licenses")
    categories = nested_literal(LICENSE_CATEGORIES, "array<string>")
    return docs.withColumn("licenses", let(_words(text), find_matches)).withColumns(
        {
            "licenses": array_sort(array_distinct(detected["license"])),
            "license": get(detected, 0)["license"],
            "dice": -get(detected, 0)["distance"],
            "terms": try_element_at(
                array_intersect(categories, detected["terms"]), lit(-1)
            ),
        }
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice: float
) -> list[dict]:
    """Compute each template's bigrams and the min and max bigram count of a matching passage.

    ``span`` is the template's length in bigrams, including duplicates.
    """
    rows = [(template.license, template.terms, template.text) for template in templates]
    templates_df = create_local_dataframe(
        spark, rows, "license string, terms string, text string"
    )
    words = _words(col("text"))
    templates_df = templates_df.withColumns(
        {"bigrams": _distinct_bigrams(words), "span": size(_bigrams_in_order(words))}
    ).drop("text")
    ratio = min_dice / (2 - min_dice)
    return [
        row.asDict()
        | {
            "least": math.ceil(len(row.bigrams) * ratio - _EPSILON),
            "most": math.floor(len(row.bigrams) / ratio + _EPSILON),
        }
        for row in templates_df.collect()
        if row.bigrams
    ]


def _select_anchor_words(template: dict) -> list[str]:
    """Select template words, longest first, until any match must contain at least one of them."""
    bigrams, anchors = [bigram.split() for bigram in template["bigrams"]], []
    while len(bigrams) >= template["least"]:
        anchors.append(max((word for bigram in bigrams for word in bigram), key=len))
        bigrams = [bigram for bigram in bigrams if anchors[-1] not in bigram]
    return anchors


def _find_closest_template(bigrams: Column, templates: Column) -> Column:
    """Return the best match among size-compatible templates, with negated Dice as ``distance``."""

    def score_template(template: Column) -> Column:
        n_shared = size(array_intersect(bigrams, template["bigrams"]))
        dice = 2 * n_shared / (size(bigrams) + size(template["bigrams"]))
        license_fields = (
            template[field].alias(field) for field in ("license", "terms")
        )
        return struct((-dice).alias("distance"), *license_fields)

    candidates = F.filter(
        templates, lambda t: size(bigrams).between(t["least"], t["most"])
    )
    return array_min(transform(candidates, score_template))


def _find_matching_windows(
    bigrams: Column, positions: Column, template: Column, min_dice: float
) -> Column:
    """Return windows that match ``template`` and would not improve if shifted by one word.

    ``positions`` are the indices of the text's ``bigrams`` that occur in any template. Each window
    is a struct of its ``match``, its ``start`` and the positions ``shared`` with the template.
    """

    def is_shared(pos: Column) -> Column:
        return array_contains(template["bigrams"], get(bigrams, pos))

    def score_window(start: Column) -> Column:
        window_bigrams = array_distinct(F.slice(bigrams, start + 1, template["span"]))
        match = let(
            window_bigrams, lambda x: _find_closest_template(x, array(template))
        )
        return struct(match.alias("match"), start.alias("start"))

    def keep_local_maxima(matches: Column) -> Column:
        def compute_shift_gain(i: Column, step: int) -> Column:
            window = matches[i]
            adjacent = get(matches, i + step)
            gain = window["match"]["distance"] - adjacent["match"]["distance"]
            return when(adjacent["start"] == window["start"] + step, gain).otherwise(-1)

        def should_keep(window: Column, i: Column) -> Column:
            left_gain = compute_shift_gain(i, -1)
            right_gain = compute_shift_gain(i, 1)
            # In a run of tied windows, the first, the last and one per span cover every position.
            is_redundant = (
                (left_gain == 0)
                & (right_gain == 0)
                & (window["start"] % template["span"] != 0)
            )
            return (left_gain <= 0) & (right_gain <= 0) & ~is_redundant

        return F.filter(matches, should_keep)

    def add_shared_positions(window: Column) -> Column:
        window_positions = sequence(
            window["start"], window["start"] + template["span"] - 1
        )
        return window.withField("shared", F.filter(window_positions, is_shared))

    starts = let(
        F.filter(positions, is_shared),
        lambda shared: _find_candidate_starts(shared, template),
    )
    scored = transform(starts, score_window)
    matches = F.filter(scored, lambda window: -window["match"]["distance"] >= min_dice)
    return transform(let(matches, keep_local_maxima), add_shared_positions)


def _find_candidate_starts(shared_positions: Column, template: Column) -> Column:
    """Return the sorted start indices of all windows with enough ``shared_positions`` to match."""

    def get_start_range(first_pos: Column, i: Column) -> Column:
        min_start = (
            get(shared_positions, i + template["least"] - 1) - template["span"] + 1
        )
        after_previous = coalesce(get(shared_positions, i - 1) + 1, lit(0))
        return when(
            min_start <= first_pos,
            sequence(greatest(min_start, after_previous), first_pos),
        )

    return flatten(array_compact(transform(shared_positions, get_start_range)))


def _resolve_overlapping_matches(windows: Column) -> Column:
    """Return the matches of windows that rank first at more than half of their shared positions.

    Sorting by position avoids an all-pairs comparison in texts with many notices.
    """

    def expand_positions(window: Column) -> Column:
        half = shiftright(size(window["shared"]), 1)
        candidate = (
            window.withField("half", half).dropFields("shared").alias("claimant")
        )
        return transform(
            window["shared"], lambda pos: struct(pos.alias("place"), candidate)
        )

    def select_best_per_position(entries: Column) -> Column:
        def is_first(entry: Column, i: Column) -> Column:
            return ~entry["place"].eqNullSafe(get(entries, i - 1)["place"])

        return F.filter(entries, is_first)["claimant"]

    def keep_majority_matches(winners: Column) -> Column:
        return F.filter(winners, lambda w, i: get(winners, i + w["half"]) == w)["match"]

    entries = sort_array(flatten(transform(windows, expand_positions)))
    return let(
        sort_array(let(entries, select_best_per_position)), keep_majority_matches
    )


def _words(text: Column) -> Column:
    normalised = replace(lower(text), lit("licence"), lit("license"))
    return array_remove(split(normalised, _NON_WORD_PATTERN), "")


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_bigrams_in_order(words))


def _bigrams_in_order(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
