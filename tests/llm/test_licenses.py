"""Tests for the pruned licence scan, using brute-force template matching as the reference."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from seafret.llm.license_templates import build_common_templates
from seafret.llm.licenses import scan_licenses
from seafret.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def plain_words(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def dice(left_words, right_words):
    left_bigrams = set(pairwise(left_words))
    right_bigrams = set(pairwise(right_words))
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def find_candidate_spans(words, template_words):
    """Return the sliding windows of up to template length with a nonzero Dice coefficient."""
    bigrams = set(pairwise(template_words))
    spans = (words[start : start + len(template_words)] for start in range(len(words)))
    return [span for span in spans if not bigrams.isdisjoint(pairwise(span))]


def test_pruned_scan_matches_brute_force_on_corrupted_templates(spark):
    rng = random.Random(4)
    templates = build_common_templates()
    references = [
        (template.license, plain_words(template.text)) for template in templates
    ]
    passages = []
    for template in templates * 2:
        words = [
            word for word in re.findall(r"\w+", template.text) if rng.random() < 0.93
        ]
        passages.append(" ".join(words + ["more", "words", "here"][: rng.randrange(4)]))
    texts = [
        f"{generate_text(rng, 200)}\n{passage}\n{generate_text(rng, 9)}"
        for passage in passages
    ]
    scanned_rows = sorted(
        scan_licenses(make_documents(spark, texts), templates).collect()
    )
    for passage, row in zip(map(plain_words, passages), scanned_rows, strict=True):
        words = plain_words(row.text)
        neg_dice, best_license = min(
            (-dice(span, ref), name)
            for name, ref in references
            for span in [passage, *find_candidate_spans(words, ref)]
        )
        assert (row.license, row.dice) == (
            (best_license, -neg_dice) if -neg_dice >= 0.8 else (None, None)
        )


def test_detects_notices_as_sentences_lines_and_wrapped_paragraphs(spark):
    filler = generate_text(random.Random(1), 20_000)
    mit_grant = next(
        template.text
        for template in build_common_templates()
        if template.text.startswith("Permission is")
    )
    cases = {
        f"{filler} RELEASED under the MIT licence! {filler}": (["MIT"], "permissive"),
        f"{filler}\n#\n# "
        + mit_grant.replace("\n", "\n# ")
        + f"\n\n{filler}": (["MIT"], "permissive"),
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0": (
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
            "restricted",
        ),
        "SPDX-License-Identifier: GPL-3.0": (["GPL-3.0"], "copyleft"),
        "The driving license was released under the table, and all rights were lost.": (
            [],
            None,
        ),
    } | dict.fromkeys(EDGE_CASE_TEXTS, ([], None))
    scanned_df = scan_licenses(make_documents(spark, cases), build_common_templates())
    assert {
        row.text: (row.licenses, row.terms) for row in scanned_df.collect()
    } == cases


def test_detects_inline_and_multi_paragraph_notices(spark):
    filler = generate_text(random.Random(2), 500)
    bsd_clauses = next(
        template.text
        for template in build_common_templates()
        if "to endorse" in template.text
    )
    cases = {
        "This project is licensed under the MIT License - see the file for details.": [
            "MIT"
        ],
        "Copyright 2020 by the harbour society, all rights reserved worldwide": [
            "all-rights-reserved"
        ],
        "Photos are released under CC BY-NC-SA 4.0 and code distributed under the GPLv3 today": [
            "CC-BY-NC-SA-4.0",
            "GPL-3.0",
        ],
        "\n\n".join([filler, *re.split(r"(?<=[a-z][.:])\s", bsd_clauses), filler]): [
            "BSD-3-Clause"
        ],
        "The ferry is licensed under the Harbour Act and was released under": [],
    }
    scanned_df = scan_licenses(make_documents(spark, cases), build_common_templates())
    assert {row.text: row.licenses for row in scanned_df.collect()} == cases


def test_detects_inline_notice_with_different_opening_words(spark):
    # These notices are synthetic.
    apache = "The code is available under the Apache License, Version 2.0, see LICENSE for details."
    gpl = "our tools come under the GNU General Public License, version 3 and so"
    cases = {
        apache: (["Apache-2.0"], 6 / 7),
        gpl: (["GPL-3.0"], 7 / 8),
        f"{gpl} {gpl.replace('3', '2')} all rights reserved too": (
            ["GPL-2.0", "GPL-3.0", "all-rights-reserved"],
            1.0,
        ),
        f"{gpl} " * 2000 + apache: (["Apache-2.0", "GPL-3.0"], 7 / 8),
    }
    scanned_rows = sorted(
        scan_licenses(make_documents(spark, cases), build_common_templates()).collect()
    )
    assert [(row.licenses, row.dice) for row in scanned_rows] == list(cases.values())


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_span_search_matches_brute_force_for_any_edit_position(spark, min_dice):
    rng = random.Random(5)
    templates = build_common_templates()
    references = [
        (template.license, plain_words(template.text)) for template in templates
    ]
    texts = []
    for _, words in references * 2:
        # Simulate corruption by deleting, replacing or inserting a word.
        pos = rng.choice((0, 1, rng.randrange(len(words))))
        corrupted = (
            words[:pos] + ["other"] * rng.randrange(2) + words[pos + rng.randrange(2) :]
        )
        prefix, suffix = (
            plain_words(generate_text(rng, rng.choice((0, 30, 30)))) for _ in range(2)
        )
        texts.append(prefix + corrupted + suffix)
    scanned_df = scan_licenses(
        make_documents(spark, map(" ".join, texts)), templates, min_dice
    )
    for words, row in zip(texts, sorted(scanned_df.collect()), strict=True):
        neg_dice, best_license = min(
            (-dice(span, ref), name)
            for name, ref in references
            for span in [words, *find_candidate_spans(words, ref)]
        )
        expected = (best_license, -neg_dice) if -neg_dice >= min_dice else (None, None)
        assert (row.license, row.dice) == expected


def test_notice_does_not_match_similarly_worded_licenses(spark):
    templates = build_common_templates()
    texts = [
        f"as we said it is {' '.join(plain_words(template.text))} and so on"
        for template in templates
    ]
    scanned_rows = sorted(
        scan_licenses(make_documents(spark, texts), templates).collect()
    )
    assert [row.licenses for row in scanned_rows] == [
        [template.license] for template in templates
    ]


def test_consecutively_repeated_notice_matches_only_its_license(spark):
    bsd_clauses = next(
        template.text
        for template in build_common_templates()
        if "to endorse" in template.text
    )
    # Synthetic input: the clauses repeated 100 times, with and without their first word.
    texts = [" ".join(plain_words(bsd_clauses)[start:] * 100) for start in (0, 1)]
    scanned_df = scan_licenses(make_documents(spark, texts), build_common_templates())
    assert [row.licenses for row in scanned_df.collect()] == [["BSD-3-Clause"]] * 2


@pytest.mark.parametrize(
    ("templates", "found"), [(build_common_templates(), 1.0), ([], None)]
)
def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, templates, found
):
    docs = create_local_dataframe(
        spark, [(None, "All rights reserved.")] * 2, "doc_id long, text string"
    )
    scanned_df = scan_licenses(
        docs.withColumns({"licenses": lit(1), "dice": lit("x")}), templates
    )
    assert scanned_df.select("doc_id", "dice").collect() == [(None, found)] * 2
