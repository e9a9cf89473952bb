"""Test license matching against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, executed_plan, read_rows, collect_tuples
from tillbook.llm.license_templates import standard_templates
from tillbook.llm.licenses import license_matches, scan_licenses


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("https", "http"))
    return set(zip(words, words[1:]))


def reference_best_match(text, templates, threshold):
    sentences = [
        sentence
        for part in (text, *text.split("\n"))
        for sentence in re.split(r"(?<=[.!?])\s", part)
    ]
    passages = [
        bigrams(passage)
        for passage in {text, *text.split("\n"), *text.split("\n\n"), *sentences}
    ]
    scores = [
        (-2 * len(passage & template) / (len(passage) + len(template)), name)
        for name, template in templates
        for passage in passages
    ]
    neg_dice, name = min(scores)
    return (name, -neg_dice) if -neg_dice >= threshold - 1e-9 else (None, None)


def matches(df):
    return {
        doc_id: (name, dice)
        for doc_id, name, dice in collect_tuples(df, "doc_id", "license", "dice")
    }


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_size_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    templates = [
        (f"L{i}", generate_text(i, length))
        for i, length in enumerate((4, 7, 13, 31, 100))
    ]
    texts = {}
    for doc_id in range(200):
        words = rng.choice(templates)[1].split()
        edited = (
            words[rng.randint(0, len(words) // 2) :]
            + generate_text(doc_id + 9, rng.randint(0, len(words) // 2)).split()
        )
        texts[doc_id] = (
            f"{generate_text(doc_id + 500, 20)}\n\n{textwrap.fill(' '.join(edited), 60)}\n\nThe end"
        )
    result = scan_licenses(documents(spark, texts.items()), templates, threshold)
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    assert matches(result) == {
        doc_id: reference_best_match(text, template_bigrams, threshold)
        for doc_id, text in texts.items()
    }
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoopJoin", executed_plan(result)
    )


def test_ignores_wrapping_comment_markers_spelling_variants_and_copyright_lines(spark):
    mit_text = max(
        (text for name, text in standard_templates() if name == "MIT"), key=len
    )
    header = textwrap.indent(
        textwrap.fill(" ".join(mit_text.upper().split()), 70), "# "
    )
    texts = {
        1: f"# Copyright (c) 2021 Ann Lee\n{header}\n#\n{generate_text(1, 400)}",
        2: "Copyright 2020 Ann Lee. All rights reserved.",
        3: f"{generate_text(2, 50)}\nreleased under the mit licence\nLicensed under CC BY-NC 4.0!",
        4: "She said that the MIT License is shorter than the Apache License, Version 2.0.",
        5: "This work is licensed under the GNU General Public License, version 2.",
    }
    rows = scan_licenses(documents(spark, texts.items())).collect()
    assert {row.doc_id: (row.license, row.dice, row.licenses) for row in rows} == {
        1: ("MIT", 1.0, ["MIT"]),
        2: ("LicenseRef-All-Rights-Reserved", 1.0, ["LicenseRef-All-Rights-Reserved"]),
        3: ("CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0", "MIT"]),
        4: (None, None, []),
        5: ("GPL-2.0", 1.0, ["GPL-2.0"]),
    }


def test_common_notices_match_expected_license(spark):
    # The copyright holder is fictional.
    cc_prefix = (
        "This work is licensed under a Creative Commons Attribution-NonCommercial"
    )
    notices = {
        "LicenseRef-All-Rights-Reserved": "Copyright (c) 2020 Acme, all rights reserved.",
        "Apache-2.0": "Copyright 2020 Acme - Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-ND-4.0": "This work is licensed under CC BY-NC-ND 4.0",
        "CC-BY-NC-ND-4.0 in full": f"{cc_prefix}-NoDerivatives 4.0 International License.",
        "CC-BY-NC-3.0": f"{cc_prefix} 3.0 Unported License.",
        "CC-BY-NC-ND-3.0": f"{cc_prefix}-NoDerivs 3.0 Unported License.",
        "LGPL-2.1": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    }
    actual = matches(scan_licenses(documents(spark, enumerate(notices.values()))))
    assert actual == {
        doc_id: (name.split()[0], 1.0) for doc_id, name in enumerate(notices)
    }


def test_detects_notice_embedded_in_longer_line(spark):
    prefix = generate_text(1, 45)
    suffix = generate_text(2, 45)
    texts = {
        1: f"{prefix} Licensed under the Apache License, Version 2.0. {suffix}",
        2: f"{prefix} Released under\nthe MIT License. {suffix}",
        3: f"{generate_text(3, 40)}\nAll rights reserved! {suffix}",
        4: f"All rights {prefix} rights reserved {suffix}",
    }
    assert matches(scan_licenses(documents(spark, texts.items()))) == {
        1: ("Apache-2.0", 1.0),
        2: ("MIT", 1.0),
        3: ("LicenseRef-All-Rights-Reserved", 1.0),
        4: (None, None),
    }


def test_matches_text_exactly_at_threshold(spark):
    templates = [("L", "a b c d e f g"), ("One word", "a"), ("No words", None)]
    result = scan_licenses(
        documents(spark, [(1, "a b c d e"), (2, "a b c d")]), templates
    )
    assert matches(result) == {1: ("L", 0.8), 2: (None, None)}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (20, f"{generate_text(6, 70_000)}\nSPDX-License-Identifier: ISC", None, None),
    ]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    unlicensed = {(doc_id, None): 1 for doc_id in (1, 2, 3, 4, 5, 6, 7, None, 9, -3)}
    assert row_multiset(result, "doc_id", "license") == unlicensed | {
        (8, None): 2,
        (20, "ISC"): 1,
    }


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert matches(
        scan_licenses(documents(spark, [(1, "All rights reserved.")]), [])
    ) == {1: (None, None)}


def test_license_matches_agree_with_brute_force(spark, small_dir):
    template_bigrams = [(name, bigrams(text)) for name, text in standard_templates()]
    expected = {
        row["doc_id"]: reference_best_match(row["text"], template_bigrams, 0.8)
        for row in read_rows(small_dir, "documents")
    }
    assert matches(license_matches(spark, small_dir)) == expected
    assert any(name for name, _ in expected.values())
