import random
import textwrap

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    documents,
    get_physical_plan,
    random_prose,
    with_extra_columns,
)
from tests.support import create_df, collect_rows
from tillbook.llm import queries
from tillbook.llm.licences import fit_licence_classifier

# Licence notices whose wording is not in the generated training data. Owners and products are fictional.
UNSEEN_LICENCE_NOTICES = [
    (
        "Widgetry is open source and may be used according to the MIT License, see the file COPYING.",
        "MIT",
    ),
    ('# Licensed under the Apache License, Version 2.0 (the "License");', "Apache"),
    (
        "You can redistribute it under the terms of the GNU General Public License as published by the FSF.",
        "GPL",
    ),
    (
        "Our library comes under the GNU Lesser General Public License v2.1 or later.",
        "LGPL",
    ),
    ("The server is released under the GNU Affero General Public License.", "AGPL"),
    ("// Use of this source code is governed by a BSD-style license.", "BSD"),
    ("Photograph by A. Nobody, shared under CC BY-SA 2.5.", "CC-BY-SA"),
    ("Illustrations are licensed under CC BY 2.5.", "CC-BY"),
    (
        "These notes are under a Creative Commons Attribution-NonCommercial 4.0 licence.",
        "CC-BY-NC",
    ),
    ("© 2031 Example Widgets Ltd. ALL RIGHTS RESERVED.", "proprietary"),
    ("/* SPDX-License-Identifier: MPL-2.0 */", "MPL"),
]
NON_LICENCE_TEXTS = [
    "Researchers at MIT released a study on sleep.",
    "Apache helicopters flew under the bridge.",
    "You must carry your fishing license at all times.",
    "Two seats are reserved, and that is all.",
    "The museum opens to the general public on Monday.",
    "This font is licensed under the Widgetry Community License, version 2.",
    "Er fährt mit dem Rad.",
]


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    texts = [
        *(random_prose(rng, 4) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        *["Released under the MIT License."] * 200,
    ]
    return fit_licence_classifier(
        with_extra_columns(documents(spark, texts), "paragraph")
    )


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, classifier):
    texts, families = zip(
        *UNSEEN_LICENCE_NOTICES, *((text, "unknown") for text in NON_LICENCE_TEXTS)
    )
    assert [
        row.licence for row in classifier.scan(documents(spark, texts)).collect()
    ] == list(families)


def test_scans_every_paragraph_of_long_document(spark, classifier):
    filler = random_prose(random.Random(2), 20_000)
    text = f"All rights reserved.\n\n{filler}\n{filler[:900].replace(chr(10), ' ')} Released under the MIT License."
    result = classifier.scan(documents(spark, [text])).first()
    assert (result.licence, result.licences) == ("proprietary", ["MIT", "proprietary"])
    assert result.n_paragraphs == text.count("\n")
    assert [finding.paragraph for finding in result.findings] == [
        0,
        result.n_paragraphs - 1,
    ]


def test_detects_notices_regardless_of_line_wrapping(spark, classifier):
    wrapped_notices = [
        ("\r\n * ".join(textwrap.wrap(text, width, break_long_words=False)), [family])
        for text, family in UNSEEN_LICENCE_NOTICES
        for width in range(12, 80, 3)
    ]
    texts, families = zip(*wrapped_notices)
    assert [
        row.licences for row in classifier.scan(documents(spark, texts)).collect()
    ] == list(families)


def test_paragraphs_split_at_sentence_end_or_blank_line_and_never_span_documents(
    spark, classifier
):
    texts = [
        "a\nb",
        "a.\nb",
        "# a\n#\n# b",
        "a. b\n",
        "Released under the MIT",
        "License",
    ]
    result_df = classifier.scan(documents(spark, texts).coalesce(1)).select(
        "n_paragraphs", "licences"
    )
    assert collect_rows(result_df) == [(count, []) for count in (1, 2, 2, 1, 1, 1)]


def test_detects_multiple_licences_per_paragraph_and_ignores_nested_names(
    spark, classifier
):
    notices = {
        "Dual licensed under the MIT License or the Apache License, Version 2.0, at your option.": [
            "Apache",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "Code is under the GNU General Public License and text under CC BY-SA 4.0.": [
            "CC-BY-SA",
            "GPL",
        ],
        "Licensed under a Creative Commons Attribution-\nNonCommercial licence (CC BY-NC 4.0).": [
            "CC-BY-NC"
        ],
        "Released under the GNU Lesser General Public License (GNU LGPL).": ["LGPL"],
    }
    results = classifier.scan(documents(spark, notices)).collect()
    assert {row.text: row.licences for row in results} == notices
    assert all(len(row.findings) == len(row.licences) for row in results)


def test_prediction_without_matching_template_is_reported_but_not_confirmed(
    spark, classifier
):
    result = classifier.scan(
        documents(spark, ["This software is released under the terms of the MIT"])
    ).first()
    assert [
        (finding.family, finding.similarity < 0.8) for finding in result.findings
    ] == [("MIT", True)]
    assert (result.licence, result.licences) == ("unknown", [])


def test_edge_case_rows_and_column_name_collisions(spark, classifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "All rights reserved")] * 2]
    result_df = classifier.scan(
        with_extra_columns(create_df(spark, rows, TEXT_SCHEMA), "findings", "licence")
    )
    assert [row.licence for row in result_df.collect()] == ["unknown"] * len(
        EDGE_CASE_TEXTS
    ) + ["proprietary"] * 2
    assert (
        collect_rows(result_df.select("n_paragraphs", "findings").limit(3))
        == [(0, [])] * 3
    )
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_empty_input(spark):
    model = fit_licence_classifier(documents(spark, []))
    assert model.scan(documents(spark, [])).collect() == []
    assert (
        model.scan(documents(spark, ["Released under the MIT License."]))
        .first()
        .licence
        == "MIT"
    )


def test_detects_all_licence_notices_in_sample_dataset(spark, datasets):
    sf_dir = str(datasets / "sf0.01")
    phrase_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    docs = queries.read_table(spark, sf_dir, "documents")
    results = queries.licence_scan(spark, sf_dir).join(docs, "doc_id").collect()
    expected = [
        [family for family, phrase in phrase_by_family.items() if phrase in row.text]
        for row in results
    ]
    assert [row.licences for row in results] == expected and sum(
        map(len, expected)
    ) > 30
