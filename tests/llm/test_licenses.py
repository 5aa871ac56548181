"""Tests for license scanning: the filtered join must match a brute-force comparison with every template."""

from __future__ import annotations

import random

import pytest

from feedtide.llm.license_notices import NOTICES
from feedtide.llm.licenses import scan_licenses
from feedtide.llm.queries import LICENSE_PHRASES, license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    get_physical_plan,
    prose,
    read_table_rows,
    tokenize,
)
from tests.tables import make_df


def places(text: str | None) -> list[tuple[int, str]]:
    tokens = tokenize(text)
    return [
        (offset, label)
        for offset in range(len(tokens))
        for phrase, label in LICENSE_PHRASES.items()
        if tokens[offset : offset + len(phrase.split())] == phrase.split()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    templates = [
        (text, set(tokenize(text))) for texts in NOTICES.values() for text in texts
    ]

    def make_noisy_notice() -> str:
        words = [
            word for word in tokenize(rng.choice(templates)[0]) if rng.random() < 0.85
        ]
        return " ".join([*rng.sample(words, len(words)), "other", "words"])

    documents = [[make_noisy_notice() for _ in range(4)] for _ in range(60)]
    scan_df = scan_licenses(
        make_documents(spark, [".\n".join(blocks) for blocks in documents]),
        {},
        threshold=threshold,
    )
    candidates = (
        (doc_id, block_index, text, len(tokens & set(block.split())) / len(tokens))
        for doc_id, blocks in enumerate(documents)
        for block_index, block in enumerate(blocks)
        for text, tokens in templates
    )
    matches = [
        (row.doc_id, m.block, m.template, m.containment)
        for row in scan_df.collect()
        for m in row.matches
    ]
    assert sorted(matches) == sorted(
        candidate for candidate in candidates if candidate[3] >= threshold
    )


def test_detects_license_labels_and_phrase_offsets(spark):
    cases = {
        "Released under the MIT License.": ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0.\nAll rights reserved.": [
            "all-rights-reserved",
            "cc-by",
        ],
        "# Licensed under the GNU General\n# Public License, version 2.": ["gpl-2"],
        "Licensed under the GNU Lesser General Public License, version 3.": ["lgpl-3"],
        "It is under the.\nMIT license cc by nc CC BY NC": ["cc-by-nc", "mit"],
        "All is well.\nThe rights are mine.\n\nThe seat is reserved": [],
        "thunder the mit licensed": [],
        f"{prose(1, 100_000)}.\nApache License, Version 2": ["apache-2"],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    rows_by_id = index_by_id(
        scan_licenses(make_documents(spark, list(cases)), LICENSE_PHRASES)
    )
    for doc_id, (text, labels) in enumerate(cases.items()):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.places, row.labels) == (
            len(tokenize(text)),
            places(text),
            labels,
        )
        assert row.score == bool(labels)


def test_detects_reworded_notices_and_other_versions(spark):
    cases = {
        "Released under the GNU General Public License, version 3.": ["gpl-3"],
        "Distributed under version 2 of the GNU General Public License.": ["gpl-2"],
        "Covered by the GNU Affero General Public License, version 3.": ["agpl-3"],
        "Released under the GNU Lesser General Public License, version 2.1.": [
            "lgpl-2.1"
        ],
        "Available under version 2.0 of the Apache License.": ["apache-2"],
        "Licensed under the terms of the MIT License.": ["mit"],
        "CC BY-SA 3.0": ["cc-by-sa"],
        "Photo: CC BY 2.5": ["cc-by"],
        "Shared under Creative Commons Attribution-NoDerivs 3.0 Unported.": [
            "cc-by-nd"
        ],
        "Available under the Creative Commons Attribution-NonCommercial License 4.0.": [
            "cc-by-nc"
        ],
        "The general public liked version 3.": [],
        "An MIT student lost a driving license.": [],
    }
    rows_by_id = index_by_id(
        scan_licenses(make_documents(spark, list(cases)), LICENSE_PHRASES)
    )
    assert {
        text: rows_by_id[doc_id].labels for doc_id, text in enumerate(cases)
    } == cases
    assert all(row.score == bool(row.labels) for row in rows_by_id.values())


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "All rights reserved", 0),
        (1, "All rights reserved", 0),
        (1, "no", 0),
        (None, "cc by nc", 0),
    ]
    scan_df = scan_licenses(
        make_df(spark, rows, "doc_id long, text string, labels int"), LICENSE_PHRASES
    )
    assert sorted(row.labels for row in scan_df.collect()) == [
        [],
        *[["all-rights-reserved"]] * 2,
        ["cc-by-nc"],
    ]


def test_handles_empty_input_or_no_templates(spark):
    assert scan_licenses(make_documents(spark, []), LICENSE_PHRASES).collect() == []
    assert scan_licenses(
        make_documents(spark, ["cc by nc"]), LICENSE_PHRASES, {}
    ).first().labels == ["cc-by-nc"]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    report_df = license_scan(spark, sample_dir)
    rows_by_id = index_by_id(report_df)
    for document in read_table_rows(sample_dir, "documents"):
        text, row = document["text"], rows_by_id[document["doc_id"]]
        offsets = [offset for offset, _ in places(text)]
        labels = {label for _, label in places(text)}
        offset_bounds = min(offsets, default=None), max(offsets, default=None)
        assert row[1:6] == (
            len(tokenize(text)),
            len(offsets),
            *offset_bounds,
            ",".join(sorted(labels)),
        )
        labels |= {"gpl-3"} if "General Public License, version 3" in text else set()
        assert labels <= set(row.labels.split(","))
    assert "Python" not in get_physical_plan(report_df)
