"""Test license scanning against a search without the keyword prefilter. Notices are synthetic."""

import random
import re

from playtally.llm.license_signatures import SIGNATURES, Signature
from playtally.llm.licenses import scan_licenses
from playtally.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_single_native_scan,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "CC BY-NC-SA 4.0; photos CC BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "© Tous droits réservés. BSD 3-Clause": ["bsd-3-clause", "proprietary"],
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy": [
        "mit"
    ],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "Kaffee mit Milch, submit license, an Apache helicopter, a reserved seat": [],
}
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_words(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def test_labels_notice_with_most_specific_signature(spark):
    scanned_df = scan_licenses(documents(spark, [(None, text) for text in NOTICES]))
    assert dict(collect_sorted_rows(scanned_df, "text", "labels")) == NOTICES


def test_keyword_prefilter_has_no_false_negatives(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices([*NOTICES, prose(1, 40)], k=12)) for _ in range(10)]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    detections_df = scanned_df.selectExpr("doc_id", "inline(detections)")
    expected = []
    for doc_id, text in enumerate(texts):
        normalized = f" {' '.join(reference_words(text))} "
        for signature_id, signature in enumerate(SIGNATURES):
            for match in re.finditer(
                f"(?<= )({signature.pattern.replace('@', '')})(?= )", normalized
            ):
                start = normalized.count(" ", 0, match.start()) - 1
                expected.append(
                    (doc_id, signature_id, start, start + len(match[0].split()))
                )
    assert_same_rows(
        collect_sorted_rows(detections_df, "doc_id", "signature", "start", "end"),
        expected,
    )


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    signatures = [
        Signature("inner", 2, "@b c"),
        Signature("outer", 2, "a @b c"),
        Signature("same", 2, "@a b c"),
        Signature("crossing", 2, "@c d"),
        Signature("weak", 1, "@d e f g"),
        Signature("apart", 1, "@h"),
    ]
    scanned_df = scan_licenses(documents(spark, [(1, "a b c d e f g h")]), signatures)
    assert collect_sorted_rows(scanned_df, "labels", "score") == [
        (["apart", "crossing", "outer"], 1.0)
    ]


def test_counts_base_phrase_matches_even_when_suppressed(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "MİT license mit\u00a0license",
        "MIT_license " * 5000,
    ]
    rows = [*enumerate(texts), (None, prose(1, 50_000) + " mit license"), (3, "one")]
    expected = []
    for doc_id, text in rows:
        words = reference_words(text)
        matches = {
            position: label
            for phrase, label in PHRASES.items()
            for position in range(len(words))
            if words[position : position + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted({*matches.values()}))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    actual = collect_sorted_rows(
        document_licenses(spark, stored(documents(spark, rows), tmp_path))
    )
    assert_same_rows([row[:6] for row in actual], expected)
    for *_, base_labels, labels, score in actual:
        assert {*base_labels.split(",")} - {""} <= {*labels.split(",")}
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_every_signature_keyword_is_a_whole_word():
    assert len(SIGNATURES) == len(set(SIGNATURES)) > 200
    for signature in SIGNATURES:
        assert re.search(
            r"(^| | \)\?)@(\w+|\([\w|]+\))($| |\( )", signature.pattern
        ), signature


def test_preserves_extra_columns_and_handles_empty_input(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, [(1, "WTFPL")]))
    )
    assert collect_sorted_rows(scanned_df, "labels", "n_words", "record") == [
        (["wtfpl"], 1, "extra")
    ]
    assert_single_native_scan(scanned_df)
    assert scan_licenses(documents(spark, [])).isEmpty()
