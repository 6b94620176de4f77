"""Tests for licence detection: held-out accuracy, calibration and template matching."""

import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import text
from ledgerloom.llm.licence_templates import (
    UNKNOWN_FAMILY,
    NOTICE_TEXTS,
    generate_training_examples,
    build_standard_templates,
)
from ledgerloom.llm.licences import fit_licence_model, scan_licences
from ledgerloom.llm.queries import licence_families
from tests.llm.support import collect_by_id, documents, edge_case_rows, prose
from tests.support.tables import collect, rows_of


@pytest.fixture(scope="module")
def model():
    return fit_licence_model()


def test_held_out_predictions_are_accurate_and_calibrated(model):
    paragraphs, families = zip(*generate_training_examples(per_family=40, seed=1))
    results = model.scan(pa.array(paragraphs))
    predicted = [
        findings[0][2] if findings else UNKNOWN_FAMILY
        for findings in results["findings"]
    ]
    assert np.mean(np.array(predicted) == families) > 0.98
    is_unknown = np.array(families) == UNKNOWN_FAMILY
    assert results["unknown_probability"].mean() == pytest.approx(
        is_unknown.mean(), abs=0.01
    )


def test_classifies_paraphrased_notices_and_hard_negatives(spark, model):
    wrapped_notice = """
        # Permission is hereby granted, free of charge, to any person
        # obtaining a copy of this program and associated documentation
        # files, to deal in the Software without restriction."""
    cases = [
        (wrapped_notice, "mit"),
        (
            "The code is licensed under the Apache License, Version 2.0, as usual.",
            "apache",
        ),
        ("These photos were released under CC BY-SA 4.0", "cc-by-sa"),
        ("(c) 2020 Made-up Ltd. ALL RIGHTS RESERVED", "proprietary"),
        ("Licensed under the GNU Lesser General Public License, version 3", "lgpl"),
        (
            "This work is licensed under the Frobnitz Public License, Version 2.0.",
            UNKNOWN_FAMILY,
        ),
        ("This file is NOT licensed under the MIT License.", UNKNOWN_FAMILY),
        ("We chose not to use the Apache License, Version 2.0.", UNKNOWN_FAMILY),
        ("Released under the MIT License. Released under the ISC License.", "isc"),
        ("Er kommt mit dem Zug und mit ihr.", UNKNOWN_FAMILY),
        ("An Apache helicopter was shown to the general public.", UNKNOWN_FAMILY),
    ]
    results = collect_by_id(
        scan_licences(
            documents(spark, enumerate(doc_text for doc_text, _ in cases)), model
        )
    )
    assert [results[n]["family"] for n in range(len(cases))] == [
        family for _, family in cases
    ]


@pytest.mark.parametrize(
    "name, families",
    [
        *((name, ["gpl"]) for name in ("GPL-1", "GPL-2", "GPL-3")),
        *((name, ["lgpl"]) for name in ("LGPL-2", "LGPL-2.1", "LGPL-3")),
        *((name, ["gfdl"]) for name in ("GFDL-1.2", "GFDL-1.3")),
        *((name, ["mpl"]) for name in ("MPL-1.1", "MPL-2.0")),
        ("Apache-2.0", ["apache"]),
        ("BSD", ["bsd"]),
        ("CC0-1.0", ["public-domain"]),
        ("Artistic", []),
    ],
)
def test_classifies_system_licence_files(model, name, families):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("This system does not ship that licence.")
    assert model.scan(pa.array([path.read_text()]))["families"] == [families]


def test_line_wrapping_does_not_affect_findings(model):
    for family, notices in NOTICE_TEXTS.items():
        doc_text, widths = f"{prose(1, 30)}. {notices[0]}", (
            1,
            40,
            100,
            110,
            120,
            10_000,
        )
        wrapped_texts = [
            textwrap.fill(doc_text, n, break_long_words=0, break_on_hyphens=0)
            for n in widths
        ]
        results = model.scan(pa.array(wrapped_texts))
        assert (
            set(results["family"]) == {family}
            and len({*map(tuple, results["findings"])}) == 1
        )


def test_open_licence_overrides_all_rights_reserved(model):
    header = (
        "(c) Made-up Ltd. All rights reserved.\nDistributed under a BSD-style license."
    )
    assert model.scan(pa.array([header]))["families"] == [["bsd"]]


def test_findings_match_reference_implementation(spark, model):
    def extract_ngrams(passage):
        words = re.findall("[a-z0-9]+", passage.lower())
        return {*words}, {*zip(words, words[1:])}

    templates = {
        f: [extract_ngrams(t)[1] for t in variants]
        for f, variants in build_standard_templates().items()
    }
    family_counts = Counter(
        bigram for variants in templates.values() for bigram in set().union(*variants)
    )
    weights = dict(zip(model.features.tolist(), model.weights.T))

    def matches_template(bigrams, template):
        coverage = sum(1 / family_counts[b] for b in bigrams & template) / sum(
            1 / family_counts[b] for b in template
        )
        return template <= bigrams or len(template) >= 20 and round(coverage, 4) >= 0.6

    def classify_paragraph(paragraph):
        words, bigrams = extract_ngrams(paragraph)
        terms = text.terms(pa.array([*words, *map(" ".join, bigrams)], pa.string()))
        features = terms.ngrams(2)[terms.positions == 1], terms.hashes[: len(words)]
        feature_weights = (
            weights.get(feature, 0) for feature in np.concatenate(features).tolist()
        )
        odds = np.exp(sum(feature_weights) + model.weights[:, -1])
        licence_prob = model.calibration(np.log(odds[1:].sum() / odds[0]))
        best_index = odds[1:].argmax() + 1
        family = model.families[best_index]
        family_prob = odds[best_index] / odds[1:].sum()
        if licence_prob > 0.5:
            is_confirmed = any(
                matches_template(bigrams, template) for template in templates[family]
            )
            yield family, pytest.approx(licence_prob * family_prob), is_confirmed

    examples = [
        paragraph for paragraph, _ in generate_training_examples(per_family=6, seed=2)
    ]
    texts = ["\n\n".join(examples[n::60]) for n in range(60)]
    for doc_id, row in collect_by_id(
        scan_licences(documents(spark, enumerate(texts)), model)
    ).items():
        paragraphs = re.split(r"\n\n|(?<! v)[.!?][\s\"')]", texts[doc_id])
        actual = [
            (f["family"], f["probability"], f["confirmed"]) for f in row["findings"]
        ]
        assert actual == [
            finding
            for paragraph in paragraphs
            for finding in classify_paragraph(paragraph)
        ]


def test_reports_offsets_of_every_notice_in_long_text(spark, model):
    doc_text = f"Été.\nReleased under the MIT License.\n{prose(1, 200_000)}\nAll rights reserved."
    (row,) = collect(scan_licences(documents(spark, [(1, doc_text)]), model))
    assert row["families"] == ["mit", "proprietary"] and row["n_paragraphs"] == 3
    matched_texts = [
        doc_text[finding["start"] : finding["end"]] for finding in row["findings"]
    ]
    assert matched_texts == ["Released under the MIT License", "All rights reserved"]


def test_handles_edge_case_rows_and_empty_table(spark, model):
    results = collect(scan_licences(documents(spark, edge_case_rows()), model))
    assert [row["family"] for row in results] == [UNKNOWN_FAMILY] * len(
        edge_case_rows()
    )
    assert model.scan(pa.array([""]))["n_paragraphs"].tolist() == [0]
    assert scan_licences(documents(spark, []), model).count() == 0


def test_detects_licences_in_sample_documents(spark, sample_dir):
    family_by_phrase = {
        "the MIT License": "mit",
        "Apache License": "apache",
        "GNU General": "gpl",
        "CC BY-NC": "cc-by-nc",
        "All rights reserved": "proprietary",
    }
    results = collect_by_id(licence_families(spark, sample_dir))
    for doc in rows_of(sample_dir, "documents"):
        expected = sorted(
            family
            for phrase, family in family_by_phrase.items()
            if phrase in doc["text"]
        )
        assert results[doc["doc_id"]]["families"] == expected
