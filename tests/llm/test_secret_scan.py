"""Test secret scanning and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.queries import secret_findings
from ledgerloom.llm.random_forest import RandomForest
from ledgerloom.llm.secret_examples import (
    collect_false_positives,
    generate_synthetic_findings,
)
from ledgerloom.llm.secret_patterns import find_candidates
from ledgerloom.llm.secret_scan import (
    fit_secret_model,
    redact_secrets,
    sample_findings,
    scan_secrets,
)
from tests.llm.support import collect_by_id, documents, edge_case_rows, prose, table
from tests.support.tables import assert_same_rows, rows_of


def fake_hex_token(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


@pytest.fixture(scope="module")
def model():
    return fit_secret_model(generate_synthetic_findings())


def test_random_forest_learns_feature_interactions():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.3)
    forest = RandomForest.fit(features[:2000], labels[:2000])
    assert (
        (forest.probabilities(features[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.98


def test_model_generalizes_to_unseen_findings(model):
    findings = generate_synthetic_findings(1500, seed=1)
    features = np.array(
        [model.describer.describe(*finding[:4]) for finding in findings]
    )
    predictions = model.forest.probabilities(features) >= 0.5
    assert (predictions == [finding.is_secret for finding in findings]).mean() > 0.97


def test_redacts_secrets_and_preserves_non_secrets(spark, model):
    secrets = [
        ('Été token = "{}" end', fake_hex_token(1)),
        ("use {} here", "AKIA" + "Q7ZP3MXW5TKD2VHN"),
        ("export GH={}", "ghp_" + "u8Jz3QmT0vXa91LkPq7RsWc2YdNe5HbGf4Ko"),
        ("DB_PASSWORD={}\n", "Tr0ub4dor&3x"),
        ("postgres://admin:{}@db/main", "s3Cr9tPw!x"),
        ('password = "{}"', "Xk9fj2;Lm4Qz81"),
        ('password = "{}", user = "me"', 'Xk9,fj2; \\"Lm4Qz'),
        ('db_pass = "{}"', "Xk9fj2Lm4Qz81"),
        ("'password' => '{}',", "Xk9fj2Lm4Qz81"),
        ("<password>{}</password>", "Xk9fj2Lm4Qz81"),
        ("Server=db;Pwd={};Database=main", "Xk9fj2Lm4"),
        ("password={}", "aB3$x"),
        ("password" + " " * 200 + "= {}", "Xk9fj2Lm4Qz81"),
        ("ftp://" + "user" * 30 + ":{}@host", "s3Cr9tPw!x" * 30),
        (prose(1, 200_000) + " api_key: {}", fake_hex_token(2).upper()),
    ]
    non_secrets = [
        f"commit {fake_hex_token(1)}",
        'password = "changeme"',
        "api_key = YOUR_API_KEY_HERE",
        "call createDefaultRequestHandler2 now",
        "order 4111111111111111 was sent",
        "The key: patience",
    ]
    rows = [(n, template.format(value)) for n, (template, value) in enumerate(secrets)]
    masked_rows = [
        (n, template.format("[REDACTED]")) for n, (template, _) in enumerate(secrets)
    ]
    clean_rows = [*enumerate(non_secrets, start=100), *edge_case_rows()]
    docs = documents(spark, rows + clean_rows)
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    assert_same_rows(redacted.select("doc_id", "text"), masked_rows + clean_rows)
    counts = [(n, 1) for n, _ in rows] + [(n, 0) for n, _ in clean_rows]
    assert_same_rows(scan_secrets(docs, model).select("doc_id", "n_secrets"), counts)


def test_false_positive_rate_is_low_on_unseen_source_code(model):
    files = sorted(Path(hashlib.__file__).parent.glob("*.py"))
    texts = pa.array([file.read_text("utf-8") for file in files])
    results = model.scan(texts, pa.array([file.name for file in files]))
    assert sum(results["n_secrets"]) < 0.005 * sum(results["n_candidates"])


def test_training_on_clean_code_suppresses_its_false_positives(model, tmp_path):
    def fixture_line(seed):
        return f'snapshot_token = "{fake_hex_token(seed)}"\n'

    (tmp_path / "fixtures.py").write_text("".join(map(fixture_line, range(300))))
    retrained = fit_secret_model(
        generate_synthetic_findings(1500) + collect_false_positives(tmp_path.iterdir())
    )
    texts = pa.array([fixture_line("new"), f'token = "{fake_hex_token(0)}"'])
    paths = pa.array(["", ""])
    assert [m.scan(texts, paths)["n_secrets"] for m in (model, retrained)] == [
        [1, 1],
        [0, 1],
    ]


def test_scan_matches_reference_tree_traversal_with_inclusive_threshold(spark, model):
    def reference_probability(text, start, end):
        forest = model.forest
        features = model.describer.describe(text, start, end, "")
        leaf_probs = []
        for node in forest.roots:
            while forest.child[node] != node:
                node = forest.child[node] + (
                    features[forest.feature[node]] > forest.threshold[node]
                )
            leaf_probs.append(forest.positive_share[node])
        return np.mean(leaf_probs)

    lines = [finding.text for finding in generate_synthetic_findings(400, seed=2)]
    texts = ["\n".join(lines[n::100]) for n in range(100)]
    span_scores = [
        {(a, b): reference_probability(text, a, b) for a, b, _ in find_candidates(text)}
        for text in texts
    ]
    threshold = min(
        score for scores in span_scores for score in scores.values() if score > 0.6
    )
    docs = documents(spark, enumerate(texts))
    strict_model = replace(model, threshold=threshold)
    for doc_id, row in collect_by_id(scan_secrets(docs, strict_model)).items():
        expected_spans = (
            span for span, score in span_scores[doc_id].items() if score >= threshold
        )
        positions = [pos for s in row["secrets"] for pos in range(s["start"], s["end"])]
        assert positions == sorted(
            {pos for span in expected_spans for pos in range(*span)}
        )


def test_model_learns_false_positive_paths_from_reviewed_findings(spark):
    prefix = "x " * 100 + "key="
    reviewed = [
        (
            prefix + fake_hex_token(n),
            len(prefix),
            len(prefix) + 40,
            ["fixtures", "live"][n % 2],
            n % 2 == 1,
        )
        for n in range(200)
    ]
    reviewed += [
        (None, 0, 1, None, True),
        ("short", 2, 99, "live", True),
        ("x", 0, 1, "", None),
    ]
    types = dict(text=pa.string(), start=pa.int32(), end=pa.int32(), path=pa.string())
    findings = sample_findings(
        table(spark, reviewed, **types, is_secret=pa.bool_()), max_rows=150
    )
    assert len(findings) == 150 and all(
        len(f.text[f.start : f.end]) == 40 for f in findings
    )

    rows = [
        (n, prefix + fake_hex_token("new"), path)
        for n, path in enumerate(["fixtures", "live"])
    ]
    rows.append((2, None, None))
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), at=pa.string())
    scanned = scan_secrets(docs, fit_secret_model(findings), path_column="at")
    assert_same_rows(scanned.select("doc_id", "n_secrets"), [(0, 0), (1, 1), (2, 0)])


def test_empty_input_returns_no_rows(spark, model):
    empty_df = documents(spark, [])
    assert (
        scan_secrets(empty_df, model).count()
        == redact_secrets(empty_df, model).count()
        == 0
    )


def test_query_finds_secret_spans_in_sample_documents(spark, sample_dir):
    actual = collect_by_id(secret_findings(spark, sample_dir))
    for doc in rows_of(sample_dir, "documents"):
        expected = [
            match.span(1) for match in re.finditer(r'= "(\w{40})"', doc["text"])
        ]
        assert [
            (s["start"], s["end"]) for s in actual[doc["doc_id"]]["secrets"]
        ] == expected
