"""Test that base spans match their specification and the classifier adds only true PII spans.

All names, addresses, numbers and credentials in this module are synthetic test data.
"""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from blotter.llm.jobs import personal_data
from blotter.llm.pii import BASE_KINDS, fit_label_model, personal_spans, redact_spans
from blotter.llm.pii_rules import candidates, labeler_votes
from tests.compare import run_duckdb_query
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_FRAGMENTS = [
    *"@@..- \n+()aé٣01",
    "255",
    "256",
    "1.2",
    "b.c",
    "4111 1111 1111 1111",
    "+49 30 1234",
]


def find_expected_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, span: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", span)][::-1]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in span.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
            return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in _PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_reference_implementation(text):
    assert [span[:3] for span in candidates(text) if span[3]] == find_expected_spans(
        text
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "+1", "a@", "a.", "+1(", "Ab ", "f:", "é1"]
)
def test_long_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    text = unit * 100_000 + "@x.org 1.2.3.4"
    for kind, start, end, _ in candidates(text):
        labeler_votes(kind, "", text[start:end], "")
    assert time.process_time() - start_time < 10


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(11)
    accuracies = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), sure=False)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.share == pytest.approx(0.3, abs=0.02)


def test_classifier_detects_pii_without_false_positives(spark):
    cases = {
        "é😀 mail ann@example.org now": "é😀 mail <EMAIL> now",
        "write to ann [at] example [dot] org": "write to <EMAIL>",
        "call (415) 555-0132 today": "call <PHONE> today",
        "host 2001:db8::ff00:42:8329 or 192.0.2.7": "host <IP> or <IP>",
        "card 4111.1111.1111.1111 expired": "card <CARD> expired",
        "her ssn is 123-45-6789": "her ssn is <SSN>",
        "iban DE89 3704 0044 0532 0130 00 please": "iban <IBAN> please",
        "set password=x7Kq92mZp1 there": "set password=<SECRET> there",
        "ask Dr. Quill or Maria Okoro": "ask <NAME> or <NAME>",
        "she lives at 12 Alder Road now": "she lives at <ADDRESS> now",
        "both kinds +378282246310005 overlap": "both kinds <PHONE> overlap",
    }
    non_pii = [
        "order 9807915762804491 came",
        "the Grand Canyon",
        "at 10:15:30:45",
        "in 2019-2020",
    ]
    cases |= {
        text: text
        for text in [*non_pii, "in 1990 Blue Mountains burned", *EDGE_CASE_TEXTS]
    }
    rng = random.Random(12)
    cases |= {text: text for text in (generate_prose(rng, 80) for _ in range(20))}

    # A large number of false name candidates must not suppress detection of other PII types.
    cases |= {text: text for text in ["Spam " * 9000]}

    corpus_df = documents(spark, enumerate(list(cases) * 5))
    spans_df = personal_spans(corpus_df).join(corpus_df, "doc_id")
    redacted = spans_df.select(
        "text", redact_spans(col("text"), col("spans"))
    ).collect()
    assert len(redacted) == 5 * len(cases)
    assert dict(redacted) == cases


def test_sample_corpus_output_includes_all_base_spans_and_secrets(spark, sample_dir):
    texts = dict(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents"))
    for row in personal_data(spark, sample_dir).collect():
        spans = find_expected_spans(text := texts.pop(row.doc_id))
        assert row.spans.count("secret") == len(re.findall('(?i)token = "', text))
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
    assert not texts
