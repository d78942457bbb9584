"""Test that licenses are detected and identified regardless of position or formatting."""

import random
import re

import pytest

from blotter.llm.jobs import license_notices
from blotter.llm.license_texts import default_templates
from blotter.llm.licenses import scan_licenses
from tests.compare import run_duckdb_query
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, generate_prose


def collect_matches(spark, texts: list, **options) -> list[list]:
    result_df = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [row.matches for row in sorted(result_df.collect())]


def dice(a: str, b: str) -> float:
    bigrams_a, bigrams_b = (
        set(zip(words, words[1:])) for words in (a.split(), b.split())
    )
    return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(14)
    templates = default_templates()
    commented_notices = [
        re.sub(r"\s+", "\n # ", text.upper()).strip(".") for _, text in templates
    ]
    texts = [
        f"é😀 {generate_prose(rng, 40)} x {text} x {generate_prose(rng, 40)}"
        for text in commented_notices
    ]
    matches_per_doc = collect_matches(spark, texts)
    for (name, _), notice, text, [match] in zip(
        templates, commented_notices, texts, matches_per_doc
    ):
        assert (match.license, match.dice) == (name, 1)
        assert text[match.start : match.end] == notice.strip("/")


def test_handles_adjacent_reworded_and_missing_notices(spark):
    cases = {
        "All rights reserved.\nReleased under the “MIT” licence.": [
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        "It is available under the MIT License.": ["MIT"],
        "We compared the MIT License with others. All rights matter.": [],
        "Licensed under the": [],
        "MIT License": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    matches_per_doc = collect_matches(spark, list(cases))
    assert [
        [match.license for match in matches] for matches in matches_per_doc
    ] == list(cases.values())


def test_pruning_keeps_all_fuzzy_matches_that_meet_threshold(spark):
    rng = random.Random(15)
    templates = {
        f"size {n}": " ".join(generate_words(rng, n)) for n in (12, 40, 60, 200)
    }
    texts = []
    for _ in range(200):
        words = rng.choice(list(templates.values())).split()
        edited_words = (
            word if rng.random() > 0.08 else f"x{n}" for n, word in enumerate(words)
        )
        texts.append(" ".join(edited_words))

    matches_per_doc = collect_matches(spark, texts, templates=list(templates.items()))
    for text, matches in zip(texts, matches_per_doc):
        expected_licenses = {
            name for name, template in templates.items() if dice(text, template) >= 0.85
        }
        assert expected_licenses <= {match.license for match in matches}
        for name, coefficient, start, end in matches:
            assert (
                0.85
                <= coefficient
                == pytest.approx(dice(text[start:end], templates[name]))
            )
    assert 50 < sum(map(len, matches_per_doc)) < 200


def test_detects_licenses_in_exactly_the_sample_documents_with_notices(
    spark, sample_dir
):
    expected_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, 'Licen|rights reserved')"
    result_df = (
        license_notices(spark, sample_dir)
        .filter("license IS NOT NULL")
        .select("doc_id")
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        run_duckdb_query(sample_dir, expected_sql)
    )
