"""Test that mixing meets source targets, interleaves sources evenly and uses no Python UDFs."""

import random
from collections import Counter, defaultdict

import pytest

from blotter.llm.jobs import training_mix
from blotter.llm.mixing import mix_sources, named_weights
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, split_words

_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Allocate 1.5x the total word count by weight, redistributing any excess over 2x per source."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in uncapped if targets[s] > 2 * sizes[s]
            }
        ):
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    sources = ["web"] * 8 + ["Books", "code", "news", "é", "￿", "😀", "", None]
    texts = EDGE_CASE_TEXTS + ["w " * rng.randint(1, 60) for _ in range(500)]
    records = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return [*records, records[20], (900, None, "silent")]


def test_each_source_meets_its_target(spark, corpus):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(sizes, dict(zip(sorted_sources, [5, 2, 1] * 9)))

    result_df = training_mix(make_df(spark, corpus, _SCHEMA)).taken()
    actual = result_df.collect()
    sampled_words = Counter()
    assert sorted(row[:2] for row in actual) == sorted(
        (n, len(split_words(t))) for n, t, _ in corpus
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        full_epochs = row.target // row.source_size if row.size else 0
        assert full_epochs * row.size <= row.taken <= min(2, full_epochs + 1) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Cartesian")
    )

    reordered_df = training_mix(
        make_df(spark, corpus[::-1], _SCHEMA).repartition(5)
    ).taken()
    assert Counter(rows(reordered_df)) == Counter(map(tuple, actual))


def test_schedule_has_fixed_size_blocks_and_maintains_target_proportions(spark):
    records = [
        (doc_id, "w " * (1 + doc_id % 37), "abcd"[doc_id % 4]) for doc_id in range(2000)
    ]
    weights = {"a": 6, "b": 3, "c": 1}
    mix = mix_sources(
        make_df(spark, records, _SCHEMA), named_weights(weights), 0.5, block_words=16
    )
    parts_by_slot = defaultdict(list)
    for part in mix.schedule.orderBy("slot", "offset").collect():
        assert part.offset == sum(
            previous.length for previous in parts_by_slot[part.slot]
        )
        assert 0 <= part.start < part.start + part.length <= 1 + part.doc_id % 37
        parts_by_slot[part.slot].append(part)
    assert (
        sum(
            sum(part.length for part in parts) != 16 for parts in parts_by_slot.values()
        )
        <= 3
    )

    block_counts = Counter()
    for parts in parts_by_slot.values():
        [source] = {"abcd"[part.doc_id % 4] for part in parts}
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - block_counts.total() * w / 10) < 5
            for s, w in weights.items()
        )
    assert "d" not in block_counts
