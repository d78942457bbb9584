"""Test trie-based exact deduplication against a dict reference, with and without spilling."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.__main__ import main
from blotter.llm.exact_duplicates import exact_duplicates
from blotter.llm.jobs import EXACT_COPIES_SQL
from blotter.llm.trie import PatriciaTrie, Terminal
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

_KEYS = st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 40]), max_size=5).map(
    b"".join
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(_KEYS, st.booleans())))
def test_each_key_is_fully_in_memory_or_fully_spilled(steps):
    trie, spilled, expected = PatriciaTrie(), [], defaultdict(list)
    for i, (key, should_spill) in enumerate(steps):
        expected[key].append(-i)
        if not trie.insert(terminal := Terminal(key, -i, 1, [-i])):
            spilled.append(terminal)
        if should_spill:
            spilled += trie.spill()
    in_memory = list(trie)
    for terminal in in_memory:
        ids = expected.pop(terminal.key)
        assert (terminal.owner, terminal.copies, terminal.claims) == (
            min(ids),
            len(ids),
            ids,
        )
    assert sorted(sum((t.claims for t in spilled), [])) == sorted(
        sum(expected.values(), [])
    )
    assert trie.size == sum(terminal.size for terminal in in_memory)
    assert bool(in_memory) == bool(steps)


@pytest.mark.parametrize("keep, trie_bytes", [("smallest", 10**8), ("largest", 9000)])
def test_duplicate_groups_match_dict_reference(spark, keep, trie_bytes):
    rng = random.Random(4)
    texts = (
        EDGE_CASE_TEXTS
        + ["One", "one ", "é", "é"]
        + [generate_prose(rng, 20) for _ in range(60)]
    )
    records = [(i - 50, rng.choice(texts)) for i in range(300)]
    records += [(1000 + i, texts[-1]) for i in range(150)]
    records += [
        records[3],
        records[3],
        (records[4][0], "an id used twice"),
        (-(2**63), ""),
        (2**63 - 1, None),
    ]

    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[text or ""].append(doc_id)
    select_id = min if keep == "smallest" else max
    expected = [
        (
            n,
            select_id(ids),
            len(ids),
            n == select_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for n in ids
    ]
    result_df = exact_duplicates(
        fail_first_task_attempt(documents(spark, records)), keep, trie_bytes
    )
    assert_same_rows(rows(result_df), expected)


def test_cli_output_matches_reference_sql(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "out")
    main(["exact_copies", "--data", sample_dir, "--out", output_path])
    assert_matches_sql(spark.read.parquet(output_path), EXACT_COPIES_SQL, sample_dir)
