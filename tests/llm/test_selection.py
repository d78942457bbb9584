"""Test that document filtering is deterministic regardless of row order and task retries."""

import pytest

from blotter.llm.selection import filter_kept_documents
from tests.compare import assert_same_rows, rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import documents, make_df

_CORPUS = [
    (1, None),
    (1, "cut"),
    (1, "cut off"),
    (2, "ab"),
    (2, "ba"),
    (3, "junk"),
    (4, "alone"),
]
_VERDICTS = [
    (1, False),
    (1, False),
    (1, True),
    (2, True),
    (2, True),
    (3, False),
    (4, True),
]


@pytest.mark.parametrize("ascending", [True, False])
def test_keeps_most_complete_row_for_duplicate_doc_id(spark, ascending):
    docs_df = (
        documents(spark, _CORPUS)
        .coalesce(1)
        .sortWithinPartitions("text", ascending=ascending)
    )
    filtered_df = filter_kept_documents(
        fail_first_task_attempt(docs_df),
        make_df(spark, _VERDICTS, "doc_id long, kept boolean"),
    )
    assert_same_rows(rows(filtered_df), [(1, "cut off"), (2, "ba"), (4, "alone")])
