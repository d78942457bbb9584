"""Test operators and stages on empty input, nulls, duplicates and conflicting column names."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from blotter.llm.exact_duplicates import exact_duplicates
from blotter.llm.jobs import training_mix, training_tokenizer_path
from blotter.llm.language_model import language_model_scores
from blotter.llm.licenses import scan_licenses
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.packing import pack_documents, explode_pieces
from blotter.llm.pii import personal_spans
from blotter.llm.quality import quality_verdicts
from blotter.llm.toxicity import fit_toxicity
from blotter.llm.warc import Archive
from blotter.workspace import new_scratch_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_prose

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_CONFLICTING_COLUMNS = (
    "id hash kept size count row group copies chunk score spans start taken a.b".split()
)


def _round_trip_archive(docs):
    archive = Archive(
        docs.sparkSession, new_scratch_folder(docs.sparkSession, "archive")
    )
    archive.write(docs, id_col="doc_id", url_col="source", html_col="text")
    return archive.read()


_OPERATORS = {
    "packing": lambda docs: explode_pieces(
        pack_documents(docs, training_tokenizer_path())
    ).filter("start = 0"),
    "mixing": lambda docs: training_mix(docs).taken(),
    "near": near_duplicates,
    "exact": exact_duplicates,
    "personal": personal_spans,
    "toxicity": lambda docs: fit_toxicity(docs, docs, label_col="n_chars").score(docs),
    "licenses": scan_licenses,
    "quality": quality_verdicts,
    "language_model": language_model_scores,
    "archive": _round_trip_archive,
}


@pytest.fixture(scope="module", params=["empty", "wordless", "awkward"])
def docs(request, spark, tmp_path_factory):
    rng = random.Random(16)
    texts = {
        "empty": [],
        "wordless": [None, "", " \n"],
        "awkward": [
            generate_prose(rng, 90),
            *EDGE_CASE_TEXTS,
            generate_prose(rng, 400_000),
        ],
    }[request.param]
    records = [
        (n, t, [None, "en"][n % 2], ["a", None][n % 2], n % 2)
        for n, t in enumerate(texts)
    ]
    records += (
        [*records[:2], (None,) * 5, (None, "no id", "en", "a", 1)] if records else []
    )
    df = make_df(spark, records, _SCHEMA).select(
        "*", *(lit("x").alias(c) for c in _CONFLICTING_COLUMNS)
    )
    path = str(tmp_path_factory.mktemp("awkward") / "documents.parquet")
    df.write.parquet(path)
    return spark.read.parquet(path)


def count_ids(df) -> Counter:
    return Counter(row[0] for row in df.select(df.columns[0]).collect())


@pytest.mark.parametrize("name", _OPERATORS)
def test_operators_return_one_result_per_row_with_non_null_id(docs, name):
    assert count_ids(_OPERATORS[name](docs)) == count_ids(
        docs.filter("doc_id IS NOT NULL")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_unchanged_rows(spark, docs, name, stage):
    result_df = stage(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    row_counts = Counter(result_df.collect())
    assert set(row_counts) <= set(docs.filter("doc_id IS NOT NULL").collect())
    assert name == "mixing" or set(row_counts.values()) <= {1}
    if any(
        row.text and len(row.text) > 99 for row in docs.filter("doc_id = 0").collect()
    ):
        assert 0 in {row.doc_id for row in row_counts}
