"""Test that each pipeline stage drops only the documents it targets and the rest are packed."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm.jobs import training_tokenizer_path
from tests.llm.corpus import make_df, generate_prose


def test_drops_bad_and_duplicate_documents_and_packs_clean_ones(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(17)
    clean = [generate_prose(rng, rng.randint(150, 700)) for _ in range(180)]
    # Deliberately corrupted texts, followed by exact duplicates and near-duplicates.
    corrupted = [
        None,
        "too short",
        "over and " * 90,
        generate_prose(rng, 200).upper().replace(" ", "!! "),
    ]
    texts = (
        clean
        + corrupted
        + clean[:6]
        + [f"Copied: {text} The end." for text in clean[3:12]]
    )
    corpus = [
        (n, text, "en", "abc"[n % 3], len(text or "")) for n, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    make_df(spark, corpus, schema).write.parquet(str(tmp_path / "documents.parquet"))

    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs_df, directory):
            stage_inputs.append(Counter(row.doc_id for row in docs_df.collect()))
            return stage(spark, docs_df, directory)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    dropped = [
        sorted(before - after) for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped[:3] == [
        list(range(180, 184)),
        list(range(184, 190)),
        list(range(190, 199)),
    ]
    mix_counts = stage_inputs[-1]
    assert [{mix_counts[n] for n in range(first, 180, 3)} for first in range(3)] == [
        {2},
        {1, 2},
        {0, 1},
    ]

    tokenizer = Tokenizer.from_file(training_tokenizer_path())
    expected = Counter()
    for doc_id, count in mix_counts.items():
        ids = [*tokenizer.encode(texts[doc_id]).ids, 0]
        for start in range(0, len(ids), 1024):
            expected[
                doc_id, start, np.array(ids[start : start + 1024], "<u4").tobytes()
            ] = count
    assert (
        Counter((row.doc_id, row.start, bytes(row.token_ids)) for row in pieces)
        == expected
    )


def test_packing_stage_limits_arrow_batch_size(spark):
    def check_batch_size(batches):
        for batch in batches:
            if batch.nbytes > 8_000_000:
                raise ValueError(f"A batch has {batch.nbytes} bytes.")
            yield batch

    docs_df = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' sequence', 500) AS text"
    )
    docs_df = docs_df.mapInArrow(check_batch_size, docs_df.schema)
    pieces_df = corpus_pipeline.pack_into_sequences(spark, docs_df, "")
    assert pieces_df.groupBy().sum("length").first()[0] == 4000 * 501
