"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the columns of ``docs``. Each result is materialized as Parquet on
shared storage, so losing an executor never forces an earlier stage to be recomputed.

Every stage drops rows with a null ID and accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.exact_duplicates import exact_duplicates
from blotter.llm.jobs import read_corpus_table, training_mix, training_tokenizer_path
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.packing import pack_documents, explode_pieces
from blotter.llm.quality import quality_verdicts
from blotter.llm.selection import filter_kept_documents, resample_documents
from blotter.llm.shingles import SimilarityConfig
from blotter.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short, repetitive and outlier texts, and remove duplicate rows."""
    return filter_kept_documents(docs, quality_verdicts(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest ID. Null text is treated as an empty string."""
    return filter_kept_documents(docs, exact_duplicates(docs, keep="smallest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Texts with no words are all kept."""
    return filter_kept_documents(
        docs, near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix. Texts with no words are dropped."""
    return resample_documents(docs, training_mix(docs).taken())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning one row per piece with its token IDs.

    Repeated documents are packed once per occurrence. The stage materializes its own result so that
    the tokenizer receives small batches, limiting memory pressure on the executors regardless of
    how the caller writes the output.
    """
    pieces_df = explode_pieces(
        pack_documents(docs, training_tokenizer_path()), with_ids=True
    )
    return materialize(pieces_df, "packing")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    *selection_stages, (_, packing_stage) = STAGES
    for name, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return packing_stage(spark, docs, sf_dir)
