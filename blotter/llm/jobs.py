"""Jobs that run the corpus operators with production settings, as ``job(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``pages`` (page_id, url, html). Every job reads its input tables in full and returns its
complete result. A ``<JOB>_SQL`` constant is the equivalent DuckDB query, used as a test reference.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from blotter.llm.exact_duplicates import exact_duplicates
from blotter.llm.language_model import language_model_scores
from blotter.llm.licenses import scan_licenses
from blotter.llm.mixing import Mix, mix_sources, cyclic_weights
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.packing import pack_documents, explode_pieces
from blotter.llm.pii import BASE_KINDS, listed, personal_spans
from blotter.llm.quality import quality_verdicts
from blotter.llm.shingles import SimilarityConfig
from blotter.llm.toxicity import fit_toxicity
from blotter.llm.warc import Archive
from blotter.workspace import new_scratch_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE tokenizer path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def training_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(documents, cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2)


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the second fold, which is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 1


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return the position of each piece."""
    documents = read_corpus_table(spark, data_dir)
    return explode_pieces(
        pack_documents(documents, training_tokenizer_path(), sequence_tokens=1024)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return training_mix(read_corpus_table(spark, data_dir)).taken()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=3, threshold=0.85)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document (highest ID) with identical text."""
    return exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WHERE doc_id IS NOT NULL
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with per-kind counts and a SHA-256 of the base spans."""
    pii_spans = personal_spans(read_corpus_table(spark, data_dir))
    return pii_spans.withColumn(
        "base", expr("filter(spans, span -> span.base)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        sha2(listed(col("base")), 256).alias("base_sha256"),
        listed(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and return each document's toxicity score and toxic spans."""
    documents = read_corpus_table(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(3))
    scores = fit_toxicity(documents, train_labels).score(documents)
    return scores.select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        expr("int(score >= 0.7D) AS predicted"),
        expr(
            "array_join(transform(spans, span -> span.start || ':' || span.end), ',') AS spans"
        ),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license (null if none) and all matches with their offsets."""
    matches_expr = "transform(matches, match -> concat_ws(':', match.license, match.start, match.end))"
    return scan_licenses(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "bigint(size(matches)) AS n_matches",
        f"array_join({matches_expr}, ',') AS matches",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers for its language and source."""
    return quality_verdicts(read_corpus_table(spark, data_dir))


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four fifths of the corpus."""
    return language_model_scores(
        read_corpus_table(spark, data_dir), is_held_out(5), order=3
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive = Archive(spark, new_scratch_folder(spark, "archive"))
    archive.write(read_corpus_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    return archive.read().selectExpr(
        "page_id",
        "payload_bytes",
        "digest AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
