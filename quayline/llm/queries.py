"""Queries that run each corpus operator on a full table in ``data_dir`` with production parameters."""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.columns import alias_columns
from quayline.llm import mixing
from quayline.llm.decontamination import find_contamination
from quayline.llm.embedding_dedup import find_embedding_components
from quayline.llm.jaccard_join import find_jaccard_components
from quayline.llm.personal_data import DISCOVERED, PII_PATTERNS, find_personal_data
from quayline.llm.quality import score_quality
from quayline.llm.substring_dedup import remove_repeats
from quayline.llm.token_records import read_token_records, write_token_records
from quayline.llm.toxicity import score_toxicity
from quayline.llm.warc import read_warc, write_warc
from quayline.session import scratch_path

log = logging.getLogger(__name__)

# Holdout predicates. Matching documents are excluded from training so that classifier accuracy can be evaluated.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

TOXIC_FROM, GOOD_FROM = 0.7, 0.3

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_training_labels(
    spark: SparkSession,
    data_dir: str,
    label_column: str,
    holdout_predicate: str = "false",
) -> DataFrame:
    """Read ``label_column`` from the labels table as ``label``, excluding rows that match ``holdout_predicate``."""
    return (
        read(spark, data_dir, "labels")
        .filter(f"NOT ({holdout_predicate})")
        .select("doc_id", F.col(label_column).alias("label"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix of 80% of the corpus, balancing sources as far as their sizes allow."""
    documents = read(spark, data_dir, "documents")
    return mixing.build_mix_schedule(documents, mixing.build_balanced_recipe(documents))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it using both the global and the per-language threshold."""
    labels = read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    prediction_columns = alias_columns(
        held_out=TOXICITY_HELD_OUT,
        score="score",
        predicted=f"int(score >= {TOXIC_FROM}D)",
    )
    scores = score_toxicity(read(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", *prediction_columns, "threshold", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality text."""
    labels = read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    prediction_columns = alias_columns(
        held_out=QUALITY_HELD_OUT,
        score="score",
        predicted=f"int(score >= {GOOD_FROM}D)",
    )
    return score_quality(read(spark, data_dir, "documents"), labels).select(
        "doc_id", *prediction_columns
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records in order of id, and describe each from what is read back."""
    return write_and_summarize_token_records(
        read(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def write_and_summarize_token_records(
    documents: DataFrame,
    order_by: Sequence[Column] = (),
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token records into a new ``folder``; per record its ``start``, ``n_tokens`` and ``ids_crc32``.

    ``folder`` defaults to one in the shared scratch folder, and ``tokenizer_dir`` to the variable ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    folder = folder or scratch_path(spark, "token-records")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_records(documents, folder, tokenizer_path, END_OF_DOCUMENT, order_by)
    log.info("token records written to %s", folder)
    records = read_token_records(spark, folder, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", *alias_columns(ids_crc32="crc32(ids)")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors at a cosine similarity threshold of 0.9 and flag one to keep per cluster."""
    components = find_embedding_components(read(spark, data_dir, "embeddings"))
    return components.select(
        "vec_id",
        "n_links",
        "component_id",
        *alias_columns(kept="vec_id = component_id"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and largest overlap in words."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    overlap_metrics = alias_columns(
        n_items="bigint(size(array_distinct(overlaps.item_id)))",
        matched_words="bigint(nvl(array_max(overlaps.matched_words), 0))",
    )
    return contamination.select("doc_id", "contaminated", *overlap_metrics)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII seed counts by kind, a hash of the seed spans, and all spans as ``kind:start:end``."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in PII_PATTERNS
    }
    seed_spans_sql = format_spans_sql(
        f"filter(spans, span -> span.kind != '{DISCOVERED}')"
    )
    pii_spans = find_personal_data(read(spark, data_dir, "documents"))
    return pii_spans.select(
        "doc_id",
        *alias_columns(
            **counts,
            base_sha256=f"sha2({seed_spans_sql}, 256)",
            spans=format_spans_sql("spans"),
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages of at least 20 words, and hash the remaining text."""
    deduplicated = remove_repeats(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", *alias_columns(kept_sha256="sha2(text, 256)")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles.

    ``n_links`` is the number of other documents whose similarity to the document meets the threshold.
    """
    return find_jaccard_components(read(spark, data_dir, "documents"), count_links=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each record's metadata through the merged index."""
    folder = scratch_path(spark, "warc")
    write_warc(read(spark, data_dir, "pages"), folder)
    metadata_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return read_warc(spark, folder).select(*metadata_columns, "url_key", "position")
