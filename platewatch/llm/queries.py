"""Predefined corpus queries over a directory of Parquet tables.

Each query applies one operator to a full table and reduces large outputs to counts and digests for
comparison between runs.
"""

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    length,
    lpad,
    sha2,
    size,
    sort_array,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from platewatch.llm.decontamination import find_contamination
from platewatch.llm.expressions import let
from platewatch.llm.jaccard_join import near_duplicate_groups
from platewatch.llm.language_id import identify_languages, train_language_model
from platewatch.llm.packing import pack_documents
from platewatch.llm.quality_classifier import score_quality
from platewatch.llm.quality_rules import evaluate_quality
from platewatch.llm.secrets import KNOWN_PATTERNS, scan_secrets
from platewatch.llm.substring_dedup import remove_duplicate_substrings
from platewatch.llm.token_files import read_token_files, write_token_files
from platewatch.llm.tokens import tokenizer_file
from platewatch.llm.warc_sink import write_warc
from platewatch.llm.warc_source import read_warc
from platewatch.sources.scratch import create_scratch_path
from platewatch.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, name))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known-pattern secrets per document and list them along with high-entropy strings."""
    kinds = [pattern.kind for pattern in KNOWN_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    docs = read_corpus_table(spark, data_dir)
    return near_duplicate_groups(docs, shingle_words=3, min_percent=90)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag 5% or more overlap."""
    report = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and mark documents as kept unless short, repetitive or outliers."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, and summarize the records read back.

    A response's size and digest are computed from its payload. A revisit has no payload, so its
    headers supply the values of the original response.
    """
    output_dir = create_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    is_response = col("record_type") == "response"
    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index("payload_digest", ":", -1)
    digest = when(is_response, let(F.sha1("payload"), _hex_to_base32)).otherwise(
        header_digest
    )
    return read_warc(
        spark, output_dir, where=col("record_type").isin("response", "revisit")
    ).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write Simple-8b token files and return each document's position and checksum."""
    output_dir = create_scratch_path(spark, "tokens")
    tokenizer = tokenizer_file(TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, tokenizer, end_id=1
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, with `source` as its host and `lang` as path."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(
        docs, labels, host=col("source"), path=col("lang"), flaws=["toxic"]
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    tokenizer = tokenizer_file(TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_corpus_table(spark, data_dir), tokenizer, end_id=2
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 35 words and hash the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_words=35
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to RFC 4648 Base32. Every 10 hex digits map to 8 Base32 characters."""
    parts = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    )
    return translate(
        concat(*parts), digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )
