"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input schema. See each operator's docstring for how it handles null, empty and
duplicate rows; the first stage filters out texts with no words.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from platewatch.llm.decontamination import drop_contaminated
from platewatch.llm.jaccard_join import drop_near_duplicates
from platewatch.llm.packing import pack_documents
from platewatch.llm.quality_rules import drop_low_quality
from platewatch.llm.queries import TOKENIZER, read_corpus_table
from platewatch.llm.secrets import redact_secrets
from platewatch.llm.tokens import tokenizer_file
from platewatch.sources.scratch import materialize_and_clean_up


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% Jaccard similarity on five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in 13-grams shared with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each text and recompute `n_chars`."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences; return segments with token ids and checksums."""
    segments = pack_documents(docs, tokenizer_file(TOKENIZER), end_id=2)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), name)
    return docs
