"""Pack tokenized documents into training sequences of a fixed capacity.

Each document is split into full-length pieces and a shorter remainder. Minimum bin slack builds the
packing plan from the corpus-wide histogram of piece lengths, which has at most `capacity` rows.
Pieces are then numbered within each length and joined to the plan on length and number.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platewatch.llm.batches import (
    binary_array,
    binary_values,
    split_batches,
    configure_session,
    concat_ranges,
)
from platewatch.llm.bin_slack import generate_bin_patterns
from platewatch.llm.tokens import TokenEncoder
from platewatch.shipping import broadcast
from platewatch.sources.scratch import materialize
from platewatch.sources.tables import create_small_table

_PIECES_SCHEMA = (
    "doc_id long, text_hash long, start long, length long, doc_tokens long, ids binary"
)
# A slot holds pieces [`first`, `end`) of one length, in groups of `abreast`, `stride` tokens apart.
_SLOTS_SCHEMA = (
    "slot_length long, first long, end long, origin long, abreast long, stride long"
)
_MIN_BUCKETS = 256
_BUCKET_TOKENS = 2**24


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    max_slack: float = 0.02,
) -> DataFrame:
    """Tokenize each text, append `end_id` and pack every token into exactly one piece.

    A piece has `doc_id`, `start` (token offset in its document), `length`, `ids` (little-endian
    uint32), `doc_tokens`, `sequence_id` and `offset`. Sequences are numbered from 0 and filled
    contiguously from offset 0. If the best packing would leave more than a `max_slack` fraction of
    a sequence empty, those pieces are concatenated and split again at sequence boundaries.

    A null or empty text yields only `end_id`. Rows with null or duplicate ids are all packed. Other
    columns are ignored, and empty input yields no pieces. Results do not depend on partitioning.
    """
    configure_session(docs.sparkSession)
    encoder = TokenEncoder(tokenizer)
    dtype = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    pieces = materialize(
        _tokenize_into_pieces(docs, encoder, end_id, capacity, dtype), "pieces"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_small_table(
        docs.sparkSession, _plan_slots(histogram, capacity, max_slack), _SLOTS_SCHEMA
    )
    numbered = _number_pieces(
        pieces, sum(length * count for length, count in histogram.items())
    )
    join_condition = expr("length = slot_length AND number >= first AND number < end")
    bytes_per_id = np.dtype(dtype).itemsize
    return (
        numbered.join(F.broadcast(slots), join_condition)
        .selectExpr(
            "*",
            "origin + (number - first) div abreast * stride + (number - first) % abreast * length"
            " AS place",
            f"least(length, {capacity} - place % {capacity}) AS fitting",
        )
        .selectExpr(
            "*", "stack(2, 0L, fitting, fitting, length - fitting) AS (skipped, taken)"
        )
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped * {bytes_per_id} + 1), int(taken * {bytes_per_id})) AS ids",
            "doc_tokens",
            f"(place + skipped) div {capacity} AS sequence_id",
            f"(place + skipped) % {capacity} AS offset",
        )
        .withColumn("ids", _widen_to_uint32(col("ids"), dtype))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return `sequence_id`, `n_tokens`, `piece_lengths` (for masking) and `ids` for each sequence.

    `ids` is padded to `capacity` with `pad_id`, unless `n_tokens` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        concatenated, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.length").alias("piece_lengths"),
            padded.alias("ids"),
        )
    )


def _tokenize_into_pieces(
    docs: DataFrame, encoder: TokenEncoder, end_id: int, capacity: int, dtype: str
) -> DataFrame:
    """Tokenize documents into pieces with ids stored as `dtype`; uint16 halves the shuffle size."""
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, doc_offsets = broadcast_encoder.value.encode(batch["text"], end_id)
            doc_tokens = np.diff(doc_offsets)
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_offsets = np.append(
                concat_ranges(doc_offsets[:-1], piece_counts, capacity), len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "text_hash": batch["text_hash"].take(doc_indices),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(ids.astype(dtype), piece_offsets),
                }
            )

    keyed = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    return keyed.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _number_pieces(pieces: DataFrame, total_tokens: int) -> DataFrame:
    """Add a zero-based `number` within each length, salting to avoid skew on common lengths."""
    key_cols = ("doc_id", "text_hash", "start")
    group_cols = ["length", "bucket"]
    num_buckets = max(_MIN_BUCKETS, total_tokens // _BUCKET_TOKENS)
    salted = pieces.withColumn("bucket", pmod(xxhash64(*key_cols), lit(num_buckets)))
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY bucket) - count AS earlier"
    )
    bucket_offsets = (
        salted.groupBy(*group_cols).count().selectExpr(*group_cols, offset_expr)
    )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*key_cols))
    return salted.join(bucket_offsets, group_cols).withColumn(
        "number", col("earlier") + row_number - 1
    )


def _plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: float
) -> list[tuple[int, ...]]:
    """Build a few `_SLOTS_SCHEMA` rows per length. `origin` is a global token offset."""
    slots = []
    assigned = Counter()
    leftovers = Counter()
    global_offset = 0

    def add_slot(
        length: int, count: int, start: int, group_size: int, stride: int
    ) -> None:
        slots.append(
            (
                length,
                assigned[length],
                assigned[length] + count,
                start,
                group_size,
                stride,
            )
        )
        assigned[length] += count

    for pattern, num_sequences in generate_bin_patterns(histogram, capacity):
        if capacity - sum(pattern.elements()) > max_slack * capacity:
            leftovers.update(
                {length: count * num_sequences for length, count in pattern.items()}
            )
            continue
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            add_slot(
                length, count * num_sequences, global_offset + offset, count, capacity
            )
            offset += count * length
        global_offset += num_sequences * capacity
    for length, count in sorted(leftovers.items(), reverse=True):
        add_slot(length, count, global_offset, 1, length)
        global_offset += count * length
    return slots


def _widen_to_uint32(ids: Column, dtype: str) -> Column:
    def widen(narrow_ids: pa.Array) -> pa.Array:
        values, offsets = binary_values(narrow_ids, dtype)
        return binary_array(values.astype("<u4"), offsets)

    return ids if dtype == "<u4" else arrow_udf(widen, "binary")(ids)
