"""Build word shingle sets for documents, with a global ordering by ascending frequency.

Exact shingle counts would shuffle more data than the corpus itself. Prefix filtering is correct
under any ordering shared by all documents, and putting rare shingles first only makes it more
selective, so frequencies are estimated from a fixed number of hashed counters over the full corpus.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from platewatch.llm.batches import (
    RollingHash,
    TokenizedTexts,
    split_batches,
    list_array,
    offsets,
    configure_session,
    concat_ranges,
)
from platewatch.shipping import broadcast

_SHINGLE_BITS, _WORD_BITS = 22, 20
_SLICE_COUNTERS = 2**16
_SLICES = (2**_SHINGLE_BITS + 2**_WORD_BITS) // _SLICE_COUNTERS


class _Shingles:
    """Hashed `width`-word shingles of ASCII-lowercased texts. A shorter text yields one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        shingle_counts = np.minimum(
            words.counts, np.maximum(words.counts - width + 1, 1)
        )
        word_hashes = words.hashes()
        self.bounds = offsets(shingle_counts)
        self.starts = concat_ranges(words.bounds[:-1], shingle_counts)
        self.lengths = np.repeat(np.minimum(words.counts, width), shingle_counts)
        self.hashes = (
            RollingHash(word_hashes).of(self.starts, self.lengths).view(np.int64)
        )
        self.counters = self.hashes & (2**_SHINGLE_BITS - 1)
        self.word_counters = (
            word_hashes.view(np.int64) & (2**_WORD_BITS - 1)
        ) + 2**_SHINGLE_BITS

    def commonness(self, levels: np.ndarray) -> np.ndarray:
        """Return 16-bit sort keys: each shingle's frequency level, then its words' mean level."""
        sums = offsets(levels[self.word_counters])
        mean_word_levels = (
            sums[self.starts + self.lengths] - sums[self.starts]
        ) // self.lengths
        return levels[self.counters].astype(np.uint16) << 8 | mean_word_levels.astype(
            np.uint16
        )


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace `text` with `shingles`, the 64-bit hashes of its distinct shingles."""
    configure_session(texts.sparkSession)

    def compute_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = _Shingles(batch["text"], width)
            doc_hashes = (
                shingles.hashes[start:end] for start, end in pairwise(shingles.bounds)
            )
            sets = [pc.unique(hashes).to_numpy() for hashes in doc_hashes]
            yield batch.drop_columns("text").append_column(
                "shingles", _to_list_array(sets)
            )

    return texts.mapInArrow(
        compute_sets, _schema_replacing_text(texts, "shingles array<long>")
    )


def shingle_prefixes(
    texts: DataFrame, width: int, percent: int, extra: int
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, 128-bit `signature` and `prefix`.

    The prefix holds the rarest `percent` of the set (rounded down) plus `extra` more shingles,
    ordered by ascending estimated frequency.
    """
    configure_session(texts.sparkSession)
    levels = broadcast(texts.sparkSession, _frequency_levels(texts, width))

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = _Shingles(batch["text"], width)
            frequency_ranks = shingles.commonness(levels.value)
            sizes, signatures, prefixes = [], [], []
            for start, end in pairwise(shingles.bounds.tolist()):
                distinct, first_indices = np.unique(
                    shingles.hashes[start:end], return_index=True
                )
                order = np.argsort(
                    frequency_ranks[start:end][first_indices], kind="stable"
                )
                sizes.append(len(distinct))
                signatures.append(xxhash.xxh3_128_digest(distinct))
                prefixes.append(
                    distinct[order[: len(distinct) * percent // 100 + extra]]
                )
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(sizes, pa.int64()))
                .append_column("signature", pa.array(signatures, pa.binary()))
                .append_column("prefix", _to_list_array(prefixes))
            )

    columns_ddl = "size long, signature binary, prefix array<long>"
    return texts.mapInArrow(
        compute_prefixes, _schema_replacing_text(texts, columns_ddl)
    )


def _frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Return a one-byte, log-scaled frequency level for each counter (5 MB in total).

    Many shingles collide on each counter, so only the excess over the median count indicates a
    frequent shingle. In a very large corpus, collisions hide all but the most frequent shingles
    and word counts determine the order.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLICES * _SLICE_COUNTERS, np.uint32)
        for batch in split_batches(batches):
            shingles = _Shingles(batch["text"], width)
            np.add.at(counts, shingles.counters, np.uint32(1))
            np.add.at(counts, shingles.word_counters, np.uint32(1))
        if counts.any():
            parts = [
                pa.compress(part, "zstd", asbytes=True)
                for part in np.split(counts, _SLICES)
            ]
            yield pa.record_batch({"slice": np.arange(_SLICES), "counts": parts})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLICE_COUNTERS, np.uint64)
        for batch in batches:
            for part in batch["counts"].to_pylist():
                total += np.frombuffer(
                    pa.decompress(part, 4 * _SLICE_COUNTERS, "zstd"), np.uint32
                )
        slice_id = batch["slice"][0].as_py()
        counts = total.astype(float)
        if slice_id * _SLICE_COUNTERS < 2**_SHINGLE_BITS:
            counts = np.maximum(counts - np.median(counts), 0)
        levels = np.minimum(5 * np.log2(1 + counts), 255).astype(np.uint8)
        yield pa.record_batch({"slice": [slice_id], "levels": [levels.tobytes()]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "slice long, counts binary"
    )
    level_table = np.zeros((_SLICES, _SLICE_COUNTERS), np.uint8)
    for row in (
        partial_counts.groupBy("slice")
        .applyInArrow(merge_counts, "slice long, levels binary")
        .collect()
    ):
        level_table[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    return level_table.ravel()


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(arrays), offsets([len(array) for array in arrays]))


def _schema_replacing_text(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*texts.drop("text").schema, *StructType.fromDDL(columns_ddl)])
