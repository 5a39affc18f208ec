"""Remove duplicate passages from a corpus, using fixed-size blocks as anchors.

Texts are split into blocks of half the minimum passage length, so every passage has a full block:

1. Index the blocks, then probe the index with every sliding window of the same length.
2. Extend each hit to the candidate passages that contain it, and compare only those.
3. Merge the duplicate passages into maximal spans and remove them.

Texts are shuffled once into chunks of a few megabytes, and all three steps reuse that shuffle. Each
chunk sends one row of packed hashes to each index bucket and receives the duplicate hashes back.
Occurrences are never joined pairwise and a chunk emits each hash at most twice, so a passage found
in a third of the corpus costs no more than any other.

Passages are considered equal if they have the same bucket and 64-bit hash. The bucket comes from an
independent hash and the bucket count scales with the corpus, so the false positive probability per
passage stays below one in 10**12 at any corpus size.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from platewatch.llm.batches import (
    RollingHash,
    TokenizedTexts,
    binary_array,
    binary_values,
    split_batches,
    list_array,
    offsets,
    configure_session,
    concat_ranges,
    run_offsets,
)
from platewatch.llm.documents import doc_key, filter_by_keys
from platewatch.session import Setting, compute_num_partitions
from platewatch.sources.scratch import materialize

# Target bytes of text that a task holds in memory at once.
CHUNK_BYTES = Setting("spark.platewatch.llm.chunkBytes", 6 * 2**20)

# A false positive only costs a failed extension, so probe hashes can be truncated.
_PROBE_BYTES = 5
_PASSAGE_BYTES = 8
_ROW_BYTES = 32
_QUESTIONS = "bucket int, is_probe boolean, chunk int, hashes binary"
_RESULT = (
    "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>,"
    " kept_text string"
)


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and sequences are compared by hash, without normalization.
    Duplicates are detected on the original input and all occurrences are removed, including those
    within a single document. Each output row has `doc_id`, `n_words`, `n_removed`, `repeats` (the
    `start` and `end` word offsets of each removed span) and `kept_text` (the remaining words joined
    by single spaces).

    Null or empty texts have no words. Ids may be null or duplicated: every row counts as an
    occurrence, so passages in duplicate rows are removed from every copy. Other columns are
    ignored, and empty input returns no rows.
    """
    configure_session(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    key_sizes = texts.groupBy(doc_key().alias("doc_key")).agg(
        count("*").alias("rows"), F.max(row_bytes).alias("bytes")
    )
    key_sizes = materialize(key_sizes, "sizes")
    is_skewed = expr(f"(rows - 1) * bytes > {CHUNK_BYTES.get(docs.sparkSession) // 8}")
    num_search_rows = when(is_skewed, 1).otherwise(col("rows"))
    size, num_skewed_keys = key_sizes.agg(
        F.sum(num_search_rows * col("bytes")), count_if(is_skewed)
    ).first()
    search_texts = texts.withColumn("is_stand_in", lit(False))
    if not num_skewed_keys:
        return _search(search_texts, size or 1, min_words)

    def remove_all_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            result_columns = _remove_spans(
                words, words.window_starts(min_words), min_words
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **result_columns})

    # A skewed key (many rows with the same id and text) would overload its chunk. All its passages
    # are duplicates, so its rows are processed in place, and only one representative row is
    # searched to find matches in other documents.
    skewed_texts = filter_by_keys(texts, key_sizes.filter(is_skewed), "left_semi")
    representatives = skewed_texts.distinct().withColumn("is_stand_in", lit(True))
    search_texts = filter_by_keys(
        search_texts, key_sizes.filter(is_skewed), "left_anti"
    ).union(representatives)
    return _search(search_texts, size, min_words).union(
        skewed_texts.mapInArrow(remove_all_passages, _RESULT)
    )


def _search(texts: DataFrame, size: int, min_words: int) -> DataFrame:
    """Find and remove duplicate passages in `texts`, whose total size is `size` bytes.

    Rows flagged `is_stand_in` count as occurrences but are excluded from the output.
    """
    spark = texts.sparkSession
    num_partitions = compute_num_partitions(
        spark, size, fewest_rows=2**18, most_rows=2**27
    )
    num_chunks = num_partitions * ceil(size / num_partitions / CHUNK_BYTES.get(spark))
    block_size = (min_words + 1) // 2

    def emit_index_and_probes(chunk: pa.Table) -> pa.Table:
        words = TokenizedTexts(chunk["text"])
        is_block = np.zeros(len(words.codes), bool)
        is_block[words.window_starts(block_size, step=block_size)] = True
        starts = words.window_starts(block_size)
        hashes = RollingHash(words.hashes()).of(starts, block_size)
        is_block = is_block[starts]
        index = _bucket_hashes(chunk, hashes[is_block], _PROBE_BYTES, num_partitions)
        probes = _bucket_hashes(
            chunk, hashes[~is_block], _PROBE_BYTES, num_partitions, is_probe=True
        )
        return pa.concat_tables([index, probes])

    def extend_hits(chunk: pa.Table, matches: pa.Table) -> pa.Table:
        words = TokenizedTexts(chunk["text"])
        hasher = RollingHash(words.hashes())
        starts = words.window_starts(block_size)
        is_hit = np.zeros(len(words.codes), bool)
        is_hit[starts] = _is_duplicate(
            hasher.of(starts, block_size), matches, _PROBE_BYTES
        )
        cumulative_hits = offsets(is_hit)
        starts = words.window_starts(min_words)
        has_hit = (
            cumulative_hits[starts + (min_words - block_size + 1)]
            > cumulative_hits[starts]
        )
        starts = starts[has_hit]
        routes = RollingHash(words.hashes(seed=1)).of(starts, min_words)
        return _bucket_hashes(
            chunk,
            hasher.of(starts, min_words),
            _PASSAGE_BYTES,
            num_chunks,
            routes=routes,
        )

    def remove_duplicates(chunk: pa.Table, matches: pa.Table) -> pa.Table:
        words = TokenizedTexts(chunk["text"])
        starts = words.window_starts(min_words)
        hashes = RollingHash(words.hashes()).of(starts, min_words)
        dup_starts = starts[_is_duplicate(hashes, matches, _PASSAGE_BYTES)]
        result = pa.table(
            {"doc_id": chunk["doc_id"], **_remove_spans(words, dup_starts, min_words)}
        )
        return result.filter(pc.invert(chunk["is_stand_in"]))

    chunk_id = (
        pmod(xxhash64("doc_id", "text"), lit(num_chunks)).cast("int").alias("chunk")
    )
    by_chunk = (
        texts.select(chunk_id, "*")
        .repartitionById(num_partitions, "chunk")
        .groupBy("chunk")
    )
    hits = _find_duplicate_hashes(
        by_chunk.applyInArrow(emit_index_and_probes, _QUESTIONS),
        _PROBE_BYTES,
        num_partitions,
    )
    candidates = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(
        extend_hits, _QUESTIONS
    )
    duplicates = _find_duplicate_hashes(candidates, _PASSAGE_BYTES, num_partitions)
    return by_chunk.cogroup(duplicates.groupBy("chunk")).applyInArrow(
        remove_duplicates, _RESULT
    )


def _bucket_hashes(
    chunk: pa.Table,
    hashes: np.ndarray,
    byte_width: int,
    num_buckets: int,
    is_probe: bool = False,
    routes: np.ndarray | None = None,
) -> pa.Table:
    """Return one row per non-empty bucket, packing the low `byte_width` bytes of each hash.

    Buckets are assigned from the high bits of the partitioning hashes in `routes`, which default
    to `hashes`.
    """
    if routes is None:
        routes = hashes = np.sort(hashes)
    else:
        order = np.argsort(routes)
        routes, hashes = routes[order], hashes[order]
    should_emit = np.ones(len(hashes), bool)
    should_emit[2:] = hashes[2:] != hashes[:-2]
    hashes = hashes[should_emit]
    bucket_ids = (((routes[should_emit] >> 32) * num_buckets) >> 32).astype(np.int32)
    bounds = run_offsets(bucket_ids)
    return pa.table(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "is_probe": pa.repeat(is_probe, len(bounds) - 1),
            "chunk": pa.repeat(chunk["chunk"][0], len(bounds) - 1),
            "hashes": _pack_hashes(hashes, bounds, byte_width),
        }
    )


def _find_duplicate_hashes(
    bucketed_hashes: DataFrame, byte_width: int, num_partitions: int
) -> DataFrame:
    """Return, for each chunk, its hashes that are in the index and occur more than once.

    Each bucket holds only its shard of the index in memory. Probe rows sort after the index rows
    and are streamed.
    """

    def pack_matches(hashes: np.ndarray, chunk_ids: np.ndarray) -> pa.RecordBatch:
        bounds = run_offsets(chunk_ids)
        return pa.record_batch(
            {
                "chunk": chunk_ids[bounds[:-1]],
                "hashes": _pack_hashes(hashes, bounds, byte_width),
            }
        )

    def unpack_rows(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, bounds = _unpack_hashes(rows["hashes"], byte_width)
        return hashes, np.repeat(rows["chunk"].to_numpy(), np.diff(bounds))

    def probe_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = groupby(
            _split_index_and_probe_batches(batches),
            lambda batch: batch["is_probe"][0].as_py(),
        )
        starts_with_probes, index_batches = next(sides)
        if starts_with_probes:
            yield pack_matches(np.zeros(0, np.uint64), np.zeros(0, np.int32))
            return
        hashes, chunk_ids = unpack_rows(pa.Table.from_batches(index_batches))
        index, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_duplicate = counts > 1
        for batch in (batch for _, side in sides for batch in side):
            probes, probe_chunk_ids = unpack_rows(batch)
            positions = np.searchsorted(index[:-1], probes)
            is_hit = index[positions] == probes
            is_duplicate[positions[is_hit]] = True
            yield pack_matches(probes[is_hit], probe_chunk_ids[is_hit])
        yield pack_matches(
            hashes[is_duplicate[inverse]], chunk_ids[is_duplicate[inverse]]
        )

    return (
        bucketed_hashes.repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket", "is_probe")
        .groupBy("bucket")
        .applyInArrow(probe_bucket, "chunk int, hashes binary")
        .repartitionById(num_partitions, "chunk")
    )


def _split_index_and_probe_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at the index/probe boundary and into slices of about one megabyte."""
    for batch in batches:
        cumulative_mb = np.cumsum(pc.binary_length(batch["hashes"]).to_numpy()) >> 20
        slice_ids = 2 * cumulative_mb + batch["is_probe"].to_numpy(zero_copy_only=False)
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise(run_offsets(slice_ids))
        )


def _pack_hashes(
    hashes: np.ndarray, bounds: np.ndarray, byte_width: int
) -> pa.BinaryArray:
    return binary_array(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width], bounds
    )


def _unpack_hashes(
    column: pa.Array | pa.ChunkedArray, byte_width: int
) -> tuple[np.ndarray, np.ndarray]:
    packed, bounds = binary_values(column, "u1")
    padded = np.zeros((len(packed) // byte_width, 8), np.uint8)
    padded[:, :byte_width] = packed.reshape(-1, byte_width)
    return padded.view("<u8").ravel(), bounds // byte_width


def _is_duplicate(hashes: np.ndarray, matches: pa.Table, byte_width: int) -> np.ndarray:
    duplicate_hashes = pa.array(_unpack_hashes(matches["hashes"], byte_width)[0])
    return pc.is_in(hashes & (256**byte_width - 1), duplicate_hashes).to_numpy(
        zero_copy_only=False
    )


def _remove_spans(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> dict[str, np.ndarray | pa.Array]:
    """Merge overlapping or adjacent passages at `starts` and remove them from their texts."""
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    follows_gap = np.diff(starts, prepend=0) > length
    span_bounds = run_offsets(doc_indices + np.cumsum(follows_gap))
    span_starts = starts[span_bounds[:-1]]
    span_ends = starts[span_bounds[1:] - 1] + length
    doc_starts = words.bounds[doc_indices[span_bounds[:-1]]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )

    is_kept = np.ones(len(words.codes), bool)
    is_kept[concat_ranges(span_starts, span_ends - span_starts)] = False
    kept_bounds = offsets(is_kept)[words.bounds]
    kept_words = list_array(
        words.vocabulary.cast(pa.string()).take(words.codes[is_kept]), kept_bounds
    )
    return {
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_bounds),
        "repeats": list_array(spans, np.searchsorted(span_starts, words.bounds)),
        "kept_text": pc.binary_join(kept_words, " "),
    }
