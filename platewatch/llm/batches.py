"""Executor-side word tokenization and hashing for text batches, using Arrow and NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from platewatch.shipping import register_pickle_by_value

_BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Any odd number with well-mixed bits serves as the base of a rolling hash modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def configure_session(spark: SparkSession) -> None:
    """Ship this package with tasks, and cap the Arrow batch size unless it is already configured.

    Spark's default suits short rows. With documents, both the JVM and Python would hold several
    copies of each batch, at tens of megabytes per copy.
    """
    register_pickle_by_value()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to a few megabytes of text to bound task memory. Longer texts stay whole."""
    for batch in batches:
        starts = offsets(pc.binary_length(batch[column]).fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(starts // _BATCH_BYTES)):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the `offsets` of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values starting at `starts[i]`, with stride `step`."""
    bounds = offsets(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array of the bytes of `values[start:end]` for each pair of adjacent bounds."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(bounds * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, byte_offsets, pa.py_buffer(values.ravel())]
    )


def binary_values(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into flat values and their bounds; the inverse of `binary_array`."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        offsets(pc.binary_length(column).to_numpy()) // np.dtype(dtype).itemsize,
    )


class TokenizedTexts:
    """Texts split on ASCII whitespace into dictionary-encoded words. A null text has no words.

    Text `i` is `codes[bounds[i]:bounds[i + 1]]`, where each code is an index into `vocabulary`.
    This lets expensive per-word operations run once per distinct word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        bounds = token_lists.offsets.to_numpy()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = bounds - np.searchsorted(
            np.flatnonzero(~is_word), bounds
        )
        self.counts: np.ndarray = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word. Different seeds produce independent hashes."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = map(xxhash.xxh3_64_intdigest, distinct_words, repeat(seed))
        return np.fromiter(hashes, np.uint64)[self.codes]

    def window_starts(self, width: int, step: int = 1) -> np.ndarray:
        """Return the start offsets of each text's full `width`-word windows, with stride `step`."""
        return concat_ranges(
            self.bounds[:-1], np.maximum((self.counts - width) // step + 1, 0), step
        )


class RollingHash:
    """Computes a 64-bit hash of any span of words in constant time using prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(_BASE, len(word_hashes)), out=self._sums[1:])
        self._to_origin = _powers(_INVERSE_BASE, len(word_hashes))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        hashes = self._sums[starts + lengths]
        hashes -= self._sums[starts]
        hashes *= self._to_origin[starts]
        # The low bits of a polynomial hash are its weakest, so XOR the high bits into them.
        hashes ^= hashes >> 32
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
