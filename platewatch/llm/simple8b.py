"""Simple-8b encoding of 32-bit ids (Anh and Moffat, 2010), with escapes for outliers.

Each 64-bit word holds a 4-bit selector in its high bits and 60 bits of equal-width slots. Ids are
encoded in blocks and words never span a block boundary, so block offsets allow random access and
encoding is vectorized across blocks.

A slot holds 0 for id 0, 1 for an escape, and the id plus one otherwise. An id more than twice its
block's typical bit width would cost more to pack than to store separately, so it is escaped to a
list of raw 32-bit values.
"""

from typing import NamedTuple

import numpy as np

from platewatch.llm.batches import offsets

BLOCK_IDS = 1024
# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE = 1
_USUAL_SHARE = 0.9
_END_SENTINEL = 255


class EncodedIds(NamedTuple):
    """Encoded ids. Block `b` starts at `word_offsets[b]` and `escape_offsets[b]`."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode `ids`, greedily choosing the selector that packs the most ids into each word."""
    slots = ids.astype(np.uint64) + (ids > 0)
    num_blocks = -(-len(ids) // BLOCK_IDS)
    block_starts = np.arange(num_blocks + 1) * BLOCK_IDS
    block_ends = np.minimum(block_starts[1:], len(ids))
    widths = np.full((num_blocks, BLOCK_IDS), _END_SENTINEL, np.uint8)
    widths.ravel()[: len(ids)] = np.frexp(slots.view(np.int64))[1]

    quantile_indices = ((block_ends - block_starts[:-1]) * _USUAL_SHARE).astype(int)
    typical_widths = np.sort(widths, kind="stable")[
        np.arange(num_blocks), quantile_indices
    ]
    escaped = np.flatnonzero(
        (widths > 2 * np.maximum(typical_widths, 1)[:, None]).ravel()[: len(ids)]
    )
    slots[escaped] = _ESCAPE
    widths.ravel()[escaped] = 1

    best_selectors = _best_selectors(widths).ravel()
    is_word_start = np.zeros(len(ids), bool)
    cursors, ends = block_starts[:-1], block_ends
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SLOTS[best_selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector, indices in _group_by_selector(selectors):
        packed = np.full(len(indices), selector << 60, np.uint64)
        slot_offsets = starts[indices]
        for slot in range(SLOTS[selector] if BITS[selector] else 0):
            packed |= slots[slot_offsets + slot] << (slot * BITS[selector])
        words[indices] = packed
    return EncodedIds(
        words,
        ids[escaped],
        np.searchsorted(starts, block_starts),
        np.searchsorted(escaped, block_starts),
    )


def decode(encoded: EncodedIds, start: int, end: int) -> np.ndarray:
    """Decode the ids at positions `[start, end)`, unpacking only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    end_block = -(-end // BLOCK_IDS)
    words = encoded.words[
        encoded.word_offsets[first_block] : encoded.word_offsets[end_block]
    ]
    escapes = encoded.escapes[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    starts = offsets(SLOTS[selectors])
    slots = np.zeros(starts[-1], np.uint64)
    for selector, indices in _group_by_selector(selectors):
        packed = words[indices]
        slot_offsets = starts[indices]
        bits = BITS[selector]
        for slot in range(SLOTS[selector] if bits else 0):
            slots[slot_offsets + slot] = (packed >> (slot * bits)) & (2**bits - 1)
    ids = slots.astype(np.uint32) - (slots > 0)
    ids[slots == _ESCAPE] = escapes
    return ids[start - first_block * BLOCK_IDS : end - first_block * BLOCK_IDS]


def _best_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position.

    Relies on monotonicity: if n ids fit in a word, so does any shorter prefix of them.
    """
    max_widths = np.pad(widths, [(0, 0), (0, SLOTS[0])], constant_values=_END_SENTINEL)
    selectors = np.full(widths.shape, len(SLOTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        selectors -= max_widths[:, :BLOCK_IDS] <= BITS[selector]
    return selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    distinct_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in distinct_selectors
    ]
