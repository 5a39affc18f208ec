"""Encode batches of texts as token ids using a `tokenizers` definition file."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from platewatch.llm.batches import TokenizedTexts, list_array

_PROBE_TEXT = " One,  two\tthree's\n\n45 6 (é) ... été\r\n- x McDuff. "
_WORDS_PER_BATCH = 200


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """A tokenizer with an LRU cache of token ids per word.

    Most words in a corpus repeat, so caching avoids most of the tokenization work. A probe text
    detects whether the tokenizer ignores whitespace; if not, each text is encoded whole, bypassing
    the cache. It also detects whether `Word,` and `word ,` produce the same ids, in which case all
    such variants share one cache entry.

    Broadcast the encoder so that each Python worker reuses one instance and its cache across tasks,
    and only the driver needs the tokenizer file.
    """

    def __init__(self, path: str, cache_size: int = 2_000_000):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._capacity = cache_size
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._last_used = np.zeros(0, np.int32)
        self._calls = 0
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` after each text, and the text offsets.

        Null texts are treated as empty.
        """
        if self._ignores_spacing:
            ids_by_text = _encode_by_word(texts, self._ids_of_spellings)
        else:
            ids_by_text = self._tokenize_texts(texts.fill_null(""))
        token_ids = ids_by_text.values.to_numpy()
        offsets = ids_by_text.offsets.to_numpy()
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        text_ids, *ids_by_word = self._tokenize_texts(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        return text_ids == list(chain.from_iterable(ids_by_word))

    @cached_property
    def _ignores_sentence_form(self) -> bool:
        words = pa.array(_PROBE_TEXT.split())
        return self._tokenize_texts(words) == self._tokenize_texts(
            _normalize_words(words)
        )

    def _tokenize_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        encodings = (encode(text.as_py(), add_special_tokens=False) for text in texts)
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.uint32()))

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each batch of words as one string for speed, then split the ids by offset."""
        token_ids, offsets = [], [[0]]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_BATCH):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch]) - 1
            token_ends = [end for _, end in encoding.offsets]
            offsets.append(
                len(token_ids) + np.searchsorted(token_ends, word_ends, side="right")
            )
            token_ids += encoding.ids
        return list_array(np.array(token_ids, np.uint32), np.concatenate(offsets))

    def _ids_of_spellings(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._ignores_sentence_form:
            return _encode_by_word(_normalize_words(distinct_words), self._ids_of)
        return self._ids_of(distinct_words)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, tokenizing and caching any misses.

        The hash table is built on the batch's words because the batch is smaller than the cache.
        """
        if len(self._words) > self._capacity:
            most_recent = np.argsort(-self._last_used, kind="stable")[
                : self._capacity // 2
            ]
            self._words, self._ids = self._words.take(most_recent), self._ids.take(
                most_recent
            )
            self._last_used = self._last_used[most_recent]
        batch_idx = pc.index_in(self._words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[batch_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_idx.is_valid()
        ).to_numpy()
        is_miss = cache_idx < 0
        new_words = distinct_words.filter(is_miss)
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize_words(new_words)])
        self._calls += 1
        self._last_used = np.pad(self._last_used, (0, len(new_words)))
        self._last_used[cache_idx] = self._calls
        return self._ids.take(cache_idx)


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return each text's token ids, encoding each distinct word once with `encode_words`."""
    words = TokenizedTexts(texts)
    ids_by_word = encode_words(words.vocabulary.cast(pa.string())).take(words.codes)
    return list_array(ids_by_word.values, ids_by_word.offsets.to_numpy()[words.bounds])


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize the trailing punctuation and case of each word.

    A space is inserted before a trailing period or comma that follows an ASCII letter. ASCII
    letters are lowercased if the rest of the word is alphabetic.
    """
    stem = pc.utf8_slice_codeunits(words, 0, -1)
    last_char = pc.utf8_slice_codeunits(words, -1)
    follows_letter = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stem, -1))
    has_punct = pc.and_(pc.is_in(last_char, pa.array(".,")), follows_letter)
    stem = pc.if_else(has_punct, stem, words)
    punct = pc.if_else(has_punct, last_char, None)
    stem = pc.if_else(pc.utf8_is_alpha(stem), pc.ascii_lower(stem), stem)
    return pc.binary_join_element_wise(stem, punct, " ", null_handling="skip")
