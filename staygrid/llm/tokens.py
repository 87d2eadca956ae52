"""Encode batches of texts as token ids using a `tokenizers` vocabulary file."""

import re
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staygrid.llm.arrays import from_list_array, to_list_array

# Maximum size per worker of the cache of words and their token ids.
MEMORY_BYTES = 48 << 20

# A plain word is a sequence of Latin-1 letters, optionally followed by ASCII punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD_PATTERN = f"^(?P<stem>[{_LETTERS}]+)(?P<tail>[[:punct:]]*)$"

_ID_LIST_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Encodes whole texts, without special tokens."""

    def __init__(self, tokenizer_json: str):
        # Import lazily because only packing needs this optional dependency.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Null texts produce no tokens."""
        return from_list_array(
            pa.array(map(self._ids_of, texts.fill_null("").to_pylist()), _ID_LIST_TYPE)
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(Encoder):
    """Produces the same ids as `Encoder`, much faster, by caching each distinct word's encoding.

    Requires a tokenizer that works word by word: it must ignore case, drop whitespace, and never
    merge letters with whitespace or trailing punctuation. This is validated on a sample text.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        letters = re.findall(f"[{_LETTERS}]", bytes(range(256)).decode("latin-1"))
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

        sample_text = whitespace.join(
            ["".join(letters), *(f"Word{mark}." for mark in punctuation)]
        )
        if self.encode(pa.array([sample_text]))[0].tolist() != self._ids_of(
            sample_text
        ):
            raise ValueError("This tokenizer cannot encode word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids, offsets = from_list_array(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as two parts: (lowercase stem, punctuation) if plain, else (word, "")."""
        matches = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.coalesce(pc.utf8_lower(pc.struct_field(matches, "stem")), words)
        suffixes = pc.struct_field(matches, "tail").fill_null("")
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, offsets = from_list_array(
            self._look_up(parts.dictionary).take(interleaved_indices)
        )
        return to_list_array(ids, offsets[::2])

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of distinct word parts, encoding only the cache misses."""
        part_indices = pc.index_in(self._known, parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices.drop_null().to_numpy()] = np.flatnonzero(
            part_indices.is_valid()
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        cache_keys = pa.concat_arrays([self._known, misses])
        ids = pa.concat_arrays([self._ids, self._encode_parts(misses)])

        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        n_retained = (
            len(cache_keys)
            if cache_keys.nbytes + ids.nbytes <= MEMORY_BYTES
            else len(self._known) // 2
        )
        self._known, self._ids = cache_keys[:n_retained], ids[:n_retained]
        return ids.take(cache_indices)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Encode word parts. Letter-only parts bypass the normalizer and pre-tokenizer."""
        tokenize = self._tokenizer.model.tokenize

        def encode_part(part: str, is_stem: bool) -> list[int]:
            if is_stem:
                return [token.id for token in tokenize(part.translate(self._spelling))]
            return self._ids_of(part)

        stem_mask = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$")
        return pa.array(
            map(encode_part, parts.to_pylist(), stem_mask.to_pylist()), _ID_LIST_TYPE
        )
