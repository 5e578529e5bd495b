"""Batch encoding of text to token ids with the `tokenizers` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyworth.llm.batches import RaggedArray, from_binary

# Size limit of the word cache. Once exceeded, words that are not in the current batch are evicted.
_MEMORY_BYTES = 48 << 20

# The library's `Encoding` objects are large, so limit how many are in memory at a time.
_ENCODE_CHUNK_SIZE = 2048

# Synthetic text with every kind of ASCII whitespace next to letters, digits, marks and symbols.
_PROBE_TEXT = " It's  a\ttest,\n\n12 3\r\nÉ \u0301x\x0b- -\x0c's a \n b "

# The Latin, Greek and Cyrillic letters, none of which Unicode normalisation merges with another.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = f"[{re.escape(string.punctuation)}]"


class TextEncoder:
    """Produces the same ids as running the tokenizer on each full text, without special tokens.

    A tokenizer that discards whitespace encodes each word independently of its neighbours. In that
    case each distinct word is encoded only once, which is several times faster. Encoders for the
    same tokenizer can share `word_cache`, a list of record batches mapping words to their ids.
    """

    def __init__(
        self, tokenizer_json: str, word_cache: list[pa.RecordBatch] | None = None
    ) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = [] if word_cache is None else word_cache
        self.by_word = self._discards_white_space()
        self._spellings = self._letter_spellings() if self.by_word else {}
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"([{letters}]+)({_PUNCTUATION}*)" if letters else "(?!)"
        )

    @property
    def largest_id(self) -> int:
        """The largest id in the tokenizer's vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as unsigned 32-bit integers."""
        if not self.by_word:
            return from_binary(self._ids(texts.to_pylist()), np.uint32)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = from_binary(
            self._remembered_ids(words.dictionary).take(words.indices), np.uint32
        )
        return RaggedArray(ids.values, ids.bounds[word_lists.offsets.to_numpy()])

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(
            self._memory, pa.schema({"word": words.type, "ids": pa.large_binary()})
        )
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.record_batch(
            [misses, self._word_ids(misses.to_numpy(False).tolist())], cache.schema
        )
        if cache.nbytes > _MEMORY_BYTES:
            self._memory[:] = hits.to_batches()
        self._memory.append(new_entries)
        entries = pa.concat_batches([*hits.to_batches(), new_entries])
        return entries["ids"].take(pc.index_in(words, entries["word"]))

    def _word_ids(self, words: Sequence[str]) -> pa.Array:
        """Like `_ids`, but pass the letters of plain words directly to the tokenizer's model.

        Normalisation and pre-tokenization take the library far longer than tokenization itself.
        """
        matches = list(map(self._plain_word.fullmatch, words))
        remainders = [
            match[2] if match else word for match, word in zip(matches, words)
        ]
        distinct = list(set(remainders))
        remainder_ids = dict(zip(distinct, self._ids(distinct).to_pylist()))
        model = self._tokenizer.model

        def encode_letters(match: re.Match | None) -> bytes:
            tokens = (
                model.tokenize(match[1].translate(self._spellings)) if match else ()
            )
            return array("I", [token.id for token in tokens]).tobytes()

        ids = [
            encode_letters(match) + remainder_ids[rest]
            for match, rest in zip(matches, remainders)
        ]
        return pa.array(ids, pa.large_binary())

    def _ids(self, texts: Sequence[str]) -> pa.Array:
        ids = [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _ENCODE_CHUNK_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_CHUNK_SIZE], add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.large_binary())

    def _discards_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        text_ids, whitespace_ids, *word_ids = self._ids(
            [_PROBE_TEXT, " \t\n ", *_PROBE_TEXT.split()]
        ).to_pylist()
        return not whitespace_ids and text_ids == b"".join(word_ids)

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter to its normalised form, if that is independent of its position in a word.

        Empty unless the pre-tokenizer keeps runs of letters intact and splits off punctuation.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        fits_in_word = re.compile(f"[{_LETTERS}]*{_PUNCTUATION}*").fullmatch
        if pre_tokenizer is None or any(
            fits_in_word(token.content) for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        if any(
            pre_tokenize(f"a{char}") != ["a", *pre_tokenize(char)]
            for char in string.punctuation
        ):
            return {}
        normalized_forms = {
            letter: "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if pre_tokenize(f"{letter}a{letter}{letter}") == [f"{form}a{form}{form}"]
        }
