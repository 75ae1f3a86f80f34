"""Encode batches of texts as token ids using a Hugging Face tokenizer file."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seedcast.llm.arrays import concat_list_groups
from seedcast.llm.words import WordCache, split_words

# A plain word consists of Latin-1 letters (unaffected by Unicode normalisation) and optional trailing punctuation.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = "!,.:;?"
_LETTERS = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
_PROBE_TEXT = f" Two  words,\tit's\x0bMAÏS\x0c\r\n(1234) ~ 大豆 ́e. {''.join(_LETTERS)}{_MARKS} camelCase... "


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer lowercases, drops whitespace and splits letters from punctuation, a word's token ids do not depend
    on its context. Each distinct word is then encoded once and cached, and the letters of plain words are passed
    directly to the tokenizer's model. This is over ten times faster than encoding whole texts, which is the fallback
    for all other tokenizers.
    """

    def __init__(self, tokenizer_bytes: bytes):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        self._list_type = pa.list_(
            pa.uint16() if self.n_ids <= 1 << 16 else pa.uint32()
        )
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }
        self._letters, self._others = WordCache(self._encode_letters), WordCache(
            self._encode_each, 1 << 12
        )
        self._goes_by_word = self._can_go_by_word()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts)
            if self._goes_by_word
            else self._encode_each(texts)
        )

    def _can_go_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            re.search(rf"\s|^({_LETTER}|[{_MARKS}])*$", token) for token in added_tokens
        ):
            return False
        return self._encode_by_word(pa.array([_PROBE_TEXT])) == self._encode_each(
            pa.array([_PROBE_TEXT])
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            (
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.tolist()
            ),
            self._list_type,
        )

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        byte_level_map = self._byte_spelling
        byte_level_words = (
            word if word.isascii() else word.translate(byte_level_map)
            for word in words.to_numpy(False)
        )
        return pa.array(
            [[token.id for token in tokenize(word)] for word in byte_level_words],
            self._list_type,
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        is_plain = pc.match_substring_regex(distinct_words, f"^{_LETTER}+[{_MARKS}]*$")
        prefixes = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct_words, _MARKS)), ""
        )
        suffixes = pc.if_else(
            is_plain, pc.utf8_ltrim(distinct_words, "".join(_LETTERS)), distinct_words
        )
        (prefix_ids, prefix_indices), (suffix_ids, suffix_indices) = (
            self._letters.lookup(prefixes),
            self._others.lookup(suffixes),
        )
        part_ids = pa.concat_arrays(
            [prefix_ids.take(prefix_indices), suffix_ids.take(suffix_indices)]
        )
        interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        return concat_list_groups(
            concat_list_groups(interleaved, np.full(len(distinct_words), 2)).take(
                encoded.indices
            ),
            word_counts,
        )
