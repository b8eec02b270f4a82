"""Executor-side encoding of text into token ids."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"
WORD_CACHE_SIZE = 750_000

LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Trailing punctuation. Excludes the apostrophe, which starts a contraction.
CLOSING_MARKS = '.,;:!?")]%*#$@&-'


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self._compute(key)
        return value


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, defaulting to the word vocabulary in TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text("utf-8")


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    Two fast paths are enabled if probe strings show that they preserve the tokenizer's output. If
    it splits on whitespace and discards it, each distinct word is tokenized once and cached. If it
    is also case-insensitive and splits off trailing punctuation, runs of Latin letters are passed
    directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize_prepared = self._tokenizer.model.tokenize
        self._known = _MemoDict(self._of_word)
        self._prepared = {
            ord(letter): self._prepare(letter) for letter in LATIN_LETTERS
        }

        whitespace_probe = " It's  a\ttest,\n\n. 12 3 é\x0bx\x0cy\r\n"
        self.goes_by_words = self._whole(whitespace_probe) == b"".join(
            map(self._whole, whitespace_probe.split())
        )
        self._goes_by_letters = True
        probes = [
            LATIN_LETTERS,
            "Déjà,",
            *(f"the{mark}{mark}." for mark in CLOSING_MARKS),
        ]
        self._goes_by_letters = all(
            self._whole(word) == self._of_word(word) for word in probes
        )
        self.forget()

    def forget(self) -> None:
        """Clear the word cache."""
        self._known.clear()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. Texts must not be null."""
        if not self.goes_by_words:
            return [
                np.frombuffer(self._whole(text), np.uint32)
                for text in texts.to_pylist()
            ]
        if len(self._known) > WORD_CACHE_SIZE:
            self.forget()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded_words = pa.array(
            list(map(self._known.__getitem__, unique_words)), pa.large_binary()
        )
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, encoded_words.take(words.indices)
        )
        encoded_texts = pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))
        return [np.frombuffer(ids, np.uint32) for ids in encoded_texts.to_pylist()]

    def _of_word(self, word: str) -> bytes:
        stripped = word.rstrip(CLOSING_MARKS)
        if not self._goes_by_letters or not stripped or stripped.strip(LATIN_LETTERS):
            return self._whole(word)
        if (lowercased := stripped.lower()) != word:
            return self._known[lowercased] + self._known[word[len(stripped) :]]
        tokens = self._tokenize_prepared(
            stripped if stripped.isascii() else stripped.translate(self._prepared)
        )
        return array("I", [token.id for token in tokens]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _prepare(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )
