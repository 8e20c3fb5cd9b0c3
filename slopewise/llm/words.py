"""Vectorized tokenization of a batch of texts. Features that depend on spelling are computed once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word shape patterns in RE2 syntax. "plain" matches a lowercase or capitalized word with ordinary prose punctuation.
SHAPES = {
    "plain": r"""^[("'¿¡«„“‘]?\pL[\p{Ll}\p{Lo}\pM]*(['’-]\pL[\p{Ll}\pM]*)*[)"'»”’]?[.,;:?!]?[)"'»”’]?$""",
    "short": r"^\pL{1,3}[.,]?$",
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "letterless": r"^\PL+$",
    "decorated": r"[!?*#$%&|<>=_~^+]{2}",
}


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace and kept in order."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    """Vocabulary index of each word."""
    owners: np.ndarray
    """Index of the text that contains each word."""
    counts: np.ndarray
    """Word count of each text."""

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize an array of non-null texts."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
        text_ids = np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())[
            is_word
        ]
        return cls(
            encoded.dictionary,
            ids[is_word].astype(np.int64),
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def each(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word."""
        return vocabulary_values.to_numpy(zero_copy_only=False)[self.ids]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(np.int64)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return self.each(pc.utf8_length(self.vocabulary))

    def has_shape(self, shape: str) -> np.ndarray:
        """Return a mask of the words that match the named pattern in `SHAPES`."""
        return self.each(pc.match_substring_regex(self.vocabulary, SHAPES[shape]))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word. Hashes are stable across batches."""
        lowercased = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )[self.ids]

    def stutters(self) -> np.ndarray:
        """Return a mask of the words that duplicate the previous word in the same text."""
        mask = np.zeros(len(self.ids), bool)
        mask[1:] = (self.ids[1:] == self.ids[:-1]) & (
            self.owners[1:] == self.owners[:-1]
        )
        return mask

    def in_repeated_phrase(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        mask = np.zeros(len(self.ids), bool)
        starts = np.flatnonzero(
            self.owners[ngram_size - 1 :]
            == self.owners[: max(len(self.ids) - ngram_size + 1, 0)]
        )
        ngram_ids = self.owners[starts]
        for offset in range(ngram_size):
            # Factorize after each word to keep the IDs small and collision-free. Unique prefixes are pruned early.
            ngram_ids = pd.factorize(
                ngram_ids * len(self.vocabulary) + self.ids[starts + offset]
            )[0]
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        for offset in range(ngram_size):
            mask[starts + offset] = True
        return mask
