"""Split texts into sentences, each represented as a set of words and phrases with common obfuscations removed."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from bidloom.llm.spellings import expand_spelling_variants
from bidloom.llm.texts import ranks_within_runs, mark_run_starts, split_words

# Longer sentences are split into several, though phrases can still span the splits. Longer words are split into chunks
# that overlap by half of MAX_WORD_CHARS.
MAX_SENTENCE_WORDS = 24
MAX_WORD_CHARS = 48
# Separator between the words of a phrase, which is otherwise treated as a single word.
JOINER = "_"

_MIN_SPACED_LETTERS = 4


class WordSequence(NamedTuple):
    """All word IDs in order, each with its sentence index and the number of sentence boundaries before it."""

    words: np.ndarray
    sentences: np.ndarray
    ends_before: np.ndarray

    def phrase_starts(self, n_words: int) -> np.ndarray:
        ends_before_last_word = self.ends_before[n_words - 1 :]
        return np.flatnonzero(
            self.ends_before[: len(ends_before_last_word)] == ends_before_last_word
        )


class Sentences(NamedTuple):
    """A sparse sentence-word matrix.

    ``vocabulary[words[i]]`` occurs in sentence ``sentences[i]``, and sentence ``s`` belongs to text ``owners[s]``.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    sentences: np.ndarray
    owners: np.ndarray
    running: WordSequence

    def with_phrases(self, phrases: Collection[tuple[str, ...]]) -> "Sentences":
        """Add to each sentence its n-grams that match ``phrases`` position by position, allowing one mismatched word."""
        if not phrases:
            return self
        vocab_index = pd.Index(self.vocabulary)
        ngrams = []
        sentence_ids = []
        for n_words in sorted(set(map(len, phrases))):
            starts = self.running.phrase_starts(n_words)
            words_by_offset = enumerate(
                zip(
                    *(phrase for phrase in phrases if len(phrase) == n_words),
                    strict=True,
                )
            )
            n_matches = sum(
                vocab_index.isin(words)[self.running.words[starts + offset]]
                for offset, words in words_by_offset
            )
            starts = starts[n_matches >= n_words - 1]
            ngrams += map(
                JOINER.join,
                self.vocabulary[
                    self.running.words[starts[:, None] + np.arange(n_words)]
                ],
            )
            sentence_ids.append(self.running.sentences[starts])
        ngram_ids, unique_ngrams = pd.factorize(np.array(ngrams, object))
        word_ids = np.concatenate([self.words, len(self.vocabulary) + ngram_ids])
        entries = _deduplicate_entries(
            word_ids, np.concatenate([self.sentences, *sentence_ids])
        )
        return Sentences(
            np.concatenate([self.vocabulary, unique_ngrams]),
            *entries,
            self.owners,
            self.running,
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary ID, over the words of each sentence."""
        return np.bincount(self.sentences, word_values[self.words], len(self.owners))

    def highest(self, sentence_values: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the maximum sentence value for each text, or 0 if it has no sentences."""
        maxima = np.zeros(n_texts)
        text_starts = np.flatnonzero(mark_run_starts(self.owners))
        maxima[self.owners[text_starts]] = np.maximum.reduceat(
            sentence_values, text_starts
        )
        return maxima


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of normalised words.

    Words are lower-cased and stripped of non-letters, so ``I.d.i.o.t`` and ``i d i o t`` both give ``idiot``.
    Variants from ``expand_spelling_variants`` count as additional words of the same sentence.
    """
    tokens, text_indices = _tokens(
        pc.replace_substring(pc.utf8_lower(texts), "\n", " . ")
    )
    encoded_tokens = tokens.dictionary_encode()
    token_ids = encoded_tokens.indices.to_numpy()
    is_sentence_end = pc.match_substring_regex(
        encoded_tokens.dictionary, r"[.!?]$"
    ).to_numpy(zero_copy_only=False)[token_ids]
    stripped = pc.replace_substring_regex(
        encoded_tokens.dictionary, r"[^\p{L}\p{M}]+", ""
    )
    variants = expand_spelling_variants(encoded_tokens.dictionary)
    encoded_words = pa.concat_arrays([stripped, variants.values]).dictionary_encode()
    stripped_ids, variant_ids = np.split(
        encoded_words.indices.to_numpy(), [len(stripped)]
    )
    vocabulary, word_ids = _join_spaced_letters(
        encoded_words.dictionary, stripped_ids[token_ids], text_indices
    )
    token_variants = pa.ListArray.from_arrays(variants.offsets, variant_ids).take(
        token_ids
    )

    follows_boundary = mark_run_starts(text_indices) | np.roll(is_sentence_end, 1)
    has_letters = vocabulary != ""
    is_sentence_start = (
        ranks_within_runs(
            np.diff(np.flatnonzero(follows_boundary), append=len(text_indices))
        )
        % MAX_SENTENCE_WORDS
        == 0
    )
    sentence_ids = np.cumsum(is_sentence_start) - 1
    token_arrays = word_ids, sentence_ids, np.cumsum(follows_boundary)
    sequence = WordSequence(
        *(values[has_letters[word_ids]].astype(np.int32) for values in token_arrays)
    )
    sentence_ids = np.concatenate(
        [sentence_ids, sentence_ids[pc.list_parent_indices(token_variants).to_numpy()]]
    )
    word_ids = np.concatenate([word_ids, token_variants.flatten().to_numpy()])
    is_word = has_letters[word_ids]
    return Sentences(
        vocabulary,
        *_deduplicate_entries(word_ids[is_word], sentence_ids[is_word]),
        text_indices[is_sentence_start],
        sequence,
    )


def _deduplicate_entries(
    word_ids: np.ndarray, sentence_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    entries = np.sort(sentence_ids.astype(np.int64) << 32 | word_ids)
    entries = entries[mark_run_starts(entries)]
    return entries.astype(np.uint32), (entries >> 32).astype(np.int32)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens, text_indices = split_words(texts)
    if pc.any(pc.greater(pc.binary_length(tokens), MAX_WORD_CHARS)).as_py():
        half_pattern = rf"[^ \t-\r]{{{MAX_WORD_CHARS // 2}}}"
        return split_words(
            pc.replace_substring_regex(
                texts, f"{half_pattern}({half_pattern})", r"\0 \1"
            )
        )
    return tokens, text_indices


def _join_spaced_letters(
    words: pa.Array, word_ids: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the first token of each run of at least ``_MIN_SPACED_LETTERS`` single letters with the joined word."""
    vocabulary = words.to_numpy(zero_copy_only=False)
    letter_positions = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[word_ids])
    run_starts = np.flatnonzero(
        mark_run_starts(
            letter_positions - np.arange(len(letter_positions)),
            text_indices[letter_positions],
        )
    )
    lengths = np.diff(run_starts, append=len(letter_positions))
    starts, lengths = (
        letter_positions[run_starts[lengths >= _MIN_SPACED_LETTERS]],
        lengths[lengths >= _MIN_SPACED_LETTERS],
    )
    joined_words = [
        "".join(vocabulary[word_ids[start:end]])
        for start, end in zip(starts, starts + lengths, strict=True)
    ]
    word_ids[starts] = len(vocabulary) + np.arange(len(joined_words))
    return np.concatenate([vocabulary, np.array(joined_words, object)]), word_ids
