"""Normalise common spelling obfuscations, and generate random misspellings for training data augmentation."""

import unicodedata
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from bidloom.llm.texts import counts_to_offsets

# Leetspeak digits and symbols, and the letters they replace.
LOOKALIKES, THEIR_LETTERS = "013457@$", "oieastas"

_MIN_PART_LETTERS = 4
_LOOKALIKE_TRANSLATION = str.maketrans(LOOKALIKES, THEIR_LETTERS)
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
_REPEATED_LETTERS = regex.compile(r"([a-z])\1{2,}")
_INTERLEAVED = regex.compile(r".([a-z])(?:.\1){2,}.")
# Prefilter for the few tokens that may be obfuscated, written without backreferences.
_OBFUSCATION_PATTERN = "|".join(
    [
        r"[\p{L}\p{M}][^\p{L}\p{M}]+\p{L}",
        rf"[{LOOKALIKES}]\p{{L}}",
        r"[Ⓐ-ⓩＡ-ｚ𝐀-𝚣]",
        *(f"{letter * 3}|{'.'.join(letter * 3)}" for letter in ascii_lowercase),
    ]
)


def expand_spelling_variants(tokens: pa.Array) -> pa.ListArray:
    """Return the deobfuscated variants of each lowercase token, excluding its letters-only form. Most have none.

    ``1d10t``, ``idiooot``, ``ixdxixoxt``, ``ｉｄｉｏｔ`` and ``you,idiot`` all yield ``idiot``.
    """
    candidates = pc.indices_nonzero(
        pc.match_substring_regex(tokens, _OBFUSCATION_PATTERN)
    )
    variants = [
        _deobfuscate_token(token) for token in tokens.take(candidates).to_pylist()
    ]
    counts = np.zeros(len(tokens), np.int64)
    counts[candidates.to_numpy()] = list(map(len, variants))
    words = pa.array(
        [word for token_variants in variants for word in token_variants], tokens.type
    )
    return pa.ListArray.from_arrays(counts_to_offsets(counts), words)


def generate_misspellings(
    word: str, n_per_position: int, rng: np.random.Generator
) -> Iterator[str]:
    """Yield misspellings for each inner position: an insertion, an insertion plus another anywhere, and a deletion."""

    def insert_letter(text: str, position: int) -> str:
        return (
            text[:position]
            + ascii_lowercase[rng.integers(len(ascii_lowercase))]
            + text[position:]
        )

    for position in range(1, len(word)):
        for _ in range(n_per_position):
            yield insert_letter(word, position)
            yield insert_letter(
                insert_letter(word, position), rng.integers(1, len(word) + 1)
            )
        if position + 1 < len(word):
            yield word[:position] + word[position + 1 :]


def _deobfuscate_token(token: str) -> list[str]:
    normalised = unicodedata.normalize("NFKC", token).lower()
    words = set()
    for spelling in {normalised, normalised.translate(_LOOKALIKE_TRANSLATION)}:
        parts = _LETTERS.findall(spelling)
        words.update(
            ["".join(parts)], (part for part in parts if len(part) >= _MIN_PART_LETTERS)
        )
    words.update(
        [
            (
                word[::2]
                if _INTERLEAVED.fullmatch(word)
                else _REPEATED_LETTERS.sub(r"\1", word)
            )
            for word in words
        ]
    )
    return sorted(words - {"".join(_LETTERS.findall(token))})
