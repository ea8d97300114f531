"""Split texts into sentences of normalised words, undoing simple obfuscation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laurel.llm.arrays import RaggedArray, find_run_boundaries, split_words

# Longer sentences and words are split into chunks, which bounds the work per item without dropping any text.
MAX_SENTENCE_WORDS = 32
MAX_WORD_CHARACTERS = 32

_MIN_SPACED_LETTERS = 4


class Sentences(NamedTuple):
    """Sentence ``i`` belongs to text ``rows[i]``, and row ``i`` of ``codes`` holds its indices into ``words``."""

    rows: np.ndarray
    codes: RaggedArray
    words: list[str]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at newlines and after words that end in ``.``, ``!`` or ``?``.

    Words are lowercased and stripped of non-letters. Both ``W.o-r_d`` and ``w o r d`` normalise to ``word``.
    """
    texts = pc.replace_substring(texts, "\n", " . ")
    tokens, raw_words = split_words(
        pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_CHARACTERS}}}", r"\0 ")
    )
    normalised = pc.replace_substring_regex(pc.utf8_lower(raw_words), r"\PL+", "")
    is_end = pc.match_substring_regex(raw_words, "[.!?]$").to_numpy(
        zero_copy_only=False
    )[tokens.values]
    lengths = pc.utf8_length(normalised).to_numpy()[tokens.values]
    encoded = normalised.dictionary_encode()
    codes, text_ids = encoded.indices.to_numpy()[tokens.values], tokens.owners()
    words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

    run_offsets = find_run_boundaries(lengths == 1, text_ids)
    for run in np.flatnonzero(
        (lengths[run_offsets[:-1]] == 1) & (np.diff(run_offsets) >= _MIN_SPACED_LETTERS)
    ):
        for start in range(run_offsets[run], run_offsets[run + 1], MAX_WORD_CHARACTERS):
            end = min(start + MAX_WORD_CHARACTERS, run_offsets[run + 1])
            words.append("".join(words[code] for code in codes[start:end]))
            codes[start], lengths[start + 1 : end] = len(words) - 1, 0

    codes, text_ids, sentence_ids = (
        column[lengths > 0] for column in (codes, text_ids, np.cumsum(is_end) - is_end)
    )
    sentences = RaggedArray(codes, find_run_boundaries(text_ids, sentence_ids))
    offsets = np.flatnonzero(
        np.append(sentences.places() % MAX_SENTENCE_WORDS == 0, True)
    )
    return Sentences(text_ids[offsets[:-1]], RaggedArray(codes, offsets), words)
