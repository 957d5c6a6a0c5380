"""Language-agnostic character, word, line and repetition statistics for text quality scoring."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from solarcast.llm.arrays import (
    extend_hash,
    group_sums,
    sizes_to_offsets,
    run_start_mask,
)
from solarcast.llm.texts import Words, utf8_bytes

SENTENCE_TERMINATORS = ".!?"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "vowels": "aeiouAEIOU",
    "full_stops": ".",
    "commas": ",",
    "symbols": "".join(sorted(set(string.punctuation) - set(".,"))),
}
SHORT_WORD, LONG_WORD = 3, 15

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "white_space",
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "words_without_letters",
    "words_said_twice",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "finished_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, with the columns in `STATISTIC_NAMES`. All but the `log_*` columns are fractions."""
    words = Words.split(texts)
    lines = Words.of(pc.split_pattern(texts, "\n"))
    vocab_bytes, offsets = utf8_bytes(words.vocabulary)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    mean_word_bytes = _mean_per_text(words, np.diff(offsets))
    text_bytes = pc.binary_length(texts).to_numpy()

    columns = {
        "log_words": np.log1p(words.per_text),
        "log_word_length": np.log1p(_mean_per_text(words, word_lengths)),
        "log_words_per_line": np.log1p(words.per_text / np.maximum(lines.per_text, 1)),
        "white_space": (text_bytes - mean_word_bytes * words.per_text)
        / np.maximum(text_bytes, 1),
        "short_words": _mean_per_text(words, word_lengths <= SHORT_WORD),
        "long_words": _mean_per_text(words, word_lengths >= LONG_WORD),
        "words_said_twice": _word_fraction_per_text(
            words, words.owners[~run_start_mask(words.codes, words.owners)]
        ),
        "repeated_words": _repeated(words, 1),
        "repeated_triples": _repeated(words, 3),
        "repeated_lines": _repeated(lines, 1),
    }
    for name, characters in CHARACTER_CLASSES.items():
        char_counts = group_sums(_char_mask(vocab_bytes, characters), offsets, np.int32)
        columns[name] = _mean_per_text(words, char_counts) / np.maximum(
            mean_word_bytes, 1
        )
    letter_counts = group_sums(
        _char_mask(vocab_bytes, string.ascii_letters) | (vocab_bytes > 127),
        offsets,
        np.int32,
    )
    columns["words_without_letters"] = _mean_per_text(words, letter_counts == 0)
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    has_terminator = pc.is_in(
        last_chars, pa.array(list(SENTENCE_TERMINATORS), last_chars.type)
    )
    columns["finished_lines"] = _mean_per_text(
        lines, has_terminator.to_numpy(zero_copy_only=False)
    )
    return np.column_stack([columns[name] for name in STATISTIC_NAMES])


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))[data]


def _mean_per_text(words: Words, vocab_values: np.ndarray) -> np.ndarray:
    return group_sums(
        vocab_values[words.codes], sizes_to_offsets(words.per_text)
    ) / np.maximum(words.per_text, 1)


def _word_fraction_per_text(words: Words, text_ids: np.ndarray) -> np.ndarray:
    return np.bincount(text_ids, minlength=len(words.per_text)) / np.maximum(
        words.per_text, 1
    )


def _repeated(words: Words, ngram_size: int) -> np.ndarray:
    """Return the fraction of each text's words that start an n-gram seen earlier in the same text."""
    n_ngrams = max(len(words.codes) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(ngram_size):
        hashes = extend_hash(
            hashes, words.codes[shift : shift + n_ngrams].astype(np.uint64)
        )
    text_id_bits = len(words.per_text).bit_length()
    text_ids = words.owners[:n_ngrams]
    keys = text_ids.astype(np.uint64) << (64 - text_id_bits) | hashes >> text_id_bits
    keys = np.sort(keys[text_ids == words.owners[ngram_size - 1 :]])
    return _word_fraction_per_text(
        words, (keys[~run_start_mask(keys)] >> (64 - text_id_bits)).astype(np.int64)
    )
