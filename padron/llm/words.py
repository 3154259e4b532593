"""Vectorized tokenization and shingling that avoids creating a Python object per word."""

import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from padron.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_list_offsets,
    owners,
    places,
)

# Unicode general categories: letters (L), marks (M) and numbers (N).
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

# Scripts written without spaces between words, and a regex matching their characters.
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
UNSPACED_SCRIPT_PATTERN = "|".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS)

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(
    texts: pa.StringArray, categories: str = LETTERS_AND_DIGITS
) -> pa.ListArray:
    """Tokenize each text into lowercase runs of characters in the given Unicode categories."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    return split_by_mask(data, offsets, category_mask(data, categories))


def category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to characters in the given categories."""
    mask = _in_categories(np.arange(256), categories).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    mask[non_ascii] = np.repeat(_in_categories(code_points, categories), byte_widths)
    return mask


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets delimiting each text."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_mask(
    data: np.ndarray,
    text_offsets: np.ndarray,
    mask: np.ndarray,
    cuts: np.ndarray | bool = False,
) -> pa.ListArray:
    """Split each text into runs of bytes selected by `mask`. `cuts` marks bytes that end a run."""
    is_start = mask.copy()
    is_start[1:] &= (~mask | cuts)[:-1]
    text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
    is_start[text_starts] = mask[text_starts]
    word_bytes = data[mask]
    offsets = np.append(np.flatnonzero(is_start[mask]), len(word_bytes)).astype(
        np.int32
    )
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(word_bytes)
    )
    return to_list_array(words, np.searchsorted(np.flatnonzero(is_start), text_offsets))


def word_codes(texts: pa.StringArray) -> pa.ListArray:
    """Tokenize each text and return a 32-bit hash per word.

    A standalone symbol between spaces, as in a table, counts as a word. So does each character of
    a script written without spaces, where a whole clause would otherwise become one word.
    """
    if pc.any(
        pc.match_substring_regex(_extract_non_ascii(texts), UNSPACED_SCRIPT_PATTERN)
    ).as_py():
        texts = pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    data, offsets = utf8_bytes(
        pc.utf8_lower(pc.binary_join_element_wise("", texts, "", " "))
    )
    is_space = data <= ord(" ")
    is_standalone = ~is_space & np.roll(is_space, 1) & np.roll(is_space, -1)
    words = split_by_mask(
        data, offsets, category_mask(data, LETTERS_AND_DIGITS) | is_standalone
    )
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(zlib.crc32, vocabulary), np.uint32).view(np.int32)
    return to_list_array(
        word_hashes.take(encoded.indices.to_numpy()), get_list_offsets(words)
    )


def hash_shingles(
    word_hashes: pa.ListArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all `size`-word shingles in text order, and per-text offsets.

    A text with fewer than `size` words produces one shingle; a text with no words produces none.
    """
    word_offsets = get_list_offsets(word_hashes)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that a short text's shingle cannot include words from the next text.
    padded = np.zeros(word_offsets[-1] + size * (len(word_hashes) + 1), np.uint64)
    positions = np.arange(word_offsets[-1]) + size * owners(word_offsets)
    padded[positions] = mix64(
        word_hashes.flatten().to_numpy().astype(np.uint64) + GOLDEN_GAMMA
    )
    hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    offsets = lengths_to_offsets(np.maximum(n_words - size + 1, n_words > 0))
    text_starts = word_offsets[:-1] + size * np.arange(len(word_hashes))
    return (
        mix64(hashes[np.repeat(text_starts, np.diff(offsets)) + places(offsets)]),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _extract_non_ascii(texts: pa.StringArray) -> pa.StringArray:
    data, _ = utf8_bytes(texts)
    return pa.array([data[data >= 0x80].tobytes()], pa.string())


def _in_categories(code_points: np.ndarray, categories: str) -> np.ndarray:
    lookup = np.bincount(code_points) > 0
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [
        unicodedata.category(chr(point))[0] in categories for point in distinct
    ]
    return lookup[code_points]
