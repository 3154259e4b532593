"""A BPE tokenizer loaded from a `tokenizers` file, with pre-tokenization of texts into words.

Merges never cross word boundaries, so a text can be encoded one word at a time. Two kinds of
tokenizer are known to allow that: word-level ones that lowercase text and drop whitespace, and
byte-level ones that attach a space to the following word.
"""

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from padron.llm.arrays import to_list_array, get_list_offsets
from padron.llm.words import category_mask, split_by_mask, utf8_bytes

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# The normalizers and pre-tokenizer pattern expected in a word-level tokenizer's config.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}

# Latin, Cyrillic and punctuation that never compose, and that all Unicode versions classify and
# lowercase identically. Texts with any other character are left for the tokenizer to lowercase.
SAFE_CHARACTER_RANGES = (
    r"\t-\r -~\xA1-\x{12F}\x{131}-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}"
)

# Unicode general categories: letters, marks, numbers, punctuation and symbols.
_VISIBLE_CATEGORIES = "LMNPS"
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?")'))
_WORD_CACHE_SIZE = 500_000
# A run of lowercase Latin or Cyrillic letters, which no supported tokenizer would change or split.
_NORMALIZED_WORD_PATTERN = re.compile("[a-zß-öø-ÿа-џ]+")

# In tokens, visible Latin-1 bytes map to themselves and the rest to code points from U+0100 up.
_UNICODE_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if not chr(byte).isprintable() or byte == 32),
        0x100,
    )
)
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}


class Tokenizer:
    """A tokenizer that is serialized with its config, so tasks don't need access to the file."""

    def __init__(self, path: str | None = None):
        """Load `path`, which defaults to `DEFAULT_TOKENIZER_FILE` under $TOKENIZER_DIR."""
        config_path = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(config_path.read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self.is_word_level = _is_word_level(config)
        if config["model"]["type"] != "BPE" or not (
            self.is_word_level or _is_byte_level(config)
        ):
            raise ValueError(
                f"{config_path} is neither a word-level nor a byte-level BPE tokenizer"
            )
        self._description = json.dumps(config)
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._unusual = "|".join(
            [
                f"[^{SAFE_CHARACTER_RANGES}]",
                *(f"(?i:{pattern})" for pattern in added_token_patterns),
            ]
        )
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._description)

    @property
    def separator(self) -> bytes:
        """The separator inserted between tokens when decoding."""
        return b" " if self.is_word_level else b""

    def pieces(self) -> pa.Table:
        """Return the vocabulary as a table of token `id` and `piece` bytes."""
        config = json.loads(self._description)
        to_bytes = str.encode if self.is_word_level else _token_to_bytes
        vocab = {
            token_id: to_bytes(piece)
            for piece, token_id in config["model"]["vocab"].items()
        }
        vocab |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return pa.table(
            {"id": pa.array(vocab, pa.int32()), "piece": list(vocab.values())}
        )

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into words, only where the tokenizer is guaranteed to split too."""
        if self.is_word_level:
            skip_lowercase = pc.match_substring_regex(texts, self._unusual)
            texts = pc.if_else(skip_lowercase, texts, pc.utf8_lower(texts))
        data, offsets = utf8_bytes(texts)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        if self.is_word_level:
            # Other letters may end in a mark once normalized, which would join the punctuation.
            is_letter = (data >= ord("a")) & (data <= ord("z"))
            ends_word = is_letter & np.roll(_IS_PUNCTUATION.take(data), -1)
            return split_by_mask(data, offsets, ~is_space, cuts=ends_word)
        ends_word = category_mask(data, _VISIBLE_CATEGORIES) & np.roll(is_space, -1)
        return split_by_mask(data, offsets, np.ones_like(is_space), cuts=ends_word)

    def encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each word, packed as 32-bit integers."""
        return pa.array(self._pack(_words_to_bytes(words)), pa.binary())

    def encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text to token ids within one task, caching recent words if word-level."""
        if not self.is_word_level:
            return concat_token_ids(self.encode_words(texts), np.arange(len(texts) + 1))
        words = self.split(texts)
        distinct = words.flatten().dictionary_encode()
        packed = pa.array(
            self._recall(_words_to_bytes(distinct.dictionary)), pa.binary()
        )
        return concat_token_ids(packed.take(distinct.indices), get_list_offsets(words))

    def _recall(self, words: np.ndarray) -> np.ndarray:
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._remembered.clear()
        packed = np.fromiter(map(self._remembered.get, words), object, len(words))
        is_cache_miss = np.equal(packed, None)
        packed[is_cache_miss] = np.fromiter(self._pack(words[is_cache_miss]), object)
        self._remembered.update(zip(words[is_cache_miss], packed[is_cache_miss]))
        return packed

    def _pack(self, words) -> list[bytes]:
        """Encode each UTF-8 word and pack its token ids as native integers."""
        backend = self._library
        model = self._library.model

        def encode_word(word: bytes) -> list[int]:
            text = word.decode()
            if not _NORMALIZED_WORD_PATTERN.fullmatch(text):
                return backend.encode(text, add_special_tokens=False).ids
            byte_level_text = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            return [token.id for token in model.tokenize(byte_level_text)]

        return [array("i", encode_word(word)).tobytes() for word in words]


def concat_token_ids(packed: pa.BinaryArray, text_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate packed per-word token ids by text, given each text's offset into the words."""
    data, word_offsets = utf8_bytes(packed)
    ids = data.view(np.int32)
    return to_list_array(ids, word_offsets[text_offsets] // ids.itemsize)


def _is_word_level(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and pre_tokenizers[0].get("pattern") == _WORD_LEVEL_PATTERN
        and config["decoder"] is None
        and _adds_only_special_tokens(config)
    )


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and _adds_only_special_tokens(config)
    )


def _adds_only_special_tokens(config: dict) -> bool:
    """Check that all added tokens look like <|this|>, so word splitting never breaks one."""
    return all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )


def _token_to_bytes(piece: str) -> bytes:
    return piece.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _words_to_bytes(words: pa.StringArray) -> np.ndarray:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)
