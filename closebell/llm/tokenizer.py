"""Byte-level BPE tokenizer loading, and splitting of text into words that can be encoded independently."""

from __future__ import annotations

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from closebell.llm.arrays import from_bytes, to_bytes_and_offsets
from closebell.llm.words import Words

DEFAULT_FILE = "byte_bpe_50k.json"

_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}

_OTHER, _SPACE, _CONTROL, _LETTER, _STOP = range(5)
_CHAR_CLASSES = (
    dict.fromkeys(map(chr, range(32)), _CONTROL)
    | dict.fromkeys(" \t\n\r", _SPACE)
    | dict.fromkeys(string.ascii_letters + string.digits, _LETTER)
    | dict.fromkeys(".,;:!?", _STOP)
)
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(code), _OTHER) for code in range(256))
# The last two UTF-8 bytes of each non-ASCII character that any Unicode version treats as whitespace.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in [
        *filter(str.isspace, map(chr, range(0x80, 0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled.

    Defaults to ``DEFAULT_FILE`` in ``TOKENIZER_DIR``. Only the driver reads the file; executors receive the
    serialised tokenizer. Raises ``ValueError`` if a word's encoding could depend on the surrounding words.
    """
    config_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    added_words = split_for_encoding(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    if (
        any(
            pre_tokenizer.get(name) != value
            for name, value in _BYTE_LEVEL_PRE_TOKENIZER.items()
        )
        or config["normalizer"]
        or config["model"].get("dropout")
        or len(added_words.codes) != len(added_tokens)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be applied word by word"
        )
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_for_encoding(texts: pa.Array) -> Words:
    """Split texts into words whose concatenated encodings equal the encoding of the full text.

    Each word keeps its leading whitespace. Splits occur where whitespace begins, and between an ASCII
    letter or digit and one of ``.,;:!?``. No token crosses these boundaries, and the tokenizer handles
    any further splitting within a word.
    """
    data, offsets = to_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_values = np.frombuffer(data, np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE) & (
        before != _CONTROL
    ) | (after == _STOP) & (before == _LETTER)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (byte_values > 127)) + 1
    suffixes = (
        byte_values[after_multibyte - 2].astype(np.int32) << 8
        | byte_values[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        from_bytes(data, word_offsets, pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


def encode_word(tokenizer: Tokenizer, word: str) -> list[int]:
    """Return the token ids for one word. Special tokens in the word are recognised, but none are added."""
    return tokenizer.encode(word, add_special_tokens=False).ids


def build_piece_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with an extra empty entry at the end for unknown ids."""
    # The vocabulary maps printable Latin-1 bytes to themselves, and all other bytes to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(code): code for code in printable} | {
        chr(code_point): code for code_point, code in enumerate(non_printable, 256)
    }
    vocabulary = tokenizer.get_vocab()
    pieces = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        is_byte_encoded = all(char in char_to_byte for char in token)
        pieces[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(pieces, pa.binary())
