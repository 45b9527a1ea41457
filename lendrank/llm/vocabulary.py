"""Byte-level BPE vocabularies, and pre-tokenization of text into words that are encoded independently."""

import base64
import hashlib
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from lendrank.errors import ModelError, SettingsError
from lendrank.llm.words import TokenizedBatch, running_total

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k"

# The pre-tokenization regex that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHARACTER_CLASSES = (r"\s", r"\p{L}", r"\p{N}")
_WHITE_SPACE_CLASS = 1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ranks. A rank is both the token id and its merge priority (lowest merges first)."""

    version: str
    ranks: dict[bytes, int] = field(repr=False)

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ModelError(
                f"Vocabulary {self.version} lacks a token for some single bytes."
            )
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ModelError(
                f"Vocabulary {self.version} gives the same rank to several tokens."
            )


def load_vocabulary(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> Vocabulary:
    """Load `<name>.tiktoken` from `directory` (default: TOKENIZER_DIR) on the machine that submits the job.

    The version includes a hash of the file, so counts from a modified file are never mixed with earlier ones.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise SettingsError(
            f"Give the folder that holds {name}.tiktoken, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    content = Path(directory, f"{name}.tiktoken").read_bytes()
    entries = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return Vocabulary(f"{name}@{hashlib.sha256(content).hexdigest()[:8]}", ranks)


def split_by_pattern(texts: pa.Array) -> TokenizedBatch:
    """Split each text into its `SPLIT_PATTERN` matches, vectorized over the batch using character classes."""
    data, byte_offsets = to_utf8_buffer(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    is_match_start = np.zeros_like(is_char_start)
    is_match_start[is_char_start] = _match_start_mask(
        code_points, running_total(pc.utf8_length(texts).to_numpy())
    )
    boundaries = np.flatnonzero(is_match_start)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return TokenizedBatch(
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy(),
        np.searchsorted(boundaries, byte_offsets),
    )


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings, and their offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _match_start_mask(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a match, with an extra entry for the end of the last text."""
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True
    char_classes = _classes(code_points)
    is_match_start = is_text_start.copy()
    is_match_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run: a space prefixes the next match, anything else is its own match.
    is_whitespace = char_classes == _WHITE_SPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_match_start[last_whitespace] = True
    is_match_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero(is_match_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for distance, letter in enumerate(suffix, 1):
            candidates = candidates[~is_text_start[candidates + distance]]
            candidates = candidates[code_points[candidates + distance] == ord(letter)]
        is_match_start[candidates + 1], is_match_start[candidates + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_match_start


def _classes(code_points: np.ndarray) -> np.ndarray:
    """Return each character's 1-based index in `_CHARACTER_CLASSES`, or 0 if no class matches.

    Regex engines disagree on recently added Unicode letters, so this uses tiktoken's, which the rank files are used
    with. With a vocabulary of single bytes, encoding returns only the characters that match the pattern.
    """
    unique_code_points = np.union1d(np.arange(128), code_points[code_points >= 128])
    alphabet = "".join(map(chr, unique_code_points))
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    for class_id, pattern in enumerate(_CHARACTER_CLASSES, 1):
        matcher = tiktoken.Encoding(
            pattern,
            pat_str=pattern,
            mergeable_ranks=single_byte_ranks,
            special_tokens={},
        )
        class_lookup[
            list(map(ord, bytes(matcher.encode_ordinary(alphabet)).decode()))
        ] = class_id
    return class_lookup[code_points]
