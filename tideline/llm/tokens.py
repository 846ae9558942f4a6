"""Compute token counts and IDs using a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the vocabulary was trained with.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RUN_LENGTH = 10_000


class Tokenizer:
    """A BPE tokenizer loaded from a ranks file, by default in the ``TOKENIZER_DIR`` directory.

    The file is needed only on the driver. Texts are split before each space adjacent to a visible
    ASCII character. No token crosses these boundaries, so each distinct word is encoded once. Runs
    of over ``MAX_RUN_LENGTH`` characters without such a space are encoded in chunks of that length.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(
            path.stem,
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, including the end-of-text token."""
        words, word_indices, text_offsets = _split_at_spaces(texts)
        token_counts = np.fromiter(
            map(len, map(self._ids, words)), np.int64, len(words)
        )
        return (
            np.diff(np.append(0, np.cumsum(token_counts[word_indices]))[text_offsets])
            + 1
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, including the end-of-text token."""
        words, word_indices, text_offsets = _split_at_spaces(texts)
        ids = pa.array(list(map(self._ids, words)), pa.list_(pa.int32())).take(
            word_indices
        )
        ids_by_text = np.split(
            ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
        )
        return [
            np.append(token_ids, np.int32(self.end_of_text))
            for token_ids in ids_by_text
        ]

    def _ids(self, word: str) -> list[int]:
        if len(word) <= MAX_RUN_LENGTH:
            return self.encoding.encode_ordinary(word)
        chunks = (
            word[start : start + MAX_RUN_LENGTH]
            for start in range(0, len(word), MAX_RUN_LENGTH)
        )
        return [token for chunk in chunks for token in self._ids(chunk)]


def _split_at_spaces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's dictionary index and each text's word offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets - offsets[0]] = True
    bounds = np.flatnonzero(is_boundary) + offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), data_buffer
    )
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        np.searchsorted(bounds, offsets),
    )
