"""Executor-side encoding of text into token ids using a `tokenizers` JSON file."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern, applied before BPE merges. Possessive quantifiers give the same splits faster.
_BYTE_LEVEL_PATTERN = (
    r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
)
# No pre-token spans a transition from non-whitespace to whitespace, so text can safely be split there.
_PIECE_END = re.compile(r"(?<=\S)[ \n]")
_SEGMENT_CHARS = 2**16


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a tokenizer file (a few MB). Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Encode text to the same ids as `tokenizers`, without adding special tokens, truncating or padding.

    Plain byte-level BPE vocabularies use `tiktoken`, which produces identical ids several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._byte_level = _build_byte_level_encoding(config)

    def encode(self, text: str | None) -> np.ndarray:
        """Return the token ids as a uint32 array, which is empty for null text."""
        if not text:
            return np.zeros(0, np.uint32)
        if self._byte_level is None:
            return self._encode_generally(text)
        return np.concatenate(
            [self._encode_segment(segment) for segment in _split_segments(text)]
        )

    def _encode_segment(self, segment: str) -> np.ndarray:
        # tiktoken doesn't handle added tokens, and a run of a million spaces would overflow its regex engine's stack.
        if len(segment) > 4 * _SEGMENT_CHARS or any(
            token in segment for token in self._added_tokens
        ):
            return self._encode_generally(segment)
        return np.array(self._byte_level.encode_ordinary(segment), np.uint32)

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while boundary := _PIECE_END.search(text, start + _SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_byte_level_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build a tiktoken encoding for a plain byte-level BPE vocabulary with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    # An added token that contains or strips whitespace could span a segment boundary.
    unsupported += [
        token["rstrip"] or _PIECE_END.search(token["content"])
        for token in config["added_tokens"]
    ]
    if (model.get("type", "BPE"), pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or any(unsupported):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest, in order, to code points from 256 up.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    alphabet = map(chr, [*printable, *codepoint_to_byte])
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = {token: model["vocab"].get(token) for token in (*alphabet, *merged)}
    if None in ids.values() or any(
        ids[prev] >= ids[curr] for prev, curr in zip(merged, merged[1:])
    ):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in ids.items()
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
