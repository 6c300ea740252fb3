"""Encode text as token ids using a ``tokenizers`` file, loaded once on the driver and broadcast to the executors."""

import json
import os
import re
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenizer regex without its whitespace lookahead, which `_encode_bytes` emulates.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# The characters with Unicode's White_Space property.
_WHITESPACE_CLASS = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WHITESPACE_RUN_PATTERN = re.compile(f"{_WHITESPACE_CLASS}{_WHITESPACE_CLASS}+")
_LONG_WORD_CHARS = 1024


class TextEncoder:
    """Tokenize text on executors, matching the output of ``tokenizers`` with ``add_special_tokens=False``.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. If the file defines a plain
    byte-level BPE, ordinary texts use a tiktoken fast path, which produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._general = spark.sparkContext.broadcast(tokenizer)
        self._byte_level = spark.sparkContext.broadcast(_to_tiktoken_encoding(config))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text as a uint32 array."""
        if (
            self._byte_level.value is None
            or _has_long_word(text)
            or any(token in text for token in self._added_tokens)
        ):
            return np.array(
                self._general.value.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
        return self._encode_bytes(text)

    def _encode_bytes(self, text: str) -> np.ndarray:
        """Encode with tiktoken, splitting whitespace runs so that their last character attaches to the next word."""
        offsets = [
            0,
            *(
                run.end() - 1
                for run in _WHITESPACE_RUN_PATTERN.finditer(text)
                if run.end() < len(text)
            ),
            len(text),
        ]
        encode = self._byte_level.value.encode_to_numpy
        return np.concatenate(
            [
                encode(text[start:end], disallowed_special=())
                for start, end in zip(offsets, offsets[1:])
            ]
        )


def _has_long_word(text: str) -> bool:
    """Check for a long span without spaces, since tiktoken's runtime is quadratic in word length."""
    return any(
        text.find(" ", end - _LONG_WORD_CHARS, end) < 0
        for end in range(_LONG_WORD_CHARS, len(text), _LONG_WORD_CHARS)
    )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to a tiktoken encoding; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return None
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        any(unsupported_options)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    # The vocabulary encodes printable bytes as themselves and the rest as consecutive code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(zip(printable, printable)) | dict(
        enumerate(sorted(set(range(256)) - set(printable)), 0x100)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    token_ids = {
        token: model["vocab"].get(token)
        for token in [*map(chr, codepoint_to_byte), *merged_tokens]
    }
    if None in token_ids.values() or any(
        token_ids[prev] >= token_ids[curr]
        for prev, curr in zip(merged_tokens, merged_tokens[1:])
    ):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in token_ids.items()
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
