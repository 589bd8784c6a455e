"""Encode text as token ids using a ``tokenizers`` definition file."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken is quadratic in word length and can overflow its stack on long runs of whitespace.
LONG_TEXT_THRESHOLD = 20_000
LONG_RUN_PATTERN = re.compile(r"(?<!\S)\S{2000}|(?<!\s)\s{2000}")


class Encoder:
    """Encodes text to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses tiktoken, which produces identical ids several times faster. The
    definition file is read at construction time, so executors do not need access to it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranked = _to_tiktoken_encoding(json.loads(self._definition))
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def __call__(self, text: str) -> np.ndarray:
        if self._ranked and not (
            len(text) > LONG_TEXT_THRESHOLD and LONG_RUN_PATTERN.search(text)
        ):
            return self._ranked.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_bpe(definition):
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable_bytes, start=0x100))
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether this is byte-level BPE with no extra options and token ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in definition["added_tokens"]
        ),
    ]
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )
