"""Encode text as token ids using a Hugging Face ``tokenizers`` file.

That library encodes about 0.5 MB per second. For a plain byte-level BPE, ``tiktoken`` produces the
same ids twenty times as fast when loaded with the file's vocabulary.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, count
from pathlib import Path
from typing import Self

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization pattern without its lookahead, which would require a slow regex engine.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# The characters with the Unicode property White_Space.
WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_WHITESPACE_RUN = re.compile(f"[{WHITESPACE}][{WHITESPACE}]+")


def _split_at_whitespace_runs(text: str) -> Iterator[str]:
    """Emulate the omitted lookahead by splitting before the last character of each non-trailing whitespace run."""
    start = 0
    for match in _WHITESPACE_RUN.finditer(text):
        if match.end() < len(text):
            yield text[start : match.end() - 1]
            start = match.end() - 1
    yield text[start:]


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    # Byte-level vocabularies represent visible bytes as themselves and the rest as code points starting at U+0100.
    substitute_codes = count(256)
    char_to_byte = {
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(substitute_codes)
        ): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


class Encoder:
    """Encodes text as token ids, appending the end-of-document id but adding no other special tokens."""

    def __init__(self, definition: str, end_id: int = 0) -> None:
        self.definition, self.end_id = definition, end_id

    @classmethod
    def from_file(cls, path: str | Path, end_id: int = 0) -> Self:
        """Load a tokenizer file on the driver. Executors receive its contents, so they need no access to the path."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tuple[tiktoken.Encoding | None, list[str]]:
        """The ``tiktoken`` encoding (None if unsupported) and the added tokens, which it cannot handle."""
        definition = json.loads(self.definition)
        ranks = _extract_merge_ranks(definition)
        encoding = ranks and tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, [
            token["content"] for token in definition.get("added_tokens") or ()
        ]

    @cached_property
    def id_type(self) -> str:
        """The smallest NumPy dtype that fits every token id: ``<u2`` or ``<u4``."""
        definition = json.loads(self.definition)
        vocabulary = definition["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        added_ids = [token["id"] for token in definition.get("added_tokens") or ()]
        return "<u2" if max(*ids, *added_ids, self.end_id) < 1 << 16 else "<u4"

    def encode(self, text: str) -> np.ndarray:
        """Return a document's token ids as a little-endian uint32 array."""
        encoding, added_tokens = self._fast
        if encoding and not any(token in text for token in added_tokens):
            parts = map(encoding.encode_ordinary, _split_at_whitespace_runs(text))
        else:
            parts = [self._general.encode(text, add_special_tokens=False).ids]
        return np.fromiter(chain(*parts, [self.end_id]), "<u4")
