"""Token ids of a byte-level BPE tokenizer, quickly and for any text.

A tokenizer's ``.json`` file is all that is needed. Most texts are encoded by tiktoken, several
times as fast as the tokenizers library and with the same ids; texts on which it could fail, because
of very long runs of white space, and texts that hold a special token go to the tokenizers library.
"""

from __future__ import annotations

import functools
import json
import re

import tiktoken
import tokenizers

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 4096
_long_space = re.compile(rf"\s{{{LONG_SPACE}}}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: printable bytes stand for themselves,
    the others for the characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """``special=False`` reads the strings of special tokens in a text as ordinary text."""

    def __init__(self, file: str, special: bool):
        with open(file, encoding="utf-8") as f:
            content = json.load(f)
        self.special = [t["content"] for t in content["added_tokens"]] if special else []
        letters, added = byte_letters(), {t["content"] for t in content["added_tokens"]}
        self.token_bytes = {i: t.encode() if t in added else bytes(map(letters.__getitem__, t))
                            for t, i in content["model"]["vocab"].items()}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            b: i for i, b in self.token_bytes.items() if b.decode(errors="replace") not in added})
        self._exact = tokenizers.Tokenizer.from_file(file)
        self._exact.encode_special_tokens = not special

    def encode(self, text: str) -> list[int]:
        """The text's ids, without a start or end token."""
        if len(text) >= LONG_SPACE and _long_space.search(text) or any(s in text for s in self.special):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


@functools.lru_cache(maxsize=2)
def byte_bpe(file: str, special: bool = True) -> ByteBpe:
    """The tokenizer of a ``.json`` file, loaded once per process."""
    return ByteBpe(file, special)
