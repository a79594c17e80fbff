"""Token ids of texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

# How this family of tokenizers splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_loaded: dict[str, tiktoken.Encoding] = {}


def _bytes_of_letters() -> dict[str, int]:
    """Tokenizer files write each byte as a printable letter: itself, or the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a JSON file, loaded once per process.

    Merges rank by the ids of what they make, which is checked here, so ids are
    the same as those of the library that wrote the file, several times faster.
    """
    if path not in _loaded:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = _bytes_of_letters()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        made = [model["vocab"]["".join(pair)] for pair in pairs]
        if model["type"] != "BPE" or any(a >= b for a, b in zip(made, made[1:], strict=False)):
            raise ValueError(f"{path} is not a byte-level BPE file with merges in the order of their ids")
        known = {*made} | {model["vocab"][c] for c in letters}
        ranks = {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if i in known}
        _loaded[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _loaded[path]


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids as unsigned 32-bit numbers; names of special tokens are ordinary text."""
    return encoding.encode_to_numpy(text, disallowed_special=())
