"""A byte-level BPE tokenizer file, encoded with the fast ``tiktoken`` library.

``byte_bpe_50k.json``-style files of the ``tokenizers`` library hold a
vocabulary, an ordered list of merges and special tokens. When the merges are
numbered in the order of their tokens' ids, as in all files made by the usual
training, the same ids come out of ``tiktoken`` at about four times the speed.
Special strings inside a text become their own id, as ``tokenizers`` does by
default.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

# The split pattern of byte-level pre-tokenizers, as both libraries state it.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def default_path() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as one visible letter: itself where it
    is printable, otherwise the next free letter from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE ``.json`` file; one copy per worker is kept."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, letters = spec["model"], _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    if any(model["vocab"][m.replace(" ", "")] != 256 + i for i, m in enumerate(merges)):
        raise ValueError(f"{path}: merges are not in the order of the ids")
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str):
    """The text's ids as a uint32 array, special strings as their own id."""
    return encoding.encode_to_numpy(text, allowed_special="all")
