"""Byte-level BPE vocabularies: ids of a text, and the bytes that each id stands for."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How texts are split before merging: contractions, words, numbers and signs with one leading
#: space, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for letters from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary from the JSON file of the ``tokenizers`` library.

    ``tiktoken`` encodes with it several times faster. It merges in order of ids, so the file's
    merges must have ids in their order; otherwise a ValueError says so. Texts that ``tiktoken``
    refuses, such as millions of spaces in a row, go to the slower library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")]
                  for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        letters = _byte_of_letter()
        self.tokens = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in vocabulary.items():
            self.tokens[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, i in special.items():
            self.tokens[i] = token.encode()
        self.lengths = np.array([len(t) for t in self.tokens])
        ranks = {t: i for i, t in enumerate(self.tokens) if t and i not in set(special.values())}
        self._fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._slow = Tokenizer.from_file(path)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of ``text``; strings of special tokens in it become those tokens only if ``special``."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            self._slow.encode_special_tokens = not special
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def load_byte_bpe(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per process."""
    return ByteBpe(path)
