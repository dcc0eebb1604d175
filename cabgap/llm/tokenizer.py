"""Byte-level BPE encoding inside tasks, one encoder per Python worker."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The public split pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256


def default_folder() -> str:
    """Folder of the vocabulary files, as the environment names it."""
    return os.environ["TOKENIZER_DIR"]


class Encoder:
    """Encodes with the fast rank-based library; texts its split pattern cannot
    handle (white-space runs of a million characters) go to the slower one, which
    reads the same vocabulary and gives the same ids."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: END_OF_TEXT_ID})
        self.path = os.path.join(folder, "byte_bpe_50k.json")

    def encode(self, text: str, control: bool = False) -> list[int]:
        """Ids of ``text``. With ``control`` an end-of-text string in it becomes the
        reserved id; otherwise it is ordinary text."""
        try:
            if control:
                return self.fast.encode(text, allowed_special="all")
            return self.fast.encode(text, disallowed_special=())
        except ValueError:
            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = not control
            return slow.encode(text, add_special_tokens=False).ids

    def encode_array(self, text: str) -> np.ndarray:
        """Ids of ``text`` as ordinary text, without a Python list in between."""
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(self.encode(text), np.uint32)

    def decode(self, ids: list[int]) -> str:
        return self.fast.decode_bytes(ids).decode("utf-8")


@cache
def encoder(folder: str) -> Encoder:
    return Encoder(folder)
