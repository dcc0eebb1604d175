"""Both ways to encode give the ids of the vocabulary, also for texts that strain the split pattern."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from cabgap.llm.tokenizer import default_folder, encoder


@pytest.mark.parametrize("text", ["", "Two words", "a<|endoftext|>b", "é😀 \n\t x", " " * 1_200_000 + "y"])
def test_ids(text):
    code, plain = encoder(default_folder()), Tokenizer.from_file(f"{default_folder()}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    want = plain.encode(text, add_special_tokens=False).ids
    assert code.encode(text) == want and code.encode_array(text).tolist() == want
