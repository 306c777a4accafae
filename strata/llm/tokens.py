"""Token ids of whole texts by a public byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

# The split pattern that byte-level BPE vocabularies of this family were trained with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read where the job starts and sent to the tasks (1.5 MB for 50,000 tokens)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files spell bytes as printable characters: the others, in order, as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes texts to ids; the strings of special tokens in a text become those tokens."""

    def __init__(self, definition: str):
        self.definition, self.patient = definition, None
        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The split pattern's engine gives up on runs of nearly a million spaces.  This one is slower, but doesn't.
            # It is loaded only then, as every task would pay for it in memory.
            from tokenizers import Tokenizer

            self.patient = self.patient or Tokenizer.from_str(self.definition)
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)
