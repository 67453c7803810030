"""Token ids of a byte-level BPE tokenizer file, by a faster route with the same result."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np

# How this family of tokenizers splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: visible ones as themselves, others from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Whole texts to ids; no tokens are added and nothing is cut off.

    With ``special`` the file's special strings inside a text become their own ids, otherwise they
    are ordinary text.
    """

    def __init__(self, path: str, special: bool = True) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, added.values())) if special and added else r"[^\s\S]")
        letters = _byte_of_letter()
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = token.encode() if i in added else bytes(letters[c] for c in token)
        ranks = {token: i for i, token in enumerate(self.token_bytes) if i not in added}
        self.merger = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text, as unsigned 32-bit numbers."""
        if not self.special.search(text):
            try:
                return self.merger.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # a run of white space too long for its pattern search
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@cache
def byte_level_tokenizer(path: str, special: bool = True) -> ByteLevelTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return ByteLevelTokenizer(path, special)
