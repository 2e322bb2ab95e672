"""Token ids of whole texts, the same as the ``tokenizers`` library gives.

The ids come from a byte-level BPE file of that library.  Words recur, so each
worker keeps the ids of those it has met, which is several times faster than
encoding every text anew.
"""

from __future__ import annotations

import json
import re
from array import array

from martlens.llm.byte_bpe import tokenizer

#: How byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 400_000
#: The pattern backtracks through runs of white space, and fails on those of about a million characters.
LONG_SPACE = re.compile(r"\s{10000}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE file: what each id stands for."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {x["content"] for x in described.get("added_tokens", ())}
    # The file writes printable bytes as themselves and numbers the others from 256.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in word): i for word, i in described["model"]["vocab"].items() if word not in special}


def read_added(path: str) -> dict[str, int]:
    """The file's added tokens, such as ``<|endoftext|>``, which stand for one id wherever a text holds them."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file).get("added_tokens", ())
    for token in added:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in added}


class Encoder(dict):
    """Maps a word, without the blank before it, to its packed ids."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        self.added = {token: array("I", [i]).tobytes() for token, i in added.items()}
        # Of added tokens that begin at the same place the longest counts.
        self.cut = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.packed(" " + word)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def packed(self, text: str) -> bytes:
        if len(text) >= 10_000 and LONG_SPACE.search(text):
            return array("I", tokenizer(self.ranks).encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        out, at = [], 0
        for token in self.cut.finditer(text) if self.cut else ():
            out += [self.plain(text[at : token.start()]), self.added[token[0]]]
            at = token.end()
        return b"".join([*out, self.plain(text[at:])]) if out else self.plain(text)

    def plain(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        first, *words = text.split(" ")
        if "" in words:  # blanks in a row belong together
            return self.packed(text)
        return self.packed(first) + b"".join(map(self.__getitem__, words))
