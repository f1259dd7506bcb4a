"""Token ids of whole texts, by a byte-level BPE vocabulary in a file."""

from __future__ import annotations

import array
import base64
import os
import re
from functools import cache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
VOCABULARY, SAME_VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: The vocabulary's special token, which its string in a text stands for, and its id.
MARK, MARK_ID = "<|endoftext|>", 50256
#: White space in one run that the fast encoder may be given; it gives up on some hundred thousand.
LONGEST_RUN = 10_000
#: Words whose ids a worker remembers.
REMEMBERED = 600_000
#: After so many new words, remembering goes on only if there were ``WORTH`` times as many words in all: a word
#: encoded alone takes several times as long as within its text.
TRIAL, WORTH = 100_000, 6


class Encoder(dict):
    """Little-endian unsigned 32-bit ids of texts; remembers the ids of words that follow a single space.

    No token reaches from a word into the white space behind it, so words can be
    encoded one by one unless white space comes in runs.  Where most words are new,
    texts are encoded whole, with the same ids.
    """

    def __init__(self, folder: str, remembered: int = REMEMBERED):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.whole = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.runs = re.compile(f"[{SPACE}][{SPACE}]|^[{SPACE}]|[{SPACE}]$")
        self.long_run = re.compile(f"[{SPACE}]{{{LONGEST_RUN}}}")
        self.folder, self.patient, self.remembered = folder, None, remembered
        self.recurring, self.new, self.words = True, 0, 0

    def __missing__(self, word: str) -> bytes:
        self.new += 1
        if self.new == TRIAL:
            self.recurring, self.new, self.words = self.words >= WORTH * TRIAL, 0, 0
        if len(self) >= self.remembered or not self.recurring:
            self.clear()
        self[word] = ids = self.plain(" " + word)
        return ids

    def plain(self, text: str) -> bytes:
        if len(text) >= LONGEST_RUN and self.long_run.search(text):
            return array.array("I", self.any_length(text)).tobytes()
        return array.array("I", self.whole(text)).tobytes()

    def any_length(self, text: str) -> list[int]:
        """The same ids from a slower encoder that takes white space of any length."""
        if self.patient is None:
            from tokenizers import Tokenizer
            self.patient = Tokenizer.from_file(os.path.join(self.folder, SAME_VOCABULARY))
            self.patient.encode_special_tokens = True
        return self.patient.encode(text, add_special_tokens=False).ids

    def ordinary(self, text: str | None) -> bytes:
        """The ids where special strings are text like any other."""
        if not text or not self.recurring or self.runs.search(text):
            return self.plain(text or "")
        first, *rest = text.split(" ")
        self.words += len(rest)
        return self.plain(first) + b"".join(map(self.__getitem__, rest))

    def after_space(self, text: str) -> bytes:
        """The ids of a space and the text, special strings being text like any other."""
        if not text or not self.recurring or self.runs.search(text):
            return self.plain(" " + text)
        words = text.split(" ")
        self.words += len(words)
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """The ids where the special token's string stands for that token."""
        if text and MARK in text:
            return MARK_ID.to_bytes(4, "little").join(map(self.ordinary, text.split(MARK)))
        return self.ordinary(text)


@cache
def encoder(folder: str, remembered: int = REMEMBERED) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(folder, remembered)
