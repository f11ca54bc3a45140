"""Token ids of a lower-casing word-level BPE vocabulary, encoded once per distinct word.

Such a vocabulary drops white space, so a text's ids are the ids of its words one
after the other. Words repeat: a bounded cache turns most of the work into lookups.
Latin words that are new are encoded through the same merges held as byte ranks;
everything else goes to the ``tokenizers`` library itself, which defines the result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+|\n")
#: Characters on which Python's and the library's classes and lower case agree, without the end mark.
_PLAIN = re.compile(r"[\x21-\x7EÀ-ÖØ-öø-įĲ-ňŊ-ž]*")
_END = "\0"
#: What a remembered word takes besides its letters and ids.
_WORD_BYTES = 180


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def _ranks(model: dict) -> dict[bytes, int] | None:
    """The vocabulary as byte ranks with an end mark, or None if its ids are not in merge order."""
    letters, suffix = _byte_letters(), model.get("end_of_word_suffix") or ""
    if not suffix or model.get("ignore_merges") or len(model["vocab"]) < 512:
        return None
    vocab, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [vocab["".join(m)] for m in merges]
    if ids != sorted(ids) or min(ids, default=512) < 512:
        return None
    ranks = {}
    for token, rank in vocab.items():
        body = token.removesuffix(suffix)
        if all(c in letters for c in body):
            ranks[bytes(letters[c] for c in body) + (_END.encode() if body != token else b"")] = rank
    singles = [bytes([b]) for b in range(256)]
    return ranks if all(b in ranks for b in singles) and all(ranks.get(b + b"\0", 999) < 512 for b in singles) else None


class WordTokenizer:
    """``vocabulary``: the text of a ``tokenizers`` JSON file. ``memory``: about how many bytes of words to remember."""

    def __init__(self, vocabulary: str, memory: int = 100_000_000):
        self._library = Tokenizer.from_str(vocabulary)
        self._library.encode_special_tokens = True
        ranks = _ranks(json.loads(vocabulary)["model"])
        self._fast = ranks and tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._gap = ranks and ranks[b"\n\0"]  # a line break is no part of a word, so this id marks where words end
        self._memory, self._held, self._known = memory, 0, {}

    def forget(self) -> None:
        """Drop all remembered words."""
        self._known, self._held = {}, 0

    def _learn(self, words: Iterable[str]) -> None:
        plain, other = [], []
        for word in words:
            (plain if self._fast and _PLAIN.fullmatch(word) else other).append(word)
        if plain:
            pieces = _PIECES.findall("\n".join([*plain, ""]).lower())
            ids = np.array(self._fast.encode_ordinary(_END.join([*pieces, ""])), "<u4")
            ends, ids = np.flatnonzero(ids == self._gap), ids.tobytes()
            starts = [0, *(4 * ends + 4).tolist()]
            self._known.update((w, ids[a:b]) for w, a, b in zip(plain, starts, (4 * ends).tolist(), strict=False))
        for word, found in zip(other, self._library.encode_batch(other, add_special_tokens=False), strict=True):
            self._known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self._held > self._memory:
            self.forget()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        found = [list(map(self._known.get, words)) for words in split]
        new = {w for words, ids in zip(split, found, strict=True) if None in ids
               for w, known in zip(words, ids, strict=True) if known is None}
        if new:
            self._learn(new)
            self._held += sum(_WORD_BYTES + len(w) + len(self._known[w]) for w in new)
            found = [ids if None not in ids else map(self._known.__getitem__, words)
                     for words, ids in zip(split, found, strict=True)]
        return [b"".join(ids) for ids in found]
