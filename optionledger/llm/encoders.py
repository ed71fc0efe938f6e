"""Token ids of a byte-level BPE vocabulary, encoding each distinct word once.

Byte-level BPE first cuts a text at fixed places and never merges across
them. A space followed by a character that is not white space is always such
a place, so the ids of a text are the ids of its space-led words in a row.
Words repeat, so a bounded memo answers most of them.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

# The cuts that byte-level BPE vocabularies of this family make before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Words a task keeps in memory; the memo starts afresh beyond them.
MEMO_WORDS = 800_000
# Longer words are encoded each time, so the memo's size in bytes is bounded too.
MEMO_WORD_CHARS = 64

_IRREGULAR_SPACE = re.compile(r" (?:\s|$)")


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one visible letter: itself, or 256 and up in turn."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    letters = {chr(b): b for b in visible}
    letters.update({chr(256 + i): b for i, b in enumerate(hidden)})
    return letters


class ByteBpeEncoder:
    """Encodes texts as the ``tokenizers`` library does with the same ``.json`` file.

    Special strings inside a text become their special ids, the library's
    default. No ids are added before or after a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") \
                or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in special}
        self._core = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._special = special
        self._at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._memo: dict[str, bytes] = {}  # ids of words that follow a space
        self._byte_lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, rank in ranks.items():
            self._byte_lengths[rank] = len(token)
        for token, rank in special.items():
            self._byte_lengths[rank] = len(token.encode())

    def _plain(self, text: str) -> bytes:
        return self._core.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def _ordinary(self, text: str) -> bytes:
        if _IRREGULAR_SPACE.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        ids = list(map(self._memo.get, rest))
        if None in ids:
            new = self._encode_words(list({word for word, known in zip(rest, ids) if known is None}))
            ids = [new[word] if known is None else known for word, known in zip(rest, ids)]
        return self._plain(first) + b"".join(ids)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode words that follow a space in one call, and remember the short ones."""
        ids = self._plain(" " + " ".join(words))
        stops = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts = (4 * (np.searchsorted(self.token_ends(ids), stops) + 1)).tolist()
        new = {word: ids[start:stop] for word, start, stop in zip(words, [0, *cuts], cuts)}
        if len(self._memo) + len(new) > MEMO_WORDS:
            self._memo.clear()
        self._memo.update((word, known) for word, known in new.items() if len(word) <= MEMO_WORD_CHARS)
        return new

    def encode_bytes(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        # A lone surrogate is no character; it counts as the replacement character.
        if not text.isascii():
            text = text.encode("utf-8", "replace").decode("utf-8")
        if self._at_special is None or not self._at_special.search(text):
            return self._ordinary(text)
        parts = self._at_special.split(text)
        return b"".join(np.uint32(self._special[p]).tobytes() if i % 2 else self._ordinary(p)
                        for i, p in enumerate(parts))

    def token_ends(self, ids: bytes) -> np.ndarray:
        """Byte offset in the text at which each token ends."""
        return np.cumsum(self._byte_lengths[np.frombuffer(ids, "<u4")])


_ENCODERS: dict[str, ByteBpeEncoder] = {}


def encoder(path: str) -> ByteBpeEncoder:
    """The encoder of ``path``, loaded once per Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ByteBpeEncoder(path)
    return _ENCODERS[path]
