"""Byte-level BPE ids of whole texts, fast enough for large corpora."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Unicode white space as the byte-level tokenizers split on it.
_SPACE = "\t-\r \x85\xa0  -     　"
_SPACES = frozenset(re.findall(f"[{_SPACE}]", "".join(map(chr, range(0x3001)))))
_MARKS = ".,;:!?"
_TOGETHER = 1 << 16  # characters of the texts whose new pieces are encoded together


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers the ids of short pieces.

    Byte-level BPE never merges across the start of white space that follows other text, nor
    between a letter and a punctuation mark, so a text's ids are those of its pieces (white
    space and what follows up to the next white space), joined, and a piece that ends in marks
    is its word and the marks. Texts repeat most pieces, which makes this several times faster
    than encoding whole texts, with the same ids. As in the library, strings of special tokens
    give the special ids. ``tokenizer`` is the content of a tokenizer JSON file.

    New pieces that begin with white space are encoded together as one text, whose ids are told
    apart by the bytes that each stands for. That takes about half the time of one call for each.

    At most twice ``remembered`` pieces are held: once so many are new, those not met since the
    last such moment are forgotten.
    """

    def __init__(self, tokenizer: str, remembered: int = 400_000):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._pieces = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        self._remembered = remembered
        self.width = 2 if self._tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, at in vocabulary.items():
            self._bytes[at] = len(token)  # a character of a byte-level token stands for a byte
        for at, token in self._tokenizer.get_added_tokens_decoder().items():
            self._bytes[at] = len(token.content.encode())

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned integers of ``width`` bytes; null has none."""
        found = []
        for some in _groups(texts):
            if len(self._known) > self._remembered:
                self._known, self._earlier = {}, self._known
            pieces = [self._pieces(text) for text in some]
            self._learn(set().union(*pieces).difference(self._known))
            found += [b"".join(map(self._known.__getitem__, of)) for of in pieces]
        return found

    def _learn(self, pieces: set[str]) -> None:
        known, earlier, marked, new = self._known, self._earlier, [], set()
        for piece in pieces:
            if piece in earlier:
                known[piece] = earlier[piece]
                continue
            word = piece.rstrip(_MARKS)
            if len(word) < len(piece) and word and word[-1] < "\u0250" and word[-1].isalpha():
                marked.append((piece, word, piece[len(word):]))
                new.update(marked[-1][1:])
            else:
                new.add(piece)
        together, alone = [], []
        for piece in new:
            if piece not in known:
                (together if piece[0] in _SPACES and piece[-1] not in _SPACES else alone).append(piece)
        ids = self._encode_together(together)
        if ids is None:
            alone += together
        else:
            known.update(zip(together, ids))
        for piece, ids in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            known[piece] = self._packed(ids.ids).tobytes()
        for piece, word, marks in marked:
            known[piece] = known[word] + known[marks]

    def _packed(self, ids: list[int]) -> np.ndarray:
        return np.array(ids, "<u2" if self.width == 2 else "<u4")

    def _encode_together(self, pieces: list[str]) -> list[bytes] | None:
        """The ids of each piece, from one text of them all; none if ids and pieces do not end at the same bytes."""
        if not pieces:
            return []
        ids = self._packed(self._tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids)
        ends, wanted = np.cumsum(self._bytes[ids]), np.cumsum([len(piece.encode()) for piece in pieces])
        at = np.searchsorted(ends, wanted)
        if not len(ids) or ends[-1] != wanted[-1] or (ends[at] != wanted).any():
            return None
        data, cuts = ids.tobytes(), ((at + 1) * self.width).tolist()
        return [data[begin:end] for begin, end in zip([0, *cuts], cuts)]


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in groups of about ``_TOGETHER`` characters; null is an empty text."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= _TOGETHER:
            yield some
            some, size = [], 0
    if some:
        yield some


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share what it remembers.

    Spark already runs a task on every core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer JSON file, read where the job is started and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
