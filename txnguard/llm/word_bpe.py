"""BPE ids of whole texts for vocabularies of words, and texts from ids.

A word's symbols form a doubly linked list. All neighbours that may merge wait in a priority
queue under the rank of their merge; entries whose symbols have changed since are skipped.
Normalising and splitting into words follow the tokenizer file and are left to its library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from txnguard.llm.arrowbatches import text_slices
from txnguard.llm.tokens import read_tokenizer

_UNSUPPORTED = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")  # a word of Latin letters and the marks after it

#: The characters that stand for bytes in a vocabulary: themselves if printable in Latin-1, else from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {byte: 256 + at for at, byte in enumerate(sorted(set(range(256)).difference(_PRINTED)))}


class _Memo(dict):
    """Remembers what ``learn`` gives for a key that is looked up."""

    def __init__(self, learn):
        super().__init__()
        self._learn = learn

    def __missing__(self, key):
        self[key] = found = self._learn(key)
        return found


class WordBpe:
    """Encodes and decodes with the BPE vocabulary in the content of a tokenizer JSON file.

    The file's splitting must drop white space, so that a text's ids are those of its pieces
    between white space, joined, and it must lower-case letters, part them from marks and
    write bytes as characters. The ids of about twice ``remembered`` pieces are held at most.
    """

    def __init__(self, tokenizer: str, remembered: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        settings = json.loads(tokenizer)
        model, added = settings["model"], settings["added_tokens"]
        if model["type"] != "BPE" or any(model.get(name) for name in _UNSUPPORTED) or settings["decoder"] or any(
                token[name] for token in added for name in ("single_word", "lstrip", "rstrip", "normalized")) or any(
                _PLAIN.fullmatch(token["content"]) for token in added):
            raise ValueError("the tokenizer file has settings that are not supported here")
        library = Tokenizer.from_str(tokenizer)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if [word for word, _ in self._split(self._normalize("É \n b.,"))] != ["Ã©", "b", ".,"]:
            raise ValueError("the tokenizer file does not lower-case, drop white space and part marks from letters")
        self._end = model.get("end_of_word_suffix") or ""
        self._id = model["vocab"] | {token["content"]: token["id"] for token in added}
        self.words = [""] * (max(self._id.values()) + 1)
        for word, number in self._id.items():
            self.words[number] = word
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self._merges = [(self._id[a], self._id[b], self._id[a + b]) for a, b in pairs]
        self._rank = {(a, b): rank for rank, (a, b, _) in enumerate(self._merges)}
        self._special = {token["content"] for token in added}
        special = "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        self._cut = re.compile(f"({special})").split if special else lambda piece: [piece]
        self._pieces = re.compile(r"[^ \t\n\r]+").findall
        self._known, self._earlier = _Memo(self._learn), {}
        self._remembered = remembered

    def merged(self, word: str) -> list[int]:
        """The ids of one word: the lowest-ranked merge first, the leftmost of equal ones."""
        ids, size = [*map(self._id.__getitem__, word[:-1]), self._id[word[-1] + self._end]], len(word)
        before, after = [*range(-1, size - 1)], [*range(1, size), -1]
        merges, rank_of = self._merges, self._rank.get
        # An entry is rank * size + place: ordered by rank, then place.
        queue = [rank * size + at for at, pair in enumerate(zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), size)
            left, right, new = merges[rank]
            gone = after[at]
            if ids[at] != left or gone < 0 or ids[gone] != right:
                continue  # one of the two has merged with another symbol since
            ids[at], ids[gone] = new, -1
            after[at] = following = after[gone]
            if following >= 0:
                before[following] = at
                if (rank := rank_of((new, ids[following]))) is not None:
                    heappush(queue, rank * size + at)
            if (earlier := before[at]) >= 0 and (rank := rank_of((ids[earlier], new))) is not None:
                heappush(queue, rank * size + earlier)
        return [x for x in ids if x >= 0]

    def _learn(self, piece: str) -> bytes:
        """The ids of a piece not met lately: those of its words, or of a word and the marks after it."""
        if piece in self._earlier:
            return self._earlier[piece]
        if plain := _PLAIN.fullmatch(piece):
            if plain[2]:
                return self._known[plain[1]] + self._known[plain[2]]
            small = piece.lower()
            if small != piece:
                return self._known[small]
            return array("i", self.merged(small.encode().decode("latin-1").translate(_BYTES))).tobytes()
        ids = array("i")
        for part in self._cut(piece):
            if part in self._special:
                ids.append(self._id[part])
            elif part:
                for word, _ in self._split(self._normalize(part)):
                    ids.extend(self.merged(word))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as 32-bit integers; null has none."""
        if len(self._known) > self._remembered:
            self._known, self._earlier = _Memo(self._learn), self._known
        return b"".join(map(self._known.__getitem__, self._pieces(text or "")))

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings of the ids, joined by spaces, as files without a decoder want it."""
        return " ".join(map(self.words.__getitem__, ids))


@lru_cache(maxsize=1)
def _shared(tokenizer: str) -> WordBpe:
    """One encoder for all tasks of a Python worker."""
    return WordBpe(tokenizer)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids``: the BPE ids of every whole text, in the order of the text.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null or empty text, or
    one of white space alone, has an empty list. Repeated rows are encoded as often as they
    occur; an empty table gives no rows. Strings of special tokens give the special ids.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(tokenizer)
        for batch in text_slices(batches, "text"):
            found = [bpe.encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)],
                                             names=["doc_id", "token_ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids, text`` for rows of :func:`encode_texts`; null or no ids give an empty text.

    The text consists of the vocabulary's strings, special tokens included. An id outside the
    vocabulary fails the job.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [bpe.decode(ids or ()) for ids in rows.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, text string")
