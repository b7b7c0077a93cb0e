"""Ids of texts encoded by pieces against those of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from txnguard.llm.tokens import TextEncoder, read_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_give_the_ids_of_whole_texts():
    """Made-up texts of marks, letters, digits and all kinds of white space; few pieces are remembered."""
    draw = random.Random(1)
    parts = [*" .,;:!?'\"-\n\t\xa0　abésZ9½ª中٣’“—_", "'s", "'ll", " .", "...", " word", " word,", "<|endoftext|>"]
    texts = [None, ""] + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(5000)]
    whole = Tokenizer.from_file(TOKENIZER)
    encoder = TextEncoder(read_tokenizer(TOKENIZER), remembered=500)
    for text, found in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(found, f"<u{encoder.width}").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_new_pieces_are_encoded_together():
    """Made-up words: as many calls of the tokenizer as pieces would take most of the time."""
    encoder, whole, seen = TextEncoder(read_tokenizer(TOKENIZER)), Tokenizer.from_file(TOKENIZER), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counted()
    text = "".join(f" wörd{i} <|endoftext|>\n{i}x," for i in range(300))
    assert np.frombuffer(encoder.encode([text])[0], "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(seen) < 10
