"""Token ids of whole texts, each distinct word encoded once per Python worker.

The word-level tokenizers drop white space and never join characters across
it, so the ids of a text are the ids of its words, one after another.  Words
repeat a lot; a worker encodes each of them once and joins stored bytes, also
in its later tasks.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Characters that Python's split() takes for white space and the tokenizer doesn't.
ODD_SPACES = re.compile("[\x1c-\x1f]")
#: Words of ASCII and accented Latin letters, which have one form only and fold letter by letter.
LATIN = re.compile("[!-~À-ÖØ-öø-įı-ňŊ-ž]+")
#: How the tokenizer cuts such words, in lower case, before it looks up ids.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9]+")
#: Words, and characters in them, that a worker keeps; beyond it the store starts anew.
MOST_WORDS = 1_200_000
MOST_CHARACTERS = 16_000_000
#: Words encoded in one call.
CALL = 20_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, with the words that earlier tasks have met."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole, self.parts = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Parts come in lower case and cut, so that their model can skip both steps.
        self.parts.normalizer = normalizers.Sequence([])
        self.parts.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for model in (self.whole, self.parts):
            model.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def learn(self, words: list[str]) -> None:
        """Store the ids of new words."""
        plain = {w: PARTS.findall(w.lower()) for w in words if LATIN.fullmatch(w)}
        new = {part for parts in plain.values() for part in parts if part not in self.known}
        # A part is a word too: most words are their only part and done with it.
        self.known.update(encoded(self.parts, list(new)))
        self.known.update((w, b"".join(map(self.known.__getitem__, parts))) for w, parts in plain.items() if w not in new)
        self.known.update(encoded(self.whole, [w for w in words if w not in plain]))
        self.characters += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [text.split() for text in texts]
        distinct = set().union(*split)
        if len(self.known) > MOST_WORDS or self.characters > MOST_CHARACTERS:
            self.known, self.characters = {}, 0
        self.learn([w for w in distinct if w not in self.known])
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for i, text in enumerate(texts):
            if ODD_SPACES.search(text):
                ids[i] = encoded(self.whole, [text])[text]
        return ids


def encoded(model: Tokenizer, texts: list[str]) -> dict[str, bytes]:
    """The ids of each text, as bytes."""
    out = {}
    for at in range(0, len(texts), CALL):
        part = texts[at:at + CALL]
        ids = [e.ids for e in model.encode_batch_fast(part, add_special_tokens=False)]
        joined, end = np.fromiter(chain.from_iterable(ids), "<u4").tobytes(), 0
        for text, of_text in zip(part, ids):
            out[text] = joined[end:(end := end + 4 * len(of_text))]
    return out
