"""Tokens of whole texts, looking up words that were encoded before.

Many tokenizers join a blank to the word after it and never merge across words. A single blank
between two other characters is then always the start of a token, whatever surrounds it, and the
ids of a text are those of its parts between such blanks. Most parts of a corpus are repeats: each
worker encodes a part once and joins remembered ids from then on.

In byte-level vocabularies, parts of Latin letters are encoded with the vocabulary's ranks, which is faster: where each merge
makes the token with the next id, merging by the lowest id is merging in the listed order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from starledger.llm.token_counts import SPLIT_PATTERN

WORDS_REMEMBERED = 150_000  # since the last change of generations
LONGEST_REMEMBERED = 64  # characters of a part
CHARACTERS_AT_ONCE = 1_000_000
BREAK = re.compile(r" (?<=\S )(?=\S)")  # begins with the blank, so that the search can skip to the next one
LATIN = re.compile(r"[!-\u024f]{1,1000}").fullmatch  # the same kinds of characters to all libraries


class PartEncoder:
    """Remembers the ids of parts of texts; ``sizes`` has the bytes that each token stands for."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = sizes
        self.words: dict[str, bytes] = {}  # ids of a part with the blank before it
        self.older: dict[str, bytes] = {}

    def encode_new(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts that each follow a blank."""
        raise NotImplementedError

    def encode_together(self, parts: list[str], encode: Callable[[str], np.ndarray]) -> dict[str, bytes]:
        """Ids of parts from one call of ``encode``, which gets them with blanks between."""
        if not parts:
            return {}
        ids = encode(" ".join(parts))
        ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
        raw = ids.tobytes()
        return {part: raw[start:cut] for part, start, cut in zip(parts, [0, *cuts], cuts)}

    def ids_of(self, parts: list[str]) -> bytes:
        """Ids of parts that each follow a blank, in a row."""
        try:
            return b"".join(map(self.words.__getitem__, parts))
        except KeyError:
            pass
        if len(self.words) > WORDS_REMEMBERED:
            self.older, self.words = self.words, {}
        known, older = self.words, self.older
        missing = [part for part in set(parts) if part not in known]
        known.update((part, older[part]) for part in missing if part in older)
        known.update(self.encode_new([part for part in missing if part not in known]))
        ids = b"".join(map(known.__getitem__, parts))
        for part in missing:
            if len(part) > LONGEST_REMEMBERED:
                del known[part]
        return ids


class ByteEncoder(PartEncoder):
    """Token ids of whole texts, equal to those of the tokenizer without added special tokens.

    With ``plain_controls``, control tokens that are written out in a text count as ordinary text;
    otherwise texts that hold one are encoded as a whole.
    """

    def __init__(self, tokenizer_json: str, plain_controls: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_controls
        if self.tokenizer.normalizer is not None:
            raise ValueError("the tokenizer changes texts before it encodes them")
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.controls = [t.content for t in added if not (plain_controls and t.special)]
        spell = byte_of_letter()
        self.spelling = [
            bytes(map(spell.get, token)) if set(token) <= spell.keys() else token.encode()
            for token in map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        ]
        super().__init__(np.array([len(s) for s in self.spelling]))
        merges = [m.split(" ") if isinstance(m, str) else m for m in json.loads(tokenizer_json)["model"]["merges"]]
        if any(self.tokenizer.token_to_id(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError("the vocabulary's ids do not follow its merges")
        ranks = {self.spelling[i]: i for i in range(256 + len(merges))}
        self.ranked = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _whole(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, np.uint32)

    def encode_new(self, parts: list[str]) -> dict[str, bytes]:
        latin = [part for part in parts if LATIN(part)]
        others = [part for part in parts if not LATIN(part)]
        return self.encode_together(latin, lambda text: self.ranked.encode_to_numpy(" " + text)) | (
            self.encode_together(others, lambda text: self._whole(" " + text))
        )

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit numbers; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        if any(control in text for control in self.controls):
            return self._whole(text)
        ids, start = [], 0
        while start < len(text):
            rest = BREAK.search(text, start + CHARACTERS_AT_ONCE)
            end = rest.start() if rest else len(text)
            first, *parts = BREAK.split(text[start:end] if start or rest else text)
            ids += self._whole(first).tobytes(), self.ids_of(parts)
            start = end
        return np.frombuffer(b"".join(ids), np.uint32)


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are written with
    the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
