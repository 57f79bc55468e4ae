"""Encoding and decoding of whole texts with a subword tokenizer, reusing work across documents.

Texts are cut into chunks where a rolling hash of the last characters says so. The cuts depend on
the characters alone, so a passage that many documents share gives the same chunks in all of
them, and a worker encodes such a chunk once. A cut may go through a word: the pieces beside each
join are put together, over as many chunks as the word spans, and encoded anew up to the nearest
blanks. From there on the tokens of the chunks agree with those of the whole text, because the
tokenizer drops white space and never joins words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_BITS = 8  # chunks of 256 characters on average
CHUNKS_REMEMBERED = 10_000
WORDS_REMEMBERED = 100_000  # since the last change of generations
LONGEST_REMEMBERED = 2_000  # characters of a word or chunk
CHARACTERS_AT_ONCE = 250_000
LETTERS_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]+)").fullmatch


def chunk_ends(text: str) -> list[int]:
    """Where the rolling hash of 16 characters ends a chunk; the text's end is the last."""
    h = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    for reach, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F), (8, 0x165667B1)):
        wider = h * np.uint32(factor)
        wider[reach:] += h[:-reach]
        h = wider ^ (wider >> np.uint32(15))
    cuts = (np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist()
    if not cuts or cuts[-1] != len(text):
        cuts.append(len(text))
    return cuts


class ChunkCodec:
    """A tokenizer with the chunks and words that it has encoded before."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._plain("a b") != self._plain("a") + self._plain("b"):
            raise ValueError("chunks can only be joined for tokenizers that drop white space")
        self.parts_signs = self._plain("a.") == self._plain("a") + self._plain(".")
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [tokenizer.id_to_token(i) for i in range(size)]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.array([bool(suffix) and str(t).endswith(suffix) for t in self.tokens])
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.chunks: dict[str, tuple[str, bytes, str]] = {}

    def _plain(self, text: str) -> list[int]:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)  # without offsets
        return found.ids

    def _learn(self, words: set[str]) -> None:
        """See that ``self.words`` has the ids of all ``words``."""
        missing = [word for word in words if word not in self.words]
        older = self.older_words
        self.words.update((word, older[word]) for word in missing if word in older)
        missing = [word for word in missing if word not in older]
        if self.parts_signs:  # letters and the signs after them are words of their own
            matches = [m for m in map(LETTERS_AND_SIGNS, missing) if m]
            if matches:
                self._learn({part for m in matches for part in m.groups()})
            self.words.update((m[0], self.words[m[1]] + self.words[m[2]]) for m in matches)
            missing = [word for word in missing if word not in self.words]
        letters = [word for word in missing if word.isalpha()]
        ids = np.array(self._plain(" ".join(letters)), np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):  # each is one word to the tokenizer too: all in one call
            raw, cuts = ids.tobytes(), (ids.itemsize * ends).tolist()
            self.words.update((word, raw[start:end]) for word, start, end in zip(letters, [0, *cuts], cuts))
        for word in missing:
            if word not in self.words:
                self.words[word] = np.array(self._plain(word), np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text, as the tokenizer gives them without special tokens."""
        plans: list[list[str]] = []  # of each text: a word at a join, a chunk, a word, ...
        new: dict[str, tuple[str, list[str], str]] = {}
        words: set[str] = set()
        for text in texts:
            plan, crossing, start = [], "", 0
            for end in chunk_ends(text) if text else ():
                piece = text[start:end]
                start = end
                known = self.chunks.get(piece) or new.get(piece)
                if known is None:
                    split = piece.replace("\n", " ").split(" ")
                    if len(split) == 1:  # no blank: the word goes on in the next chunk
                        crossing += piece
                        continue
                    known = new[piece] = split[0], split[1:-1], split[-1]
                    words.update(split[1:-1])
                plan += crossing + known[0], piece
                crossing = known[2]
            plan.append(crossing)
            words.update(plan[::2])
            plans.append(plan)
        if len(self.words) > WORDS_REMEMBERED:
            self.older_words, self.words = self.words, {}
        self._learn(words)
        if len(self.chunks) > CHUNKS_REMEMBERED:
            used = {piece for plan in plans for piece in plan[1::2]}
            self.chunks = {piece: self.chunks[piece] for piece in used & self.chunks.keys()}
        of_word = self.words.__getitem__
        for piece, (head, inner, tail) in new.items():
            self.chunks[piece] = head, b"".join(map(of_word, inner)), tail
        ids = [
            np.frombuffer(
                b"".join(self.chunks[x][1] if i % 2 else of_word(x) for i, x in enumerate(plan)), np.int32
            )
            for plan in plans
        ]
        for remembered, used in ((self.words, words), (self.chunks, new)):
            for long in (x for x in used if len(x) > LONGEST_REMEMBERED):
                remembered.pop(long, None)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included, as the tokenizer decodes them."""
        if self.tokenizer.decoder is None:  # then it puts blanks between tokens
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def _encoded_batches(
    batches: Iterator[pd.Series], tokenizer_json: str
) -> Iterator[tuple[ChunkCodec, list[np.ndarray]]]:
    """Ids of some texts at a time, so that a task holds no more of them than it must."""
    codec = ChunkCodec(Tokenizer.from_str(tokenizer_json))
    for texts in batches:
        part = texts.str.len().fillna(0).cumsum() // CHARACTERS_AT_ONCE
        for _, some in texts.groupby(part):
            yield codec, codec.encode(some.tolist())


def token_ids_column(text: Column, tokenizer_json: str) -> Column:
    """The token ids of each text, without decoding them; none for a null or empty text."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, found in _encoded_batches(batches, tokenizer_json):
            yield pd.Series(found)

    return ids(text)


def encoded_column(text: Column, tokenizer_json: str) -> Column:
    """Column (ids, decoded): the token ids of each text, and the text decoded from them.

    ``tokenizer_json`` is the content of a tokenizer file. A null or empty text has no ids and
    decodes to an empty text.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for codec, ids in _encoded_batches(batches, tokenizer_json):
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return encoded(text)
