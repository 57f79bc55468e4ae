"""Token counts of the sections of a text, from one encoding of the whole.

Encoding sections one by one gives other tokens than encoding the text that a model will see. Here
every text is encoded once, each token gets its span of UTF-8 bytes, and tokens are joined with
the sections that their spans meet. A token that crosses a boundary goes, whole, to the section
that has most of its bytes; between equal shares, to the first. So the counts of all sections add
up to the tokens of the text.

Sections of a text are its lines, each with the line break that ends it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the byte-level vocabularies in common use part a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{2000,}")


def encode_whole(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text, also where it has more blanks in a row than the split pattern can take.

    By that pattern, such a run is one piece up to its last blank, which goes on with what follows,
    or up to the end of the text.
    """
    ids, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids.append(encoding.encode_to_numpy(text[start : run.start()], disallowed_special=()))
        ids.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    ids.append(encoding.encode_to_numpy(text[start:], disallowed_special=()))
    return np.concatenate(ids)


def read_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: base64 and number, one token a line."""
    pairs = (line.split() for line in text.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def line_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a non-empty text start."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]])


def tokens_of_sections(token_sizes: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Tokens of each section, for token lengths in bytes and sections that begin at ``starts``.

    Sections follow each other up to ``end``; a token that meets several goes to the one with
    its largest part, the first of equals.
    """
    stop = np.cumsum(token_sizes)
    first = np.searchsorted(starts, stop - token_sizes, side="right") - 1
    last = np.searchsorted(starts, stop - 1, side="right") - 1
    bounds = np.append(starts, end)
    for token in np.flatnonzero(first != last):
        low, high = stop[token] - token_sizes[token], stop[token]
        met = np.arange(first[token], last[token] + 1)
        shared = np.minimum(bounds[met + 1], high) - np.maximum(bounds[met], low)
        first[token] = met[np.argmax(shared)]
    return np.bincount(first, minlength=len(starts))


def token_count_column(text: Column, ranks_text: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Column (n_tokens, line_tokens) of each whole text: all tokens, and those of every line.

    ``ranks_text`` is the content of a vocabulary file. A null or empty text has no lines and no
    tokens. Text that looks like a control token is encoded as plain text.
    """

    @F.pandas_udf("n_tokens long, line_tokens array<int>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = read_ranks(ranks_text)
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        for texts in batches:
            rows = []
            for text in texts:
                if not text:
                    rows.append((0, []))
                    continue
                ids = encode_whole(encoding, text)
                raw = text.encode()
                rows.append((len(ids), tokens_of_sections(sizes[ids], line_starts(raw), len(raw))))
            yield pd.DataFrame(rows, columns=["n_tokens", "line_tokens"])

    return counts(text)
