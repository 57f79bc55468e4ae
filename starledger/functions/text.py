"""Text helpers: warehouse-style comparisons, LIKE patterns and column renaming."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def warehouse_equals(col: Column, value: str) -> Column:
    """Equality as the warehouse compares text: ignoring case and trailing spaces.

    Leading spaces still count, and NULL never matches.
    """
    return F.lower(F.rtrim(col)) == value.rstrip(" ").lower()


def warehouse_in(col: Column, values: list[str]) -> Column:
    """Membership in a literal list, compared as ``warehouse_equals``."""
    return F.lower(F.rtrim(col)).isin([v.rstrip(" ").lower() for v in values])


def like_to_regex(pattern: str, brackets: bool = True) -> str:
    """Translate a substring LIKE pattern into a Java regex.

    ``%`` is any run of characters, ``_`` any one character and, when ``brackets`` is set,
    ``[abc]`` (or ``[^abc]``) one of the listed characters. Backslash is an ordinary character.
    The result matches anywhere in the text (it is not anchored) and ignores case.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[" and brackets and "]" in pattern[i + 1 :]:
            end = pattern.index("]", i + 1)
            body = pattern[i + 1 : end]
            negate = body.startswith("^")
            if negate:
                body = body[1:]
            members = "".join(
                re.escape(c) if c != "-" or j in (0, len(body) - 1) else "-"
                for j, c in enumerate(body)
            )
            out.append(("[^" if negate else "[") + members + "]")
            i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)(?iu)" + "".join(out)


def name_contains(col: Column, pattern: str | None, brackets: bool = True) -> Column:
    """Rows whose text contains ``pattern`` ignoring case, wildcards live.

    A NULL pattern matches nothing, an empty one every non-NULL value.
    """
    if pattern is None:
        return F.lit(False)
    return col.isNotNull() & col.rlike(like_to_regex(pattern, brackets))


def pascal_case(name: str) -> str:
    """``customer_id`` -> ``CustomerID``: split at underscores, capitalise, ``id`` -> ``ID``."""
    parts = [p for p in name.split("_") if p]
    return "".join("ID" if p.lower() == "id" else p[:1].upper() + p[1:].lower() for p in parts)


def rename_pascal_case(df: DataFrame) -> DataFrame:
    """Rename every snake_case column to PascalCase by name (order does not matter)."""
    return df.withColumnsRenamed({c: pascal_case(c) for c in df.columns})
