"""Normalising transaction dates written in mixed formats.

Each rule is a regular expression that fixes the layout, plus a template that rewrites the
matched parts into ``year-month-day hour:minute:second[.fraction]``; the rewritten text is
cast to TIMESTAMP_NTZ, which also rejects impossible dates, so ``31-02-2024`` fails every
rule. The first rule that succeeds wins; when none does the value is NULL. All are JVM expressions,
so parsing stays in generated code. ``parse_timestamp`` reads the full list of rules by where the
year stands, in one short expression: generated methods of more than 8,000 bytes, as all rules in a
row would need, are never compiled by the JVM and slow down everything computed beside them.

Primary rules, tried in this order:

* ``dd-MM-yyyy HH:mm:ss``, only when exactly two characters precede the first ``-``
* ``yyyy-MM-dd HH:mm:ss``
* ``yyyy-MM-dd``
* ``dd/MM/yyyy HH:mm:ss``
* ``MM/dd/yyyy HH:mm:ss``

Then a closed fallback list (``FALLBACK_RULES``), in order: ISO with ``T`` or space and an
optional fraction, ``M-d-yyyy[ H:m[:s]]``, ``d-M-yyyy[ H:m[:s]]``, ``M/d/yyyy[ H:m]``,
``d/M/yyyy[ H:m]``, ``yyyy/M/d[ H:m[:s]]``, ``yyyyMMdd`` and ``MMM d, yyyy``. Bare numbers are
never read as day counts. Day, month, hour, minute and second take one or two digits, years
four. So ``09-03-2024`` and ``09/03/2024`` are 3 September, while ``09/03/2024 07:05:00`` is
9 March.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted by the ``MMM d, yyyy`` rule, in calendar order.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_D = r"(\d{1,2})"
_Y = r"(\d{4})"
_H = r"([01]?\d|2[0-3])"
_M = r"([0-5]?\d)"
_S = r"([0-5]?\d)"


@dataclass(frozen=True)
class DateRule:
    """A named layout: ``pattern`` matches the whole text and ``template`` rewrites its
    groups into ``y-M-d H:m:s[.f]`` text."""

    name: str
    pattern: str
    template: str
    cast_as_is: bool = False

    def parse(self, text: Column) -> Column:
        """Timestamp for ``text`` under this rule, NULL when it does not apply.

        With ``cast_as_is`` the matched text already reads year first in a form the cast
        accepts, so the rewrite is skipped."""
        canonical = text if self.cast_as_is else F.regexp_replace(text, self.pattern, self.template)
        return F.when(text.rlike(self.pattern), canonical.try_cast("timestamp_ntz"))


def _variants(name: str, date: str, ymd: str, times: tuple[str, ...]) -> list[DateRule]:
    """One rule per allowed time part ('' date only, 'hm', 'hms') of a date layout whose
    date groups are 1-3 and are rewritten by ``ymd``."""
    out = []
    for t in times:
        if t == "":
            out.append(DateRule(name, rf"^{date}\z", f"{ymd} 0:0:0"))
        elif t == "hm":
            out.append(DateRule(name, rf"^{date} {_H}:{_M}\z", f"{ymd} $4:$5:0"))
        else:
            out.append(DateRule(name, rf"^{date} {_H}:{_M}:{_S}\z", f"{ymd} $4:$5:$6"))
    return out


PRIMARY_RULES = [
    DateRule("dd-MM-yyyy HH:mm:ss", rf"^(\d{{2}})-{_D}-{_Y} {_H}:{_M}:{_S}\z", "$3-$2-$1 $4:$5:$6"),
    DateRule("yyyy-MM-dd HH:mm:ss", rf"^{_Y}-{_D}-{_D} {_H}:{_M}:{_S}\z", "$1-$2-$3 $4:$5:$6", True),
    DateRule("yyyy-MM-dd", rf"^{_Y}-{_D}-{_D}\z", "$1-$2-$3 0:0:0", True),
    DateRule("dd/MM/yyyy HH:mm:ss", rf"^{_D}/{_D}/{_Y} {_H}:{_M}:{_S}\z", "$3-$2-$1 $4:$5:$6"),
    DateRule("MM/dd/yyyy HH:mm:ss", rf"^{_D}/{_D}/{_Y} {_H}:{_M}:{_S}\z", "$3-$1-$2 $4:$5:$6"),
]

FALLBACK_RULES = [
    DateRule("iso", rf"^{_Y}-{_D}-{_D}[T ]{_H}:{_M}:{_S}(\.\d+)?\z", "$1-$2-$3 $4:$5:$6$7", True),
    *_variants("M-d-yyyy", rf"{_D}-{_D}-{_Y}", "$3-$1-$2", ("", "hm", "hms")),
    *_variants("d-M-yyyy", rf"{_D}-{_D}-{_Y}", "$3-$2-$1", ("", "hm", "hms")),
    *_variants("M/d/yyyy", rf"{_D}/{_D}/{_Y}", "$3-$1-$2", ("", "hm")),
    *_variants("d/M/yyyy", rf"{_D}/{_D}/{_Y}", "$3-$2-$1", ("", "hm")),
    *_variants("yyyy/M/d", rf"{_Y}/{_D}/{_D}", "$1-$2-$3", ("", "hm", "hms")),
    DateRule("yyyyMMdd", r"^(\d{4})(\d{2})(\d{2})\z", "$1-$2-$3 0:0:0"),
]

# All layouts of the rules with the year last, and those of them that are tried day first.
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_YEAR_LAST = rf"^{_D}([-/]){_D}\2{_Y}( {_TIME}(?::[0-5]?\d)?)?\z"
_DAY_FIRST = r"^(?:\d\d-|\d\d?/)[^:]*:[^:]*:"

# All layouts with separators and the year first.
_YEAR_FIRST = (
    rf"^\d{{4}}(?:-\d\d?-\d\d?(?:[T ]{_TIME}:[0-5]?\d(?:\.\d+)?)?|/\d\d?/\d\d?(?: {_TIME}(?::[0-5]?\d)?)?)\z"
)

# ``MMM d, yyyy``: the month name is looked up rather than rewritten.
MONTH_NAME_PATTERN = rf"(?i)^({'|'.join(MONTH_ABBREVIATIONS)}) {_D}, {_Y}\z"

MISSING = "missing"
TYPED = "typed"
FALLBACK = "fallback"
UNPARSED = "unparsed"


def _month_name_rule(text: Column) -> Column:
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.regexp_extract(text, MONTH_NAME_PATTERN, 1)),
    )
    canonical = F.concat_ws(
        "-",
        F.regexp_extract(text, MONTH_NAME_PATTERN, 3),
        month.cast("string"),
        F.regexp_extract(text, MONTH_NAME_PATTERN, 2),
    )
    return F.when(
        text.rlike(MONTH_NAME_PATTERN), F.concat(canonical, F.lit(" 0:0:0")).try_cast("timestamp_ntz")
    )


def _is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def _fallback(text: Column, rules: list[DateRule] | None) -> Column:
    """The fallback list: ``rules`` when given, else ``FALLBACK_RULES`` and month names."""
    if rules is not None:
        return F.coalesce(*[r.parse(text) for r in rules], F.lit(None).cast("timestamp_ntz"))
    return F.coalesce(*[r.parse(text) for r in FALLBACK_RULES], _month_name_rule(text))


def _by_year_place(text: Column) -> Column:
    """What the first rule that succeeds reads, of all the rules in order.

    With the year last, rules differ only in whether day or month comes first, and which of the two
    is tried first depends on the separator and on whether seconds are given."""
    day, month = F.lit("$4-$3-$1$5"), F.lit("$4-$1-$3$5")
    day_first = text.rlike(_DAY_FIRST)
    first = F.regexp_replace(text, _YEAR_LAST, F.when(day_first, day).otherwise(month))
    second = F.regexp_replace(text, _YEAR_LAST, F.when(day_first, month).otherwise(day))
    return (
        F.when(text.rlike(_YEAR_LAST), F.coalesce(first.try_cast("timestamp_ntz"), second.try_cast("timestamp_ntz")))
        .when(text.rlike(_YEAR_FIRST), F.translate(text, "/", "-").try_cast("timestamp_ntz"))
        .when(text.rlike(FALLBACK_RULES[-1].pattern), FALLBACK_RULES[-1].parse(text))
        .otherwise(_month_name_rule(text))
    )


def parse_timestamp(text: Column, fallback: list[DateRule] | None = None) -> Column:
    """Parse date text of mixed formats into TIMESTAMP_NTZ; NULL when no rule succeeds.

    ``fallback`` replaces the closed fallback list (the primary rules always apply first)."""
    if fallback is None:
        value = _by_year_place(text)
    else:
        value = F.coalesce(*[r.parse(text) for r in PRIMARY_RULES], _fallback(text, fallback))
    return F.when(~_is_missing(text), value)


def parse_rule(text: Column, fallback: list[DateRule] | None = None) -> Column:
    """Name of the rule that decides ``text``: a primary rule's layout, ``fallback``,
    ``missing`` for NULL or empty text, ``unparsed`` when nothing succeeds."""
    expr = F.when(_is_missing(text), F.lit(MISSING))
    for rule in PRIMARY_RULES:
        expr = expr.when(rule.parse(text).isNotNull(), F.lit(rule.name))
    fallback_value = _fallback(text, fallback)
    return expr.when(fallback_value.isNotNull(), F.lit(FALLBACK)).otherwise(F.lit(UNPARSED))
