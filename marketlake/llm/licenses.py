"""Licence notices and identifier expressions found in texts.

One Aho-Corasick automaton finds all notice phrases, word by word, in a single
pass over a text. Identifier tags (``SPDX-License-Identifier: ...``) carry
expressions of licence names joined by AND, OR and WITH; a shunting-yard parser
evaluates them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from functools import cache
from typing import TypeVar

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices, with their labels.
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
}
Result = TypeVar("Result")
TAG = "spdx license identifier"
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# What follows a tag: a colon or equals sign, perhaps after blanks or quotes, and the expression up to the end of the line.
TAGGED = re.compile(rb"[^\r\n0-9A-Za-z\x80-\xff:=]*[:=]([^\r\n]*)")
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# How much one label found by each kind of evidence speaks for a licensed text.
CONFIDENCE = {"tag": 0.95, "base": 0.8, "notice": 0.7}
RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

# Every byte that can't be part of a word becomes a space; A-Z become a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def reduce_expression(text: str, operand: Callable[[str], Result], combine: Callable[[str, Result, Result], Result]) -> Result | None:
    """Read a licence expression with a shunting-yard parser.

    ``operand`` makes a result of a licence's name, and ``combine`` joins two by ``or``, ``and`` or
    ``with``; it raises a ValueError if it can't. The expression ends where a comment or other text
    begins. None if it isn't valid.
    """
    output: list[Result] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), output.pop(), output.pop()
        output.append(combine(operator, left, right))

    operand_next = True
    try:
        for token in TOKEN.findall(text):
            low = token.lower()
            if operand_next:
                if low == "(":
                    operators.append(low)
                    continue
                if low in PRECEDENCE or low == ")":
                    return None
                output.append(operand(low))
                operand_next = False
            elif low in PRECEDENCE:
                while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[low]:
                    apply()
                operators.append(low)
                operand_next = True
            elif low == ")" and "(" in operators:
                while operators[-1] != "(":
                    apply()
                operators.pop()
            else:
                break
        if operand_next:
            return None
        while operators:
            if operators[-1] == "(":
                return None
            apply()
        return output[0]
    except (ValueError, IndexError):
        return None


def with_exception(licence: Collection[str], exception: Collection[str]) -> str:
    if len(licence) != 1 or len(exception) != 1:
        raise ValueError("WITH joins one licence and one exception")
    return f"{next(iter(licence))} with {next(iter(exception))}"


def evaluate_expression(text: str) -> list[frozenset[str]] | None:
    """The alternatives that a licence expression offers, each as the licences that hold together.

    ``OR`` joins alternatives, ``AND`` combines them, and ``WITH`` attaches an exception to one
    licence. Their number can double with every clause; :func:`expression_licences` doesn't list them.
    """

    def combine(operator: str, left: list[frozenset[str]], right: list[frozenset[str]]) -> list[frozenset[str]]:
        if operator == "or":
            return list(dict.fromkeys(left + right))
        if operator == "and":
            return list(dict.fromkeys(a | b for a in left for b in right))
        if len(left) != 1 or len(right) != 1:
            raise ValueError("WITH joins one licence and one exception")
        return [frozenset([with_exception(left[0], right[0])])]

    return reduce_expression(text, lambda name: [frozenset([name])], combine)


def expression_licences(text: str) -> set[str]:
    """All licences that an expression names, each with its exception; none if it isn't valid."""

    def combine(operator: str, left: set[str], right: set[str]) -> set[str]:
        if operator == "with":
            return {with_exception(left, right)}
        more, fewer = (left, right) if len(left) >= len(right) else (right, left)
        more |= fewer
        return more

    return reduce_expression(text, lambda name: {name}, combine) or set()


@cache
def automaton():
    """The Aho-Corasick automaton over all phrases, each framed by spaces so that only whole words match."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def tagged_expressions(text: bytes, line: str, tags: list[int]) -> Iterator[str]:
    """The expressions after the tags that start at the places ``tags`` of ``line``, the words of ``text`` joined by spaces."""
    words, number, place = enumerate(WORD.finditer(text)), TAG.count(" "), 0
    for tag in tags:
        number, place = number + line.count(" ", place, tag), tag
        last = next(word for i, word in words if i == number)
        if found := TAGGED.match(text, last.end()):
            yield found[1].decode("utf-8", "replace")


def scan_text(text: str | None) -> tuple:
    """Scan one whole text; the fields are those of ``RESULT``. Null counts as empty."""
    text = (text or "").encode("utf-8", "replace")
    words = text.translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    base, starts, tags, evidence = set(), [], [], {}
    for end, phrase in automaton().iter(line):
        if phrase == TAG:
            tags.append(end - len(phrase) - 1)
            continue
        kind, label = ("base", BASE_PHRASES[phrase]) if phrase in BASE_PHRASES else ("notice", NOTICE_PHRASES[phrase])
        if kind == "base":
            base.add(label)
            starts.append(end - len(phrase) - 1)
        evidence[label] = max(evidence.get(label, 0), CONFIDENCE[kind])
    for expression in tagged_expressions(text, line, tags):
        evidence |= dict.fromkeys(expression_licences(expression), CONFIDENCE["tag"])
    first = line.count(" ", 0, min(starts)) if starts else None
    last = line.count(" ", 0, max(starts)) if starts else None
    doubt = 1.0
    for confidence in evidence.values():
        doubt *= 1 - confidence
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(evidence)), 1 - doubt


def license_scan(text: Column) -> Column:
    """A struct with the licence findings of each whole text.

    ``n_words`` words; ``n_base`` places of base phrases, the first and last of which start at
    ``first_word`` and ``last_word`` (null if there is none); ``base_labels`` of those phrases;
    ``labels`` with those of further notices and identifier tags; and a ``score`` that grows with
    the evidence for a licence. Null and empty texts have no words and no labels.
    """

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in RESULT.split(", ")]
        found = pd.DataFrame([scan_text(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)


def scan_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licence findings of every document."""
    found = documents(spark, table_dir).select("doc_id", license_scan(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
