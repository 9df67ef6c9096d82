"""Licences that a text names: notice phrases and identifier tags.

One automaton finds all phrases and tags in a pass over the text's words. The
expression behind a tag (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``)
is parsed with its precedences and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

# Notice phrases, as words in lower case, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further phrases that licences are commonly named by.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "the mit license": "mit",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
# Starts of licence identifiers that allow use with few conditions.
PERMISSIVE = ("mit", "apache-2", "bsd", "isc", "cc0", "cc-by-4", "cc-by-3", "unlicense", "zlib")
# Families of licence identifiers: an identifier is one of these, alone or before "-".
FAMILIES = {"0bsd", "afl", "agpl", "apache", "artistic", "blueoak", "bsd", "bsl", "cc", "cc0", "cddl", "cecill", "cpl", "ecl", "epl", "eupl", "gfdl", "gpl",
            "isc", "lgpl", "mit", "mpl", "ms", "ncsa", "odbl", "ofl", "openssl", "osl", "php", "postgresql", "python", "unlicense", "vim", "wtfpl", "zlib", "zpl"}
# Identifiers of licences that notices give another label.
SAME = {"apache-2.0": "apache-2"}
_TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"spdx-license-identifier[^\S\n]*:([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}
# Letters in lower case, digits and bytes beyond ASCII stay; all else is a space.
_WORDS = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x > 127 else 32 for x in range(256))
_RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, permissive boolean")


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """(licences named, whether the terms are permissive) of an expression; None
    if it is not well formed or names something that is no licence. ``and`` needs both sides to be permissive, ``or`` one;
    ``with`` adds an exception to the licence before it, and binds strongest."""
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> bool:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return False
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            free = (left[1] and right[1]) if operator == "and" else (left[1] or right[1])
            values.append((left[0] | right[0], free))
        return True

    operand = True  # what has to come next
    for token in map(str.lower, _TOKEN.findall(expression)):
        if token == "(" or token not in (*_BINDS, ")"):
            if not operand:
                break  # what follows is no longer part of the expression
            if token == "(":
                waiting.append(token)
            else:
                if token.split("-")[0].rstrip("+") not in FAMILIES and waiting[-1:] != ["with"]:
                    return None
                values.append(({SAME.get(token, token)}, token.startswith(PERMISSIVE)))
                operand = False
            continue
        if operand:
            return None
        while waiting and waiting[-1] != "(" and (token == ")" or _BINDS[waiting[-1]] >= _BINDS[token]):
            if not apply():
                return None
        if token == ")":
            if not waiting:
                break
            waiting.pop()
        else:
            waiting.append(token)
            operand = True
    while waiting:
        if not apply():
            return None
    return values[0] if len(values) == 1 and not operand else None


def automaton(phrases: dict[str, str], notices: dict[str, str]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    found = {x: (x, label, False) for x, label in notices.items()} | {_TAG: (_TAG, "", False)}
    found |= {x: (x, label, True) for x, label in phrases.items()}
    for phrase, what in found.items():
        out.add_word(f" {phrase} ", what)
    out.make_automaton()
    return out


def scan(text: str | None, finder: ahocorasick.Automaton) -> tuple:
    """The result columns of one text, without its id."""
    words = (text or "").encode().translate(_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    places, base, labels, misses, free = [], set(), set(), 1.0, []
    tagged = False
    for end, (phrase, label, given) in finder.iter(line):
        if phrase == _TAG:
            tagged = True
            continue
        labels.add(label)
        misses *= 0.3
        free.append(label.startswith(PERMISSIVE))
        if given:
            base.add(label)
            places.append(end - len(phrase))
    for expression in _EXPRESSION.findall(text) if tagged else ():
        if found := evaluate(expression):
            labels |= found[0]
            free.append(found[1])
            misses *= 0.05
    first, last = (line.count(" ", 0, f(places)) - 1 if places else None for f in (min, max))
    return (len(words), len(places), first, last, ",".join(sorted(base)),
            ",".join(sorted(labels)), 1 - misses, all(free) if free else None)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score,
    permissive) for each row of ``docs``.

    n_base counts the places of ``phrases``, first_word and last_word are the words
    (from 0) where the first and last of them start, or null. labels adds those of
    further notices and of identifier tags. score nears 1 with more evidence, 0 is
    none; permissive is null without evidence. A null text counts as empty."""
    phrases = PHRASES if phrases is None else phrases

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = automaton(phrases, NOTICES)
        names = [x.split()[0] for x in _RESULT.split(", ")]
        for batch in batches:
            rows = [(doc_id, *scan(text, finder)) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    return docs.select("doc_id", "text").mapInPandas(run, _RESULT)
