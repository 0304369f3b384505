"""License scans: notice phrases and identifier tags found by Aho-Corasick, and the licence
expressions behind the tags evaluated with a shunting-yard parser."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.words import FOLDED_WORD, LOWER

# Notice phrases whose places are reported, with their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further phrases that name a licence.
HINTS = {
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# How far a licence restricts reuse: 0 permissive, 1 weak copyleft, 2 strong copyleft,
# 3 no commercial use, or unknown. Matched by the longest prefix of the lower-case identifier.
RESTRICTION = {
    "mit": 0, "apache": 0, "bsd": 0, "isc": 0, "zlib": 0, "unlicense": 0, "cc0": 0, "cc-by": 0,
    "cc-by-sa": 2, "cc-by-nc": 3, "lgpl": 1, "mpl": 1, "epl": 1, "gpl": 2, "agpl": 2,
}
UNKNOWN = 3

_TAG_VALUE = re.compile(r"spdx-license-identifier:[ \t]*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+|[^\sA-Za-z0-9]")
# What the name of a licence looks like: a known family, a number or hyphen in it, or capitals.
_KNOWN = re.compile(rf"(?:{'|'.join(RESTRICTION)})(?![a-z])", re.IGNORECASE)
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z.+:]*[0-9-]|[A-Z]{2}[A-Z.+]*$")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# The scan table: word characters lower-cased, all others blank.
_WORDS_ONLY = bytes(int(LOWER[b]) if FOLDED_WORD[LOWER[b]] else 32 for b in range(256))

RESULT = ("n_words long, places array<struct<word: long, label: string>>, labels array<string>, "
          "restriction int, score double")


def restriction(identifier: str) -> int:
    """How far the licence with this identifier restricts reuse."""
    known = [p for p in RESTRICTION if identifier.lower().startswith(p)]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN


def label_of(identifier: str) -> str:
    """The label of a licence identifier: lower case, ``-only``, ``-or-later`` and ``.0`` cut."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    label = re.sub(r"^(cc-by[a-z-]*)-[0-9.]+$", r"\1", label)
    return re.sub(r"\.0$", "", label)


def evaluate(expression: str) -> tuple[set[str], int | None]:
    """The labels that a licence expression names, and how far it restricts reuse.

    ``or`` lets the user choose, so the lesser restriction holds; under ``and`` the greater
    one does; ``with`` names an exception that takes one level off. Text after a complete
    expression is ignored, also if it begins with one of these words ("MIT and the rest of the
    file"). A malformed expression has labels but no restriction (null).
    """
    labels: set[str] = set()
    values: list[int] = []
    operators: list[str] = []

    def reduce() -> None:
        right, left, operator = values.pop(), values.pop(), operators.pop()
        values.append({"or": min, "and": max}[operator](left, right) if operator != "with"
                      else max(0, left - 1))

    operand_next, exception = True, False
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next:
            if token == "(" and not exception:
                operators.append(token)
            elif word in _PRECEDENCE or not token[0].isalnum():
                return labels, None
            elif operators[-1:] and operators[-1] != "(" and not (
                    _KNOWN.match(token) or _IDENTIFIER.match(token)):
                # The operator was a word of the text that follows.
                operators.pop()
                operand_next = False
                break
            else:
                if not exception:
                    labels.add(label_of(token))
                values.append(restriction(token))
                operand_next = exception = False
        elif word in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                reduce()
            operators.append(word)
            operand_next, exception = True, word == "with"
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                reduce()
            operators.pop()
        else:
            break
    if operand_next or "(" in operators:
        return labels, None
    while operators:
        reduce()
    return labels, values[0]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**HINTS, **NOTICES, TAG: None}.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in NOTICES))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> dict:
    """Scan one text; the automaton reads its words, joined by single blanks."""
    words = b" ".join(text.encode().translate(_WORDS_ONLY).split())
    joined = f" {words.decode('latin-1')} "
    places, labels, tagged = [], set(), False
    counted = blanks = 0
    for end, (length, label, notice) in automaton.iter(joined):
        start = end - length + 1
        if label is None:
            tagged = True
            continue
        labels.add(label)
        if notice:
            blanks += joined.count(" ", counted, start) if start >= counted else \
                -joined.count(" ", start, counted)
            counted = start
            places.append({"word": blanks, "label": label})
    # A hint gives way to a longer one of its family: gpl-3 says more than gpl.
    labels = {x for x in labels if x in NOTICES.values()
              or not any(y.startswith(f"{x}-") for y in labels)}
    levels = [restriction(x) for x in labels]
    score = 0.9 if places else 0.7 if labels else 0.0
    if tagged:
        for value in _TAG_VALUE.findall(text):
            named, level = evaluate(value)
            labels |= named
            levels.append(UNKNOWN if level is None else level)
            if named:
                score = 1.0 if level is not None else max(score, 0.5)
    return {"n_words": joined.count(" ") - 1 if words else 0,
            "places": sorted(places, key=lambda p: p["word"]), "labels": sorted(labels),
            "restriction": max(levels) if levels else None, "score": score}


def scan_licenses(docs: DataFrame, text: str = "text", out: str = "license") -> DataFrame:
    """Add the struct ``out`` with the licences that each text names.

    ``places`` lists where a notice phrase starts (words counted from 0) with its label;
    ``labels`` holds those of phrases and of ``SPDX-License-Identifier`` expressions, sorted;
    ``restriction`` is that of the strictest notice (null if there is none); ``score`` is how
    sure the finding is, 1 for a well-formed tag and 0 for nothing found. A null text is empty.
    An existing column named ``out`` is replaced; all others stay.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton()
        kind = pa.struct([
            ("n_words", pa.int64()),
            ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
            ("labels", pa.list_(pa.string())), ("restriction", pa.int32()),
            ("score", pa.float64())])
        for texts in batches:
            yield pa.array([scan_text(t.as_py() or "", automaton) for t in texts], type=kind)

    return docs.withColumn(out, F.arrow_udf(scan, RESULT)(F.col(text)))
