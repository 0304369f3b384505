"""Personal data found by checked patterns and by a semi-Markov conditional random field.

The patterns give spans with a certain form (an e-mail address, a card number whose check digit
holds). The model scores whole spans by their features, and dynamic programming chooses the
best non-overlapping spans and their kinds together, so it also finds data that the patterns
miss, such as card numbers with a mistyped digit. It is trained on spans that the patterns found
in a sample of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# Words that one span may have, and characters of a word that are looked at.
SPAN_WORDS = 6
WORD_CHARS = 80
# Rows of the training sample, and how often they are gone through.
SAMPLE_ROWS = 2000
EPOCHS = 12

# Possessive runs and look-behinds keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_WORD = re.compile(r"[^\s|]+")
# What starts a region to look at, and what a span must have: an at sign or seven digits.
_CLUE = re.compile(r"[0-9]{2}|@")
_ENOUGH = re.compile(r"@|(?:[0-9][^0-9]{0,3}){7}")
# Log-odds that a span must gain over ordinary text before the model reports it.
SPAN_COST = 2.0

SPANS = "array<struct<kind: string, start: long, end: long, sure: boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("sure", pa.bool_())]))
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        domain = _DOMAIN.match(text, at)
        # The name before the sign is read backwards, as far as its characters go, in growing steps.
        width, name = 64, 0
        while domain:
            low = max(done, at - width)
            name = _LOCAL.match(text[low:at][::-1]).end()
            if low == done or name < at - low:
                break
            width *= 4
        if name:
            yield "email", at - name, domain.end()
            done = domain.end()
        at = done if name else at + 1


def pattern_spans(text: str) -> list[Span]:
    """The spans of each kind whose form is certain, by kind and place."""
    spans = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m.group().split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"\D", "", m.group()) if m.end() - m.start() <= 37 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append(("phone", m.start(), m.end()))
    return spans


def features(text: str, start: int, end: int) -> list[str]:
    """What the model sees of a whole span: its shape, sizes and the word before it.

    Check digits and exact number ranges are left out: they are what the patterns test.
    """
    span = text[start:end]
    shape = re.sub(r"[A-Za-z\u0080-\U0010ffff]+", "a", span)
    digits = sum(c.isdigit() for c in span)
    shape = re.sub(r"[0-9]+", "9", shape)
    before = text[max(0, start - 20):start].split()[-1:]
    return [f"shape={shape[:24]}", f"digits={min(digits, 20)}",
            f"groups={min(len(re.findall('[0-9]+', span)), 8)}",
            f"marks={''.join(sorted(set(re.findall(r'[^A-Za-z0-9\u0080-\U0010ffff]', span))))}",
            f"words={span.count(' ') + 1}", f"first={span[:1] if not span[:1].isalnum() else 'a'}",
            f"before={before[0].lower()[-8:] if before else ''}",
            f"shape+digits={shape[:24]}/{digits // 2}"]


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words that can hold personal data: each word with a clue and its neighbours."""
    clues = list(_CLUE.finditer(text))
    i = 0
    while i < len(clues):
        low = clues[i].start()
        high = clues[i].end()
        while i + 1 < len(clues) and clues[i + 1].start() - high < 16:
            i += 1
            high = clues[i].end()
        i += 1
        begin = max(text.rfind(c, max(0, low - WORD_CHARS), low) for c in " \n\t|") + 1
        begin = begin or max(0, low - WORD_CHARS)
        stop = re.compile(r"[\s|]").search(text, high, high + WORD_CHARS)
        end = stop.start() if stop else min(len(text), high + WORD_CHARS)
        yield [(m.start(), m.end()) for m in _WORD.finditer(text, begin, end)]


def trim(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


Weights = dict[tuple[str, str], float]


def _candidates(text: str, words: list[tuple[int, int]], weights: Weights
                ) -> list[list[tuple[int, tuple[int, int], dict[str, float]]]]:
    """For each word, the spans that start there: words taken, place, score of each kind."""
    found = []
    for i in range(len(words)):
        spans = []
        for j in range(i, min(i + SPAN_WORDS, len(words))):
            start, end = trim(text, words[i][0], words[j][1])
            if end - start < 120 and _ENOUGH.search(text, start, end):
                seen = features(text, start, end)
                spans.append((j - i + 1, (start, end),
                              {k: sum(weights.get((k, f), 0.0) for f in seen) for k in KINDS}))
        found.append(spans)
    return found


def decode(text: str, words: list[tuple[int, int]], weights: Weights) -> list[Span]:
    """The best segmentation: spans with their kinds, all other words outside (score 0)."""
    best: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(words) + 1)
    candidates = _candidates(text, words, weights)
    for i in range(len(words) - 1, -1, -1):
        best[i] = (best[i + 1][0], None)
        for n, place, scores in candidates[i]:
            kind = max(scores, key=scores.get)
            total = scores[kind] - SPAN_COST + best[i + n][0]
            if total > best[i][0]:
                best[i] = (total, (n, (kind, *place)))
    spans, i = [], 0
    while i < len(words):
        step = best[i][1]
        if step:
            spans.append(step[1])
        i += step[0] if step else 1
    return spans


def _gradient(text: str, words: list[tuple[int, int]], truth: set[Span], weights: Weights
              ) -> Iterator[tuple[str, str, float]]:
    """Expected against true features of a region, over all its segmentations."""
    candidates = _candidates(text, words, weights)
    size = len(words)
    ahead = np.full(size + 1, -np.inf)
    back = np.full(size + 1, -np.inf)
    ahead[0] = back[size] = 0.0
    for i in range(size):
        ahead[i + 1] = np.logaddexp(ahead[i + 1], ahead[i])
        for n, _, scores in candidates[i]:
            for s in scores.values():
                ahead[i + n] = np.logaddexp(ahead[i + n], ahead[i] + s)
    for i in range(size - 1, -1, -1):
        back[i] = back[i + 1]
        for n, _, scores in candidates[i]:
            for s in scores.values():
                back[i] = np.logaddexp(back[i], s + back[i + n])
    for i in range(size):
        for n, place, scores in candidates[i]:
            for kind, s in scores.items():
                step = ((kind, *place) in truth) - np.exp(ahead[i] + s + back[i + n] - back[0])
                if abs(step) > 1e-3:
                    for f in features(text, *place):
                        yield kind, f, step


def train(texts: list[str], epochs: int = EPOCHS, rate: float = 0.3) -> Weights:
    """Fit the model to the spans that the patterns find in ``texts``.

    Regions with a number that almost has the form of personal data are left out: they are
    what the model is to judge. Regions without any span teach it what ordinary numbers are.
    """
    examples = []
    for text in texts:
        certain = pattern_spans(text)
        for words in regions(text):
            if words:
                low, high = words[0][0], words[-1][1]
                truth = {s for s in certain if low <= s[1] and s[2] <= high}
                rest = "".join(" " if any(s <= i < e for _, s, e in truth) else text[i]
                               for i in range(low, high)) if high - low < 2000 else "@"
                if "@" not in rest and not re.search(r"([0-9][ .()-]*){9}", rest):
                    examples.append((text, words, truth))
    weights: Weights = {}
    totals: dict[tuple[str, str], float] = {}
    for _ in range(epochs):
        for text, words, truth in examples:
            for kind, f, step in list(_gradient(text, words, truth, weights)):
                key = (kind, f)
                totals[key] = totals.get(key, 1.0) + step * step
                weights[key] = weights.get(key, 0.0) + rate * step / totals[key] ** 0.5
    return {k: w for k, w in weights.items() if abs(w) > 1e-3}


def find_spans(text: str, weights: Weights) -> list[dict]:
    """The certain spans and those the model adds where no certain one lies."""
    certain = pattern_spans(text)
    spans = [(k, s, e, True) for k, s, e in certain]
    if weights:
        places = sorted((s, e) for _, s, e in certain)
        starts = [s for s, _ in places]
        for words in regions(text):
            for kind, start, end in decode(text, words, weights):
                near = np.searchsorted(starts, end)
                if all(e <= start for _, e in places[max(0, near - len(KINDS)):near]):
                    spans.append((kind, start, end, False))
    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return [{"kind": k, "start": s, "end": e, "sure": sure} for k, s, e, sure in spans]


def training_texts(docs: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> list[str]:
    """The lines with digits or at signs of at most ``rows`` different texts: those with the least
    fingerprints.

    Of each text up to 20 lines are taken, and of each line 2,000 characters.
    """
    clue = "[0-9]{3}|@"
    lines = F.slice(F.filter(F.split("_text", "\n"), lambda x: x.rlike(clue)), 1, 20)
    keyed = docs.where(F.col(text).rlike(clue)).select(
        F.xxhash64(text).alias("_order"), F.col(text).alias("_text"))
    # Fingerprints spread evenly, so a share of their range holds about twice the texts needed
    # and only these are gathered, however large the corpus.
    texts = keyed.agg(F.approx_count_distinct("_order")).first()[0]
    last = 2**64 // max(1, texts // (2 * rows)) - 2**63 - 1
    picked = keyed.where(F.col("_order") <= last).select(
        "_order", F.array_join(F.transform(lines, lambda x: F.substring(x, 1, 2000)), "\n")
        .alias("_text")).dropDuplicates(["_order"]).orderBy("_order").limit(rows)
    return [r["_text"] for r in picked.collect()]


def find_personal_data(docs: DataFrame, weights: Weights, text: str = "text",
                       out: str = "personal_data") -> DataFrame:
    """Add the array ``out`` with the spans of personal data, by kind and place.

    ``start`` and ``end`` (exclusive) count characters. ``sure`` tells the spans whose form was
    checked from those that only the model found. A null text has none. A column named ``out``
    is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([find_spans(t.as_py() or "", weights) for t in texts], type=_SPANS)

    return docs.withColumn(out, F.arrow_udf(run, SPANS)(F.col(text)))
