"""Personal data found by patterns and by a semi-Markov conditional random field.

Strict patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The random field adds altered forms, such as "name at host dot org" or
phone numbers without a plus sign. It scores whole spans of tokens, not single
tokens, by features such as their number of digits, and dynamic programming
picks the best segmentation, boundaries and kinds at once. It learns from the
strict findings in a sample of the corpus and from made-up altered forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.columns import table

KINDS = ("email", "ip", "card", "phone")
# Documents that the random field learns from at most, and tokens in one span.
TRAINING_DOCS = 1500
LONGEST = 14

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
# Stretches without white space that hold a digit or an at sign, with others one blank away.
_CHUNK = re.compile(r"[^\s]+")
# "at" and "dot" in place of their signs, in brackets or between blanks.
_AT = re.compile(r" ?[\[({<] ?at ?[\])}>] ?| at ", re.I)
_DOT = re.compile(r" ?[\[({<] ?dot ?[\])}>] ?| dot ", re.I)
_TOKEN = re.compile(rf"{_AT.pattern}|{_DOT.pattern}|[A-Za-z]+|[0-9]+|[^A-Za-z0-9]", re.I)
# Where an address without an at sign may stand: a bracketed "at", or one with a "dot" after the next word.
_ALTERED = re.compile(r"[\[({<] ?at ?[\])}>]|(?<=[A-Za-z0-9]) at (?=[A-Za-z0-9-]+ ?[ \[({<] ?dot[ \])}>])", re.I)
_ADDRESS = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
# Words that hardly are a name or a host: they tell addresses from sentences.
_PLAIN_WORDS = re.compile(r"(?:^|[@.])(?:the|a|an|this|that|it|look|looked|me|us|is|was|and|or|my|your|each|every|one)(?:[@.]|$)", re.I)
_DIGIT_HOST = re.compile("@[0-9]+[.]")
# An address isn't over where another part of its host follows.
_GOES_ON = re.compile(rf"(?:{_DOT.pattern}|[.])[A-Za-z0-9]", re.I)
# Digits in the groups of phone numbers that are written without a country's plus sign.
PHONE_GROUPS = {(3, 3, 4), (1, 3, 3, 4), (3, 4, 4), (5, 6), (4, 3, 4), (2, 2, 2, 2, 2)}
# Tokens whose spans are scored at once.
BLOCK = 4096

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their at signs, so that long texts cost no more than their length."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end(), "email"
        free = m.end() if m else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind and start: character offsets, end exclusive."""
    found = list(_emails(text))
    for m in _IP.finditer(text) if "." in text else ():
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return found


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of a text that could hold personal data, in order and apart."""
    start = end = -1
    near = ((text.rfind(" ", 0, max(0, m.start() - 40)) + 1, text.find(" ", m.end() + 60)) for m in _ALTERED.finditer(text))
    numbers = (m.span() for m in _CHUNK.finditer(text) if re.search("[0-9@]", m.group()))
    for a, b in merge(numbers, ((a, len(text) if b < 0 else b) for a, b in near)):
        if start >= 0 and (a <= end or (a == end + 1 and text[end] == " ")):
            end = max(end, b)
            continue
        if start >= 0:
            yield start, end
        start, end = a, b
    if start >= 0:
        yield start, end


def _features(text: str, before: str, after: str) -> list[float]:
    """What a whole span looks like, and whether it ends where its surroundings do."""
    digits = _NOT_DIGIT.sub("", text)
    n, groups = len(digits), re.findall("[0-9]+", text)
    letters = bool(re.search("[A-Za-z]", text))
    dotted = len(groups) == 4 and text.count(".") == 3 and not letters
    named = letters and "@" not in text and _AT.search(text)
    address = _DOT.sub(".", _AT.sub("@", text)) if named else ""
    grouped = not letters and text[0] != "+" and tuple(map(len, groups)) in PHONE_GROUPS and not re.search("[^0-9 ().-]", text)
    return [
        1.0, bool(named), bool(_ADDRESS.fullmatch(address)), bool(_PLAIN_WORDS.search(address)),
        bool(named and _GOES_ON.match(after)), bool(named and _DIGIT_HOST.search(address)),
        grouped, grouped and (text[0] == "(" or groups[0][0] == "0"), grouped and len({*text} - {*"0123456789"}) == 1,
        "@" in text[1:-1], "." in text.partition("@")[2], letters, text[0] == "+", dotted,
        dotted and all(len(g) <= 3 and int(g) <= 255 for g in groups), n == 0, 1 <= n < 8, 8 <= n <= 12,
        13 <= n <= 15, 16 <= n <= 19 and luhn(digits), n > 19, n >= 16 and not luhn(digits), " " in text or "-" in text,
        "(" in text, not text[0].isalnum() and text[0] not in "+(", not text[-1].isalnum(),
        before.isalnum(), after[0].isalnum(), before in ".+-@", after[0] in "-@", len(groups) > 5]


def _borders(text: str, start: int, end: int) -> np.ndarray:
    """Where the tokens of a region begin and end."""
    return np.fromiter(chain([start], (m.end() for m in _TOKEN.finditer(text, start, end))), np.int64)


def _segments(text: str, borders: np.ndarray, low: int, high: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate segments that end after border ``low`` and by border ``high``, as pairs of border numbers; their features.

    A candidate holds an "at", eight digits, or four with three dots; nothing shorter is personal data.
    """
    start, end = int(borders[0]), int(borders[-1])
    first = max(0, low + 1 - LONGEST)
    at = borders[first:high + 1].tolist()
    tokens = [text[a:b] for a, b in zip(at, at[1:])]
    so_far = np.zeros((3, len(at)), np.int64)
    so_far[:, 1:] = np.cumsum([[len(t) if "0" <= t[0] <= "9" else 0 for t in tokens], [t == "." for t in tokens],
                               [t == "@" or bool(_AT.fullmatch(t)) for t in tokens]], axis=1)
    opens = np.array([not t[0].isspace() for t in tokens] + [False])
    closes = np.array([False] + [not t[-1].isspace() for t in tokens])
    found = []
    for size in range(1, min(LONGEST, len(tokens)) + 1):
        digits, dots, marks = so_far[:, size:] - so_far[:, :-size]
        fits = ((digits >= 8) | (marks > 0) | ((digits >= 4) & (dots >= 3))) & opens[:-size] & closes[size:]
        i = np.flatnonzero(fits) + first
        found.append(np.stack([i, i + size], axis=1)[i + size > low])
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))].tolist()
    rows = []
    for i, j in pairs:
        a, b = at[i - first], at[j - first]
        rows.append(_features(text[a:b], text[a - 1:a] if a > start else " ", text[b:min(b + 8, end)] or " "))
    return [(i, j) for i, j in pairs], np.array(rows, float).reshape(len(rows), N_FEATURES)


# The place of the feature for phone numbers in groups.
GROUPED = 6
N_FEATURES = len(_features("0", " ", " "))


@dataclass
class SpanField:
    """A weight per kind and feature. Tokens outside any span score 0."""

    weights: np.ndarray

    def gradient(self, n: int, pairs: list, features: np.ndarray, truth: dict) -> np.ndarray:
        """Of the log-likelihood of the true spans, by the forward-backward algorithm."""
        scores = features @ self.weights.T
        segment = np.logaddexp.reduce(scores, axis=1)
        ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = back[n] = 0.0
        ending: list[list[int]] = [[] for _ in range(n + 1)]
        starting: list[list[int]] = [[] for _ in range(n + 1)]
        for s, (i, j) in enumerate(pairs):
            ending[j].append(s)
            starting[i].append(s)
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[pairs[s][0]] + segment[s] for s in ending[j])])
        for i in range(n - 1, -1, -1):
            back[i] = np.logaddexp.reduce([back[i + 1], *(back[pairs[s][1]] + segment[s] for s in starting[i])])
        edge = np.array([ahead[i] + back[j] for i, j in pairs]) - ahead[n]
        expected = np.exp(scores + edge[:, None])
        seen = np.zeros_like(expected)
        for s, pair in enumerate(pairs):
            if pair in truth:
                seen[s, truth[pair]] = 1.0
        return (seen - expected).T @ features

    def decode(self, text: str, start: int, end: int) -> list[Span]:
        """The best segmentation of a region.

        Time grows with the region's length. Features are held for a block of
        tokens at a time, so long regions take a few bytes a character.
        """
        borders = _borders(text, start, end)
        n = len(borders) - 1
        best, length, kind = np.zeros(n + 1), np.zeros(n + 1, np.int8), np.zeros(n + 1, np.int8)
        for low in range(0, n, BLOCK):
            high = min(n, low + BLOCK)
            pairs, features = _segments(text, borders, low, high)
            scores = features @ self.weights.T
            done = low
            for (i, j), value, k in zip(pairs, scores.max(axis=1).tolist(), scores.argmax(axis=1).tolist()):
                while done < j:
                    done += 1
                    best[done] = best[done - 1]
                if best[i] + value > best[j]:
                    best[j], length[j], kind[j] = best[i] + value, j - i, k
            best[done:high + 1] = best[done]
        found, j = [], n
        while j > 0:
            i = j - max(1, int(length[j]))
            if length[j]:
                found.append((int(borders[i]), int(borders[j]), KINDS[kind[j]]))
            j = i
        return found


def made_up_examples(n: int, seed: int = 5) -> Iterator[tuple[str, list[Span]]]:
    """Sentences with altered personal data, and as many with what only resembles it; all made up."""
    random = np.random.default_rng(seed)
    pick = lambda *options: options[random.integers(len(options))]
    digits = lambda k: "".join(map(str, random.integers(0, 10, k)))
    word = lambda: "".join(random.choice(list("abcdefghiklmnoprstuvw"), random.integers(3, 9)))
    for _ in range(n):
        left, right = pick("", "write to ", "call ", "contact: ", "or "), pick("", " now", " for more", ", please", ".")
        at, dot = pick((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", "."), ("[at]", "."), (" AT ", " DOT "))
        name = word() + pick("", "", digits(2), "." + word(), "_" + word())
        email = name + at + word() + pick("", dot + word()) + dot + pick("com", "org", "net", "de", "example", "io")
        phone = pick(f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                     f"{digits(3)}.{digits(3)}.{digits(4)}", f"1-{digits(3)}-{digits(3)}-{digits(4)}",
                     f"0{digits(2)} {digits(4)} {digits(4)}", f"0{digits(4)} {digits(6)}", f"{digits(3)} {digits(3)} {digits(4)}")
        number = digits(16)
        while not luhn(number):
            number = digits(16)
        # A card number given twice is one number too long for the strict pattern.
        values, kind = pick(([email], "email"), ([phone], "phone"), ([number] * 2, "card"))
        starts = [len(left) + i * (len(v) + 1) for i, v in enumerate(values)]
        yield left + " ".join(values) + right, [(a, a + len(v), kind) for a, v in zip(starts, values)]
        while luhn(number):
            number = digits(16)
        grouped = " ".join(number[i:i + 4] for i in range(0, 16, 4))
        yield left + pick(
            number, grouped, grouped.replace(" ", "-"), digits(13), digits(20), digits(10), digits(7), f"{digits(2)}-{digits(2)}-20{digits(2)}",
            f"20{digits(2)}-{digits(2)}-{digits(2)} {digits(2)}:{digits(2)}", f"{digits(1)}.{digits(2)}.{digits(1)}",
            f"{digits(3)},{digits(3)}", f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", f"300.{digits(3)}.1.999",
            f"look at the {word()} dot com boom", "look at the dot com boom", f"{word()} at {digits(1)} dot {word()}",
            f"meet me at this dot on {word()}", f"{digits(3)} {digits(3)} {digits(3)}", f"{digits(4)} {digits(4)}") + right, []


def train(texts: list[str], epochs: int = 8, examples: int = 500, longest: int = 40) -> SpanField:
    """Learn from the strict findings in ``texts`` and from made-up altered forms.

    Up to ``examples`` regions with strict findings and as many without are
    used, those of at most ``longest`` tokens and five times as many
    characters, and twice ``examples`` of made-up sentences.
    """
    field = SpanField(np.zeros((len(KINDS), N_FEATURES)))
    field.weights[:, 0] = -2.0
    chosen: dict[bool, list] = {True: [], False: []}

    def example(text: str, start: int, end: int, spans: list[Span]) -> tuple | None:
        borders = _borders(text, start, end)
        if len(borders) > longest:
            return None
        pairs, features = _segments(text, borders, 0, len(borders) - 1)
        place = {int(b): i for i, b in enumerate(borders)}
        truth = {(place[a], place[b]): KINDS.index(k) for a, b, k in spans if a in place and b in place}
        return (len(borders) - 1, pairs, features, truth) if pairs else None

    for text in texts:
        known = strict_spans(text)
        for start, end in regions(text):
            inside = [s for s in known if start <= s[0] and s[1] <= end]
            if end - start > 5 * longest or len(chosen[bool(inside)]) >= examples:
                continue
            given = example(text, start, end, inside)
            # Nobody has marked the altered forms of the corpus, so regions that may hold some teach nothing.
            if given and not given[2][:, [1, GROUPED]].any():
                chosen[bool(inside)].append(given)
    made = [example(t, *r, spans) for t, spans in made_up_examples(examples) for r in regions(t)]
    data = [x for x in [*chosen[True], *chosen[False], *made] if x]
    random, seen = np.random.default_rng(11), np.full(field.weights.shape, 1e-3)
    for _ in range(epochs):
        for i in random.permutation(len(data)):
            step = field.gradient(*data[i]) - 1e-4 * field.weights
            seen += step * step
            field.weights += 0.3 * step / np.sqrt(seen)
    return field


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Strict spans, and all spans: with those that the random field adds beside them."""
    if not text or not (re.search("[0-9@]", text) or _ALTERED.search(text)):
        return [], []
    order = lambda s: (KINDS.index(s[2]), s[0], s[1])
    strict = sorted(strict_spans(text), key=order)
    taken, added = sorted((a, b) for a, b, _ in strict), []
    starts = np.array([a for a, _ in taken])
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else starts
    for start, end in regions(text):
        for a, b, kind in field.decode(text, start, end):
            before = int(np.searchsorted(starts, b))
            if not before or ends[before - 1] <= a:
                added.append((a, b, kind))
    return strict, sorted(strict + added, key=order)


def fit(docs: DataFrame, size: int = TRAINING_DOCS) -> SpanField:
    """Learn from at most ``size`` documents with digits or at signs, chosen by a hash of their id."""
    sample = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    chosen = sample.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    rows = sample.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text")
    return train([r["text"] for r in rows.toLocalIterator()])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """The personal data in each text.

    Returns per row ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (strict findings), ``strict`` and ``spans``: the strict and all
    findings as kind:start:end in characters, end exclusive, comma-joined by
    kind and start. Null and empty texts have none; repeated rows fare alike;
    an empty table gives no rows.
    """
    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for text in f["text"]:
                strict, spans = find_spans(text, field)
                kinds = [k for *_, k in strict]
                rows.append((*(kinds.count(k) for k in KINDS), _joined(strict), _joined(spans)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "strict", "spans"])
            out.insert(0, "doc_id", f["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(found, f"doc_id {kind}, {counts}, strict string, spans string")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data, a digest of the strict findings, and all findings."""
    docs = table(spark, folder, "documents")
    return find_personal_data(docs, fit(docs)).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("strict").cast("binary"), 256).alias("base_sha256"), "spans")
