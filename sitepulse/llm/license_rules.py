"""License detection by ordered signature rules.

A rule is a phrase of words, matched whatever stands between them. Rules for
the sentences that license texts and notices consist of are written out one by
one; those for citations are composed from license families, their versions
and the ways of citing them. A rule runs only on texts that hold its keywords;
where detections overlap, the one of higher priority suppresses those inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.columns import table

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are reported wherever they stand.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, names in running text, versions.
FAMILIES = [
    ("apache", ["apache license", "apache software license", "asl"], ["1.0", "1.1", "2.0"]),
    ("gpl", ["gnu general public license", "gnu gpl", "gpl"], ["1.0", "2.0", "3.0"]),
    ("lgpl", ["gnu lesser general public license", "gnu lgpl", "lgpl"], ["2.0", "2.1", "3.0"]),
    ("agpl", ["gnu affero general public license", "gnu agpl", "agpl"], ["1.0", "3.0"]),
    ("gfdl", ["gnu free documentation license", "gfdl"], ["1.1", "1.2", "1.3"]),
    ("mpl", ["mozilla public license", "mpl"], ["1.0", "1.1", "2.0"]),
    ("epl", ["eclipse public license", "epl"], ["1.0", "2.0"]),
    ("cddl", ["common development and distribution license", "cddl"], ["1.0", "1.1"]),
    ("eupl", ["european union public licence", "eupl"], ["1.1", "1.2"]),
    ("osl", ["open software license", "osl"], ["1.0", "2.0", "3.0"]),
    ("artistic", ["artistic license"], ["1.0", "2.0"]),
    ("boost", ["boost software license", "bsl"], ["1.0"]),
    ("odbl", ["open database license", "odbl"], ["1.0"]),
]
#: Licenses without versions.
PLAIN = {
    "mit": ["mit license", "expat license", "licensed under mit"],
    "bsd": ["bsd license", "2 clause bsd", "3 clause bsd", "4 clause bsd", "bsd 2 clause", "bsd 3 clause"],
    "isc": ["isc license"], "zlib": ["zlib license"], "unlicense": ["unlicense org", "the unlicense"],
    "public-domain": ["dedicated to the public domain", "released into the public domain"],
    "proprietary": ["proprietary and confidential", "may not be reproduced without permission"],
}
#: Label, keywords and pattern of sentences and names. A blank stands for anything between two words.
SIGNATURES = [
    ("mit", "hereby obtaining", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "mit", "(?:released|distributed|available|licensed) under (?:the )?(?:terms of the )?mit(?: license)?"),
    ("mit", "mit", "license mit"),
    ("bsd", "redistribution binary", "redistributions? and use in source and binary forms(?: with or without modification)?"),
    ("bsd", "endorse derived", "may be used to endorse or promote products derived from this software"),
    ("bsd", "bsd", "(?:released|distributed|available|licensed) under (?:the |a )?(?:new |modified |simplified )?bsd(?: license)?"),
    ("isc", "fee purpose", "permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee"),
    ("zlib", "misrepresented origin", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("apache", "apache", "(?:you may not use this file except in compliance with the )?license you may obtain a copy"
     " of the license at https? www apache org licenses"),
    ("apache-2.0", "apache", "apache org licenses license 2 0(?: txt| html)?"),
    ("apache-2.0", "apache", "(?:license|licensed under|under) (?:the )?apache (?:v|version )?2(?: 0)?"),
    ("gpl", "redistribute gnu", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute lesser", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "redistribute affero", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "documentation gnu", "under the terms of the gnu free documentation license"),
    ("mpl-2.0", "mozilla", "subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("epl", "eclipse accompanying", "accompanying materials are made available under the terms of the eclipse public license"),
    ("boost-1.0", "boost", "distributed under the boost software license version 1 0"),
    ("cc0-1.0", "cc0", "cc0 (?:v|version )?1 0(?: universal)?"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero 1 0"),
    ("cc0", "cc0", "(?:under|license|creative commons) cc0"),
    ("public-domain", "waived neighboring", "waived all copyright and related (?:or|and) neighboring rights"),
    ("public-domain", "domain", "(?:this (?:work|file|text|image|book) is|placed|been placed) in the public domain"),
    ("ofl-1.1", "font", "sil open font license(?: version 1 1| 1 1)?"),
    ("psf", "python", "python software foundation license(?: version 2)?"),
    ("php", "php", "php license version 3 0?1?"),
    ("afl", "academic", "academic free license(?: version)?(?: [123] [0-9])?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("ncsa", "illinois", "university of illinois (?:ncsa )?open source license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "(?:the )?beerware license"),
    ("cecill", "cecill", "cecill(?: [abc])?(?: free software)? license"),
    ("vim", "vim", "vim license"),
    ("openssl", "openssl", "openssl license"),
    ("busl", "business", "business source license(?: 1 1)?"),
    ("sspl", "server", "server side public license"),
    ("elastic", "elastic", "elastic license(?: 2 0)?"),
    ("commons-clause", "commons", "commons clause (?:license )?condition"),
    ("ogl", "government", "open government licence(?: v?[123](?: 0)?)?"),
    ("odc-by", "odc", "odc by(?: 1 0)?"),
    ("pddl", "dedication", "public domain dedication and license"),
    ("proprietary", "unauthorized copying", "unauthorized copying of this (?:file|document|software|work)"),
    ("proprietary", "confidential", "confidential and proprietary"),
    ("proprietary", "reproduced part",
     "no part of this (?:publication|book|work|document) may be reproduced"),
    ("proprietary", "redistributed", "may not be published broadcast rewritten or redistributed"),
]
#: Creative Commons terms as words.
CC_WORDS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s(?: works)?"}
CC_TERMS = ["by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


class Rule(NamedTuple):
    label: str
    priority: int
    confidence: float
    phrase: str
    keywords: frozenset[str]
    pattern: re.Pattern


def phrase_pattern(phrase: str) -> re.Pattern:
    """Matches the words of a phrase in a row, with any other characters between them."""
    return re.compile(f"(?<!{_WORD}){_GAP.join(map(re.escape, phrase.split()))}(?!{_WORD})")


def _signature(label: str, priority: int, confidence: float, keywords: str, pattern: str) -> Rule:
    """A rule written as a regular expression, in which blanks match like those of phrases."""
    gaps = pattern.replace(" ?", f"(?:{_GAP})?").replace(" ", _GAP)
    return Rule(label, priority, confidence, "", frozenset(keywords.split()),
                re.compile(f"(?<!{_WORD})(?:{gaps})(?!{_WORD})"))


def _rule(label: str, priority: int, confidence: float, phrase: str) -> Rule:
    return Rule(label, priority, confidence, phrase, frozenset(phrase.split()), phrase_pattern(phrase))


@cache
def rules() -> list[Rule]:
    """All rules, highest priority first: a cited version before a bare name."""
    found = []
    for family, names, versions in FAMILIES:
        for v in versions:
            forms = {v.replace(".", " "), v.removesuffix(".0").replace(".", " ")}
            for form in forms:
                tag = f"spdx license identifier {family} {form}"
                found.append(_rule(f"{family}-{v}", 0, 1.0, tag))
                for name in names:
                    links = [" version ", " v ", " v"]
                    if " " in name or " " in form or name.endswith("gpl"):
                        # A short name before a single digit is often something else.
                        links.append(" ")
                    if " " not in name:
                        links.append("v")
                    found += [_rule(f"{family}-{v}", 1, 0.95, f"{name}{link}{form}") for link in links]
        found += [_rule(family, 2, 0.7, name) for name in names if " " in name]
    for terms in CC_TERMS:
        label = "cc-" + terms.replace(" ", "-")
        for v in CC_VERSIONS:
            found += [_rule(f"{label}-{v}", p, 0.95, f"{lead} {terms} {v.replace('.', ' ')}")
                      for p, lead in ((0, "spdx license identifier cc"), (1, "cc"), (1, "creative commons"))]
            words = " ".join(CC_WORDS[t] for t in terms.split())
            found.append(_signature(f"{label}-{v}", 1, 0.95, "commons attribution",
                                    f"(?:creative )?commons {words}(?: license)? (?:version )?{v.replace('.', ' ')}"))
        found.append(_rule(label, 2, 0.7, f"creative commons {terms}"))
    for label, phrases in PLAIN.items():
        found.append(_rule(label, 0, 1.0, f"spdx license identifier {label.replace('-', ' ')}"))
        found += [_rule(label, 2, 0.8, p) for p in phrases]
    found += [_signature(label, 1 if re.search("[0-9]$", label) else 2, 0.9, keywords, pattern)
              for label, keywords, pattern in SIGNATURES]
    return sorted(found, key=lambda r: r.priority)


@cache
def _by_keyword() -> dict[str, list[Rule]]:
    """The rules under the longest keyword of each."""
    found: dict[str, list[Rule]] = {}
    for r in rules():
        found.setdefault(max(sorted(r.keywords), key=len), []).append(r)
    return found


@cache
def _base() -> list[tuple[str, tuple[str, ...], re.Pattern]]:
    return [(label, tuple(p.split()), phrase_pattern(p)) for p, label in BASE_PHRASES.items()]


def detect(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, label and confidence of each detection in a lower-cased text.

    A detection inside another of the same or a higher priority is dropped.
    """
    words = set(_WORDS.findall(text))
    spans = [(m.start(), -m.end(), r.priority, r)
             for keyword, some in _by_keyword().items() if keyword in words
             for r in some if r.keywords <= words for m in r.pattern.finditer(text)]
    kept: list[tuple[int, int, str, float]] = []
    # How far the detections of each priority reach that start no later than the one at hand.
    reach = [0] * (1 + max((s[2] for s in spans), default=0))
    for start, end, priority, rule in sorted(spans, key=lambda s: s[:3]):
        if max(reach[:priority + 1]) < -end:
            kept.append((start, -end, rule.label, rule.confidence))
            reach[priority] = -end
    return kept


def scan(text: str | None) -> tuple:
    """Word count, base places and their first and last word, base labels, all labels, score."""
    text = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    places = [(m.start(), label) for label, parts, pattern in _base()
              if all(p in text for p in parts) for m in pattern.finditer(text)]
    found = detect(text)
    n_words = len(_WORDS.findall(text))
    base = sorted({label for _, label in places})
    # Words before a place: whatever precedes it ends at a word's edge.
    ends = [len(_WORDS.findall(text, 0, at)) for at in (min(places)[0], max(places)[0])] if places else [None, None]
    labels = sorted({*base, *(label for _, _, label, _ in found)})
    score = max([0.5 * bool(places), *(c for *_, c in found)])
    return n_words, len(places), *ends, ",".join(base), ",".join(labels), float(score)


_WORDS = re.compile(f"{_WORD}+")
_FIELDS = ("n_words long, n_base long, first_word long, last_word long, "
           "base_labels string, labels string, score double")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each document cites.

    Returns per row ``doc_id``, ``n_words``, ``n_base`` (places where a base
    phrase stands), ``first_word`` and ``last_word`` (the smallest and largest
    word position of such a place, from 0; null without any), ``base_labels``
    and ``labels`` (sorted, comma-joined, empty without any) and ``score``
    (confidence of the surest detection, 0 without any). Null texts count as
    empty; repeated rows fare alike; an empty table gives no rows.
    """
    def scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in _FIELDS.split(", ")]
        for f in frames:
            out = pd.DataFrame([scan(t) for t in f["text"]], columns=names)
            out[["first_word", "last_word"]] = out[["first_word", "last_word"]].astype("Int64")
            out.insert(0, "doc_id", f["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scanned, f"doc_id {kind}, {_FIELDS}")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License citations of every document."""
    return scan_licenses(table(spark, folder, "documents"))
