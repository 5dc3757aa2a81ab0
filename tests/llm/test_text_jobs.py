"""Models, scans and joins over whole texts against brute force or held-out labels."""

from __future__ import annotations

import re

import numpy as np
import pytest

from sitepulse.llm import personal_data, similar_documents
from sitepulse.llm.decontaminate import find_contamination
from sitepulse.llm.license_rules import detect, rules, scan_licenses
from sitepulse.llm.quality_model import quality_of, train
from sitepulse.llm.similar_documents import group_similar
from sitepulse.llm.toxicity import score_toxicity, train_chain
from tests.llm.conftest import prose


def test_contamination_matches_brute_force(spark, make, odd_rows):
    item, short = prose(900, 40).replace("é", "e"), "only four words here"
    words = item.split()
    rows = [*odd_rows, (30, "a", f"{prose(5, 50)} {' '.join(words[10:23]).upper()} {prose(6, 50)}"),
            (31, "a", " ".join(words[:12])), (32, "a", f"x {short}! {prose(7, 400)}"), (33, "a", item)]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (None, "no id")], "item_id long, text string")
    got = {r["doc_id"]: r for r in find_contamination(make(rows), items).collect()}
    assert (got[30]["n_hit"], got[30]["item_ids"], got[30]["contaminated"]) == (13, ["1"], True)
    assert got[31]["n_hit"] == 0 and got[33]["n_hit"] == got[33]["n_words"]
    assert (got[32]["n_hit"], got[32]["item_ids"], got[32]["contaminated"]) == (4, ["2"], False)
    assert all(not got[i]["contaminated"] for i, *_ in odd_rows if i is not None)
    assert (got[None]["n_hit"], got[None]["item_ids"], got[None]["contaminated"]) == (2, [], True)
    assert find_contamination(make(rows), items.limit(0)).where("n_hit > 0").count() == 0


def _groups(rows):
    sets = []
    for _, _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[j:j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), rows[k][0]) for s, k in zip(sets, label)]


def _near_copies():
    rows = [(i, "a", prose(i, 60 + i)) for i in range(10)]
    for i in range(40):
        words = prose(3, 150).lower().split()
        for k in range(i % 7):
            words[(37 * i + 11 * k) % len(words)] = f"new{k}"
        rows.append((10 + i, "a", " ".join(words)))
    return [*rows, (90, "a", "two words"), (91, "a", "two  words"), (92, "a", "words two"), (93, "a", None), (94, "a", "")]


@pytest.mark.parametrize("tile", [4000, 8])
def test_groups_match_all_pairs(make, monkeypatch, tile):
    monkeypatch.setattr(similar_documents, "TILE", tile)
    rows = _near_copies()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(make(rows)).collect()}
    assert [got[i] for i, *_ in rows] == _groups(rows)


def test_keys_of_sets_do_not_depend_on_empty_texts_beside_them(make):
    full, empty = (0, "a", prose(80, 60)), (1, "a", "")
    keys = [similar_documents._sets(make(rows).coalesce(1)).where("doc_id = 0").first()["node"] for rows in ([full], [full, empty])]
    assert keys[0] == keys[1]


def test_documents_with_a_common_passage_are_not_compared(make, monkeypatch):
    monkeypatch.setattr(similar_documents, "TILE", 8)
    compared, links = [], similar_documents._links
    monkeypatch.setattr(similar_documents, "_links", lambda members: compared.append(members.count()) or links(members))
    passage = prose(500, 120).lower()
    rows = [(i, "a", f"{passage} {prose(501 + i, 80).lower()}") for i in range(60)]
    rows.append((60, "a", f"{rows[7][2]} again"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(make(rows)).collect()}
    assert [got[i] for i, *_ in rows] == _groups(rows) and got[60][1] == 7
    assert compared == [2]


def test_groups_of_odd_rows(make, odd_rows):
    got = group_similar(make(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {r["doc_id"]: r["component_id"] for r in got}[5] == 4
    assert group_similar(make([])).count() == 0


def test_documents_without_id_link_others(make):
    words = prose(70, 100).lower().split()
    first, last = [f"new{i}" for i in range(8)] + words[8:], words[:-8] + [f"new{i}" for i in range(8)]
    rows = [(1, "a", " ".join(first)), (None, "a", " ".join(words)), (None, "a", " ".join(words)),
            (2, "a", " ".join(last)), (None, "a", prose(71, 100)), (3, "a", prose(72, 100))]
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in group_similar(make(rows)).collect())
    assert got == [(0, 0), (0, 1), (0, 1), (1, 1), (2, 1), (3, 3)]


def _plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, p in patterns.items():
        for m in re.finditer(p, text):
            n = re.sub("[^0-9]", "", m.group())
            if {"email": True, "phone": 8 <= len(n) <= 15, "card": 16 <= len(n) <= 19 and personal_data.luhn(n or "0"),
                "ip": kind == "ip" and max(map(int, m.group().split("."))) <= 255}[kind]:
                yield m.start(), m.end(), kind


def test_strict_spans_match_the_patterns():
    random = np.random.default_rng(2)
    for _ in range(5000):
        text = "".join(random.choice(list("0123455..@@+-- ()_aZ,"), random.integers(0, 40)))
        assert personal_data.strict_spans(text) == list(_plain_spans(text)), text


def test_random_field_adds_what_resembles_personal_data():
    # Addresses and numbers made up for the test.
    texts = [f"write to user{i}@mail{i}.example.com or +1 (555) 555-{1000 + i} from 10.0.{i % 200}.7 on day {i}" for i in range(150)]
    field = personal_data.train(texts)
    strict, spans = personal_data.find_spans("call +1 (555) 555-0199 now, room 12", field)
    assert [s[2] for s in strict] == ["phone"] and set(strict) <= set(spans) and len(spans) == 1
    assert personal_data.find_spans(None, field) == personal_data.find_spans("a" * 200_000 + "@", field) == ([], [])


def test_random_field_finds_altered_forms():
    # Sentences with altered addresses and numbers, and with what only resembles them, made up for the test.
    field = personal_data.train([prose(i, 50) for i in range(5)])
    unseen = list(personal_data.made_up_examples(300, seed=99))
    right = sum(set(personal_data.find_spans(text, field)[1]) == set(spans) for text, spans in unseen)
    assert right >= 0.98 * len(unseen)
    find = lambda text: [(text[a:b], kind) for a, b, kind in personal_data.find_spans(text, field)[1]]
    assert find("Mail jane.roe at mail dot example dot org today") == [("jane.roe at mail dot example dot org", "email")]
    assert find("or (555) 555-0142, room 12") == [("(555) 555-0142", "phone")]
    # A valid card number given twice, which is one number too long for the strict pattern.
    assert find("4111111111111111 4111111111111111") == [("4111111111111111", "card")] * 2
    assert not find("order 4111111111111112 of 2024-05-06 10:11, look at the dot com boom")


def test_long_regions_are_decoded_in_blocks(monkeypatch):
    text = "5 5 3 1 " * 3000 + "roe at example dot org 4111 1111 1111 1111 x " * 40
    field = personal_data.train([])
    whole = field.decode(text, 0, len(text))
    for block in (7, 100):
        monkeypatch.setattr(personal_data, "BLOCK", block)
        assert field.decode(text, 0, len(text)) == whole
    assert len(whole) == 80


def test_licenses(make, odd_rows):
    assert 300 <= len(rules()) <= 900
    rows = [*odd_rows, (40, "a", "Licensed under CC-BY 4.0. All rights\nreserved; all rights reserved"),
            (41, "a", "under the GNU General Public License, version 3."), (42, "a", "SPDX-License-Identifier: MIT")]
    got = {r["doc_id"]: r for r in scan_licenses(make(rows)).collect()}
    assert tuple(got[40])[2:7] == (3, 2, 9, "cc-by,reserved", "cc-by,cc-by-4.0,reserved")
    assert got[41]["labels"] == "gpl,gpl-3.0" and got[42]["labels"] == "mit"
    assert got[1]["score"] == 0 and got[1]["first_word"] is None and got[1]["labels"] == ""
    assert [x[2] for x in detect("the apache license, version 2.0 of it")] == ["apache-2.0"]


def test_every_license_rule_finds_its_phrase():
    for r in (r for r in rules() if r.phrase):
        assert (0, len(r.phrase), r.label, r.confidence) in detect(r.phrase), r.phrase
    assert [x[2] for x in detect("under the mpl 2.0 or creative commons by-sa 4.0")] == ["mpl-2.0", "cc-by-sa-4.0"]


LICENSE_TEXTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Released under the terms of the MIT license": "mit", "License: MIT": "mit", "under a BSD-style or 2-clause BSD": "bsd",
    "Redistribution and use in source and binary forms, with or without\n# modification, are permitted": "bsd",
    "may be used to endorse or promote products derived from this software": "bsd", "distributed under the BSD license": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
    "The origin of this software must not be misrepresented;": "zlib",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "except in compliance with the License. You may obtain a copy of the License at https://www.apache.org/licenses/": "apache",
    "License: Apache-2.0": "apache-2.0", "GPLv3": "gpl-3.0", "LGPLv2.1+": "lgpl-2.1",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "under the terms of the GNU Free Documentation License. With no Invariant Sections": "gfdl",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "accompanying materials are made available under the terms of the Eclipse Public License": "epl",
    "Distributed under the Boost Software License, Version 1.0.": "boost-1.0",
    "CC0 1.0 Universal": "cc0-1.0", "creativecommons.org/publicdomain/zero/1.0/": "cc0-1.0", "License: CC0": "cc0",
    "who has waived all copyright and related or neighboring rights in the public domain": "public-domain",
    "This work is in the public domain.": "public-domain", "SIL Open Font License, Version 1.1": "ofl-1.1",
    "the Python Software Foundation License": "psf", "The PHP License, version 3.01": "php", "Academic Free License v. 3.0": "afl",
    "Microsoft Public License (Ms-PL)": "ms-pl", "Microsoft Reciprocal License": "ms-rl", "WTFPL": "wtfpl",
    "University of Illinois/NCSA Open Source License": "ncsa", "the Beerware License": "beerware", "CeCILL-B license": "cecill",
    "the Vim license": "vim", "OpenSSL License": "openssl", "Business Source License 1.1": "busl", "Elastic License 2.0": "elastic",
    "Server Side Public License": "sspl", '"Commons Clause" License Condition v1.0': "commons-clause",
    "Open Government Licence v3.0": "ogl", "ODC-By 1.0": "odc-by", "ODC Public Domain Dedication and License": "pddl",
    "Unauthorized copying of this file, via any medium": "proprietary", "Confidential and proprietary": "proprietary",
    "No part of this book may be reproduced without the publisher": "proprietary",
    "This material may not be published, broadcast, rewritten or redistributed.": "proprietary",
    "Creative Commons Attribution 4.0": "cc-by-4.0", "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa-3.0",
    "Creative Commons Attribution-Non-Commercial-No Derivs 2.0": "cc-by-nc-nd-2.0"}


def test_license_sentences_and_names_are_found():
    for text, label in LICENSE_TEXTS.items():
        assert label in {x[2] for x in detect(text.lower())}, text
    whole = "\n".join(LICENSE_TEXTS).lower()
    for r in rules():
        assert r.phrase or "commons" in r.keywords or r.pattern.search(whole) and r.keywords <= set(re.findall("[a-z0-9]+", whole)), r
    assert not detect("3 asl 2 items, epl 1 and a public domain name")


def test_license_overlaps_in_long_texts():
    random = np.random.default_rng(4)
    parts = ["gnu", "gpl", "version", "2", "0", "general", "public", "license", "cc", "by", "sa", "4", "mit", "under"]
    for _ in range(300):
        text = " ".join(random.choice(parts, 60))
        kept = []
        for r, m in sorted(((r, m) for r in rules() for m in r.pattern.finditer(text)),
                           key=lambda x: (x[0].priority, x[1].start() - x[1].end(), x[1].start())):
            if not any(a <= m.start() and m.end() <= b for a, b in kept):
                kept.append(m.span())
        assert [x[:2] for x in detect(text)] == sorted(kept)
    assert len(detect("the gnu gpl, version 2.0; mit license. " * 50_000)) == 100_000


def test_quality_model_scores_unseen_texts(make, odd_rows):
    good = [prose(i, 80) for i in range(120)]
    bad = [t.replace(" ", " | ") for t in (prose(500 + i, 80) for i in range(60))]
    model = train(good[:80] + bad[:40], [1] * 80 + [0] * 40)
    assert min(map(model.score, good[80:])) > 0.5 > max(map(model.score, bad[40:]))
    scores = make(odd_rows).select(quality_of("text", model).alias("s")).collect()
    assert len(scores) == len(odd_rows) and all(0 <= r["s"] <= 1 for r in scores)
    assert 0 < train([], []).score(None) < 1


def test_toxicity_chain_scores_unseen_texts(make, odd_rows):
    # Insults made up for the test.
    texts = [prose(i, 60) + " you zorgfink" * (4 * (i % 3 == 0)) + " grumblot" * (4 * (i % 6 == 0)) for i in range(600)]
    labels = np.array([[i % 3 == 0, i % 6 == 0] for i in range(600)], int)
    chain = train_chain(texts[:500], labels[:500], ["toxic", "severe"])
    got = np.array([chain.score(t) for t in texts[500:]]) >= 0.5
    assert (got == labels[500:]).mean() > 0.95
    assert score_toxicity(make(odd_rows), chain).count() == len(odd_rows)
