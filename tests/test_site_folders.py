"""Schema discovery over XML site folders. All rows are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from xml.etree import ElementTree

import pytest

from sitepulse import jobs
from sitepulse.sources import site_folders
from sitepulse.sources.tables import load

ROWS = ['<row Id="1" Score="-2" Share="1.50" Flag="True" At="2024-01-02T03:04:05.123" Note="a&#xA;b &lt;i&gt;" Big="{}"/>'.format(2**70),
        "<row\n  Score='7'\r\n\tId='2' Share=\"1.5\" Flag=\"\" Note=\"two\nlines\" id=\"x\" Empty=\"\" site=\"s\" />",
        '<row Id="2" Share="1.5" Flag="" Note="two lines" Score="7" Empty="" id="x" site="s"/>',
        '<row Id="3" Score="9 />', '<row Id="4" Note="a & b"/>', '<row Id="5"/> tail', '<row Id="6" Id="6"/>',
        '<row Id="8">', '<row Id="9" Note="&#128512;" At="2024-13-01T00:00:00"', "<row />", "<rowing/>"]


@pytest.fixture
def folder(scratch):
    for site in ("a.example", "b.example"):
        os.makedirs(os.path.join(scratch, "in", site))
        with open(os.path.join(scratch, "in", site, "Things.xml"), "w", newline="") as f:
            f.write('﻿<?xml version="1.0"?>\n<things>\n' + "\n".join(ROWS) + "\n</things>\n")
    return scratch


def test_columns_are_found_and_typed(spark, folder):
    found = site_folders.load_site_folders(
        site_folders.records_in_files(spark, f"{folder}/in/*/*.xml"), f"{folder}/out")
    assert {r[1]: tuple(r[2:]) for r in found.collect()} == {
        "Id": ("bigint", 4, 2), "Score": ("bigint", 4, 2), "Share": ("double", 4, 1), "Flag": ("boolean", 2, 1),
        "At": ("timestamp_ntz", 2, 1), "Note": ("string", 4, 2), "Big": ("double", 2, 1), "id": ("string", 2, 1),
        "Empty": ("string", 2, 1), "site": ("string", 2, 1)}
    things = spark.read.parquet(f"{folder}/out/Things")
    assert things.count() == 6 and {"id_2", "site_2"} <= set(things.columns)
    assert {r["Note"] for r in things.collect()} == {"a\nb <i>", "two lines", None}
    assert spark.read.parquet(f"{folder}/out/_malformed").count() == 12


def test_registered_load_finds_what_an_xml_parser_finds(spark, sf001, scratch):
    texts, held = defaultdict(str), defaultdict(set)
    for r in load(spark, sf001, "folder_lines").dropDuplicates(["file_path", "line_no"]).orderBy("file_path", "line_no").collect():
        texts[r["file_path"]] += r["line"] + "\n"
    for path, text in texts.items():
        for record in re.findall(r"<row\s[^<]*", text):
            try:
                attributes = ElementTree.fromstring(record.strip()).attrib
            except ElementTree.ParseError:
                continue
            held[path].add(tuple(sorted(attributes.items())))
    want = defaultdict(int)
    for path, rows in held.items():
        for name, value in (x for row in rows for x in row):
            want[os.path.basename(path)[:-4], name] += value != ""
    got = {(r["table_name"], r["column_name"]): r["filled"] for r in jobs.load_site_folders(spark, sf001, f"{scratch}/out").collect()
           if r["column_type"] != "string"}
    assert len(got) > 20 and got == {k: want[k] for k in got}
    assert {k[0] for k in want} | {"_malformed"} == set(os.listdir(f"{scratch}/out"))
