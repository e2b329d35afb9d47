"""Licence scans against containment computed at every place."""

from __future__ import annotations

import re

import numpy as np
import pytest

from carecascade.llm import licences


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def shingles(items: list[str]) -> set[tuple]:
    return {tuple(items[i:i + 5]) for i in range(len(items) - 4)}


def stated(doc: str, templates: list[tuple[str, set]]) -> set[str]:
    """Licences of the templates that no other beats at any shingle of a text with one notice."""
    inside = shingles(words(doc))
    matches = [(licence, own & inside, (len(own & inside) / len(own), len(own & inside))) for licence, own in templates]
    matches = [m for m in matches if m[2][0] >= 0.8]
    return {licence for licence, found, match in matches if not any(found & other and match < best for _, other, best in matches)}


@pytest.mark.parametrize("most_broadcast", [licences.MOST_BROADCAST_WINDOWS, 0])
def test_finds_whole_and_changed_notices(spark, monkeypatch, most_broadcast):
    """Made-up texts around each template: whole, with one word changed, and cut to its first half."""
    monkeypatch.setattr(licences, "MOST_BROADCAST_WINDOWS", most_broadcast)
    draw = np.random.default_rng(5)
    rows, want = [], set()
    templates = [(licence, shingles(words(text))) for licence, text in licences.TEMPLATES]
    for licence, text in licences.TEMPLATES:
        for change in ("none", "word", "half"):
            for _ in range(8):
                own = text.split()
                if change == "word":
                    own[len(own) // 3] = "changed"
                if change == "half":
                    own = own[:len(own) // 2]
                noise = [f"w{i}" for i in draw.integers(0, 99, int(draw.integers(0, 40)))]
                doc = " ".join([*noise, *own, *noise[::-1]])
                rows.append((len(rows), doc, None))
                want |= {(rows[-1][0], other) for other in stated(doc, templates)}
    rows += [(-1, None, None), (-2, "", None), (-3, "the MIT License", None), (-4, "word " * 50_000, None),
             (-5, "Released under the MIT License.", None), (-5, "Released under the MIT License.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    got = licences.find_licences(docs, licences.known_templates(spark)).collect()
    assert {(r.doc_id, r.licence) for r in got} == want | {(-5, "MIT")}
    assert len(got) == len(want) + 1
    assert licences.find_licences(docs.limit(0), licences.known_templates(spark)).count() == 0


def test_names_the_version_that_is_stated(spark):
    """Made-up notices that differ from those of another licence in a few words, and two notices in one text."""
    grant = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
             "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    notices = {
        "This work is licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3": {"GPL-3.0"},
        "This work is licensed under the GNU General Public License, version 9": {"GPL"},
        grant.format("", 2): {"GPL-2.0"}, grant.format("Affero ", 3): {"AGPL-3.0"}, grant.format("Lesser ", 3): {"LGPL-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "Creative Commons CC0 1.0 Universal": {"CC0-1.0"},
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0": {"MIT", "Apache-2.0"},
    }
    docs = spark.createDataFrame([(i, f"some words before {text} and after") for i, text in enumerate(notices)], "doc_id long, text string")
    got = {i: set() for i in range(len(notices))}
    for r in licences.find_licences(docs, licences.known_templates(spark)).collect():
        got[r.doc_id].add(r.licence)
    assert got == dict(enumerate(notices.values()))


def test_notices_of_one_shingle_are_hardly_missed(spark):
    """Made-up texts that differ in the words around a short notice."""
    draw = np.random.default_rng(7)
    rows = [(i, " ".join([*(f"w{n}" for n in draw.integers(0, 9999, 1 + i % 9)), "Released under the MIT License",
                          *(f"w{n}" for n in draw.integers(0, 9999, 8))])) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    templates = spark.createDataFrame([("MIT", "Released under the MIT License")], "licence string, text string")
    assert licences.find_licences(docs, templates).count() >= len(rows) - 3
