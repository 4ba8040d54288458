"""Test license scanning against brute-force sliding-window containment."""

import math
import random
import re

import pyarrow as pa
import pytest

from mulescope.llm import queries
from mulescope.llm.license_templates import TEMPLATES
from mulescope.llm.licenses import TemplateIndex, rows_per_band, scan_licenses
from tests.llm.corpus import prose, make_texts_df

NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Apache License": "Apache-2.0",
    "CC BY-NC": "CC-BY-NC-4.0",
    "General Public License": "GPL-3.0",
    "MIT License": "MIT",
}


def get_shingles(text: str) -> list[tuple]:
    words = re.findall(r"\w+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text: str, template: str) -> float:
    target = get_shingles(template)
    shingles = get_shingles(text)
    window = math.ceil(1.25 * len(target))
    overlap = max(
        len(set(target) & set(shingles[i : i + window])) for i in range(len(shingles))
    )
    return overlap / len(set(target))


@pytest.mark.parametrize(
    "template", [*TEMPLATES["MIT"], *TEMPLATES["ISC"], "All rights reserved"]
)
def test_lsh_scan_matches_brute_force_containment(template):
    rng, texts = random.Random(0), []
    for i in range(150):
        # Deliberately corrupt the template with word substitutions, deletions and insertions.
        words = template.split()
        for pos in rng.sample(range(len(words)), min(i % 6, len(words))):
            words[pos] = rng.choice(["other", "", f"extra {words[pos]}"])
        texts.append(f"{prose(i % 23, i)} {' '.join(words)} {prose(3 + i % 5, 0)}")
    actual = TemplateIndex({"x": [template]}, 0.8, 0.999).scan(pa.array(texts))
    expected = [best_containment(text, template) for text in texts]
    assert [[match.containment for match in matches] for matches in actual] == [
        [containment] if containment >= 0.8 else [] for containment in expected
    ]
    assert min(expected) < 0.8 and max(expected) == 1


def test_each_template_matches_only_its_own_license():
    names, texts = zip(
        *[(name, text) for name, variants in TEMPLATES.items() for text in variants]
    )
    actual = TemplateIndex(TEMPLATES, 0.8, 0.999).scan(pa.array(texts))
    assert [{match.license for match in matches} for matches in actual] == [
        {n} for n in names
    ]


STANDARD_HEADER = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "{} Public License as published by the Free Software Foundation; either version {} of the "
    "License, or (at your option) any later version."
)
REAL_WORLD_NOTICES = {
    STANDARD_HEADER.format("program", "Affero General", 3): "AGPL-3.0",
    STANDARD_HEADER.format("program", "General", 2): "GPL-2.0",
    STANDARD_HEADER.format("program", "Lesser General", 3): "LGPL-3.0",
    STANDARD_HEADER.format("library", "Lesser General", 2.1): "LGPL-2.1",
    "Released under the GNU General Public License v3.0 or later": "GPL-3.0",
    "GNU Lesser General Public License v2.1 only": "LGPL-2.1",
    "available under the AGPLv3": "AGPL-3.0",
    "Photo: CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "(CC BY-ND 4.0)": "CC-BY-ND-4.0",
    "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": "CC-BY-NC-ND-4.0",
    "see https://creativecommons.org/licenses/by-sa/3.0/": "CC-BY-SA-3.0",
    "// SPDX-License-Identifier: MIT": "MIT",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
}


def plain_matches(text: str) -> list[tuple]:
    """Find each template's best span by brute force, then keep the best of overlapping matches."""
    shingles = get_shingles(text)
    candidates = []
    selected = []
    for name, target in [
        (name, get_shingles(t)) for name in TEMPLATES for t in TEMPLATES[name]
    ]:
        hits, spans = [
            pos for pos, shingle in enumerate(shingles) if shingle in target
        ], []
        for last in hits:
            window = {
                shingles[i]: i
                for i in hits
                if 0 <= last - i < math.ceil(1.25 * len(target))
            }
            spans.append(
                (name, len(window) / len(set(target)), min(window.values()), last + 3)
            )
        candidates.append(max(spans, key=lambda span: span[1], default=(name, 0, 0, 0)))
    for match in sorted(candidates, key=lambda m: (-m[1], m[2] - m[3], m)):
        offsets = set(range(*match[2:]))
        if match[1] >= 0.8 and all(
            2 * len(offsets & {*range(*m[2:])}) <= len(offsets) for m in selected
        ):
            selected.append(match)
    return sorted(selected)


def test_real_world_notices_match_expected_license():
    actual = TemplateIndex(TEMPLATES, 0.8, 0.999).scan(
        pa.array(list(REAL_WORLD_NOTICES))
    )
    assert [[match.license for match in matches] for matches in actual] == [
        [name] for name in REAL_WORLD_NOTICES.values()
    ]


def test_multi_template_scan_matches_brute_force():
    rng, texts = random.Random(0), []
    notices = [*REAL_WORLD_NOTICES] * 10 + [
        t for variants in TEMPLATES.values() for t in variants
    ]
    for i, notice in enumerate(notices):
        # Put two notices in each text and deliberately corrupt them.
        words = f"{notice} {prose(i % 4, i)} {rng.choice(notices)}".split()
        for pos in rng.sample(range(len(words)), i % 3):
            words[pos] = rng.choice(["other", "", f"extra {words[pos]}"])
        texts.append(" ".join([prose(i % 11, 0), *words]))
    actual = TemplateIndex(TEMPLATES, 0.8, 0.999).scan(pa.array(texts))
    assert list(map(sorted, actual)) == list(map(plain_matches, texts))


def test_rows_per_band_is_maximized_subject_to_recall_guarantee():
    assert [rows_per_band(size, 0.8, 0.999) for size in (1, 8)] == [1, 2]
    assert rows_per_band(8, 0.8, 0.99) == 3
    with pytest.raises(ValueError, match="cannot guarantee"):
        rows_per_band(1, 0.8, 1 - 1e-12)


def test_scan_handles_edge_case_rows(spark):
    long_text = "word " * 300_000 + "“ALL  RIGHTS\nRESERVED”"
    dual_license = "Under the MIT License; CC BY 4.0. Under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, dual_license),
        (5, "all rights"),
        (5, "reserved"),
    ]
    actual = scan_licenses(make_texts_df(spark, rows)).orderBy("doc_id").collect()
    assert actual == [
        (None, ["CC-BY-4.0", "MIT"], [("MIT", 1.0, 0, 4), ("CC-BY-4.0", 1.0, 4, 8)]),
        (1, [], []),
        (2, [], []),
        (3, [name := NOTICES["All rights reserved"]], [(name, 1.0, 300_000, 300_003)]),
        *[(5, [], [])] * 2,
    ]
    assert scan_licenses(make_texts_df(spark, [])).collect() == []


def test_license_query_detects_notices_in_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents")
    actual = queries.license_matches(spark, data_dir).join(docs, "doc_id").collect()
    assert len(actual) == 1000 and any(row.licenses for row in actual)
    for row in actual:
        assert row.licenses == sorted(
            name for words, name in NOTICES.items() if words in row.text
        )
