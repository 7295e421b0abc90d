import re

import pytest

from tripscope.llm import licences


@pytest.mark.parametrize("text,want", [
    ("MIT", (["mit"], True)), ("MIT OR GPL-2.0-only", (["gpl-2.0-only", "mit"], True)), ("MIT AND GPL-2.0-only", (["gpl-2.0-only", "mit"], False)),
    ("(MIT OR GPL-3.0) AND Apache-2.0 */", (["apache-2.0", "gpl-3.0", "mit"], True)), ("GPL-2.0 OR MIT AND GPL-3.0", (["gpl-2.0", "gpl-3.0", "mit"], False)),
    ("GPL-2.0-only WITH Classpath-exception-2.0", (["gpl-2.0-only with classpath-exception-2.0"], False)),
    ("", None), ("AND MIT", None), ("(MIT", None), ("MIT OR", None), ("(MIT OR (ISC))", (["isc", "mit"], True)),
])
def test_expressions(text, want):
    assert licences.parse_expression(text) == want


def test_notices_equal_brute_force(spark):
    rows = [
        None, "", "Released under the MIT License.", "under the mit license under the MIT license", "Apache License, Version 2.0; CC-BY-NC 4.0", "cc by ncx",
        "éunder the mit license", "under\nthe\tmit--license cc by nc by nc", "// SPDX-License-Identifier: (MIT OR Apache-2.0) */\nx", "word " * 30000 + "cc by nc",
    ]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_words string")
    got = {r.id: r for r in licences.find_licences(frame, phrases=licences.STATED).collect()}
    for i, text in enumerate(rows):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(p, k) for p in licences.STATED for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert got[i].n_words == len(words)
        assert sorted((n.phrase, n.word) for n in got[i].notices) == sorted(places), text
    assert got[8].tagged == ["apache-2.0", "mit"] and got[8].permissive and got[0].permissive is None
