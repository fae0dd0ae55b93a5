import re
from re import _parser

from tillpoint.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made-up notices in odd spellings, with nulls, repeats and words next to a phrase.
TEXTS = [
    None, "", "...", "a", " x y. ", "CC-BY cc  by cc by", "ccc by cc bye", "General\nPublic LICENSE, all rights reserved. All Rights Reserved",
    "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "Released under the MIT License.",
    "É licence général public license K", "SPDX-License-Identifier: GPL-3.0-or-later", "word " * 5000 + "All rights reserved " * 300,
]


def places(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = []
    for label, phrase in licenses.PHRASES:
        asked = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(asked)] == asked]
    return len(words), sorted(found)


def test_words_and_phrases_equal_brute_force(spark):
    rows = spark.createDataFrame([(i % 3 or None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, notices string")
    got = licenses.scan(rows).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        assert (row["n_words"], sorted((p["start"], p["label"]) for p in row["phrases"])) == places(row["text"])
    labels = {r["text"]: [p["label"] for p in r["notices"]] for r in got}
    assert labels["Licensed under the Apache License, Version 2.0."] == ["apache-2.0"]
    assert labels["Released under the MIT License."] == ["mit"]
    assert labels["SPDX-License-Identifier: GPL-3.0-or-later"] == ["gpl-3.0"]
    assert licenses.scan(rows.limit(0)).count() == 0


def test_a_rule_is_reached_through_its_gate():
    for label, _, keyword, _ in licenses.rules():
        assert keyword == keyword.lower(), label
    assert len(licenses.rules()) > 200


def examples(parsed):
    """Texts that a regular expression matches; each of its alternatives is in one of them."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "IN":
                parts.append([chr(v) if str(k) == "LITERAL" else chr(v[0]) if str(k) == "RANGE" else "1" for k, v in value])
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts.append([""] * (value[0] == 0) + examples(value[2]))
            case "SUBPATTERN":
                parts.append(examples(value[-1]))
            case "BRANCH":
                parts.append([e for branch in value[1] for e in examples(branch)])
    plain = [p[0] for p in parts]
    return list(dict.fromkeys("".join([*plain[:i], e, *plain[i + 1 :]]) for i, p in enumerate(parts) for e in p)) or [""]


def test_keywords_and_gates_let_every_alternative_of_a_rule_through():
    for label, _, keyword, pattern in licenses.rules():
        for text in examples(_parser.parse(pattern)):
            assert re.fullmatch(pattern, text), (label, text)
            assert keyword in f" {text} ", (label, text)
            assert any(gate in text for gate in licenses.GATES), (label, text)


def test_short_names(spark):
    want = {f"SPDX-License-Identifier: {i}": i.lower() for i in ("MIT", "MPL-2.0", "LGPL-2.1", "AGPL-3.0", "ISC", "EPL-2.0", "Apache-2.0", "MIT-0")}
    want |= {"SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1", "released under the GNU GPL": "gpl", "under the GNU GPL v3": "gpl-3.0"}
    got = licenses.scan(spark.createDataFrame([(t,) for t in want], "text string")).collect()
    assert {r["text"]: [p["label"] for p in r["notices"]] for r in got} == {t: [label] for t, label in want.items()}
