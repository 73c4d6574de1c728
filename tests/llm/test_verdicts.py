"""Verdicts on lines, licences, URLs and secrets, by hand-worked cases and plain versions.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest
import xxhash
from pyspark.sql import functions as F

from remitflow.llm import fingerprints, licenses, mixing, quality_model, quality_rules, queries, secrets, simhash, url_filter

KEY = "Zk3vQ9xT7LmW2pRs8YbN4cHd"


def test_furniture_phrases_count_where_they_fill_the_line(spark):
    lines = {"They design in wood.": True, "The catalog in the hall is old.": True, "He read more than the others.": True,
             "She had to log in twice before the page about her trip came up.": True,
             "Read more": False, "Log in | Sign up": False, "Please click here to read more.": False,
             "\u00a9 2020 Acme. All rights reserved.": False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0]: r[1] for r in rows.select("line", quality_rules.line_passes(F.col("line"))).collect()} == lines


BSD = """Copyright (c) 2020, Acme. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSE = "3. Neither the name of Acme nor the names of its contributors may be used to endorse or promote products.\n"
ZLIB = """This software is provided 'as-is', without any express or implied warranty.
Permission is granted to anyone to use this software for any purpose, including commercial applications.
1. The origin of this software must not be misrepresented.
2. Altered source versions must be plainly marked as such.
3. This notice may not be removed or altered from any source distribution."""


@pytest.mark.parametrize("text, names", [
    (BSD + ENDORSE, ["BSD-3-Clause"]), (BSD, ["BSD-2-Clause"]), (ZLIB, ["Zlib"]),
    ("Copyright Acme. All rights reserved.", ["Proprietary"]),
    ("The MIT License (MIT)\n\nCopyright (c) 2020 Acme", ["MIT"]), ("The MIT licence is short.", []),
    ("// SPDX-License-Identifier: MIT", ["MIT"]), ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
     ["EPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice appears.", ["ISC"]),
])
def test_licences_of_texts_tags_and_titles(spark, text, names):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan(docs).first().licenses == names


def test_url_model_blocks_unwanted_names_and_few_others(spark):
    unwanted, ordinary = ["adult", "spam", "casino", "porn", "poker", "ads"], ["orchard", "thimble", "weatherby", "museum", "lantern", "meadow"]
    rows = [(name in unwanted, f"https://{name}-{other}.example.org/en/4") for name in unwanted + ordinary
            for other in ("zone", "mail", "win", "now", "hub", "my")]
    pages = spark.createDataFrame(rows, "page_id boolean, url string")
    model = url_filter.train_on_urls(spark.createDataFrame(url_filter.default_labels()))
    found = url_filter.judge(pages.union(pages), model).toPandas()
    assert len(found) == 144
    blocked = found.groupby("page_id").verdict.apply(lambda v: (v == "block").mean())
    assert blocked[True] > 0.55 and blocked[False] < 0.15
    assert url_filter.judge(pages.limit(0), model).count() == 0


def test_shaped_secrets_match_plain_expressions():
    draw = random.Random(4)
    parts = ["password", "Token", "api_key", ":", "=", " ", '"', "'", "\n", "AKIA", "A1B2C3D4" * 2, "f0" * 13, "abc", "k.e/y+", "\u017f"]
    meter = secrets.NoveltyMeter(b"")
    for _ in range(300):
        text = "".join(draw.choices(parts, k=40))
        plain = [(m.start(), "assign", m.end()) for m in re.finditer(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII)
            if len(m[2]) >= 6]
        plain += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [(s, secrets.KINDS[k], e) for s, k, e, _ in secrets.find(text, meter) if k < 3]
        assert sorted(found) == sorted(plain)


def test_long_texts_full_of_secrets_take_linear_time():
    meter = secrets.NoveltyMeter(b"")
    line = f"the token: {KEY} and password words\n"

    def seconds(n: int) -> float:
        start = time.process_time()
        spans = secrets.find(line * n, meter)
        assert len(spans) >= n and KEY not in secrets.without(line * n, [(s, e) for s, _, e, _ in spans], "*")
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 12 * seconds(4000)


def plain_anchors(text: str) -> list[tuple[int, int]]:
    signed = lambda n: n - 2 ** 64 if n >= 2 ** 63 else n
    both = lambda a, b: signed(xxhash.xxh64_intdigest(b, xxhash.xxh64_intdigest(a, 42)))
    octets = lambda n: n.to_bytes(8, "little", signed=True)
    words = [w.encode() for w in text.split()]
    pairs = [both(a, b) for a, b in zip(words, words[1:])]
    return [(i, both(octets(pairs[i]), octets(pairs[i + 2]))) for i in range(len(pairs) - 2)
            if min(pairs[i:i + 3]) in (pairs[i], pairs[i + 2])]


def test_anchors_and_likeness_match_a_plain_version(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randrange(4, 60))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fingerprints.compare_with_edits(docs).collect():
        own, following = plain_anchors(texts[row.doc_id]), plain_anchors(texts[(row.doc_id + 1) % 40])
        assert [(x["at"], x["anchor"]) for x in row.fingerprint] == own
        a, b = {x for _, x in own}, {x for _, x in following}
        assert row.near_next == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_a_third_use_comes_before_any_fourth():
    flow = mixing.route({0: 10.0, 1: 10.0}, {(0, "a"): 60, (1, "a"): 60}, {"a": 60.0})
    assert flow == {(0, "a"): 30, (1, "a"): 30}


def test_columns_of_any_name_pass_through(spark):
    names = ["doc_id", "text", "source", "_key", "kept", "quality", "spans", "_row", "_id", "_text", "size", "taken"]
    rows = [(i, f"token = {KEY} " + "the quiet river runs past the old mill. " * (i + 9), "ab"[i % 2], *"xyzuvwrst") for i in range(6)]
    docs = spark.createDataFrame(rows, names)
    for found in (secrets.redact(docs, b""), quality_model.accepted(docs, quality_model.train(docs), threshold=0.0),
                  simhash.without_near_duplicates(docs), mixing.mixed(docs)):
        kept = found.collect()
        assert found.columns == names and kept and all(tuple(r)[3:] == tuple("xyzuvwrst") for r in kept)
