"""Licence scan by sentence rules.

A text is cut into sentences, each is normalised, and known licence sentences
get their identifier. The sequence of identifiers is then matched against rules:
ordered lists of identifiers that make up a licence notice. Longer rules win
over shorter ones at the same place. All steps are column expressions.

Odd input: null text is empty text and has no licences. Repeated rows are
scanned alike. Sentences between those of a rule don't hinder it when they hold
no licence sentence themselves. An empty table gives an empty result. Long texts
are scanned whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.text import let, text_or_empty

#: Identifier and pattern (over normalised text) of known licence sentences.
#: Identifiers are single letters, so that a text's sequence is a short string.
SENTENCES = {
    "n": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "o": r"the above copyright notice and this permission notice shall be included in all copies",
    "p": r"the software is provided as is without warranty of any kind",
    "b": r"you may not use this file except in compliance with the licen[sc]e",
    "c": r"you may obtain a copy of the licen[sc]e at",
    "A": r"software distributed under the licen[sc]e is distributed on an as is basis",
    "d": r"redistribution and use in source and binary forms with or without modification are permitted",
    "e": r"redistributions of source code must retain the above copyright notice",
    "f": r"redistributions in binary form must reproduce the above copyright notice",
    "g": r"the names? of .* may (?:not )?be used to endorse or promote products",
    "q": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided",
    "Q": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted(?! provided)",
    "D": r"the software is provided as is and the author disclaims all warranties",
    "P": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "O": r"the origin of this software must not be misrepresented",
    "V": r"altered source versions must be plainly marked as such",
    "N": r"this notice may not be removed or altered from any source distribution",
    "B": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
    "F": r"this program is distributed in the hope that it will be useful",
    "Y": r"you should have received a copy of the gnu (?:lesser |affero )?general public licen[sc]e",
    "r": r"this is free and unencumbered software released into the public domain",
    "v": r"cc0|creative commons zero|waived all copyright and related or neighbou?ring rights",
    "w": r"all rights reserved",
    # Titles of licence texts, which stand alone or before the copyright line.
    "M": r"^(?:the )?mit licen[sc]e(?: mit)?(?: copyright .*)?$",
    "C": r"^apache licen[sc]e version 2 0 january 2004",
    "G": r"^gnu general public licen[sc]e version 3 29 june 2007",
    "H": r"^gnu general public licen[sc]e version 2 june 1991",
    "E": r"^eclipse public licen[sc]e v(?:ersion)? ?2 0",
    "L": r"^mozilla public licen[sc]e version 2 0",
}
#: Words after which a sentence names the licences that it grants, SPDX tags included.
GRANT = r"\b(?:spdx licen[sc]e identifier|(?:licen[sc]ed|released|distributed|available) under|(?:under|subject to) the terms of) .*"
VERSION = r" ?(?:version |v ?)?"
GPL = (r"\bgnu (?:general )?public licen[sc]e(?: gpl)?(?: as published by the free software foundation)?(?: either)?"
       rf"{VERSION}%s\b|\bversion %s of the gnu general public licen[sc]e|\bgpl{VERSION}%s\b")
BY, NC, SA, ND = (r"\b(?:cc|creative commons) (?:by|attribution)", " (?:nc|non ?commercial)", " (?:sa|share ?alike)",
                  r" (?:nd|no ?deriv(?:ative)?s?)\b")
#: Identifier and pattern of licence names, which count after a grant only.
NAMES = {
    "m": r"\bmit(?: licen[sc]e| (?:and|or) (?:the )?(?:apache|bsd|gnu|gpl))|(?<=identifier .{0,80})\bmit\b",
    "a": rf"\bapache(?: software)?(?: licen[sc]e)?{VERSION}2\b",
    "h": GPL.replace("%s", "3"),
    "i": GPL.replace("%s", "2"),
    "j": r"\bgnu (?:lesser|library) (?:general )?public licen[sc]e|\blgpl",
    "k": r"\bgnu affero (?:general )?public licen[sc]e|\bagpl",
    "l": rf"\b(?:mozilla public licen[sc]e|mpl){VERSION}2\b",
    "R": r"\bbsd 3 clause|\b(?:3|three) clause bsd|\b(?:new|modified|revised) bsd",
    "S": r"\bbsd 2 clause|\b(?:2|two) clause bsd|\bsimplified bsd",
    "I": r"\bisc licen[sc]e|(?<=identifier .{0,80})\bisc\b",
    "Z": r"\bzlib\b",
    "J": rf"\b(?:eclipse public licen[sc]e|epl){VERSION}2\b",
    "K": rf"\b(?:eclipse public licen[sc]e|epl){VERSION}1\b",
    "T": r"\bboost software licen[sc]e|\bbsl 1 0",
    "U": r"\bunlicen[sc]e\b",
    "x": f"{BY}{NC}{SA}",
    "y": f"{BY}(?:{NC}{ND}|{ND}{NC})",
    "s": f"{BY}{NC}(?!{SA}|{ND})",
    "t": f"{BY}{SA}",
    "z": f"{BY}{ND}(?!{NC})",
    "u": f"{BY}(?!{NC}|{SA}|{ND})",
}

#: Licence and the ordered sentence identifiers that state it, most specific first.
RULES = [
    ("MIT", "Mnop"), ("MIT", "nop"), ("MIT", "no"), ("MIT", "np"), ("Apache-2.0", "abcA"), ("Apache-2.0", "abc"),
    ("Apache-2.0", "ab"), ("BSD-3-Clause", "defg"), ("BSD-2-Clause", "def"), ("ISC", "qD"), ("0BSD", "QD"),
    ("Zlib", "POVN"), ("BSL-1.0", "B"), ("GPL-3.0", "hFY"), ("GPL-2.0", "iFY"), ("LGPL", "jFY"), ("AGPL", "kFY"),
    ("ISC", "q"), ("0BSD", "Q"), ("MIT", "n"), ("MIT", "m"), ("MIT", "M"), ("Apache-2.0", "a"), ("Apache-2.0", "C"),
    ("BSD-3-Clause", "R"), ("BSD-2-Clause", "S"), ("ISC", "I"), ("Zlib", "Z"), ("EPL-2.0", "J"), ("EPL-2.0", "E"),
    ("EPL-1.0", "K"), ("BSL-1.0", "T"), ("GPL-3.0", "h"), ("GPL-3.0", "G"), ("GPL-2.0", "i"), ("GPL-2.0", "H"),
    ("LGPL", "j"), ("AGPL", "k"), ("MPL-2.0", "l"), ("MPL-2.0", "L"), ("Unlicense", "r"), ("Unlicense", "U"),
    ("CC-BY-NC-SA", "x"), ("CC-BY-NC-ND", "y"), ("CC-BY-NC", "s"), ("CC-BY-SA", "t"), ("CC-BY-ND", "z"), ("CC-BY", "u"),
    ("CC0-1.0", "v"), ("Proprietary", "w"),
]
#: A sentence without any of these can't be a known one.
HINT = r"(?i)licen[sc]e|\bl?a?gpl|\bmpl\b|under (?:the )?apache|permi|redistribut|warrant|copyright|creative commons|\bcc0|all rights|unencumbered|endorse|misrepresented|altered|as.is|in the hope"


def sentences(text: Column) -> Column:
    """Normalised sentences that may speak of licences: small letters, single spaces, no punctuation.

    Sentences end at full stops before white space and at empty lines, so that
    wrapped lines stay together (but for SPDX tags) and version numbers stay whole, also after "v."
    and in "; either version 2".
    """
    ends = r"(?<=[.;:!?])(?<!\b[vV]\.|Identifier:)\s+(?![\s*#/]*either\b)|\n\s*\n|(?<=Identifier:[^\n]{1,80})\n|\n(?=\S+ +(?:under|is licensed))"
    parts = F.filter(F.split(text, ends), lambda s: s.rlike(HINT))
    return F.transform(parts, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))


def identify(sentence: Column) -> Column:
    """Identifiers of all that a normalised sentence states, in order; empty if it is unknown."""
    def places(part: Column, patterns: dict[str, str]) -> list[Column]:
        # Counted from the sentence's end, where a grant ends too.
        return [F.struct(F.regexp_instr(part, F.lit(pattern)).alias("at"), F.length(part).alias("size"), F.lit(name).alias("name"))
                for name, pattern in patterns.items()]

    def ordered(granted: Column) -> Column:
        found = F.filter(F.array(*places(sentence, SENTENCES), *places(granted, NAMES)), lambda x: x["at"] > 0)
        return F.array_join(F.transform(F.array_sort(F.transform(
            found, lambda x: F.struct((x["at"] - x["size"]).alias("at"), x["name"].alias("name")))), lambda x: x["name"]), "")

    return let(F.regexp_extract(sentence, GRANT, 0), ordered)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sequence, licenses): known sentences in order, and the distinct licences they state.

    Free licences reserve all rights too, so these words count only where no other licence is stated.
    """
    text = F.col("_text")
    sequence = F.when(text.rlike(HINT), F.array_join(F.transform(sentences(text), identify), "")).otherwise("")
    marked = reduce(lambda found, rule: F.regexp_replace(found, rule[1][1], f"<{rule[0]}>"), enumerate(RULES), F.col("sequence"))
    numbers = F.regexp_extract_all(marked, F.lit(r"<(\d+)>"), F.lit(1))
    names = F.array(*(F.lit(name) for name, _ in RULES))
    stated = let(names, lambda known: F.array_distinct(F.transform(numbers, lambda n: F.get(known, n.cast("int")))))
    return (docs.select(F.col(id_col), text_or_empty(text_col).alias("_text"))
            .select(id_col, sequence.alias("sequence"))
            .select(id_col, "sequence", let(stated, lambda found: F.when(
                F.size(found) > 1, F.array_remove(found, "Proprietary")).otherwise(found)).alias("licenses")))
