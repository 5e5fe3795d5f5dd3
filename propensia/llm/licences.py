"""Licence notices in texts, by sentence identifiers and ordered rules.

Sentences are joined where lines wrap, normalised and looked up among known licence sentences, each with an
identifier.  The identifiers of a text, in order, are then matched with rules; the
longest comes first and takes its identifiers, so that a notice that quotes part of another isn't reported twice.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from propensia.llm.words import slices

# Known licence sentences, normalised: lower case, one space between words, marks dropped but for dots in numbers.
# {v} stands for a version number, {version} for one that may be missing, {this} for words like "this project is", which
# may be missing, {under} for words like "released under the terms of", and {free} and {later} for what GNU notices share.
SENTENCES = {
    "apache-header": r"{this}licensed under the apache license version {v}(?: the license)?",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at(?: http\S*| https\S*| www\S*)?.*",
    "apache-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-see": r"see the license for the specific language governing permissions and limitations under the license",
    "apache-name": r"{this}{under}apache(?: licen[sc]e)?{version}",
    "mit-name": r"{this}{under}mit licen[sc]e",
    "mit-title": r"(?:the )?mit licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r"the software is provided as is without warranty of any kind.*",
    "isc-name": r"{this}{under}isc licen[sc]e",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
    "bsd-name": r"{this}{under}(?:2 clause |3 clause |new |simplified )?bsd licen[sc]e",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd-no-endorsement": r"neither the name of .* may be used to endorse or promote products derived from this software.*",
    "gpl-name": r"{this}{under}(?:gnu )?(?:gpl|general public licen[sc]e){version}",
    "gpl-free": r"{free} the gnu general public license {later}",
    "gpl-only": r"{free} the gnu general public license version {v} as published by the free software foundation",
    "gpl-only-of": r"{free} version {v} of the gnu general public license as published by the free software foundation",
    "gpl-hope": r"(?:\S+ ){1,5}is distributed in the hope that it will be useful but without any warranty.*",
    "lgpl-name": r"{this}{under}(?:gnu )?(?:lgpl|lesser general public licen[sc]e){version}",
    "lgpl-free": r"{free} the gnu (?:lesser|library) general public license {later}",
    "agpl-name": r"{this}{under}(?:gnu )?(?:agpl|affero general public licen[sc]e){version}",
    "agpl-free": r"{free} the gnu affero general public license {later}",
    "mpl-subject": r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?{v}",
    "mpl-name": r"{this}{under}(?:mpl|mozilla public licen[sc]e){version}",
    "epl-available": r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v)? {v}.*",
    "boost-name": r"{this}{under}boost software licen[sc]e{version}",
    "zlib-as-is": r"this software is provided as is without any express or implied warranty",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc0-waiver": r"to the extent possible under law .* waived all copyright and related or neighboring rights to .*",
    "cc0-name": r"{this}{under}(?:cc 0|creative commons zero)(?: v)?(?: 1.0)?(?: universal)?(?: licen[sc]e)?",
    "cc-name": r"{this}licensed under (?:a |the )?(?:cc|creative commons) (?P<kind>by(?: nc)?(?: sa| nd)?) {v}(?: license)?",
    "spdx": r"spdx license identifier (?P<kind>[a-z0-9. ]+?)",
    "reserved": r"all rights reserved",
}
# Ordered sentence identifiers and the licence they stand for; {v} and {kind} come from the first sentence.
RULES = [
    (("apache-header", "apache-comply", "apache-copy", "apache-as-is", "apache-see"), "Apache-{v}"),
    (("gpl-free", "gpl-hope"), "GPL-{v}-or-later"),
    (("gpl-only", "gpl-hope"), "GPL-{v}-only"),
    (("gpl-only-of", "gpl-hope"), "GPL-{v}-only"),
    (("lgpl-free", "gpl-hope"), "LGPL-{v}-or-later"),
    (("agpl-free", "gpl-hope"), "AGPL-{v}-or-later"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("isc-grant", "as-is"), "ISC"),
    (("0bsd-grant", "as-is"), "0BSD"),
    (("bsd-grant", "bsd-no-endorsement"), "BSD-3-Clause"),
    (("apache-header",), "Apache-{v}"),
    (("apache-name",), "Apache-{v}"),
    (("gpl-free",), "GPL-{v}-or-later"),
    (("gpl-only",), "GPL-{v}-only"),
    (("gpl-only-of",), "GPL-{v}-only"),
    (("gpl-name",), "GPL-{v}"),
    (("lgpl-free",), "LGPL-{v}-or-later"),
    (("lgpl-name",), "LGPL-{v}"),
    (("agpl-free",), "AGPL-{v}-or-later"),
    (("agpl-name",), "AGPL-{v}"),
    (("mpl-subject",), "MPL-{v}"),
    (("mpl-name",), "MPL-{v}"),
    (("epl-available",), "EPL-{v}"),
    (("boost-name",), "BSL-{v}"),
    (("cc0-waiver",), "CC0-1.0"),
    (("cc0-name",), "CC0-1.0"),
    (("cc-name",), "CC-{kind}-{v}"),
    (("spdx",), "{kind}"),
    (("mit-grant",), "MIT"),
    (("mit-name",), "MIT"),
    (("mit-title",), "MIT"),
    (("isc-grant",), "ISC"),
    (("isc-name",), "ISC"),
    (("0bsd-grant",), "0BSD"),
    (("bsd-grant",), "BSD-2-Clause"),
    (("bsd-name",), "BSD"),
    (("zlib-as-is",), "Zlib"),
    (("unlicense",), "Unlicense"),
    (("reserved",), "proprietary"),
]
# Each known sentence holds one of these, so other sentences needn't be normalised.
_HINT = re.compile(r"licen[sc]e|permi|copyright|redistribut|as is|warrant|endorse|rights\W+reserved|free software|unencumbered|gpl|cc0|under (?:the )?(?:apache|mpl)", re.I)
# A sentence ends at its mark, but not after "v.", or at a line without words; comment marks aren't words.
_END = re.compile(r"(?<!\b[vV])[.!?]++(?=\s|$)|\n[^\w\n]*+(?=\n)")
_PART = re.compile(r"[^\n;]+")
_SHARED = {
    "{this}": r"(?:this (?:project|work|software|program|library|package|repository|code|file) is )?",
    "{under}": r"(?:released|licensed|distributed|available) under (?:the )?(?:terms of (?:the )?)?",
    "{free}": r"(?:\S+ ){1,5}is free software you can redistribute it and or modify it under the terms of",
    "{later}": r"as published by the free software foundation either version {v} of the license or at your option any later version",
    "{version}": r"(?:(?: version| ?v)? {v})?(?: or (?:any )?later(?: version)?| only)?(?: licen[sc]e)?",
    "{v}": r"(?P<v>\d+(?:\.\d+)*)",
}


def _compiled(pattern: str) -> re.Pattern:
    """The pattern with line ends allowed between its words; it ends where a line does."""
    for name, words in _SHARED.items():
        pattern = pattern.replace(name, words)
    pattern = pattern.replace(".* ", r"[\s\S]*? ")
    return re.compile(f"(?:{pattern})".replace(" ", r"\s") + r"(?=\n|\Z)")


_KNOWN = [(name, _compiled(pattern)) for name, pattern in SENTENCES.items()]


def normalised(sentence: str) -> str:
    """Lower case, words parted by one space, and of the marks only the dots inside numbers."""
    return " ".join(re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", sentence.lower()))


def _known_in(text: str, start: int, end: int) -> list[tuple[str, dict, int]]:
    """Known sentences in a part of a text, each of one or more whole lines."""
    parts = [(m.start(), plain) for m in _PART.finditer(text, start, end) if (plain := normalised(m[0]))]
    joined = "\n".join(plain for _, plain in parts)
    found, at, done = [], 0, 0
    for place, plain in parts:
        if at >= done:
            for name, pattern in _KNOWN:
                if match := pattern.match(joined, at):
                    found.append((name, match.groupdict(), place))
                    done = match.end()
                    break
        at += len(plain) + 1
    return found


def sentence_ids(text: str) -> list[tuple[str, dict, int]]:
    """Identifier, details and first character of each licence sentence of a text, in order."""
    found, ends, at = [], None, -1
    for hint in _HINT.finditer(text):
        if hint.start() < at:
            continue
        if ends is None:
            ends = [0, *(m.end() for m in _END.finditer(text)), len(text)]
        k = bisect_right(ends, hint.start())
        at = ends[k]
        found += _known_in(text, ends[k - 1], at)
    return found


def licences_of(ids: list[tuple[str, dict, int]]) -> list[str]:
    """Licences whose rules match the identifiers in a row; an identifier serves one rule."""
    used, out = [False] * len(ids), {}
    for wanted, licence in RULES:
        for i in range(len(ids) - len(wanted) + 1):
            part = range(i, i + len(wanted))
            if not any(used[k] for k in part) and tuple(ids[k][0] for k in part) == wanted:
                details = {k: "-".join((v or "").upper().split()) for k, v in ids[i][1].items()}
                out.setdefault(licence.format(**{"v": "", "kind": ""} | details).strip("-"), ids[i][2])
                for k in part:
                    used[k] = True
    return sorted(out, key=out.get)


def _scanned(batches):
    for batch in slices(batches):
        found = [sentence_ids(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([licences_of(x) for x in found], pa.list_(pa.string())),
             pa.array([[name for name, _, _ in x] for x in found], pa.list_(pa.string()))],
            names=["doc_id", "licences", "sentences"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``licences`` in order of appearance, and the ids of its licence ``sentences``.

    Null and empty texts have neither, and an empty table gives an empty one.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scanned, "doc_id long, licences array<string>, sentences array<string>")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
