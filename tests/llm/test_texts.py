"""Operators that judge or change single documents: round trips, hand-worked cases and held-out accuracy."""

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from invented import prose
from propensia.llm.host_reputation import judge_urls
from propensia.llm.language import accepted_documents, fit_language_model, identify_language
from propensia.llm.licences import licences_of, scan_licences, sentence_ids
from propensia.llm.line_chunks import _candidates, _chunked, lines_of, remove_repeated_passages
from propensia.llm.packing import VOCABULARY, pack_documents, piece_lengths
from propensia.llm.personal_data import base_spans, find_personal_data, sanitise
from propensia.llm.toxicity import fit_toxicity_model


def test_packing_round_trip(docs_of, odd_texts):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_documents(docs_of(odd_texts), os.path.join(folder, VOCABULARY)).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(odd_texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == len(r["ids"]) and r["length"] & (r["length"] - 1) == 0 for r in own)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    assert piece_lengths(2048 + 5) == [1024, 1024, 4, 1]


def test_repeated_passages_go_and_the_rest_stays(docs_of, odd_texts):
    passage = prose(80, 70)
    hosts = [prose(i, 50) for i in (81, 82, 83)]
    texts = odd_texts + [f"{hosts[0]}. {passage} {hosts[0][::-1]}", f"{hosts[1]}.\n{passage}\n{hosts[1][::-1]}", hosts[2]]
    docs = docs_of(texts, repeats=["own"] * len(texts))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert all(r["repeats"] == "own" for r in got.values())
    n = len(odd_texts)
    middle = " ".join(passage.split()[14:56])
    assert middle in got[n]["text"] and middle not in got[n + 1]["text"]
    assert got[n + 1]["text"].startswith(hosts[1][:200]) and got[n + 2]["text"] == hosts[2]
    assert [got[i]["text"] for i in range(6)] == texts[:6]
    assert remove_repeated_passages(docs).columns == [*docs.columns, "removed_passages", "removed_chars"]
    assert remove_repeated_passages(docs_of([])).count() == 0
    assert all("".join(lines_of(t)) == t for t in texts if t)


def test_short_passages_and_those_without_marks_are_found(docs_of):
    # Sentences and rows of characters are made up for the test.
    rng = random.Random(5)
    passages = [prose(300 + i, 28) + " " for i in range(30)]
    passages.append(prose(400, 60).replace(".", "") + "\n")
    passages.append("".join(chr(rng.randrange(0x4E00, 0x9000)) + "\u3002" * (i % 9 == 8) for i in range(54)))
    texts = [f"{prose(500 + 2 * i + k, 14)} {p}{prose(700 + 2 * i + k, 14)}" for i, p in enumerate(passages) for k in (0, 1)]
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs_of(texts)).collect()}
    for i, passage in enumerate(passages):
        assert got[2 * i]["text"] == texts[2 * i]
        assert got[2 * i + 1]["text"] == texts[2 * i + 1].replace(passage, ""), i


def test_exact_copies_go_whole_wherever_they_stand(docs_of):
    # The texts are made up for the test; one line is longer than most passages.
    copies = [prose(800 + i, 40) for i in range(20)] + [f"{prose(840, 20)}\n{prose(841, 200).replace('.', '')}\n{prose(842, 20)}"]
    texts = [t for i, copy in enumerate(copies) for t in (copy, prose(900 + i, 30), copy)]
    for parts in (1, 7):
        got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs_of(texts).repartition(parts)).collect()}
        assert [got[i] for i in range(len(texts))] == ["" if i % 3 == 2 else t for i, t in enumerate(texts)]


def test_only_chunks_that_can_make_a_passage_are_joined():
    # Texts made up for the test: one is too short for a passage, one repeats a line, one has no words.
    texts = ["Ab cd. Ef gh. Ij kl. ", "Ab cd. " * 40, None]
    batch = pa.RecordBatch.from_arrays([pa.array([7, 8, 9]), pa.array(texts, pa.string())], names=["doc_id", "text"])
    everything = SimpleNamespace(value=SimpleNamespace(holds=lambda keys: np.ones(len(keys), bool)))
    chunks = list(_chunked([batch]))
    rows = [r for part in _candidates(everything, 20)(chunks) for r in part.to_pylist()]
    assert {r["doc_id"] for r in rows} == {8}
    assert sorted(line for r in rows for line in r["lines"]) == chunks[0].column("line").to_pylist()[1]
    assert len(rows) < 6        # the text of a chunk is sent once for all its places
    assert {r["doc_id"] for part in _candidates(everything, 6)(chunks) for r in part.to_pylist()} == {7, 8}


def test_repeated_passages_against_brute_force(docs_of):
    # Texts are runs of lines from a made-up book, so each line stands in a text at most once.
    rng = random.Random(11)
    book = [prose(2000 + i, 7) + " " for i in range(200)]
    runs = []
    for _ in range(120):
        starts = rng.sample(range(0, 200, 10), 3)
        runs.append([i for s in starts for i in range(s + rng.randrange(4), s + 4 + rng.randrange(7))])
    texts = ["".join(book[i] for i in run) for run in runs]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs_of(texts)).collect()}
    seen = set()
    for d, run in enumerate(runs):
        gone = {i for i in run if book[i].strip() not in got[d]}
        assert got[d].split() == [w for i in run if i not in gone for w in book[i].split()]
        # Only lines that repeat with a neighbour go.
        again = [p for p in zip(run, run[1:]) if p in seen]
        assert gone <= {i for p in again for i in p}
        # Of five or more lines that one earlier text holds in a row, at most the outer ones stay.
        for other in runs[:d]:
            both = set(zip(other, other[1:]))
            common = [p in both for p in zip(run, run[1:])]
            for k in range(len(common) - 3):
                if all(common[k:k + 4]):
                    assert set(run[k + 1:k + 4]) <= gone
        seen |= set(zip(run, run[1:]))


def test_languages_by_held_out_texts(docs_of, odd_texts):
    kinds = {"xa": ["ta", "ri", "mo", "ke"], "xb": ["schu", "bert", "gno", "wulf"]}
    texts = [prose(i, 40, kinds["xa" if i % 2 else "xb"]) for i in range(200)] + odd_texts
    langs = ["xa" if i % 2 else "xb" for i in range(200)] + [None] * len(odd_texts)
    docs = docs_of(texts, lang=langs)
    model = fit_language_model(docs.where("doc_id < 120"))
    got = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert all(got[i]["lang_pred"] == langs[i] and got[i]["accepted"] for i in range(200))
    assert all(got[200 + i]["lang_pred"] == "und" for i in (0, 1, 2, 12))
    assert accepted_documents(docs, model).where("doc_id < 200").count() == 200
    assert fit_language_model(docs.where("lang is null")) is None
    assert identify_language(docs, None).where("accepted").count() == 0


def test_language_models_keep_every_ngram(docs_of):
    # Words are made up for the test.
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(2000)) for _ in range(30)]
    model = fit_language_model(docs_of(texts, lang=["xa"] * 30))
    distinct = {f"    {w} "[i:i + 5] for t in texts for w in t.split() for i in range(len(w) + 1)}
    assert len(distinct) > 200_000 and len(model.models[0].levels[0][0]) == len(distinct)


def test_rare_languages_reject_junk(docs_of):
    # Languages and junk are made up for the test.
    rare = ["schu", "bert", "gno", "wulf"]
    rng = random.Random(4)
    junk = [" ".join("".join(rng.choices("schubertgnowlf", k=10)) for _ in range(40)) for _ in range(10)]
    texts = [prose(i, 40) for i in range(100)] + [prose(i, 40, rare) for i in range(100, 130)] + junk
    docs = docs_of(texts, lang=["xa"] * 100 + ["xb"] * 30 + [None] * 10)
    model = fit_language_model(docs.where("doc_id < 120"))
    kept = {r["doc_id"] for r in accepted_documents(docs, model).collect()}
    assert kept == set(range(130))


def test_toxicity_of_unseen_spellings():
    # Insults and texts are made up for the test.
    texts, toxic = [], []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 3 == 0:
            words[i % 50] = ["zwonkel", "zwonkels", "grubfex"][i % 9 // 3]
        texts.append(" ".join(words))
        toxic.append(i % 3 == 0)
    model = fit_toxicity_model(pa.array(texts), np.array(toxic))
    clean = [prose(1000 + i, 60) for i in range(50)]
    score = model.score(pa.array([*clean, *(c + " zwonkelz" for c in clean), None, ""]))
    assert (score[:50] < 0.5).mean() > 0.9 and (score[50:100] >= 0.5).mean() > 0.9 and (score[100:] < 0.5).all()


def test_rare_insults_and_pairs_of_words_are_learnt():
    # Insults and texts are made up for the test; each insult stands in 6 of 600 texts, at even and odd places.
    rng = random.Random(9)
    insults = [f"{a}{b}" for a in ("zwo", "grub", "fnix", "quay", "hux") for b in ("nkel", "fex", "bzz", "wyrf")]
    texts, toxic = [], []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 5 == 0:
            words.insert(rng.randrange(61), insults[i // 5 % 20])
        texts.append(" ".join(words))
        toxic.append(i % 5 == 0)
    model = fit_toxicity_model(pa.array(texts), np.array(toxic))
    clean = [prose(1000 + i, 60) for i in range(100)]
    shifts = [" ".join(["lu"] * (i % 2) + [c, insults[i % 20], "ta"]) for i, c in enumerate(clean)]
    score = model.score(pa.array(clean + shifts))
    assert (score[:100] < 0.5).mean() > 0.9 and (score[100:] >= 0.5).mean() > 0.9


def test_without_labels_no_text_is_toxic():
    texts = pa.array([prose(1, 30), "", None])
    assert np.allclose(fit_toxicity_model(pa.array([], pa.string()), np.array([])).score(texts), 1 / 3)
    assert (fit_toxicity_model(texts, np.zeros(3)).score(texts) < 0.5).all()


def test_url_rules_and_reputation(spark):
    urls = [None, "no scheme", "HTTPS://A.Example.COM/en/x?q=1#f", "http://www.example.com/en/", "http://x.net/es/1", "http://bad.org/1",
            "http://bad.org?x", "http://good.org/a#b", "http://other.org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://bad.org/{i}") for i in range(60)]
                                  + [(200 + i, f"http://good.org/{i}") for i in range(60)], "page_id long, url string")
    judged = spark.createDataFrame([(100 + i, 1) for i in range(60)] + [(200 + i, 0) for i in range(60)], "page_id long, bad int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, judged).collect()}
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[3] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[4] == ("x.net", "/es/1", "net/es/", "block")
    assert got[5][3] == got[6][3] == "block" and got[6][1] == ""
    assert got[7] == ("good.org", "/a", None, "allow") and got[8][3] == "allow"


def test_personal_data(docs_of, odd_texts):
    # Addresses and numbers are made up for the test.
    assert base_spans("x a@b.c@d.e 1.2.3.4.5 300.1.1.1") == [("email", 2, 7), ("ip", 12, 19)]
    assert base_spans("4111 1111 1111 1111 +1 (234) 567-8901") == [("card", 0, 19), ("phone", 20, 37)]
    texts = odd_texts + [f"{prose(i, 9)} ask Gorvald at gorvald@mail.example today\n{prose(i + 90, 300)}" for i in range(6)]
    docs = docs_of(texts)
    found = find_personal_data(docs)
    got = {r["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in r["spans"]] for r in found.collect()}
    assert got[0] == got[1] == [] and len(got) == len(texts)
    last = len(texts) - 1
    assert ("term", texts[last].index("Gorvald"), texts[last].index("Gorvald") + 7) in got[last]
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, found).collect()}
    assert clean[0] is None and "Gorvald" not in clean[last] and "[email]" in clean[last]


def test_telling_terms_are_marked_everywhere(docs_of):
    # Names and addresses are made up for the test.
    texts = [f"{prose(i, 9)} ask Gorvald at gorvald@mail.example today\n{prose(i + 90, 300)}" for i in range(20)]
    texts[3] += " Then (Gorvald) left."
    texts.append(f"{prose(200, 50)} \"Gorvald\" was here")
    docs = docs_of(texts)
    found = find_personal_data(docs)
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, found).collect()}
    assert not any("Gorvald" in t for t in clean.values())
    assert clean[20] == texts[20].replace("Gorvald", "[...]")


def test_licences(docs_of, odd_texts):
    texts = ["Text before. Licensed under the Apache License, Version 2.0. Text after.", "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
             "A licence to kill.", "SPDX-License-Identifier: BSD-3-Clause"]
    got = {r["doc_id"]: r["licences"] for r in scan_licences(docs_of(texts + odd_texts)).collect()}
    assert [got[i] for i in range(4)] == [["Apache-2.0"], ["MIT", "CC-BY-NC-4.0"], [], ["BSD-3-CLAUSE"]]
    assert all(got[4 + i] == [] for i in range(len(odd_texts)))


def test_wrapped_licence_notices():
    def found(text):
        return licences_of(sentence_ids(text))

    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    for text, licence in ((gpl, "GPL-3-or-later"), (apache, "Apache-2.0"), (mit, "MIT"), (bsd, "BSD-3-Clause")):
        assert found(text) == found("# " + text.replace("\n", "\n# ")) == found(text.replace("\n", "\r\n")) == [licence]
    assert [x[0] for x in sentence_ids(apache)] == ["apache-header", "apache-comply", "apache-copy", "apache-as-is", "apache-see"]
    assert found("This project is licensed under the MIT License") == ["MIT"]
    assert found("SPDX-License-Identifier: MIT\nimport os") == ["MIT"]


def test_standard_notices_of_further_licences():
    free = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of {}"
    later = " as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    hope = "\n\nThis {} is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY."
    notices = {
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "LGPL-2.1-or-later": free.format("library", "the GNU Lesser General Public\nLicense") + later.format("2.1") + hope.format("library"),
        "AGPL-3-or-later": free.format("program", "the GNU Affero General Public License") + later.format("3") + hope.format("program"),
        "GPL-2-only": free.format("program", "the GNU General Public License version 2 as\npublished by the Free Software Foundation."),
        "GPL-2-or-later": "GNU Zwonk is free software; you can redistribute it and/or modify it\nunder the terms of the GNU General Public License" + later.format("2"),
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "0BSD": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish or sell this software.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright\nand related or neighboring rights to this work.",
        "EPL-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/",
        "Zlib": "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable.",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    }
    names = {"Released under GPLv3.": "GPL-3", "Licensed under the GNU GPL v2 or later": "GPL-2", "Licensed under the GNU General Public License.": "GPL",
             "This software is licensed under the LGPL-2.1": "LGPL-2.1", "Available under CC0 1.0 Universal": "CC0-1.0", "Licensed under Apache 2.0": "Apache-2.0"}
    for text, licence in [*((t, x) for x, t in notices.items()), *names.items()]:
        assert licences_of(sentence_ids(text)) == licences_of(sentence_ids("// " + text.replace("\n", "\n// "))) == [licence], text
    assert licences_of(sentence_ids("Under the GPL debate he was free to go. The public domain is large.")) == []
