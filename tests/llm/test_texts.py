"""Near duplicates, decontamination, licences, quality and language on small texts made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from renewal_radar.llm import decontamination, language, licences, near_duplicates, quality

DOCS = "doc_id bigint, text string"
CLEAN = "The harbour was quiet in the morning, and the boats lay close together."


def _words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


def _edited(words: list[str], places: list[int]) -> str:
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def test_duplicate_groups_match_brute_force(spark):
    base = _words(120, 1)
    texts = [" ".join(base), " ".join(base).upper(), _edited(base, [3]), _edited(base, [3, 60]), _edited(base, [10, 50, 90, 110])]
    texts += [" ".join(_words(80, k)) for k in range(5, 12)] + ["two words", "Two\twords", "two", "", "  \n", None, None]
    rows = [(100 - i, t) for i, t in enumerate(texts)]

    def shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_large_meetings_are_split_without_loss(spark, monkeypatch):
    base = _words(60, 3)
    rows = [(i, _edited(base, [i % 50])) for i in range(40)]
    monkeypatch.setattr(near_duplicates, "TASK_WEIGHT", 5_000)
    found = near_duplicates.duplicate_groups(spark.createDataFrame(rows, DOCS), words=2)
    assert {r.component_id for r in found.collect()} == {0}


def test_without_duplicates_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (2, "a b c d e f", 2), (None, "x y z", 3)], DOCS + ", component bigint")
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns and {r.component for r in kept.collect()} == {1, 3}
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_hashes, most_passages", [(1000, 1000), (1000, 3), (3, 3)])
def test_benchmark_hits_by_set_and_by_shuffle(spark, monkeypatch, most_hashes, most_passages):
    monkeypatch.setattr(decontamination, "MOST_HASHES", most_hashes)
    monkeypatch.setattr(decontamination, "MOST_PASSAGES", most_passages)
    passage = _words(14, 7)
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (12, "Short Item"), (13, "..."), (14, None), (15, " ".join(passage[:10]))], "item_id bigint, text string")
    texts = {
        1: "before " + ", ".join(passage).upper() + " after",
        2: "before " + " ".join(passage[:9]) + " after",
        3: "a short, item! and a SHORT item",
        4: "",
        5: None,
        6: "?!",
        7: " ".join(passage[4:]),
    }
    hits = decontamination.benchmark_hits(spark.createDataFrame(list(texts.items()), DOCS), benchmark)
    found = {r.doc_id: (r.n_words, r.hit_words, r.items) for r in hits.collect()}
    assert found == {
        1: (16, list(range(2, 16)), ["15", "7"]),
        2: (11, [], []),
        3: (7, [2, 3, 6, 7], ["12"]),
        4: (0, [], []),
        5: (0, [], []),
        6: (0, [], []),
        7: (10, list(range(1, 11)), ["7"]),
    }
    docs = spark.createDataFrame([(3, texts[3], 0), (2, texts[2], 1)], DOCS + ", n_words int")
    cut = {r.doc_id: r.text for r in decontamination.without_passages(docs, hits).collect()}
    assert cut == {3: "a and a ", 2: texts[2]}
    assert [r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()] == [2]
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("size(hit_words) = 0").count() == 2


def test_licence_rules_need_their_sentences_in_order(spark):
    grant, notice = licences.NOTICES["MIT"][2]
    texts = {
        1: f"Some code.\nCopyright (c) 2020 Someone\n\n{grant[:60]}\n{grant[60:].lstrip()}:\n\n{notice}.",
        2: f"{notice}. {grant}:",
        3: "It was late.\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.",
        4: "Nothing is licensed here.",
        5: "",
        6: None,
    }
    found = {r.doc_id: r.licences for r in licences.licence_notices(spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["Apache-2.0", "all rights reserved"], 4: [], 5: [], 6: []}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_licence_notices_are_found_however_their_lines_break(spark, mark):
    rules = [(licence, notice) for licence, notices in licences.NOTICES.items() for notice in notices]
    texts = []
    for width in (80, 47):
        for _, notice in rules:
            lines = ["Copyright (c) 2020 Someone", *(line for s in notice for line in textwrap.wrap(f"{s}.", width)), "see the manual"]
            texts.append("\n".join(mark + line for line in lines))
    found = {r.doc_id: r.licences for r in licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert [texts[i] for i in found if rules[i % len(rules)][0] not in found[i]] == []


def test_common_licences_and_every_spdx_tag_are_known(spark):
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
    texts = {
        "GPL-2.0-or-later": f"{free} General Public License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.",
        "LGPL-2.1-or-later": f"{free} Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "AGPL-3.0-or-later": f"{free} Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GPL-3.0-or-later": "# Licensed under the GNU General Public License, version 3\n# or later.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "EPL-2.0": "Eclipse Public License - v 2.0",
        "CC0-1.0": "CC0 1.0 Universal",
        "BSD-3-Clause": "\n".join(licences.NOTICES["BSD-3-Clause"][0]).replace("the copyright holder nor", "Some University nor"),
        "BSD-1-Clause": "/* SPDX-License-Identifier: BSD-1-Clause */",
        "LicenseRef-Own.2": "An example is SPDX-License-Identifier: LicenseRef-Own.2.",
        "GPL-2.0-only MIT CC-BY-4.0": "// SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) OR mit) AND CC-BY-4.0 and more",
        "": "SPDX-License-Identifier: NONE",
    }
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts.values())), DOCS)).collect()
    assert [" ".join(r.licences) for r in sorted(found)] == list(texts)


def test_quality_model_tells_junk_from_prose(spark):
    junk = "BUY!! NOW!! $$$ ### CLICK!! HERE!! ***"
    rows = [(i, "\n".join([CLEAN] * (1 + i % 3)) if i % 2 else "\n".join([CLEAN] * (i % 3) + [junk] * 3), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, DOCS + ", quality int")
    model = quality.train(docs, docs.select("doc_id", "quality").where("doc_id < 60"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "x" * 3_000_000, 0)], docs.schema)
    scored = {r.doc_id: r for r in quality.score(docs.unionByName(odd).withColumn("score", docs.doc_id * 0), model).collect()}
    assert all((scored[i].predicted == 1) == bool(i % 2) for i in range(60, 80))
    assert scored[-1].score == scored[-2].score and all(0 <= r.score <= 1 for r in scored.values())
    assert {r.doc_id % 2 for r in quality.good_documents(docs, model).collect()} == {1}
    untrained = quality.train(docs.limit(0), docs.select("doc_id", "quality"))
    assert quality.score(docs, untrained).where("score = 0.5").count() == 80


@pytest.mark.parametrize("n", [0, 1, 199, 200, 201, 5000])
def test_long_documents_train_from_first_to_last_line(n):
    used = quality.spread_lines(n).tolist()
    assert used == sorted(set(used)) and len(used) == min(n, 200)
    assert n == 0 or (used[0] == 0 and used[-1] == n - 1)


def test_junk_late_in_long_documents_is_learnt(spark):
    junk = "BUY!! NOW!! $$$ ### CLICK!! HERE!! ***"
    rows = [(i, "\n".join([CLEAN] * 300 + [CLEAN if i % 2 else junk] * 300), i % 2) for i in range(20)]
    docs = spark.createDataFrame(rows, DOCS + ", quality int")
    model = quality.train(docs, docs.select("doc_id", "quality"))
    scored = quality.score(spark.createDataFrame([(1, CLEAN), (2, junk)], DOCS), model).collect()
    assert {r.doc_id: r.predicted for r in scored} == {1: 1, 2: 0}


def test_language_by_nearest_centroid(spark):
    texts = {"en": "the cat and the dog with that thing", "de": "der hund und die katze nicht schlecht ich", "fr": "le chien et la chatte dans cette maison"}
    rows = [(i, f"{t} {w}", lang) for i, w in enumerate(_words(20, 2)) for lang, t in texts.items()]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "text", None)], DOCS + ", lang string")
    model = language.train(docs)
    new = {1: ("THE DOG AND THE CAT", "en"), 2: ("die katze und der hund", "de"), 3: ("123 !?", "und"), 4: (None, "und"), 5: ("", "und"), 6: ("ωωω", None)}
    predicted = {r.doc_id: r for r in language.predict(spark.createDataFrame([(i, t) for i, (t, _) in new.items()], DOCS), model).collect()}
    assert all(predicted[i].lang_pred == lang for i, (_, lang) in new.items() if lang)
    assert [i for i in new if predicted[i].in_known_language] == [1, 2]
    none = language.train(docs.limit(0))
    assert language.predict(docs, none).where("lang_pred = 'und' AND score = 0").count() == docs.count()


def test_other_languages_and_random_letters_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(docs.where(~language.held_out()))
    letters = random.Random(4)
    other = [
        "La mattina il porto era tranquillo e le barche stavano vicine, mentre i pescatori preparavano le reti.",
        "De haven was rustig in de ochtend en de boten lagen dicht bij elkaar, terwijl de vissers hun netten klaarmaakten.",
        "Satama oli aamulla hiljainen ja veneet olivat lähellä toisiaan, kun kalastajat valmistelivat verkkojaan.",
        *(" ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)) for n in (20, 200)),
    ]
    assert language.documents_in_known_languages(spark.createDataFrame(list(enumerate(other)), DOCS), model).collect() == []
    clean = docs.where(language.held_out() & (F.length("text") >= 100))
    assert language.documents_in_known_languages(clean, model).count() >= 0.99 * clean.count()


def test_a_language_of_many_copies_has_a_centroid(spark):
    copies = spark.range(200_000).selectExpr("concat('der hund und die katze ', id % 2) AS text", "'de' AS lang")
    assert set(language.train(copies).languages) == {"de"}
