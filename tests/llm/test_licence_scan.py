"""Licence notices in made-up documents: found with their family, and not seen in prose about licences."""

import random

import pytest

from stemline.llm.licence_scan import find_licences, fit_licences

NOTICES = [("Released under the MIT License.", "mit"), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
           ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
           ("   LICENSED under the Apache License,\tVersion 2.0", "apache"), ("Licensed under CC BY-SA 4.0", "cc-by")]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    prose = ["\n".join(" ".join(rng.choice(["the", "of", "license", "kera", "free", "version", "soti", "a", "to"]) for _ in range(15))
                       for _ in range(3)) for _ in range(150)]
    rows = [(k, f"{text}\n{NOTICES[k % len(NOTICES)][0]}" if k < 50 else text) for k, text in enumerate(prose)]
    return spark.createDataFrame([*rows, (1000, None), (1001, ""), (1002, "\n\n")], "doc_id long, text string")


def test_notices_and_plan(docs):
    found = find_licences(docs.selectExpr("*", "'x' as family", "1 as place", "0 as id"), fit_licences(docs))
    got = sorted((r.doc_id, r.paragraph, r.family) for r in found.collect())
    assert got == [(k, 3, NOTICES[k % len(NOTICES)][1]) for k in range(50)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_notices_among_other_text(spark, docs):
    prose = "kera soti melu ra do ba ke soti melu kera"
    texts = [("Copyright 2021 Acme Inc. All rights reserved.", "proprietary"),
             ("(c) 2021 Acme Inc All Rights Reserved", "proprietary"),
             ("Copyright 2020 Google LLC. Licensed under the Apache License, Version 2.0", "apache"),
             (f"{prose} {prose}. {prose}. Released under the MIT License.", "mit"),
             (f"{prose} is licensed under the GNU Lesser General Public License, version 3, and {prose}", "lgpl"),
             (f"{prose} the license of {prose}. All of the rights were reserved for the version.", None)]
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.family for r in find_licences(rows, fit_licences(docs)).collect()}
    assert found == {k: family for k, (_, family) in enumerate(texts) if family}


def test_short_names(spark, docs):
    texts = {"MIT License": "mit", "BSD 2-Clause license": "bsd", "GPLv3": "gpl", "CC-BY 4.0": "cc-by", "MIT licensed": "mit"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.family for r in find_licences(rows, fit_licences(docs)).collect()} == dict(enumerate(texts.values()))


def test_empty_table(docs):
    assert find_licences(docs.limit(0), fit_licences(docs.limit(0))).count() == 0
