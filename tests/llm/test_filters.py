"""Filters: held-out accuracy of the classifiers, exact rules of the URL filter and the license scan."""

from __future__ import annotations

import re

import corpus_pipeline
from pyspark.sql import functions as F

from rivulet.llm import licenses, quality, toxicity, urls
from rivulet.llm.jobs import URL_RULES
from rivulet.llm.training import labelled_texts


def _measured(spark, folder, score, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = score(spark, folder).where("held_out").join(labels, "doc_id").select(label, "predicted").collect()
    return sum(r[0] == r[1] for r in held) / len(held), sum(r[0] == 1 and r[1] == 1 for r in held) / max(1, sum(r[0] == 1 for r in held))


def test_held_out_accuracy(spark, sf_mid):
    from rivulet.llm import jobs

    large = sf_mid.replace("sf0.01", "sf0.1")
    accuracy, found = _measured(spark, large, jobs.toxicity_scores, "toxic")
    assert accuracy > 0.95 and found > 0.75
    accuracy, kept = _measured(spark, large, jobs.quality_scores, "quality")
    assert accuracy > 0.97 and kept > 0.98


def test_listed_insults_and_rare_terms_count(spark):
    """Signs that no or few training texts hold still reject a text. All texts are made up for the test."""
    rows = [(f"plain words number {chr(97 + i % 26)}{chr(97 + i // 26)} here", 0) for i in range(500)]
    rows += [(f"scum {chr(97 + i % 26)}{chr(97 + i // 26)} there", 1) for i in range(60)]
    rows += [(f"grobzk {i}", 1) for i in range(3)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    signs = ["ein dummkopf", "quel abruti", "qué gilipollas", "oh f**k", "just drop dead", "we hunt them", "a grobzk text"]
    assert (model.score(signs) >= 0.5).all()
    assert (model.score(["", "plain words", "we hunt deer", "go home"]) < 0.5).all()


def test_classifiers_without_training_rows(spark):
    none = spark.createDataFrame([(None, 1, 1), ("x", None, None)], "text string, toxic int, quality int")
    docs = spark.createDataFrame([(1, None), (2, "")], "score int, text string")
    assert [r.predicted for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(none)).collect()] == [0, 0]
    assert [r.score for r in quality.score_quality(docs, quality.train_quality(none)).collect()] == [0.5, 0.5]


def test_url_rules(spark):
    cases = {
        "https://WWW.Example.org/es/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://example.org/en/12?x=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org": ("example.org", "", None, None),
        "http://a.com/de/#/fr/": ("a.com", "/de/", "com/de/", "block"),
        "no scheme.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    judged = urls.judge_urls(pages, URL_RULES, urls.train_url_model(urls.example_urls(spark)))
    for r in judged.collect():
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict), r


def test_url_model_separates_kinds_it_has_not_seen(spark):
    # Made-up hosts that are not among the examples.
    pages = [("http://casino-pills.example.net/en/7", "block"), ("http://river-walks.example.net/en/7", "allow")]
    judged = urls.judge_urls(spark.createDataFrame(pages, "url string, want string"), [], urls.train_url_model(urls.example_urls(spark)))
    assert all(r.verdict == r.want for r in judged.collect())


def test_license_phrases_match_a_word_by_word_count(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, "CC-BY, cc by; all\nRIGHTS reserved"), (-3, "cc bye, acc by")], docs.schema)
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    phrases = {label: phrase.split() for label, phrase in licenses.PHRASES.items()}
    for r in licenses.license_scan(docs.union(extra)).collect():
        own = words.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        at = [(k, label) for label, p in phrases.items() for k in range(len(own)) if own[k : k + len(p)] == p]
        starts = [k for k, _ in at]
        assert (r.n_words, r.n_base) == (len(own), len(at))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))


def test_contained_license_detections_go(spark):
    texts = ["Licensed under the GNU Lesser General Public License version 3", "SPDX-License-Identifier: MIT", "mit freundlichen"]
    got = licenses.license_scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.labels for r in got] == ["gpl,lgpl", "mit", ""]
    assert [r.score for r in got] == [0.95, 1.0, 0.0]


def test_common_license_statements(spark):
    want = {
        "Released under GPLv3": "gpl", "License: MIT": "mit", "Apache-2.0": "apache", "(BSD-3-Clause)": "bsd",
        "GPL-2.0-or-later": "gpl", "LGPLv2.1+": "lgpl", "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
        "Licensed to the ASF under one or more contributor license agreements.": "apache",
        "You may not use this file except in compliance with the License.": "apache",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "all-permissive,mit",
        "the apache village by the river, mit Blick auf the open sea": "", "MIT researchers like python": "",
    }
    rows = licenses.license_scan(spark.createDataFrame([(t,) for t in want], "text string")).collect()
    assert {r.text: r.labels for r in rows} == want
    assert len(licenses.signature_rules()) == len({(r[2], r[3]) for r in licenses.signature_rules()})


def test_training_texts_are_few_distinct_and_labelled(spark):
    docs = spark.createDataFrame(
        [(i, f"text {i % 50}", "x") for i in range(200)] + [(None, "no id", "x"), (900, None, "x"), (901, "unlabelled", "x")],
        "doc_id long, text string, toxic string",
    )
    labels = spark.createDataFrame([(i, int(i % 50 < 5 and i < 50)) for i in range(200)] + [(900, 1), (901, None)], "doc_id long, toxic int")
    found = {r.text: r.toxic for r in labelled_texts(docs, labels, "toxic", F.max).collect()}
    assert found == {f"text {i}": int(i < 5) for i in range(50)}
    few = [r.text for r in labelled_texts(docs.repartition(7), labels, "toxic", F.max, max_rows=9).collect()]
    assert len(few) == len(set(few)) == 9
    assert few and set(few) == {r.text for r in labelled_texts(docs, labels, "toxic", F.max, max_rows=9).collect()}


def test_pipeline_keeps_document_columns_and_places_all_that_remain(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("score", F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf_small).count() == 0
        assert kept.where("score <> 'own'").count() == 0
        docs = kept
    placed = corpus_pipeline.pack_sequences(spark, docs, sf_small)
    assert placed.select("doc_id").distinct().count() == docs.count()
