"""Quality, addresses, fingerprints, repeated lines, licences and the pipeline.

All texts and addresses are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from aerotally.llm import jobs, licenses, line_dedup, quality, sketches, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(None, "no id", None, None, None), (900, None, "en", "s", 0), (901, "", "en", "s", 0), (902, "x" * 400_000, "en", "s", 1)]


def prose(rng, n):
    return " ".join(rng.choice(["ka", "lo", "mi", "ter", "sun"]) + str(rng.randrange(900)) for _ in range(n))


def test_quality_on_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    known = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = jobs.document_quality(spark, folder).collect()
    held_out = [r.predicted == known[r.doc_id] for r in rows if r.held_out and r.doc_id in known]
    assert len(rows) == 10_000 and np.mean(held_out) > 0.95


def test_quality_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame(ODD, DOCS).withColumnRenamed("source", "score")
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.with_quality(docs, model).collect()] == [0.5] * 4


def test_addresses(spark):
    urls = {
        "http://WWW.Example.COM/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "a://b.example.com/en/": ("b.example.com", "/en/", "example.com/en/", "block"),
        "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://cheap-pills.example.org/en/9": ("cheap-pills.example.org", "/en/9", None, "block"),
        "http://garden.example.org/en/9": ("garden.example.org", "/en/9", None, "allow"),
        "http://a.com?u=http://b.net/es/": ("a.com", "", None, None),
        "no address": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    for row in url_filter.judge_urls(pages, jobs.URL_RULES, url_filter.train_url_model()).collect():
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_fingerprints_estimate_containment(spark):
    rng = random.Random(2)
    long = prose(rng, 6000)
    part = " ".join(long.split()[1000:2000])
    rows = spark.createDataFrame([(1, long, part), (2, long, prose(rng, 900)), (3, None, ""), (4, "a b", "A  b")], "i int, a string, b string")
    found = sketches.with_fingerprints(rows, ["a", "b"], ["i"]).select("i", sketches.likeness("a_fingerprint", "b_fingerprint").alias("near"))
    near = {r.i: r.near for r in found.collect()}
    assert near[1] > 0.97 and near[2] < 0.05 and near[3] == near[4] == 1


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(4)
    passage = "\n".join(prose(rng, n) for n in (60, 55))
    rows = [(k, f"{prose(rng, 9)}\n{passage}\n{prose(rng, 12)}", "en", "s", 0) for k in range(30)]
    rows += [(50, "short\nlines", "en", "s", 0), (51, "short\nlines", "en", "s", 0), *ODD]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for k, text, *_ in rows:
        lines = text.split("\n") if text else []
        assert got[k] == ("\n".join((lines[0], lines[3])) if k in range(1, 30) else text)
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("count, words", [(10, 10), (5, 12), (2, 30), (60, 1), (2, 10), (1, 20)])
def test_passages_of_short_lines_are_cut_whole(spark, count, words):
    rng = random.Random(count)
    passage = [prose(rng, words).replace(" ", "\t") for _ in range(count)]
    passage[1:1] = [""] * (count > 1)
    own = [[prose(rng, 9) for _ in range(4)] for _ in range(40)]
    rows = [(k, "\n".join([*a[:2], *passage, *a[2:]]), "en", "s", 0) for k, a in enumerate(own)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {k: "\n".join(a) if k else rows[0][1] for k, a in enumerate(own)}


def test_repeated_lines_that_form_no_long_passage_stay(spark):
    rng = random.Random(6)
    a, b, c, d = (prose(rng, 9) for _ in range(4))
    texts = [f"{a}\n{b}", f"{c}\n{d}", f"{a}\n{b}\n{c}\n{d}", f"{d}\n{b}\n{a}\n{c}"]
    rows = [(k, t, "en", "s", 0) for k, t in enumerate(texts)]
    assert [r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()] == texts


def repeated_runs_removed(texts, least=line_dedup.LEAST_WORDS):
    """Every run of lines is looked up among all earlier ones."""
    seen, kept = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(len(line.split()) for line in run) >= least:
                    gone |= set(range(i, j)) if run in seen else set()
                    seen.add(run)
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return kept


def test_removed_lines_equal_a_search_among_all_runs(spark):
    rng = random.Random(9)
    lines = [prose(rng, rng.choice([1, 4, 7, 9, 12, 19, 20, 25])) for _ in range(14)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == repeated_runs_removed(texts)


def test_lines_that_stood_in_two_passages_are_no_passage(spark):
    rng = random.Random(10)
    a, b, c = (prose(rng, 9) for _ in range(3))
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}", f"{a}\n{b}\n{c}"]
    # Columns named like those that the removal itself works with.
    docs = spark.createDataFrame([(k, t, 1, 2, "x", "y") for k, t in enumerate(texts)],
                                 "doc_id long, text string, _id int, version int, passages string, doc string")
    got = line_dedup.remove_repeated_lines(docs).orderBy("doc_id")
    assert got.columns == docs.columns and [r.text for r in got.collect()] == [*texts[:3], ""]


def test_lines_join_to_the_text(spark):
    rng = random.Random(8)
    texts = ["\n".join(prose(rng, rng.randrange(60)) for _ in range(rng.randrange(30))) for _ in range(50)]
    texts += ["", "\n\n", "a\x1e\x02b\n\x1e\x02c"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = frame.select("text", line_dedup._lines(frame.text).alias("chunks")).collect()
    assert all("\n".join(r.chunks) == r.text for r in rows) and max(len(r.chunks) for r in rows) > 3


def test_licences_with_changed_words(spark):
    notice = "é word. This work is licensed under a GNU General Public License, version 3."
    rows = [(1, notice), (2, "Licensed under CC BY-NC 4.0."), (3, "the public license of a version"), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "GPL-3.0"), (2, "CC-BY-NC-4.0")}
    first = next(r for r in found if r.doc_id == 1)
    assert notice[first.start : first.end] == notice[8:] and 0.9 < first.coverage < 1


def test_notices_that_name_another_licence(spark):
    others = ["Released under the BSD License.", "Licensed under CC BY-ND 4.0.", "Licensed under CC BY 3.0.",
              "Licensed under the Apache License, Version 1.1.",
              "This work is licensed under the GNU General Public License, version 2.",
              "This work is licensed under the GNU Lesser General Public License, version 3."]
    same = {"Released under the MIT License, (see below)": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0",
            "(Licensed under CC BY 4.0)": "CC-BY-4.0", "This work is licensed under the GNU General Public License v3.": "GPL-3.0"}
    # Words before a notice move the places that are looked at.
    rows = [(f"{'so ' * k}{text}",) for text in [*others, *same] for k in range(6)]
    docs = spark.createDataFrame(rows, "text string").selectExpr("text AS doc_id", "text")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert {(r.split("so ")[-1], name) for r, name in found} == set(same.items())


def test_cut_marks_in_a_text_do_not_keep_its_repeats(spark):
    rng = random.Random(12)
    passage = "\n".join(prose(rng, 15) for _ in range(4))
    # The control characters are made up for the test.
    rows = [(k, f"{prose(rng, 9)}\n\x1e\x02{k}\n{passage}", "en", "s", 0) for k in range(3)]
    got = [r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()]
    assert got == [rows[0][1], *(t.removesuffix("\n" + passage) for _, t, *_ in rows[1:])]


def test_pipeline(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    docs = docs.unionByName(spark.createDataFrame(ODD[1:3], DOCS))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs.write.parquet(str(tmp_path / stage.__name__))
        docs = spark.read.parquet(str(tmp_path / stage.__name__))
        assert before * 0.5 < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
