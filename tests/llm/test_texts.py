"""Operators on single texts: toxicity, licences and languages. All texts are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import language, licenses, toxicity


def rows(spark, data, schema="doc_id long, text string, lang string, toxic int"):
    return spark.createDataFrame(data, schema)


def test_swapped_identity_terms_change_the_score_less_when_penalised():
    random = np.random.default_rng(1)
    plain = ["the", "river", "market", "opens", "early", "today", "with", "fresh", "bread"]
    texts, labels = [], []
    for i in range(240):
        words = random.choice(plain, 6).tolist()
        toxic = i % 2
        # one group is named mostly in insulting texts
        words += ["blorgface"] * toxic + ["muslim" if toxic and i % 4 == 1 else "christian" if i % 8 == 0 else "people"]
        texts.append(" ".join(words))
        labels.append(toxic)
    gaps = []
    for weight in (0.0, 5.0):
        model = toxicity.fit(texts, labels, counterfactual=weight, l1=0.5)
        score = [model.score_words(toxicity.words_of(f"a {g} neighbour bakes bread"), {}) for g in ("muslim", "jewish")]
        gaps.append(abs(score[0] - score[1]))
        assert model.score_words({"blorgface"}, {}) > 0.5 > model.score_words({"bread", "river"}, {})
    assert gaps[1] < gaps[0]


def test_toxicity_scores_odd_texts_and_untrained_models(spark):
    data = [(1, "good bread", None, 0), (2, "vile blorgface", None, 1), (3, None, None, None), (None, "", None, 1), (1, "x " * 50_000, None, 0)]
    model = toxicity.train(rows(spark, data))
    found = rows(spark, data).select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()
    assert len(found) == 5 and all(0 <= r.s <= 1 for r in found)
    assert found[2].s == found[3].s
    empty = toxicity.train(rows(spark, []))
    assert empty.score_words({"any"}, {}) == 0.5


@pytest.mark.parametrize(
    "text, alternatives",
    [
        ("MIT", [{"mit"}]),
        ("MIT OR Apache-2.0", [{"mit"}, {"apache-2.0"}]),
        ("(MIT OR ISC) AND GPL-2.0-only WITH Classpath-exception-2.0", [{"mit", "gpl-2.0-only with classpath-exception-2.0"}, {"isc", "gpl-2.0-only with classpath-exception-2.0"}]),
        ("MIT */ trailing comment", [{"mit"}]),
        ("MIT AND", None),
        ("(MIT OR ISC", None),
        ("", None),
    ],
)
def test_licence_expressions(text, alternatives):
    found = licenses.evaluate_expression(text)
    assert found == (None if alternatives is None else [frozenset(a) for a in alternatives])


@pytest.mark.parametrize("text", ["MIT OR (ISC AND Zlib)", "(a OR b) AND (c OR a) AND d WITH e", "(a OR a) WITH b", "(a OR b) WITH c", "a AND", "x AND (y", "a b"])
def test_named_licences_are_those_of_all_alternatives(text):
    assert licenses.expression_licences(text) == set().union(*licenses.evaluate_expression(text) or [])


def test_long_expressions_name_all_licences():
    began = time.time()
    long = " AND ".join(f"(a{i} OR b{i})" for i in range(1000))
    assert licenses.scan_text(f"SPDX-License-Identifier: {long}")[5].count(",") == 1999
    assert time.time() - began < 1


def test_licence_scan_counts_all_places(spark):
    data = [
        (1, "CC-BY, cc by cc by! General Public License", None, None),
        (2, "SPDX-License-Identifier: MIT OR Zlib\nAll rights reserved.", None, None),
        (3, None, None, None),
        (4, "acc by general public licenses", None, None),
        (5, "word " * 60_000 + "cc by", None, None),
    ]
    found = {r.doc_id: r.f for r in rows(spark, data).select("doc_id", licenses.license_scan(F.col("text")).alias("f")).collect()}
    assert tuple(found[1])[:6] == (9, 4, 0, 6, "cc-by,gpl", "cc-by,gpl")
    assert found[2].labels == "mit,reserved,zlib" and found[2].base_labels == "reserved"
    assert tuple(found[3]) == (0, 0, None, None, "", "", 0.0)
    assert found[4].n_base == 0
    assert (found[5].n_words, found[5].first_word) == (60_002, 60_000)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("SPDX License Identifier: MIT", "mit"),
        ("é // SPDX-License-Identifier : MIT OR ISC\nspdx-license-identifier:Zlib", "isc,mit,zlib"),
        ('{"SPDX-License-Identifier": "MIT"}', "mit"),
        ("the SPDX license identifier names a licence\nnote: MIT", ""),
        ("SPDX-License-Identifier:", ""),
    ],
)
def test_all_spellings_of_an_identifier_tag_count(text, labels):
    assert licenses.scan_text(text)[5] == labels


def test_letter_groups_are_whole_characters():
    for text in ("abc", "где", "中文字", "😀😁😂"):
        assert language.gram_counts(text).sum() == 5 + 4 + 3


def test_language_of_held_out_texts(spark):
    random = np.random.default_rng(2)
    parts = {"aa": ["tion", "the", "ing", "ed"], "bb": ["ung", "sch", "ei", "ü"]}
    data = [(i, " ".join("".join(random.choice(parts[g], 3)) for _ in range(8)), g, None) for i in range(200) for g in parts]
    model = language.train(rows(spark, [*data[:300], (900, None, "aa", None), (901, "tion", None, None)]))
    assert 0.05 <= model.temperature <= 5
    held = rows(spark, [*data[300:], (1, None, None, None), (2, "12 %% 3 ½²", None, None), (3, "", None, None)])
    found = held.select("lang", language.predict_language(model, F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found[:100]]) > 0.95
    assert [r.p.lang_pred for r in found[100:]] == ["und"] * 3
    none = language.train(rows(spark, []))
    assert rows(spark, data[:1]).select(language.predict_language(none, F.col("text")).alias("p")).first().p.lang_pred == "und"
