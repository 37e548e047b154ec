"""Text operators against brute-force versions, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import re
from itertools import combinations

import pyarrow as pa
import pytest

from loadscope.llm import benchmark_overlap, chat_log, class_model, exact_copies, languages, license_templates, near_copies, page_text, pieces, quality
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa quebec romeo sierra tango".split()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies with other white space, near copies, repeated rows, nulls, empty and very long texts."""
    base = " ".join(WORDS * 2)
    texts = [base, base.replace(" ", " \n"), f"{base} zulu", base, None, "", "   ", "one", "All rights reserved.", " ".join(WORDS[::-1]), "Zebra " * 30_000, None]
    rows = [(k, t, "en", None if k % 3 else "web", k) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], DOCS)


def test_exact_copies(docs):
    want: dict[str, list] = {}
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    for doc_id, text in rows:
        want.setdefault(text, []).append(doc_id)
    expected = sorted((str(i), str(min((x for x in want[t] if x is not None), default=None)), len(want[t])) for i, t in rows)
    found = exact_copies.copy_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(want) == exact_copies.drop_copies(docs).count()


def test_near_copies(docs):
    rows = [(r.doc_id, split(r.text)) for r in docs.collect()]
    sets = [frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset() for _, w in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = sorted((str(i), len(s), str(least[g])) for (i, _), s, g in zip(rows, sets, group, strict=True))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_copies.link_near_copies(docs).collect()) == expected


def test_benchmark_overlap(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[3:16])), (2, "ONE"), (3, "two words"), (4, None), (5, " ".join(WORDS[3:8] + ["extra"] + WORDS[8:16]))], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlap.find_items(docs.where("doc_id IS NOT NULL"), items).collect()}
    assert (found[0]["items"], found[0].n_hit) == (["1"], 26)
    assert found[0].near_items == ["1", "5"]
    assert (found[7]["items"], found[7].n_hit, found[7].n_words) == (["2"], 1, 1)
    assert all(found[k].n_hit == 0 for k in (4, 5, 6, 8, 9, 10, 11))
    assert benchmark_overlap.drop_contaminated(docs.where("doc_id IS NOT NULL"), items).count() == 7


def test_benchmark_proximity_when_rare_words_move_or_change(spark):
    item = WORDS[:14]  # all but the words at 5 and 8 are frequent
    frequent = " ".join(w for k, w in enumerate(item[::-1]) if k not in (5, 8))
    texts = [item[:7] + ["inserted"] + item[7:], item[:5] + ["replaced"] + item[6:], item[:8] + ["replaced"] + item[9:], item[:6]]
    docs = spark.createDataFrame([*((k, " ".join(t)) for k, t in enumerate(texts)), *((k, frequent) for k in range(10, 30))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in benchmark_overlap.find_items(docs, items).where("doc_id < 10").collect()}
    assert found == {0: ([], ["1"]), 1: ([], ["1"]), 2: ([], ["1"]), 3: ([], [])}


def test_items_are_laid_over_many_texts_at_once():
    # Numbers stand for words. Items may begin before a text or run over its end.
    laid = [("full", 2, range(2, 12)), ("changed", 0, [0, 1, 2, 99, 4, 5]), ("moved", -1, [0, 1, 2, 3]), ("other", 3, [50, 51]), (None, 11, [11])]
    rows = [{"key": k, "doc": list(range(12)), "laid": [{"item_id": i, "begin": b, "words": list(w)} for i, b, w in some]} for k, some in enumerate([laid, laid[1:3], laid[4:]])]
    schema = pa.schema([("key", pa.int64()), ("doc", pa.list_(pa.int64())), ("laid", pa.list_(pa.struct([("item_id", pa.string()), ("begin", pa.int32()), ("words", pa.list_(pa.int64()))])))])
    batch = pa.RecordBatch.from_pylist([rows[2], *rows], schema).slice(1)
    assert [tuple(r.values()) for r in benchmark_overlap.compare(batch, 10).to_pylist()] == [
        (0, 10, ["full"], ["changed", "full", "moved"]), (1, 0, [], ["changed", "moved"]), (2, 1, [], []),
    ]


def test_license_templates(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "licensed under the apache license", "Copyright 2020 A. Person. All rights reserved", "CC BY-NC and CC BY"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None])], "doc_id long, text string")
    found = {r.doc_id: [(m.label, m.first, m.last) for m in r.matches] for r in license_templates.find_notices(docs, license_templates.BASE | license_templates.NOTICES).collect()}
    assert found[0] == [("apache-2.0", 0, 7)]
    assert found[1] == found[4] == []
    assert set(found[2]) == {("reserved", 4, 6), ("copyright", 0, 6)}
    assert [x for x in found[3] if x[0] == "cc-by"] == [("cc-by", 0, 1), ("cc-by", 4, 5)]


def test_more_license_headers(spark):
    # Made-up lines as they stand at the top of source files, and a near miss.
    texts = {
        "The ASF licenses this file to you under the Apache License, Version 2.0": "apache-2.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "SPDX-License-Identifier: MIT": "mit",
        "It is not covered by the MIT License.": "",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ",".join(sorted({m.label for m in r.matches})) for r in license_templates.find_notices(rows, license_templates.NOTICES).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_license_texts_and_headers_need_their_later_clauses(spark):
    header = "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    plain = lambda template, name: re.sub(r"<<optional>>.*?<</optional>>", "", re.sub(r"<<any \d+>>", name, template))
    mit, bsd = plain(license_templates.MIT_TEXT, "x"), plain(license_templates.BSD_TEXT, "x")
    texts = {
        "gpl-2.0": header.format(2), "gpl-3.0": header.format(3), "mit": mit, "bsd": bsd,
        "lgpl-3.0": header.format(3).replace("General", "Lesser General"),
        "good, not evil": mit.replace("the software is provided", "the software shall be used for good not evil the software is provided"),
        "other conditions": mit.replace("the above copyright notice and this permission notice", "redistributions of source code must retain the above copyright notice"),
        "no sale": bsd.replace("this software is provided by", "this software may not be sold this software is provided by"),
    }
    docs = spark.createDataFrame([*texts.items()], "doc_id string, text string")
    found = {r.doc_id: {m.label for m in r.matches} for r in license_templates.find_notices(docs, license_templates.NOTICES).collect()}
    assert found == {k: {k} if k in license_templates.NOTICES else set() for k in texts}


def test_chat_log_folds_events_and_round_trips(spark):
    tricky = "\\### A </turn>\n</turn>\n<turn user>\n \\"
    log = [
        (1, 0, "message", "user", tricky, None), (1, 1, "message", "assistant", "wro", None), (1, 2, "delta", None, "ng", None),
        (1, 3, "regenerate", None, "ri", None), (1, 4, "delta", None, "ght", None), (1, 5, "edit", None, tricky * 2, 0), (1, 6, "edit", None, "x", 9),
        (2, None, None, None, None, None), (None, 1, "delta", "user", "lost", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string, target int")
    found = {r.conv_id: r for r in chat_log.format_conversations(events).collect()}
    assert chat_log.parse(found[1].formatted) == [("user", tricky * 2), ("assistant", "right")]
    assert [found[1].formatted[s.start : s.end] for s in found[1].loss_spans] == ["right"]
    assert chat_log.parse(found[2].formatted) == [("", "")] and found[None].formatted == ""


def test_page_text():
    html = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav><div class="side ad">Buy</div>
      <article><h1>Head &amp; line</h1><p>First <b>bold</b>
      text<p>Second.<form>mail</form></p><div class="comments"><p>Nice!</p></div></article><footer>End</footer></body></html>"""
    assert page_text.main_text(html) == "Head & line\nFirst bold text\nSecond."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p><b></b>") == ""
    assert page_text.main_text("<div><div><p>One long paragraph of text.</p><p>Another one here.</p></div></div>") == "One long paragraph of text.\nAnother one here."


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="layout with-sidebar"', 'div class="elementor-widget"'])
def test_page_text_inside_wrappers_with_marks(wrapper):
    body = "<p>One long paragraph of text.</p><p>Another one here.</p>"
    noise = '<div class="sidebar"><p>Buy now</p></div><nav><a href=/>Home</a></nav>'
    for inner in (body, f"<article>{body}</article>", f"<main>{body}</main>", f'<div class="page-header-layout">{body}</div>'):
        page = f"<body><{wrapper}>{noise}{inner}</{wrapper.split()[0]}><footer>End</footer></body>"
        assert page_text.main_text(page) == "One long paragraph of text.\nAnother one here."
    comments = '<div id="comments"><p>Readers can write much more than the article itself has to say, again and again.</p></div>'
    assert page_text.main_text(f"<body><{wrapper}><article>{body}</article>{comments}</{wrapper.split()[0]}></body>") == "One long paragraph of text.\nAnother one here."


def test_page_text_of_deep_and_long_pages():
    deep = "<div>" * 5000 + "<p>One long paragraph of text.</p><p>Another one here.</p>" + "</div>" * 5000
    assert page_text.main_text(f"<body>{deep}</body>") == "One long paragraph of text.\nAnother one here."
    long = "".join(f"<p>Paragraph number {i} of a long text.</p>" for i in range(20_000))
    assert page_text.main_text(f"<body><article>{long}</article></body>").count("\n") == 19_999


def test_page_text_keeps_a_discussion_section():
    # Made-up article whose discussion is a section of its own, and readers' comments marked as such.
    parts = '<h2>Results</h2><p>The first result.</p><section id="discussion"><h2>Discussion</h2><p>What it means.</p></section>'
    page = f'<body><article>{parts}<div class="comments"><p>Nice read!</p></div></article></body>'
    assert page_text.main_text(page) == "Results\nThe first result.\nDiscussion\nWhat it means."


def test_pieces_are_the_best_of_all_segmentations():
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    lattice = pieces.Lattice(vocabulary)

    def all_scores(data: bytes) -> list[float]:
        if not data:
            return [0.0]
        edges = [(1, vocabulary.single[data[0]][1]), *((k, vocabulary.pieces[data[:k]][1]) for k in range(1, len(data) + 1) if data[:k] in vocabulary.pieces)]
        return sorted((s + rest for k, s in edges for rest in all_scores(data[k:])), reverse=True)[:50]

    texts = ["the cat", "a\nb", "", "  x", "é ▁q"]
    found = pieces.encode_batch(lattice, pieces.pa.array(texts), 3).to_pylist()
    for text, one in zip(texts, found, strict=True):
        assert one["scores"] == pytest.approx(all_scores(b" " + text.encode())[:3])


def test_pieces_decode_to_the_text(docs):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    found = pieces.encode_documents(docs.withColumn("encoded", docs.lang)).withColumn("back", pieces.decode(pieces.F.col("encoded.ids"), vocabulary)).collect()
    assert len(found) == docs.count() and all(r.back == (r.text or "") for r in found)


def test_class_model_base_scores_and_perplexity(spark):
    table = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))
    found = class_model.score_texts(table, ~languages.held_out(table.doc_id, 7)).join(table.select("doc_id", languages.held_out(table.doc_id, 7).alias("held")), "doc_id").where("held").collect()
    assert found and sum(r.score for r in found) > sum(r.base_score for r in found)


def test_class_model_learns_the_class_of_every_word(spark):
    left, right = ([f"{side}{k}word" for k in range(1500)] for side in "lr")
    texts = [" ".join(w for k in range(20) for w in (left[(n * 20 + k * step) % 1500], right[(n * 7 + k * step * 3) % 1500])) for step in (1, 11, 17) for n in range(150)]
    asked = [" ".join(w for k in range(0, 1500, 2) for w in (left[k], other[k + 1])) for other in (right, left)]
    docs = spark.createDataFrame([*enumerate(texts), *((-k, text) for k, text in enumerate(asked, 1))], "doc_id long, text string")
    found = {r.doc_id: r.score - r.base_score for r in class_model.score_texts(docs, docs.doc_id >= 0).where("doc_id < 0").collect()}
    assert found[-1] > 0 > found[-2] + 1500 * 0.5


def test_texts_without_letters_have_no_language(spark):
    texts = ["– " * 60, "–" * 60, "│ • 12 " * 500, "– " * 60 + "word"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    model = languages.LanguageModel(languages.count_features(spark.createDataFrame([("en", "some words of a text"), ("de", "einige Wörter")], "lang string, text string")))
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.label_languages(docs, model).collect()}
    assert [found[k] for k in range(3)] == [("und", 0.0)] * 3 and found[3][0] != "und"


def test_language_and_quality_on_labelled_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    held = languages.document_languages(spark, folder).where("held_out").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) > 0.98 * len(held)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learned = quality.fit_quality(table, labels.where("doc_id % 3 > 0"))
    judged = quality.score_quality(table, learned).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in judged) > 0.95 * len(judged)


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    assert exact_copies.copy_groups(none).count() == near_copies.link_near_copies(none).count() == 0
    assert class_model.score_texts(none, none.doc_id > 0).count() == pieces.encode_documents(none).count() == 0
    assert quality.drop_poor(docs, labels).count() == docs.count() and quality.drop_poor(none, labels).count() == 0
    assert benchmark_overlap.find_items(docs, docs.select(docs.doc_id.alias("item_id"), "text").limit(0)).where("n_hit > 0").count() == 0
    model = languages.LanguageModel(languages.count_features(none))
    assert {r.lang_pred for r in languages.label_languages(docs, model).collect()} == {"und"}
