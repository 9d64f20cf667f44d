"""Text operators against plain versions, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from storeline.llm import bpe, fingerprints, html_text, language, licenses, quality, toxicity

EMPTY = "doc_id bigint, text string, lang string, source string, extra string"

#: Made-up documents with nulls, empty and repeated texts, and a clashing column name.
ODD = [(1, None, None, None, "x"), (2, "", "en", "a", None), (3, "  \n ", "en", "a", "x"), (3, "  \n ", "en", "a", "x"),
       (None, "no id here", "en", None, "x"), (5, "long " * 30_000, "en", "a", "x")]


def words(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


def corpus(spark, n: int = 400):
    """Two made-up languages; every fourth text holds made-up insults, every fifth is shouted."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(n):
        lang, letters = (("aa", "aeiouklmn"), ("bb", "uyzxwvrst"))[i % 2]
        text = words(rng, letters, rng.randrange(20, 60))
        toxic, bad = int(i % 4 == 0), int(i % 5 == 0)
        if toxic:
            text = f"you idiot {text} such a moron"
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, lang, "s", ""))
        labels.append((i, 1 - bad, toxic))
    return (spark.createDataFrame(rows, EMPTY),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


def test_classifiers_find_held_out_labels_and_score_odd_rows(spark):
    documents, labels = corpus(spark)
    odd = spark.createDataFrame(ODD, EMPTY)
    wanted = {r["doc_id"]: r for r in labels.collect()}
    good = quality.train_quality_model(documents, labels)
    toxic = toxicity.train_toxicity_model(documents, labels, n_trees=5)
    for score, model, label in ((quality.score_quality, good, "quality"), (toxicity.score_toxicity, toxic, "toxic")):
        held = [r for r in score(documents, model).collect() if r["held_out"]]
        assert len(held) > 40
        assert sum(r["predicted"] == wanted[r["doc_id"]][label] for r in held) >= 0.95 * len(held)
        rows = score(odd, model).collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
        assert next(r["held_out"] for r in rows if r["doc_id"] is None)
        assert score(odd.limit(0), model).count() == 0


def test_classifiers_without_labels_give_a_constant(spark):
    documents, labels = corpus(spark, 20)
    nothing = labels.limit(0)
    assert {r["score"] for r in quality.score_quality(documents, quality.train_quality_model(documents, nothing)).collect()} == {0.5}
    assert {r["score"] for r in toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, nothing)).collect()} == {0.0}


def test_languages(spark):
    documents, _ = corpus(spark)
    model = language.train_language_model(documents)
    truth = {r["doc_id"]: r["lang"] for r in documents.collect()}
    held = [r for r in language.identify_languages(documents, model).collect() if r["held_out"]]
    assert held and all(r["lang_pred"] == truth[r["doc_id"]] for r in held)
    odd = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(ODD, EMPTY), model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (1, 2, 3))
    code = language.codewords(12)
    assert min(int((a != b).sum()) for i, a in enumerate(code) for b in code[:i]) >= 8


def test_six_hundred_languages_are_told_apart(spark):
    rng, rows = random.Random(9), []
    for k in range(600):
        letters = "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 9))
        vocabulary = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 7))) for _ in range(12)]
        rows += [(1000 * k + i, " ".join(rng.choices(vocabulary, k=80)), f"l{k:03}") for i in range(5)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train_language_model(documents, held=-1)
    assert len(model.languages) == 600
    found = language.identify_languages(documents, model).join(documents, "doc_id").where("lang_pred = lang").count()
    assert found >= 0.98 * len(rows)


def test_texts_with_one_greeting_all_teach_insults(spark):
    rng = random.Random(4)  # made-up slang after one long greeting
    greeting = "good morning to everybody who reads these pages today"
    rows = [(f"{greeting} {words(rng, 'aeioklmn', 20)} {('grumbler' if i % 2 else 'snorkface') if i < 40 else ''}", int(i < 40))
            for i in range(200)]
    found = toxicity.learned_insults(spark.createDataFrame(rows, "text string, label int"))
    assert {"gru", "sno"} <= {stem[:3] for stem in found}
    copies = spark.createDataFrame(rows[40:] + [("one much copied zzyzx", 1)] * 50, "text string, label int")
    assert not toxicity.learned_insults(copies)


def test_insult_pattern_matches_stems_and_whole_words():
    pattern = toxicity.insult_pattern(("fool ", "mor"))
    assert [m.group() for m in pattern.finditer("fools foolish fool morons humor")] == ["fools", "fool", "mor"]


def test_bpe_agrees_with_the_tokenizers_library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a tokenizer file")
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path()
    own, library, rng = bpe.Tokenizer.from_file(path), Tokenizer.from_file(path), random.Random(1)
    texts = ["", None, "aaaa aaaaa", "we'll  see\n\n x", "<|endoftext|>a<|endoftext|>", "日本 😀 ½", "!" * 700, " " * 900 + "x"]
    texts += ["".join(rng.choice("abthe 'st\n\r\té1½日😀!?_.\x1f\xa0") for _ in range(rng.randrange(80))) for _ in range(500)]
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert own.decode(ids) == (text or "")


def test_license_scan_sees_through_spelling(spark):
    mit = licenses.TEXTS["MIT"].replace("MIT License\n", "Copyright (c) 2020 Somebody\n\n").replace(", ", " ,\n").upper()
    rows = [(1, mit), (2, "text\nlicensed under the apache licence version 2.0\nmore"), (3, "unlicensed talk of a license"),
            (4, None), (5, "Licensed under CC BY-NC 4.0.")]
    found = {(r["doc_id"], r["line"], r["license_id"]) for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(1, 0, "MIT"), (2, 2, "Apache-2.0"), (5, 0, "CC-BY-NC-4.0")}


def test_every_known_license_is_found(spark):
    heading = {"MIT": "The MIT License (MIT)", "BSD-2-Clause": "BSD 2-Clause License", "ISC": "ISC License", "Zlib": "zlib License",
               "BSD-3-Clause": 'BSD 3-Clause "New" or "Revised" License'}
    texts = [(k, part) for k, text in licenses.TEXTS.items()
             for part in (text, f"{heading.get(k, '')}\n\nCopyright 2020 Somebody\n\n{text}")]
    texts += [(k, f"{verb} under {name}.") for k, names in licenses.NAMES.items() for name in names
              for verb in ("Licensed", "Released", "This work is distributed")]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["license_id"]) for r in licenses.scan_licenses(rows).where("line = 0").collect()}
    assert found == {(i, k) for i, (k, _) in enumerate(texts)}


def test_long_licenses_are_found_in_any_wrapping(spark):
    long = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "Unlicense")
    apache = licenses.TEXTS["Apache-2.0"]
    wrapped = apache.replace(" copyright license", "\ncopyright license")
    texts = [*((k, licenses.TEXTS[k]) for k in long), ("Apache-2.0", wrapped),
             ("Apache-2.0", apache[:apache.index("APPENDIX")]),
             ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");')]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["license_id"]) for r in licenses.scan_licenses(rows).where("line = 0").collect()}
    assert found == {(i, k) for i, (k, _) in enumerate(texts)}


def test_next_rows_follow_by_id_over_many_ranges(spark):
    ids = [None, *range(0, 90, 3), 10**12]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string")
    got = {r["text"]: r["next_text"] for r in fingerprints.with_next(rows, ["text"], rows_per_range=7).collect()}
    assert got == {f"t{a}": f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_every_term_of_the_band_is_in_the_lexicon(spark):
    rows = [(i, " ".join(f"w{(i // 2) * 40 + k}" for k in range(40)) + f" common once{i}") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    lexicon = fingerprints.build_lexicon(documents)
    terms = spark.range(8000).selectExpr("concat('w', id) term").union(spark.createDataFrame([("common",), ("once7",)], "term string"))
    found = {r[0] for r in terms.where(lexicon.holds(F.xxhash64("term"))).collect()}
    assert found == {f"w{i}" for i in range(8000)}


def test_fingerprints_of_edits(spark):
    rng = random.Random(8)
    shared = words(rng, "aeioklmn", 300).split()
    texts = [" ".join(rng.choices(shared, k=rng.randrange(30, 200))) for _ in range(60)]
    rows = [*enumerate(texts), (60, texts[3]), (61, None), (62, ""), (63, "long " * 30_000)]
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(
        spark.createDataFrame(rows, "doc_id bigint, text string"), max_share=0.9).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i]["n_chars"] == len(text) and got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert got[3]["fingerprint"] == got[60]["fingerprint"] and got[61]["fingerprint"] == got[62]["fingerprint"]
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert fingerprints.compare_with_edits(nothing).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice">We use cookies. Accept them all.</div><div id=content><div class=post><h2>A title &amp; more</h2>
<p>First   paragraph with enough words to matter.<br>Same block.<p>Second has <a href=x>a link</a> and goes on for a while.
<ul><li>alpha<li>beta</ul><div class="ad">Buy now</div></div><div class=sidebar><a>one</a></div>
<section id=comments><p>What a fine article, thank you so much for writing it!</p></section></div>
<form><label>Mail</label><input></form><footer>2020</footer>"""


def test_main_text_of_pages(spark):
    assert html_text.main_text(PAGE).split("\n") == [
        "A title & more", "First paragraph with enough words to matter. Same block.",
        "Second has a link and goes on for a while.", "alpha", "beta"]
    rows = spark.createDataFrame([(1, "u", None), (2, None, ""), (2, None, "<p>a<"), (4, "u", "<script>x")],
                                 "page_id bigint, url string, html string")
    assert [r["n_chars"] for r in html_text.extract_main_text(rows.coalesce(1)).collect()][:2] == [0, 0]


def test_main_text_holds_all_parts_of_an_article():
    paragraph, items = f"<p>{'word ' * 100}</p>", f"<li>{'item ' * 20}</li>" * 20
    section = f"<section>{paragraph * 5}</section>"
    menu, imprint = "<div><a href=/a>One</a> <a href=/b>Two</a></div>", "<div>Imprint</div>"
    for article, n_blocks in ((f"<div>{paragraph * 2}<ul>{items}</ul></div>", 22), (f"<div>{section * 2}</div>", 10),
                              (f"<article><div>{section * 2}</div></article>", 10),
                              (f"<div><div>{section}</div>{menu}{section}</div>", 10),
                              (f"<div>{'loose ' * 100}<br>{section}</div>", 6)):
        blocks = html_text.main_text(f"<body>{menu}{article}{imprint}</body>").split("\n")
        assert len(blocks) == n_blocks and not {"One Two", "Imprint"} & set(blocks)


def test_main_text_survives_layout_classes():
    article = "<h2>Title</h2>" + f"<p>{'word ' * 100}</p>" * 3
    comments = f"<div class=comments-area><p>{'reply ' * 400}</p></div>"  # made up, longer than the article
    for names in ("content with-sidebar", "has-sidebar", "no-comments", "nav-open", "page-sidebar-left", "site--no-right-sidebar"):
        page = f"<body><div>Imprint</div><div class='{names}'>{article}<div class=sidebar>Aside</div></div></body>"
        assert html_text.main_text(page).count("word") == 300, names
        assert "Aside" not in html_text.main_text(page)
    assert html_text.main_text(f"<body><div>{article}</div>{comments}</body>").count("reply") == 0
    assert html_text.main_text(f"<div class=comments><h1>T</h1>{article}</div><p>Imprint</p>").count("word") == 300


def test_article_text_survives_class_words():
    article = "<h2>Title</h2>" + f"<p>{'word ' * 60}</p>" * 4
    kept = ('<p class="share-price">Alpha fell.</p>', '<section class="related-work"><p>Alpha before.</p></section>',
            '<div class="widget-theory">Alpha widgets.</div>', '<p class="social">Alpha together.</p>',
            "<p>With <math><mi>Alpha</mi></math>.</p>", '<p title="the hidden city">Alpha sank.</p>',
            '<p title="see class=ad">Alpha again.</p>')
    gone = ('<div class="ad">Alpha sale</div>', '<div class="cookie-notice">Alpha cookies</div>', "<p hidden>Alpha</p>",
            '<div class="comments-area"><p>Alpha indeed</p></div>', '<div id="ad-slot-3">Alpha</div>', '<p class="ad">Alpha</p>',
            '<div class="share-this"><a href=/a>Alpha</a> <a href=/b>Beta</a></div>', "<p style='display: none'>Alpha</p>")
    for part in kept + gone:
        text = html_text.main_text(f"<body><article>{article}{part}{article}</article></body>")
        assert text.count("word") == 480 and ("Alpha" in text) == (part in kept), part
