"""Quality rules, language identification, licence scans, URL filters and page texts."""

import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakeworks.llm import html_text, language, licenses, quality, url_filters
from lakeworks.llm.storage import read_table


def plain_counts(text):
    words = text.encode().split()
    runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark, small_dir):
    labels = read_table(spark, small_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = quality.measured(read_table(spark, small_dir, "documents")).join(labels, "doc_id", "left").collect()
    for r in rows:
        assert tuple(r["quality"])[:5] == plain_counts(r["text"])
        assert not (r["label"] == 0 and r["quality"]["kept"])
        assert r["label"] != 1 or r["quality"]["kept"] or r["quality"]["base_failed"]


def test_quality_of_odd_rows(docs):
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema and kept.count() == 0
    assert quality.measured(docs).count() == docs.count()


def test_languages_of_unseen_documents(spark, mid_dir, docs):
    known = language.identify(read_table(spark, mid_dir, "documents")).where(~language.in_training("doc_id"))
    right, n = known.agg(F.sum((F.col("lang") == F.col("language.lang")).cast("int")), F.count("*")).first()
    assert n > 250 and right / n > 0.97
    found = {r["doc_id"]: r["language"]["lang"] for r in language.identify(docs).collect()}
    assert [found[k] for k in (0, 1, 2, 7)] == ["und", "und", "und", "en"]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_identified(unlabelled).count() == docs.where("text RLIKE '\\\\p{L}'").count()
    assert not language.keep_identified(docs.limit(0)).count()


def test_uncertain_languages_stay(spark, monkeypatch):
    # A made-up model in which each of three families beats one other, so that no answer is certain.
    one = np.ones(language.FEATURES)
    families = language.PairwiseClassifier(["de", "el", "fi"], np.array([one, -one, one]))
    alone = {name: language.PairwiseClassifier([name], np.zeros((0, language.FEATURES))) for name in families.classes}
    model = language.LanguageModel(families, alone)
    assert model.predict("some words")[1] < 0.25
    monkeypatch.setattr(language, "train", lambda *_: model)
    docs = spark.createDataFrame([(1, "some words"), (2, "12 !")], "doc_id long, text string")
    assert [r["doc_id"] for r in language.keep_identified(docs).collect()] == [1]


def test_license_places(spark, small_dir, docs):
    scanned = licenses.scan_licenses(read_table(spark, small_dir, "documents").unionByName(docs, allowMissingColumns=True)
                                     .select("text", F.monotonically_increasing_id().alias("doc_id")).persist())
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, small_dir, "documents").unionByName(docs, allowMissingColumns=True)
             .select("text", F.monotonically_increasing_id().alias("doc_id")).collect()}
    for r in scanned.collect():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r["doc_id"]] or ""))
        places = sorted((k, p.label) for p in licenses.PHRASES for k in range(len(words))
                        if words[k:k + len(p.key.split())] == p.key.split())
        assert r["n_words"] == len(words) and sorted((p["start"], p["label"]) for p in r["places"] if p["phrase"]) == places


def test_reworded_notice_is_found(spark):
    # A made-up notice that leaves out one word after the key phrase.
    text = "Redistribution and use in source and binary forms, with or without changes, are permitted"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [(p["label"], p["start"]) for p in row["places"]] == [("bsd", 0)] and 0.9 < row["places"][0]["share"] < 1


def test_key_phrase_settles_the_label(spark):
    # Made-up notices in common wordings that share few words with the full ones.
    texts = {"mpl": "licensed under the Mozilla Public License", "gpl": "License: GNU General Public License v3",
             "cc-by": "License: Creative Commons Attribution 4.0", "agpl": "GNU Affero General Public License"}
    rows = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r["doc_id"]: [(p["label"], p["start"]) for p in r["places"]] for r in rows} == {
        "mpl": [("mpl", 3)], "gpl": [("gpl", 1)], "cc-by": [("cc-by", 1)], "agpl": [("agpl", 0)]}


def test_conditions_of_creative_commons_licences(spark):
    # Made-up notices, and a sentence about letters.
    texts = {"Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa",
             "Creative Commons Attribution-Noncommercial-Share Alike": "cc-by-nc-sa", "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
             "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd", "CC BY-SA 4.0": "cc-by-sa", "CC-BY 4.0": "cc-by",
             "CC BY-NC-SA": "cc-by-nc,cc-by-nc-sa", "Cc by mail": "", "Creative Commons Attribution": "cc-by"}
    rows = licenses.scan_licenses(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {r["doc_id"]: ",".join(sorted({p["label"] for p in r["places"]})) for r in rows} == texts


def test_rare_words_tell_passages_apart(spark):
    # Made-up texts that begin like a licence; the first goes on like it, with other words in between, the second doesn't.
    texts = ["Permission is hereby granted, free of charge, to every person obtaining a copy of this software and its documentation files",
             "Permission is hereby granted, free of charge, for visitors to walk in the gardens until the evening bell rings on Sunday"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: [p["label"] for p in r["places"]] for r in rows} == {0: ["mit"], 1: []}


def test_no_licence_words(spark):
    rows = licenses.scan_licenses(spark.createDataFrame([(1, "Guten Tag"), (2, None)], "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["n_words"], len(r["places"])) for r in rows} == {(1, 2, 0), (2, 0, 0)}


def test_url_verdicts(spark):
    # Made-up pages that redirect or name a canonical page.
    to = '<link href="{}" rel=canonical>'.format
    pages = [
        (1, "https://Bad.example.org/x?a#b", None, "block"), (2, "http://mirror.net/1", to("http://bad.example.org/x?a"), "block"),
        (3, "http://mirror.net/2", '<meta http-equiv="refresh" content="0; url=/1">', "block"),
        (4, "http://good.example.com/", None, "allow"), (5, "http://other.net", to("//good.example.com"), "allow"),
        (6, "http://other.net/b", to("http://other.net/"), "allow"), (7, "http://bad.example.org/y", to("http://other.net"), "block"),
        (8, "http://new.net/", to("http://bad.example.org/y"), "allow"), (9, None, None, "allow"), (10, "no url", "", "allow"),
        (None, "http://deep.bad.example.org/ok/1", None, "allow"), (1, "https://Bad.example.org/x?a#b", None, "block")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string, expected string")
    rules = spark.createDataFrame([("bad.example.org", "/", "block"), ("bad.example.org", "/ok/", "allow"),
                                   ("example.com", "/", "allow")], "host string, path string, verdict string")
    found = url_filters.judge_urls(df, rules, url_filters.page_links(df)).collect()
    assert sorted((str(r["page_id"]), r["verdict"]) for r in found) == sorted((str(p[0]), p[3]) for p in pages)
    assert not url_filters.judge_urls(df.limit(0), rules, url_filters.page_links(df.limit(0))).count()


def test_links_with_two_parameters(spark):
    # Made-up pages that write the ampersand of a link in each way.
    pages = [(f"http://a.net/{k}", f'<link rel="canonical" href="http://b.net/?a=1{sign}b=2">') for k, sign in
             enumerate(["&", "&amp;", "&#38;", "&#x26;"])]
    links = url_filters.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert [r["target"] for r in links] == ["b.net/?a=1&b=2"] * 4


def test_links_follow_the_url_standard(spark):
    # Made-up links on the page http://h.net/a/b?q=1, and where browsers would go.
    cases = {"../c": "h.net/c", "c/./d": "h.net/a/c/d", "?x=1": "h.net/a/b?x=1", "../../../e/": "h.net/e/", "..": "h.net/", "/f/../g": "h.net/g",
             " https://H.net/a/%20#part ": "h.net/a/%20", "#part": None, "mailto:a@b.c": None, "it's": "h.net/a/it's"}
    html = {link: f'<LINK data-href="/no" title="rel=x" rel="Canonical alternate" href="{link}"/>' for link in cases}
    html |= {"comment": '<!-- <link rel=canonical href=/no> --><!--><link rel=canonical href=/yes>', "script": "<script>'<link rel=canonical href=/no>'",
             "refresh": "<meta http-equiv=refresh content='0;URL=\"/r\"'>", "reload": "<meta http-equiv=refresh content=30>",
             "base": "<base href=/x/y><link rel=canonical href=z>", "other": "<link rel=icon href=/no><linked rel=canonical href=/no>",
             "unquoted": "<link title=it's rel=canonical href=/u>"}
    expected = cases | {"comment": "h.net/yes", "refresh": "h.net/r", "base": "h.net/x/z", "unquoted": "h.net/u"}
    pages = spark.createDataFrame([(f"http://h.net/a/b?n={name}", text) for name, text in enumerate(html.values())], "url string, html string")
    found = {int(r["page"].partition("=")[2]): r["target"] for r in url_filters.page_links(pages).collect()}
    assert found == {k: expected[name] for k, name in enumerate(html) if expected.get(name)}


def test_long_pages_take_proportional_time(spark):
    # Made-up pages that repeat an unfinished piece of markup.
    pieces = ["<link ", "<!--", "<script ", "<link rel", "<meta a=\"", "a" * 9, "<link a='b=\"", "<base =", "\n", "<meta " + "c" * 9]
    pages = spark.createDataFrame([("http://h.net/", piece * (2_000_000 // len(piece))) for piece in pieces], "url string, html string")
    start = time.monotonic()
    assert not url_filters.page_links(pages).count()
    assert time.monotonic() - start < 20


def test_verdicts_on_random_links(spark):
    draw = random.Random(5)
    rows = [(k, f"http://{draw.choice(['a.x', 'b.x', 'c.y', 'n.z'])}/{k}") for k in range(400)]
    # A long chain, a page that many others name, and links between random pages.
    pairs = [(k, k + 1) for k in range(60)] + [(k, 70) for k in range(71, 120)] + [(draw.randrange(120, 400), draw.randrange(120, 400)) for _ in range(150)]
    links = [(rows[a][1][7:], rows[b][1][7:]) for a, b in pairs] + [(None, "a.x/1"), ("gone.z/", "gone.z/")]
    rules = {"a.x": "block", "y": "allow"}
    group = list(range(400))
    for a, b in pairs:
        group = [group[a] if g == group[b] else g for g in group]
    own = [next((v for host, v in rules.items() if url[7:].split("/")[0].endswith(host)), None) for _, url in rows]
    passed = [{own[j] for j in range(400) if group[j] == group[k]} for k in range(400)]
    expected = {k: own[k] or ("block" if "allow" not in passed[k] and "block" in passed[k] else "allow") for k in range(400)}
    found = url_filters.judge_urls(spark.createDataFrame(rows, "page_id int, url string"),
                                   spark.createDataFrame([(h, "/", v) for h, v in rules.items()], "host string, path string, verdict string"),
                                   spark.createDataFrame(links, "page string, target string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == expected and len(found) == 400


# Made-up pages of one site without an article element.
PAGE = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><header><p>Site</p></header><nav><ul><li>a</ul></nav>
<div class="box wide"><h1>{0} &amp; line</h1><p>One <i>{0}</i>
 three<p>Four<br>five{0}<ul><li>x<li>y</ul><form><p>mail</form><div class="ad">buy</div></div>
<aside>s</aside><section class="comments"><p>nice {0} {0}</p></section><footer>f</footer></body></html>"""


def test_article_of_a_host(spark):
    rows = [(k, f"http://h.net/{k}", PAGE.format("w" * k)) for k in range(1, 9)] + [(9, None, None), (None, "http://h.net/z", ""), (10, "x", "just <b>text")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["article"] for r in html_text.extract_articles(pages).collect()}
    for k in range(1, 9):
        assert found[k] == "{0} & line\nOne {0} three\nFour five{0}\nx\ny".format("w" * k)
    assert (found[9], found[None], found[10]) == ("", "", "just text")
    assert not html_text.extract_articles(pages.limit(0)).count()


def test_pattern_shows_optional_and_repeated_parts():
    one, two = (html_text.page_pattern(list(html_text.texts(h))) for h in
                ("<ul><li>a<li>b</ul><p>x", "<h1>t</h1><ul><li>a</ul><p>y"))
    top = html_text.merge(one, two)
    assert [(p.key, p.optional, p.text) for p in top.parts] == [("h1", True, "t"), ("ul", False, ""), ("p", False, None)]
    assert top.parts[1].parts[0].repeated
    assert html_text.to_json(html_text.from_json(html_text.to_json(top))) == html_text.to_json(top)
