"""Text rules, tokens, languages, quality, mixing, archives and page texts on small rows."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from eventlens.llm import attribution, bpe, language, lines, mixing, pages, quality, warc

TEXTS = [
    "", None, " ", "don't  stop\n\n now \t'll", "a" * 300, "日本語 テキスト é à la", "x　 y  z", "<|endoftext|> 12 ½", "one\ntwo\none\n\nTwo $$ **",
    "the cat sat on the cat sat on the mat", "word " * 3000,
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, 2)], "doc_id long, text string, source string, size int")


def test_tokens_equal_the_library_and_round_trip(texts):
    ranks = bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    rows = bpe.encode_documents(texts, ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        want = b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert (bytes(row.ids), row.n_tokens, row.ids_sha256) == (want, len(want) // 4, hashlib.sha256(want).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    counted = attribution.count_section_tokens(texts.limit(len(TEXTS)), ranks).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r.doc_id: r.n for r in counted} == {r.doc_id: r.n_tokens for r in rows}


def test_crossing_tokens_go_to_the_larger_part():
    import numpy as np

    spans = np.array([[0, 3], [3, 7], [7, 9], [9, 12]])
    assert attribution.attribute(spans, np.array([[0, 4], [4, 8], [8, 9]])).tolist() == [0, 1, 1, -1]


def brute_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    own = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(own) - len(set(own)), len(covered)


def test_text_rules_match_brute_force(texts):
    for r in lines.line_frequency_rules(texts).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_rules(TEXTS[r.doc_id])


def test_lines_of_a_host_are_removed_but_copies_count_once(spark):
    letter = lambda n: chr(97 + n % 26)
    body = lambda i: " ".join(f"w{letter(i)}{letter(k)}{letter(k // 26)}" for k in range(60))
    menu = "home about contact " * 15 + " ".join(f"m{k}" for k in range(40))
    rows = [(i, f"{menu}\n{body(i)[:100]}", "a") for i in range(20)] + [(100 + i, body(25), "a") for i in range(50)] + [(200, f"{menu}\n{body(7)}", "b")]
    got = {r.doc_id: r for r in lines.line_frequency_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_share=0.1).collect()}
    assert all(got[i].removed_words == 85 for i in range(20)) and not any(got[i].kept for i in range(20))
    assert all(got[100 + i].kept for i in range(50)) and got[200].removed_words == 0


def test_the_remaining_text_lacks_the_repeated_lines(spark):
    # Pages made up for the test; their menu differs in case, digits and blanks only.
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rows = [(i, f"Own {word(i)}\n\n  HOME\t{i} items \nlast  {word(i)} line\nhome 7 items", "a") for i in range(12)] + [(90, "home 1 items\nx", "b"), (91, None, "a")]
    got = {r.doc_id: r for r in lines.line_frequency_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].text == f"Own {word(i)}\n\nlast  {word(i)} line" and got[i].removed_words == 6 for i in range(10))
    assert got[90].text == "home 1 items\nx" and got[91].text is None


def test_line_rules_store_no_second_copy_of_the_texts(spark, tmp_path, monkeypatch):
    # Texts made up for the test, of one long line each that hardly compresses.
    noise = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda k: F.sha2(F.concat_ws("-", "id", k), 256)))
    docs = spark.range(500).select(F.col("id").alias("doc_id"), noise.alias("text"), F.lit("a").alias("source"))
    monkeypatch.setattr(lines, "work_root", lambda _, name: f"{tmp_path}/{name}")
    assert lines.line_frequency_rules(docs).filter("n_words = 40").count() == 500
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 500 * 40 * 64 / 10


def test_repeated_lines_are_removed_from_small_and_large_hosts(spark):
    rows = spark.range(30_020).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 1500 == 0, F.concat(F.lit("home about contact\ntext "), "id")).otherwise(F.concat(F.lit("text x"), F.hex("id"))).alias("text"),
        F.lit("large").alias("source"),
    )
    menus = rows.filter("text LIKE 'home%'").withColumn("source", F.lit("small"))
    # Digits count as alike, so the other lines are told apart by letters.
    letters = F.translate("text", "0123456789", "ghijklmnop")
    got = lines.line_frequency_rules(rows.unionByName(menus).withColumn("text", letters)).filter("removed_words > 0")
    assert [r.removed_words for r in got.collect()] == [3] * 42


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(docs.filter(~held), per_language=60)
    right = docs.filter(held).select((language.predict_language(model, F.col("text"))["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.95
    import pyarrow as pa

    names, scores = model.predict(pa.array([None, "", "12 !?", "the"]))
    assert names[:3] == ["und"] * 3 and names[3] != "und" and 0 <= scores.min() <= scores.max() <= 1


def test_quality_agrees_with_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    known = labels.filter("doc_id % 2 = 0")
    judged = quality.judge_quality(docs, known).join(labels.filter("doc_id % 2 = 1").withColumnRenamed("quality", "truth"), "doc_id")
    assert judged.agg(F.avg((F.col("accepted") == (F.col("truth") == 1)).cast("int"))).first()[0] > 0.95


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "c", None][(i % 8) // 2 if i % 8 < 6 else 0]) for i in range(900)] + [(5000, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(df).collect()), key=str)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 1 for s in target)


def test_sources_smaller_than_a_slot_keep_their_share(spark):
    rows = [(i, "w " * 500, "huge") for i in range(40)] + [(100 + i, "w " * (3 + i), f"tiny{i}") for i in range(6)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), slots=20).collect()
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
    assert all(taken[r.source] == round(r.target) > 0 for r in got)
    assert all(len(r.places) == 2 and r.taken == 2 * r.size for r in got if r.source != "huge")


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b\n", "<p>x"), (2, None, "<p>x"), (3, "http://é/", None), (4, "u", ""), (None, "u", "<p>x"), (9, "u", "y" * 100_000), (9, "u", "y" * 100_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "a"), str(tmp_path))
    got = sorted(warc.read_archives(spark, str(tmp_path / "a")).collect(), key=lambda r: (r.page_id or 0, r.record_type))
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got] == [
        (None, "response", None, 4), (1, "revisit", 2, 4), (2, "response", None, 4), (3, "revisit", 4, 0), (4, "response", None, 0),
        (9, "response", None, 100_000), (9, "response", None, 100_000),
    ]
    assert got[1].payload_digest == base64.b32encode(hashlib.sha1(b"<p>x").digest()).decode()


def test_page_text_without_template(spark):
    page = "<html><body><div><a href=/>Shop</a> menu</div><div class='cookie-note'>We use</div><h1>T{0} &amp; co</h1><p>Text {0}<br>more&nbsp;of {0}<p>Same line<script>'<p>'</script></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)] + [(50, None, None), (51, "http://h.example/x", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_main_text(df).collect()}
    assert got == {i: f"T{i} & co\n\nText {i} more of {i}\n\nSame line" for i in range(12)} | {50: "", 51: ""}
    assert pages.extract_main_text(df, broadcast_limit=0).exceptAll(pages.extract_main_text(df)).count() == 0


def page_texts(spark, htmls, **limits):
    df = spark.createDataFrame([(i, f"http://h.example/{i}", html) for i, html in enumerate(htmls)], "page_id long, url string, html string")
    return [r.text for r in pages.extract_main_text(df, **limits).orderBy("page_id").collect()]


def test_copied_pages_keep_their_articles(spark):
    around = "<body><div>" + "Many words of a long menu. " * 9 + "</div>{}<div>" + "A long imprint of the site. " * 9 + "</div></body>"
    short = around.format("<div><article><p>Short news.</p></article></div>")
    parts = "<article><h1>Soup</h1><section><p>Take:</p></section><ul><li>salt</li><li>leek</li></ul><div>Stir well.</div></article>"
    others = [around.format(f"<article><p>Other text {i}</p></article>") for i in range(12)]
    got = page_texts(spark, [short] * 20 + [around.format(parts)] * 20 + others)
    assert got == ["Short news."] * 20 + ["Soup\n\nTake:\n\nsalt\n\nleek\n\nStir well."] * 20 + [f"Other text {i}" for i in range(12)]


def test_names_of_wrappers_do_not_remove_articles():
    text = lambda body: pages.main_text("h", f"<body><nav>Home</nav>{body}<div class='ad'>Buy</div></body>", lambda key: False)
    assert text("<div class='content has-sidebar'><article><p>One</p></article></div>") == "One"
    assert text("<div id='search-results'><article class='post comments-open'><p>One</p></article><article><p>Two</p></article></div>") == "One\n\nTwo"
    assert text("<div class='content has-sidebar'><p>A text without an article element</p></div>") == "A text without an article element"
    assert text("<article><p>A long text</p><div class='share'>Share</div></article><div id='comments'><article class='comment'>Nice</article></div>") == "A long text"


def test_template_of_a_section_is_found_on_a_large_host(spark):
    page = "<body>{}<h1>Title {}</h1><p>This is the text of page {}</p></body>"
    got = page_texts(spark, [page.format("<div>Garden menu</div>" if i < 12 else "", i, i) for i in range(3000)])
    assert got == [f"Title {i}\n\nThis is the text of page {i}" for i in range(3000)]
