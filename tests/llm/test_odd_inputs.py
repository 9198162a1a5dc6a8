"""Very long words and blanks, broken markup, null and repeated ids, empty tables and clashing columns."""

from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import ann, attribution, bpe, language, linear, mixing, pages, quality
from eventlens.llm.textarrays import text_bytes

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_very_long_words_have_the_tokens_of_single_contractions(library):
    rng = random.Random(5)
    texts = ["a" * 5001, "ab" * 3000, "é" * 2000, "=" * 4000 + "-" * 999, "日本" * 700]
    texts += ["".join(rng.choices(letters, k=size)) for letters in ("ab", "aeinst", "abcdefghijklmnopqrstuvwxyz", "aAäßж語") for size in (300, 2500)]
    texts.append(" ".join(texts))
    with bpe.codec(bpe.read_ranks()) as codec:
        ids, at = codec.encode(*text_bytes(pa.array(texts)))
    for text, a, b in zip(texts, at[:-1], at[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text)


def test_long_blanks_have_the_tokens_of_the_whole_text(library):
    encode, _ = attribution.encoding(bpe.read_ranks())
    for blank in (" ", "\n", " \t", "　"):
        for before, after in (("", ""), ("x", "y z"), ("end.\n", "\n"), ("", "'s"), ("a" + " " * 11_000 + "b", "12")):
            text = before + blank * 10_500 + after
            assert encode(text).tolist() == library.encode_ordinary(text)
    assert len(encode("a" + " " * 1_200_000 + "b")) > 2


def test_broken_markup():
    text = lambda html: pages.main_text("h", html, lambda key: False)
    assert text("<p>One</p>" + "<div a=1 " * 20_000).startswith("One")
    assert text("<p>One</p><!-- two <b>three</b> four") == text("<p>One</p><!-- two") == "One"
    assert text("<p>One<!-- two > three --></p> <!-- four --> five") == "One\n\nfive"
    assert text("no markup at all") == "no markup at all" and text("1 < 2") == "1 < 2"


def test_samples_stay_bounded_with_null_and_repeated_ids(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 2 == 0, F.lit(7)).alias("doc_id"), F.lit("en").alias("lang"), F.lit("a text").alias("text"))
    assert linear.bounded_sample(rows, "lang", "doc_id", 10).count() == 10
    labels = spark.createDataFrame([(7, 1, 0)], LABELS)
    assert quality.fit_quality_model(rows, labels) is None


def test_empty_tables_and_missing_labels(spark):
    no_docs, no_labels = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)
    assert quality.judge_quality(no_docs, no_labels).count() == 0
    docs = spark.createDataFrame([(1, "a word", None, "s", 6), (2, " \n", None, "s", 2), (3, None, None, None, None)], DOCUMENTS)
    assert {r.doc_id: (r.quality, r.accepted) for r in quality.judge_quality(docs, no_labels).collect()} == {1: (0.5, True), 2: (0.0, False), 3: (0.0, False)}
    model = language.fit_language_model(docs)
    assert {tuple(r.found) for r in docs.select(language.predict_language(model, F.col("text")).alias("found")).collect()} == {("und", 0.0)}
    assert mixing.mix_sources(no_docs).count() == 0


def test_stages_pass_clashing_columns_on(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    names = ["quality", "accepted", "text_quality", "_found", "_row", "_place", "places", "level0", "expected", "_turn", "component_id", "size"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.count() > 0
        if number < 4:
            assert docs.columns == columns
            assert docs.filter(" OR ".join(f"{name} <> concat('{name}', doc_id)" for name in names)).count() == 0


def test_documents_stand_where_the_schedule_puts_their_source(spark):
    rows = [(i, "w", "abc"[i % 3]) for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # Every word is a document and a slot, so each slot begins one document of the source that its point falls on.
    targets = dict(sorted({r.source: r.target for r in got}.items()))
    edges = np.cumsum(list(targets.values())) / sum(targets.values())
    left = {source: round(target) for source, target in targets.items()}
    want, slot = {}, 0
    while any(left.values()):
        slot += 1
        source = "abc"[int(np.searchsorted(edges, slot * 2654435769 % 2**32 / 2**32, side="right"))]
        if left[source]:
            left[source] -= 1
            want[slot] = source
    assert {place.slot: r.source for r in got for place in r.places} == want
    assert all(r.first_slot == (r.places[0].slot if r.places else None) for r in got)


def test_probes_find_the_nearest_of_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    corpus = centres[rng.integers(0, 40, 4000)] + 0.3 * rng.normal(size=(4000, 32))
    queries, ids = corpus[::50], np.arange(4000)
    found = ann.search_cell(queries, corpus, ids, 20, *ann.learn_rotations(corpus[:1000]))
    exact = np.argsort(-(queries @ corpus.T), axis=1)[:, :20]
    assert len({(q, n) for q, n, _ in found} & {(q, n) for q, row in enumerate(exact) for n in row}) >= 0.9 * exact.size
