"""Merkle proofs, contamination and token alignment against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import alignment, contamination, merkle

ODD_TEXTS = [
    "", None, " ", "a  b ", "x\n", "x\n y", "x \n\n", "▁ a", "b ▁c d", "don't  stop\t", "日本語 テキスト é à la", "x　 y  z", "<|endoftext|> <s> </s> ½",
    "\x00 a\x1f b", " " * 5000, "a" * 5000, "café au lait", "\u0085 x", "the cat sat", "the cat sat",
]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(level):
    """The root above the hashes, and each one's siblings from the bottom up."""
    siblings, members = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(a, min(a + 3, len(level))) for a in range(0, len(level), 3)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    siblings[leaf] += [level[i] for i in run if i != own]
        members = [sum((members[i] for i in run), []) for run in runs]
        level = [sha(*(level[i] for i in run)) for run in runs]
    return level[0], siblings


def brute_proofs(rows):
    spell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, sha(*map(spell, row))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [brute_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = brute_tree([subroot for subroot, _ in trees])
    return Counter(
        (leaf, subroot, root, sha(*own, *top))
        for name, (subroot, siblings), top in zip(names, trees, above)
        for (*_, leaf), own in zip(sorted(groups[name]), siblings)
    )


def proofs(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("clashes"))
    proven = merkle.prove(df.withColumn("leaf", merkle.leaf_hash(F.col("doc_id"), F.col("source"), F.col("text"))))
    return proven.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("digest", merkle.proof_hash(F.col("proof"))).collect()


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 100, "é": 1, None: 4, "": 3, "b": 28}])
def test_proofs_match_brute_force(spark, sizes):
    rows = [(i * 7 % 101, source, f"text {i}\n") for source, count in sizes.items() for i in range(count)]
    rows += [(None, "a", None), (None, "a", None), (5, "a", "repeated"), (5, "a", "repeated")] * (len(sizes) > 1)
    got = proofs(spark, rows)
    assert Counter((r.leaf, r.subroot, r.root, r.digest) for r in got) == brute_proofs(rows)
    assert all(r.folded == r.root for r in got)
    assert proofs(spark, rows[::-1])[0].root == got[0].root


def test_no_rows_give_no_proofs(spark):
    assert proofs(spark, []) == []


WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_contamination(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        width = min(10, len(words))
        for a in range(len(words) - width + 1) if width else []:
            windows[tuple(words[a : a + width])].add(item)
    rows = []
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for width in {len(w) for w in windows}:
            for a in range(len(words) - width + 1):
                if own := windows.get(tuple(words[a : a + width])):
                    hit |= set(range(a, a + width))
                    found |= own
        rows.append((doc, len(words), len(hit), tuple(sorted(i for i in found if i is not None))))
    return Counter(rows)


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    text = lambda count: " ".join(f"w{n}" for n in rng.integers(0, 400, count))
    passages = [text(n) for n in (10, 11, 9, 30)]
    items = [(i, f"{text(6)} {passages[3]}. {text(4)}") for i in range(30)] + [(100, passages[0]), (101, passages[1]), (102, "Rare"), (103, ""), (104, None), (None, "no name here")]
    docs = [(i, f"{text(i)} {passages[i % 4].upper()}\n{text(20)}") for i in range(60)]
    docs += [(200, "so rare."), (201, None), (None, "there is no name HERE, é"), (203, passages[1][4:]), (204, passages[0]), (204, passages[0]), (205, ""), (206, "?! ...")]
    shape = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string").withColumn("span", F.lit(1))
    got = contamination.find_contamination(shape(docs, "doc_id"), shape(items, "item_id")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == brute_contamination(docs, items)
    for no_items in ([], [(1, None)]):
        clean = contamination.find_contamination(shape(docs, "doc_id"), shape(no_items, "item_id")).collect()
        assert len(clean) == len(docs) and not any(r.n_hit or r["items"] for r in clean)
    assert contamination.find_contamination(shape([], "doc_id"), shape(items, "item_id")).count() == 0


def brute_alignment(texts, tokenizers):
    """Encodes whole texts and walks through both token lists at once."""
    own = alignment.aligner(*tokenizers)
    spelled = lambda s: [bytes(s.data[a : a + n]) for a, n in zip(s.starts, s.sizes)]
    a_bytes, b_bytes = spelled(own.a_spelling), spelled(own.b_spelling)
    found, documents = [], Counter()
    for text in texts:
        a = own.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = own.b.encode(text) if text else []
        groups, raw = [], f" {text}".encode()
        if text and b"".join(a_bytes[i] for i in a) == raw == b"".join(b_bytes[i] for i in b):
            lead, left, right = 0, [], []
            a, b = a[::-1], b[::-1]
            while a or b:
                if lead <= 0:
                    left.append(a.pop())
                    lead += len(a_bytes[left[-1]])
                else:
                    right.append(b.pop())
                    lead -= len(b_bytes[right[-1]])
                if lead == 0:
                    groups.append((left, right))
                    left, right = [], []
        links = [(i, j) for left, right in groups for i in left for j in right]
        documents.update(set(links))
        found.append((groups, links))
    best = Counter()
    for (i, _), count in documents.items():
        best[i] = max(best[i], count)
    for groups, links in found:
        spelling = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        counts = [documents[link] for link in links]
        yield (
            sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), len(links),
            sum(count == best[i] for count, (i, _) in zip(counts, links)), sum(counts), spelling,
        )


def test_alignment_matches_brute_force(spark, data_root):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i or None, text, i) for i, text in enumerate(texts)], "doc_id long, text string, row int")
    tokenizers = alignment.read_tokenizers()
    want = sorted(brute_alignment(texts, tokenizers))
    assert sorted(tuple(r)[1:] for r in alignment.align_tokenizers(docs, tokenizers).collect()) == want
    assert sorted(tuple(r)[1:] for r in alignment.align_tokenizers(docs, tokenizers, max_pairs=3000).collect()) == want
    assert alignment.align_tokenizers(docs.limit(0), tokenizers).count() == 0


def test_perfect_hash_has_no_gaps_and_finds_strangers():
    keys = np.random.default_rng(1).choice(2**40, 50_000, replace=False).astype(np.uint64)
    assert sorted(alignment.PerfectHash(keys)(keys)) == list(range(50_000))
    slots = alignment.PerfectHash(keys[:40_000])
    stored = np.zeros(40_000, np.uint64)
    stored[slots(keys[:40_000])] = keys[:40_000]
    count, best = alignment.PairCounts(slots, stored, np.ones(40_000, np.int64)).look_up(keys)
    assert count.tolist() == best.tolist() == [1] * 40_000 + [0] * 10_000
