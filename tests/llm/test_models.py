"""Token alignment, clustering and text scores against plain computations.

All rows are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from math import floor, isfinite, log10

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerhouse.llm import centroids, class_ngrams, queries, token_alignment

TEXTS = [
    None, "", " ", "\n\n  \t", "a", "one two  three   four", "It's they'RE <|endoftext|> don't </s> <unk>", "naïve café — 中文 \U0001f600 ￼", "\x00\x01 odd\x85 　 blanks",
    "x" * 3000, "word " * 20000, "https://example.org/a_b?c=1&d=2", "The cat sat. The cat sat.", "The cat sat. The cat sat.", "▁under ▁score", "  The CAT sat",
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (4, "a"), (4, "another text of the same id")]


def documents(spark, rows=ROWS):
    return spark.createDataFrame([(*row, 1, "clash", 2) for row in rows], "doc_id long, text string, n long, word string, key long").repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark).write.parquet(f"{path}/documents.parquet")
    return path


def plain_alignment(text: str | None):
    """(ids of both vocabularies, groups of them, linked pairs) by walking through the bytes."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_BPE)
    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_BPE)
    library, pieces = Tokenizer.from_file(file), sentencepiece.SentencePieceProcessor(model_file=model)
    library.encode_special_tokens = True
    with open(file, encoding="utf-8") as f:
        token_of = {i: t for t, i in token_alignment.byte_tokens(f.read()).items()}
    whole = (" " + (text or "")).encode()
    left, right = library.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
    piece_of = token_alignment.piece_bytes(pieces)
    spelled = [token_of[i] for i in left], [piece_of[i] for i in right]
    if not text or b"".join(spelled[0]) != whole or b"".join(spelled[1]) != whole:
        return [], [], [], []
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in spelled]
    groups, links, a, b = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((left[a:i], right[b:j]))
        links.append((left[i - 1], right[j - 1]))
        a, b = i, j
    return left, right, groups, links


def test_aligned_tokens_equal_a_walk_through_the_bytes(spark, folder):
    rows = [(i, text) for i, text in ROWS if len(text or "") < 10_000]
    short = documents(spark, rows)
    plain = [plain_alignment(text) for _, text in rows]
    count = Counter(link for *_, links in plain for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = Counter()
    for (doc_id, _), (left, right, groups, links) in zip(rows, plain):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want[doc_id, len(left), len(right), len(groups), shown, sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)] += 1
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (queries.BYTE_BPE, queries.PIECE_BPE)]
    got = token_alignment.link_counts(token_alignment.token_groups(short, *files), *files)
    assert Counter(map(tuple, got.collect())) == want
    assert token_alignment.link_counts(token_alignment.token_groups(short.limit(0), *files), *files).isEmpty()
    digests = {r.n_a > 0: r.groups_sha256 for r in queries.aligned_tokens(spark, folder).where("doc_id in (1, 5)").collect()}
    assert digests[False] == "" and len(digests[True]) == 64


def test_remembered_windows_change_nothing(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_BPE), encoding="utf-8") as a, open(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_BPE), "rb") as b:
        models = a.read(), b.read()
    aligner = token_alignment.Aligner(*models)
    ids = aligner.encoded(TEXTS)
    first = aligner.aligned(*ids)
    assert aligner.aligned(*ids) == first
    monkeypatch.setattr(token_alignment, "REMEMBERED", 1)
    assert aligner.aligned(*ids) == first


def test_clusters_equal_plain_rounds(spark, tmp_path):
    random = np.random.default_rng(3)
    middle = random.normal(size=(20, 64))
    vectors = [(i, (middle[i % 20] + random.normal(size=64) / 9).astype("float32").tolist()) for i in range(900)]
    vectors += [(900 + i, vectors[7][1]) for i in range(20)]
    odd = [(2000, None), (2001, [1.0, None] * 32), (2002, [float("nan")] * 64), (2003, [float("inf")] * 64), (2004, []), (2005, [2.0] * 63), (2006, [0.0] * 64), (7, vectors[7][1]), (None, vectors[8][1])]
    table = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id long, embedding array<float>, cluster int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(i, np.array([floor(64 * x) for x in v])) for i, v in vectors + odd if v is not None and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    name = lambda row: hashlib.sha256(("1" if row[0] is None else f"1:{row[0]}").encode()).hexdigest()
    centres = [v for _, v in sorted(rows, key=lambda r: (name(r), r[1].tolist()))[:16]]
    for turn in range(4):
        far = [[int(((v - c) ** 2).sum()) for c in centres] for _, v in rows]
        cluster = [d.index(min(d)) for d in far]
        if turn < 3:
            for c in set(cluster):
                own = [v for (_, v), k in zip(rows, cluster) if k == c]
                centres[c] = sum(own) // len(own)
    inertia = Counter()
    for c, d in zip(cluster, far):
        inertia[c] += min(d)
    sha = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    want = Counter((i, c, min(d), inertia[c], sum(inertia.values()), sha[c]) for (i, _), c, d in zip(rows, cluster, far))
    assert Counter(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect())) == want
    assert centroids.with_inertia(*centroids.clustered(table.limit(0))).isEmpty()
    huge = spark.createDataFrame([(i, [3e38 * (-1) ** i] * 64) for i in range(40)], "vec_id long, embedding array<float>")
    assert centroids.with_inertia(*centroids.clustered(huge)).count() == 40


def test_bounds_save_most_distances_between_clear_clusters():
    random = np.random.default_rng(5)
    middle = random.integers(-999, 999, size=(30, 64))
    codes = (middle[random.integers(0, 30, 3000)] + random.integers(-9, 9, size=(3000, 64))).astype(np.int64)
    find = centroids.Nearest(middle + random.integers(-3, 3, size=middle.shape), middle)
    far = np.sqrt(np.stack([centroids.squared(codes, p) for p in middle], axis=1))
    nearest, best, measured = find(codes, far)
    exact = centroids.squared(codes[:, None], find.centroids[None])
    assert (find.bounds(far) <= exact).all() and (nearest == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
    assert measured < 0.1 * exact.size


def test_tokens_are_ascii_lower_cased_words_and_ends():
    for texts in (pa.array(TEXTS), pa.array(TEXTS).slice(5, 4)):
        want = [(word, i) for i, text in enumerate(texts.to_pylist()) for word in [*(w.decode() for w in (text or "").encode().lower().split()), ""]]
        words, rows = class_ngrams.tokens(texts)
        assert list(zip(words.to_pylist(), rows.tolist())) == want


@pytest.mark.parametrize("held", [3, class_ngrams.HELD])
def test_base_scores_equal_plain_counts(spark, held):
    docs = documents(spark)
    words = [[*(text or "").encode().lower().split(), b""] for _, text in ROWS]
    train = Counter(w for ws, (i, _) in zip(words, ROWS) for w in ws if i is not None and i % 3)
    whole = sum(train.values()) + len(train) + 1
    model = class_ngrams.trained(docs.where("doc_id % 3 <> 0"), classes=4, contexts=8)
    assert (model.n_tokens, model.n_words) == (sum(train.values()), len(train))
    got = sorted(map(tuple, class_ngrams.scored(docs, model, held).select("doc_id", "n_tokens", "n_known", "base_score").collect()), key=str)
    want = sorted(((i, len(ws), sum(w in train for w in ws), sum(log10((train[w] + 1) / whole) for w in ws)) for ws, (i, _) in zip(words, ROWS)), key=str)
    assert [g[:3] for g in got] == [w[:3] for w in want] and np.allclose([g[3] for g in got], [w[3] for w in want])
    assert class_ngrams.scored(docs.limit(0), model).isEmpty()
    lost = class_ngrams.scored(docs, class_ngrams.trained(docs.limit(0)))
    assert lost.count() == len(ROWS) and lost.where("score > 0 or n_known > 0 or score is null").isEmpty()


def test_probabilities_after_each_word_add_up_to_one(spark):
    random = np.random.default_rng(2)
    docs = spark.createDataFrame([(i, " ".join(random.choice(list("abcdefgh"), 12))) for i in range(60)] + [(99, "once")], "doc_id long, text string")
    model = class_ngrams.trained(docs, classes=3, contexts=5)
    sizes = Counter()
    for r in model.words.collect():
        sizes[r["class"]] += r.n
    follow = 10.0**model.follow
    assert np.allclose(sum(follow[:, c] * n for c, n in sizes.items()) + follow[:, -1], 1)


def test_classes_hold_words_used_alike_and_predict_unseen_texts(spark):
    """Nouns and verbs take turns, so a sentence in disorder is less likely."""
    random = np.random.default_rng(4)
    nouns, verbs = [f"n{i}" for i in range(60)], [f"v{i}" for i in range(60)]
    texts = [" ".join(w for _ in range(15) for w in (random.choice(nouns), random.choice(verbs))) for _ in range(400)]
    model = class_ngrams.trained(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), classes=6, contexts=40)
    kinds = {}
    for r in model.words.where("word <> ''").collect():
        kinds.setdefault(r["class"], Counter())[r.word[0]] += 1
    assert sum(max(k.values()) for k in kinds.values()) >= 115
    order = " ".join(w for i in range(15) for w in (nouns[3 * i], verbs[2 * i]))
    disorder = " ".join(sorted(order.split()))
    scores = {r.doc_id: r.score for r in class_ngrams.scored(spark.createDataFrame([(0, order), (1, disorder)], "doc_id long, text string"), model).collect()}
    assert scores[0] > scores[1] + 5
