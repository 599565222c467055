"""Whitening, packing and token alignment against brute force on small made-up rows, odd ones included."""

import collections
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from murmur.llm import packing, queries, token_alignment, token_files, whitening
from murmur.llm.texts import batches_by_size
from murmur.sources.tables import read_table

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
BYTES = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with repeats, nulls, one long text and characters that tokenizers treat differently."""
    rnd = random.Random(3)
    words = ["the", "Cat", "sat", "unbelievable", "don't", "42", "été", "漢字", "🙂", "x=y;", "<|endoftext|>", "<s>", " ", "á", "ΑΣ", "'S"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 40))) for _ in range(40)]
    texts += texts[:3] * 5 + ["", "", None, None, " ", "  two  spaces ", "\n\t", "a▁b", "long " * 9000, "\x00", "don't " * 3]
    return [(i if i % 7 else 7, t, "kept", i) for i, t in enumerate(texts)] + [(None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, part int").repartition(3).cache()


@pytest.fixture
def small_batches(spark):
    """Several Arrow batches in each task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("width", [64, 4096])
def test_sequences_hold_every_id_once(spark, docs, rows, tmp_path, small_batches, width):
    packing.write_sequences(docs, str(tmp_path / "sequences"), WORDS, width=width)
    found = packing.read_sequences(spark, str(tmp_path / "sequences")).orderBy("sequence_id").collect()
    assert [s.sequence_id for s in found] == list(range(len(found)))
    assert all(len(s.ids) == 4 * width for s in found[:-1])
    texts, unfinished = collections.Counter(), []
    for s in found:
        assert [r.offset for r in s.records] == list(np.cumsum([0, *(r.length for r in s.records)]))[:-1]
        ids = np.frombuffer(s.ids, "<u4").tolist()
        assert sum(r.length for r in s.records) == len(ids)
        for r in s.records:
            assert r.start == len(unfinished)
            unfinished += ids[r.offset : r.offset + r.length]
            if len(unfinished) == r.doc_tokens:
                texts[r.doc_id, tuple(unfinished)] += 1
                unfinished = []
    tokenizer = Tokenizer.from_file(WORDS)
    assert not unfinished
    assert texts == collections.Counter((r[0], (*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2)) for r in rows)


@pytest.mark.parametrize("most", [0, 600_000])
def test_word_by_word_ids_are_those_of_whole_texts(spark, rows, odd_root, monkeypatch, most):
    monkeypatch.setattr(token_files.WordEncoder, "MOST", most)
    encoder, tokenizer = token_files.WordEncoder(WORDS), Tokenizer.from_file(WORDS)
    table = read_table(spark, odd_root, "documents").select("text").toPandas()["text"]
    texts = [r[1] or "" for r in rows] + [t or "" for t in table]
    texts += ["''s 'stuff ''S 'D", "1²3½ _a_b", "İI Σ σς ǅ ſ", "\x85a\xa0b\x1fc", "A<|STARTOFTEXT|>b<|startoftext|>c", "e\u0301 \u0301"]
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        found = encoder.encode([t.encode() for t in part], b"\1\0\0\0")
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in part]


def test_nothing_to_pack(spark, docs, tmp_path):
    packing.write_sequences(docs.limit(0), str(tmp_path / "sequences"), WORDS)
    assert packing.read_sequences(spark, str(tmp_path / "sequences")).isEmpty()


@pytest.fixture(scope="module")
def both():
    plain = Tokenizer.from_file(BYTES)
    plain.encode_special_tokens = True
    pieces = token_alignment.ByteLevelTokens(BYTES).pieces, token_alignment.SentencePieces(PIECES).pieces
    return plain, SentencePieceProcessor(model_file=PIECES), pieces


def aligned(text, both):
    """Ids and byte ranges of both tokenizers' tokens, by comparing every two of them."""
    plain, model, own = both
    shown = " " + (text or "")
    sides = []
    for ids, pieces in zip((plain.encode(shown, add_special_tokens=False).ids, model.encode(text or "")), own, strict=True):
        ends = np.cumsum([len(pieces[i]) for i in ids])
        sides.append([(i, int(e) - len(pieces[i]), int(e)) for i, e in zip(ids, ends, strict=True)])
        if not text or b"".join(pieces[i] for i in ids) != shown.encode():
            return [], [], []
    a, b = sides
    cuts = sorted({x[2] for x in a} & {x[2] for x in b})
    groups = [([x[0] for x in a if s < x[2] <= e], [y[0] for y in b if s < y[2] <= e]) for s, e in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
    return a, groups, links


@pytest.mark.parametrize("memory_pairs", [1_000_000, 100, 1])  # all pairs in memory, some, and none
def test_alignment_matches_all_token_pairs(docs, rows, both, small_batches, memory_pairs):
    rows = [r for r in rows if len(r[1] or "") < 1000]
    expected = {r[1] or "": aligned(r[1], both) for r in rows}
    copies = collections.Counter(r[1] or "" for r in rows)
    counts = collections.Counter()
    for text, (_, _, links) in expected.items():
        for link in links:
            counts[link] += copies[text]
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    short = docs.filter("text IS NULL OR length(text) < 1000")
    found = token_alignment.align_texts(short, BYTES, PIECES).cache()
    pairs = token_alignment.count_pairs(found).cache()
    assert {(r.a, r.b): (r["count"], r.best) for r in pairs.collect()} == {k: (n, n == most[k[1]]) for k, n in counts.items()}
    keys = {r.text_key: r.text or "" for r in short.select("text", token_alignment.text_key().alias("text_key")).collect()}
    got = found.collect()
    assert sorted(keys[r.text_key] for r in got) == sorted(expected)
    for r in got:
        a, groups, links = expected[keys[r.text_key]]
        assert r.copies == copies[keys[r.text_key]] and r.n_a == len(a)
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert sorted(map(tuple, np.frombuffer(r.links, "<u4").reshape(-1, 2))) == sorted(links)
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
    scores = {keys[r.text_key]: (r.n_best, r.count_sum) for r in token_alignment.score_links(found, pairs, memory_pairs).collect()}
    wanted = {t: (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for t, (_, _, links) in expected.items() if links}
    assert scores == wanted


def test_words_are_forgotten_without_a_trace(rows, monkeypatch):
    monkeypatch.setattr(token_alignment.Aligner, "MOST", 5)
    few, texts = token_alignment.Aligner(BYTES, PIECES), [r[1] or "" for r in rows if len(r[1] or "") < 1000]
    for text in texts:
        assert [list(map(list, x)) for x in few.align([text])] == [list(map(list, x)) for x in token_alignment.aligner(BYTES, PIECES).align([text])]
    assert len(few.places) < 50


def test_texts_that_a_tokenizer_changes_have_no_tokens(docs):
    found = token_alignment.align_texts(docs.filter("text LIKE 'a▁b'"), BYTES, PIECES).first()
    assert (found.n_a, found.n_b, found.groups, found.links) == (0, 0, "", b"")


def test_nothing_to_align(docs):
    found = token_alignment.align_texts(docs.limit(0), BYTES, PIECES).cache()
    assert token_alignment.score_links(found, token_alignment.count_pairs(found)).isEmpty()


def covariance(x):
    away = x - x.mean(axis=0)
    return away.T @ away / len(x)


@pytest.mark.parametrize(("n", "size"), [(300, 12), (5, 12), (40, 1), (40, 3)])
def test_components_are_the_main_axes(spark, n, size):
    x = np.random.default_rng(n).normal(size=(n, size)) * np.arange(1, size + 1) + 5
    table = spark.createDataFrame([(i, v.tolist(), "old") for i, v in enumerate(x)], "vec_id bigint, v array<double>, whitened string").repartition(3).cache()
    model = whitening.fit_whitening(table, "v", 4)
    values, axes = np.linalg.eigh(covariance(x))
    k = min(4, size, n - 1)
    assert np.allclose(model.deviations**2, values[::-1][:k], rtol=1e-12)
    assert np.allclose(np.abs(model.components @ axes[:, ::-1][:, :k]), np.eye(k), atol=1e-10)
    assert np.allclose(model.explained, values[::-1][:k] / values.sum())
    whitened = whitening.whiten(table, "v", model, ["vec_id", "whitened"]).orderBy("vec_id").toPandas()
    assert np.allclose(covariance(np.array(whitened.whitened.tolist())), np.eye(k))
    assert whitening.identity_error(table, "v", model) < 1e-10


def test_equal_axes_are_all_found(spark):
    """Every direction varies alike, so the search closes on itself at once."""
    table = spark.createDataFrame([([float(s * (i == j)) for j in range(6)],) for i in range(6) for s in (-1, 1)], "v array<double>").cache()
    model = whitening.fit_whitening(table, "v", 4)
    assert np.allclose(model.deviations, math.sqrt(1 / 6))
    assert np.allclose(model.components @ model.components.T, np.eye(4))


@pytest.mark.parametrize("vectors", [[], [[]], [[2.0, 3.0]] * 4])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    table = spark.createDataFrame([(v,) for v in vectors], "v array<double>")
    model = whitening.fit_whitening(table, "v", 4)
    assert len(model.components) == 0
    assert [r.whitened for r in whitening.whiten(table, "v", model, []).collect()] == [[]] * len(vectors)
    assert whitening.identity_error(table, "v", model) == 0


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whitening.fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>"), "v", 1)


def test_embeddings_are_fitted_on_distinct_vectors(spark, tmp_path):
    rnd = np.random.default_rng(4)
    vectors = [v.tolist() for v in rnd.normal(size=(50, 6)).astype(np.float32)]
    odd = [None, [None] * 6, [math.nan] * 6, [1.0] * 5 + [math.inf]]
    table = [(i, v) for i, v in enumerate(vectors + vectors[:1] * 30 + odd)] + [(3, vectors[3])]
    spark.createDataFrame(table, "vec_id bigint, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    stepped = np.floor(256 * np.array(vectors))
    distinct = np.unique(stepped, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert len(found) == 4 * 81 and (found.n == n).all()
    wanted = {i: int(((n * stepped[i] - sums) ** 2).sum()) for i in range(50)}
    assert all(wanted[r.vec_id] == r.deviation for r in found[found.vec_id < 50].itertuples())
    values, axes = np.linalg.eigh(covariance(distinct))
    for r in found[found.vec_id < 50].itertuples():
        value = (stepped[r.vec_id] - sums / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("kind", ["ids", "alignment"])
def test_usual_words_stay_when_the_store_is_full(monkeypatch, kind):
    made = token_files.WordEncoder if kind == "ids" else token_alignment.Aligner
    monkeypatch.setattr(made, "MOST", 5)
    store, learned = made(WORDS) if kind == "ids" else made(BYTES, PIECES), []
    learn = store.learn
    monkeypatch.setattr(store, "learn", lambda words: (learned.extend(words), learn(words)))
    # Made-up texts: the word "usual" is in every other one.
    for text in ("usual a b", "usual c", "d e f", "usual g", "h i", "usual j"):
        store.encode([text.encode()], b"") if kind == "ids" else store.align([text])
    assert [w for w in learned if w in ("usual", b"usual")] in (["usual"], [b"usual"])


def test_runs_of_texts_are_bounded_by_their_size():
    texts = ["a" * 5, None, "", "é" * 3, "long" * 9, "b", "c"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    runs = [part.column("text").to_pylist() for part in batches_by_size(iter([batch, batch.slice(0, 0), batch]), "text", 10)]
    assert runs == [texts[:3], texts[3:4], texts[4:5], texts[5:]] * 2


def test_encoding_keeps_only_the_store_in_memory(monkeypatch):
    monkeypatch.setattr(token_files.WordEncoder, "MOST", 1000)
    encoder, before = token_files.WordEncoder(WORDS), pa.total_allocated_bytes()
    for at in range(20):
        encoder.encode([" ".join(f"w{i}x" for i in range(at * 2000, at * 2000 + 2000)).encode()], b"")
    assert len(encoder.words.strings) <= 4001
    assert pa.total_allocated_bytes() - before < 1_000_000
