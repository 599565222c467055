"""Corpus operators against brute force on small texts that the tests make up, odd rows included."""

import collections
import itertools
import math
import random
import re
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from murmur.llm import decontamination, language_model, line_dedup, mixing, near_duplicates, pii, quality_classifier, quality_rules, token_files

DOCS = "doc_id bigint, text string, lang string, source string, _row string"
WORDS = [f"w{i}" for i in range(40)]


@pytest.fixture(scope="module")
def rows():
    """Made-up prose with copies, edited copies, nulls, empty texts, repeated rows and ids."""
    rnd = random.Random(5)
    texts = ["\n".join(" ".join(rnd.choices(WORDS, k=rnd.randint(1, 30))) for _ in range(rnd.randint(1, 6))) for _ in range(40)]
    for text in texts[:20]:
        words = text.split(" ")
        words[rnd.randrange(len(words))] = "changed"
        texts += [text.upper(), " ".join(words)]
    texts += ["", None, " \n\t", "one", "two words", "ß é 漢字 " * 30, "long " * 5000]
    found = [(i, t, rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "c", None]), "kept") for i, t in enumerate(texts)]
    return found + found[:5] + [(3, "another text under a used id", "en", "a", "kept"), (None, texts[0], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def folded(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize(("percent", "width", "block"), [(90, 3, 2000), (80, 5, 2000), (80, 3, 2), (60, 1, 2000)])
def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch, percent, width, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = [{tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} if (w := folded(r[1])) else set() for r in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    expected = collections.defaultdict(list)
    for g, r, s, n in zip(group, rows, sets, links, strict=True):
        if s:
            expected[g].append((str(r[0]), n))
    found = collections.defaultdict(list)
    for r in near_duplicates.shingle_groups(docs, percent=percent, width=width).filter("group IS NOT NULL").collect():
        found[r.group].append((str(r.doc_id), r.n_links))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
    kept = near_duplicates.drop_near_duplicates(docs, percent=percent, width=width)
    assert kept.columns == docs.columns
    assert {r["_row"] for r in kept.collect()} <= {"kept", None}
    without_words = len({r[:2] for r, s in zip(rows, sets, strict=True) if not s})
    assert kept.count() == len(expected) + without_words


def test_repeated_lines_match_all_pairs(docs, rows):
    order = sorted({(r[0] is None, r[0] or 0, r[1] or "") for r in rows if r[0] != 3})
    docs = docs.filter("doc_id <> 3 OR doc_id IS NULL")
    lines = [(d, i, tuple(line.split())) for d in order for i, line in enumerate(d[2].encode().lower().split(b"\n"))]
    lines = [x for x in lines if x[2]]

    def near(a, b):
        if min(len(a), len(b)) < 5:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    first = {}
    for n, (_, _, words) in enumerate(lines):
        first.setdefault(words, n)
    redundant = {w for w, n in first.items() if any(m < n and near(w, v) for v, m in first.items())}
    expected = collections.Counter(d[:2] for n, (d, _, w) in enumerate(lines) if w in redundant or first[w] < n)
    found = {(r.doc_id is None, r.doc_id or 0): r.dropped_lines for r in line_dedup.drop_repeated_lines(docs).collect() if r.dropped_lines}
    assert found == dict(expected)


def test_short_lines_are_dropped_only_as_exact_repeats(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nfirst"), (2, "read  MORE\n\nread less\nsecond")], "doc_id bigint, text string")
    kept = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: ("Read more\n\nfirst", 0), 2: ("\nread less\nsecond", 1)}


def test_benchmark_windows_match_a_scan(spark, docs, rows):
    texts = [r[1] for r in rows if r[1]]
    items = [(0, " ".join(texts[0].split()[:20])), (1, "two words"), (1, "two words"), (2, None), (3, "..."), (None, texts[5]), (4, "w1 w2")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    expected = collections.Counter()
    for doc_id, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            w = split(item)
            k = min(13, len(w))
            for window in {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else ():
                for i in range(len(words) - k + 1):
                    if tuple(words[i : i + k]) == window:
                        hit.update(range(i, i + k))
                        names.add("" if name is None else str(name))
        expected[doc_id, len(words), len(hit), tuple(sorted(names))] += 1
    for block_words in (200_000, 1):  # one automaton, and one for each item
        found = decontamination.find_benchmark_text(docs, table, ["doc_id"], block_words=block_words)
        got = found.select("doc_id", "n_words", decontamination.n_hit().alias("hit"), "items").collect()
        assert collections.Counter((r[0], r[1], r[2], tuple(r[3])) for r in got) == expected
    clean = decontamination.decontaminate(docs, table)
    assert clean.columns == docs.columns
    assert decontamination.find_benchmark_text(clean, table, ["doc_id"]).filter("size(items) > 0").isEmpty()
    assert decontamination.decontaminate(docs, table.limit(0)).count() == len(rows)


def test_mix_meets_targets_and_repeats(docs):
    mixed = mixing.mix_sources(docs, mixing.n_words()).select("source", "doc_id", "text", "mix.*").toPandas()
    again = mixing.mix_sources(docs.repartition(5), mixing.n_words()).select("source", "doc_id", "text", "mix.*").toPandas()
    key = ["source", "doc_id", "text", "copies"]
    assert sorted(map(str, mixed[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))
    total = mixed["size"].sum()
    sources = mixed.groupby("source", dropna=False).first()
    assert sources.target.sum() == pytest.approx(1.5 * total)
    assert mixed.copies.between(0, 2).all()
    for _, part in mixed.groupby("source", dropna=False):
        assert part.target.iloc[0] <= 2 * part["size"].sum() + 1e-6
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= part["size"].max() / 2 + 1


def test_mix_of_nothing(docs):
    assert mixing.mix_sources(docs.limit(0), mixing.n_words()).count() == 0


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("most", [1, 300, 50_000, 2**32 - 1])
def test_packed_ids_round_trip(size, most):
    ids = (np.random.default_rng(size).zipf(1.3, size) % most).astype(np.uint32)
    packed = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(packed) == ids).all()
    assert (token_files.unpack_ids(packed, 1, 3) == ids[128:384]).all()


def test_personal_data_patterns(spark):
    # Made-up addresses and numbers; the card and account numbers are published examples.
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "é +49 (0)30 12345678", "4111 1111 1111 1111-", "9" * 3000, "", None,
             "my ssn: 123-45-6789, GB82 WEST 1234 5698 7654 32 end", "123-45-6789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    found = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.pii] for r in pii.find_personal_data(docs).collect()}
    assert found == {
        0: [("email", "a@b.c"), ("email", "_d@e.f")], 1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8")], 2: [("phone", "+49 (0)30 12345678")],
        3: [("card", "4111 1111 1111 1111")], 4: [], 5: [], 6: [],
        7: [("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")], 8: [],
    }


def test_word_scores_match_the_formula_and_probabilities_sum_to_one(spark, docs, rows):
    counted = language_model.count_corpus(docs)
    model = language_model.fit_language_model(counted)
    tokens = [[*folded(r[1]), b""] for r in rows]
    counts = collections.Counter(w for t in tokens for w in t)
    n, kinds = sum(counts.values()), len(counts)
    expected = sorted(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in t) for t in tokens)
    scored = language_model.score_texts(docs, model, counted, ["doc_id"]).toPandas()
    assert np.allclose(sorted(scored.base_score), expected)
    windows, _ = language_model.byte_windows([[b"w12"], [b"w1", b"w2"], ["\u6f22".encode(), b"q"]])
    every = np.unique((windows & ~255)[:, None] | np.arange(256))
    found = model.window_scores(spark.createDataFrame([(int(w),) for w in every], "key bigint")).toPandas()
    sums = (10**found.score).groupby(found.key.astype(np.int64) // 256).sum()
    assert len(found) == len(every)
    assert np.allclose(sums, 1)


def byte_score(text, corpus, order=6):
    """log10 probability by partial matching, straight from the texts' counts."""
    shown = lambda t: b"\xff" * order + b"".join(w + b" " for w in folded(t)) + b"\xff"
    followers = collections.defaultdict(collections.Counter)
    for t in map(shown, corpus):
        for i in range(order, len(t)):
            for k in range(order + 1):
                followers[t[i - k : i]][t[i]] += 1
    size = followers[b""].total()

    def chance(context, byte):
        seen = followers.get(context, {})
        if not context:
            return (seen.get(byte, 0) + 0.5) / (size + 128)
        if byte in seen:
            return (seen[byte] - 0.5) / seen.total()
        if not seen:
            return chance(context[1:], byte)
        return 0.5 * len(seen) / seen.total() / (1 - sum(chance(context[1:], b) for b in seen)) * chance(context[1:], byte)

    t = shown(text)
    return sum(math.log10(chance(t[i - order : i], t[i])) for i in range(order, len(t)))


@pytest.mark.parametrize("frequent", [16_000_000, 100, 1])  # all windows in memory, some, and none
def test_byte_scores_follow_word_order_and_keep_rare_contexts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WINDOW", frequent)
    corpus = ["the cat sat on the mat", "The dog sat on\n the log", "a cat and a dog", "", None]
    texts = ["the cat sat on the log", "log the on sat cat the", "zebras q\u6f22", "", None]
    learned, scored = (spark.createDataFrame(list(enumerate(t)), "doc_id bigint, text string") for t in (corpus, texts))
    counted = language_model.count_corpus(learned)
    found = language_model.score_texts(scored, language_model.fit_language_model(counted), counted, ["doc_id"]).toPandas()
    score = found.set_index("doc_id").score.sort_index().to_list()
    assert np.allclose(score, [byte_score(t, corpus) for t in texts])
    assert score[0] > score[1] + 3


def test_quality_rules_count_and_keep(docs, rows):
    ruled = quality_rules.apply_quality_rules(docs, ["doc_id"]).collect()
    assert len(ruled) == len(rows)
    looped = next(r for r in ruled if r.n_words == 5000)
    assert looped.n_repeat_words == 5000 and looped.base_failed and not looped.kept
    text = b"a b c d\na b c d\n x\n\n x"
    assert quality_rules.heuristic_counts(text, text.split()) == (10, 10, 0, 2, 8)


def test_texts_pass_python_once_to_lose_benchmark_text(spark, capsys):
    # Made-up document and benchmark item.
    docs = spark.createDataFrame([(1, "a b c " + "x " * 60, 7)], "doc_id long, text string, items long")
    clean = decontamination.decontaminate(docs, spark.createDataFrame([("i", "a b c")], "item_id string, text string"), percent=50)
    clean.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert [(r.doc_id, r.text.split(), r["items"]) for r in clean.collect()] == [(1, ["x"] * 60, 7)]


def test_sums_of_windows_take_little_memory():
    parts = [(np.arange(k, 300_000 + k), np.ones(300_000, np.int64)) for k in range(4)]
    size = sum(k.nbytes + n.nbytes for k, n in parts)
    tracemalloc.start()
    keys, counts = language_model.add_up(parts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert keys.tolist() == list(range(300_003)) and counts.sum() == 1_200_000
    assert most < 2.3 * size


def test_places_of_lone_line_variants_are_not_joined(spark, monkeypatch):
    written = []
    keep = line_dedup.materialize
    monkeypatch.setattr(line_dedup, "materialize", lambda df: written.append(keep(df)) or written[-1])
    # Made-up lines: the first two differ in one word; the third shares a half with them, but no variant.
    lines = ["a b c d e f", "a b c d e x", "a b c p q r"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.dropped_lines for r in line_dedup.drop_repeated_lines(docs).sort("doc_id").collect()] == [0, 1, 0]
    assert written[-1].count() == 2


def test_variants_lack_one_word_each_and_join_the_line_once():
    class Words(list):
        """A list that can't be cut up, as copying it for every word costs the square of its length."""

        def __getitem__(self, at):
            assert not isinstance(at, slice)
            return super().__getitem__(at)

    for line in (b"one", b"a bb a bb ccc", b"x x x"):
        words = line.split()
        rest = [b" ".join(words[:i] + words[i + 1 :]) for i in range(len(words))]
        wanted = {(line_dedup._hash(line, 1), line_dedup.WHOLE)}
        wanted |= {(line_dedup._hash(r, i + 2), line_dedup.SAME_LENGTH) for i, r in enumerate(rest)}
        wanted |= {(line_dedup._hash(r, 1), line_dedup.LONGER) for r in rest}
        assert set(line_dedup.variants(Words(words))) == wanted


def test_runs_hold_no_more_texts_than_a_byte_can_number():
    runs = list(language_model.in_runs([b"A b"] * 600))
    assert [len(run) for run in runs] == [256, 256, 88]
    assert runs[0][0] == [b"a", b"b"]


def test_good_texts_are_kept_without_a_shuffle_and_pass_python_once(spark, docs, tmp_path, monkeypatch, capsys):
    # Made-up labels of half of the documents and of one that does not exist.
    labels = [(i, i // 2 % 2, 0) for i in [*range(0, 80, 2), 999]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    measured, write = [], corpus_pipeline.materialize
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda df: measured.append(df) or write(df))
    monkeypatch.setattr(quality_classifier, "fit_quality", lambda rows, fit=quality_classifier.fit_quality: measured.append(fit(rows)) or measured[-1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
        measured[0].explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        kept.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    scored = quality_classifier.score_quality(quality_classifier.with_statistics(docs, docs.columns), measured[1], docs.columns)
    expected = scored.filter("score >= 0.3").select(*docs.columns)
    assert 0 < kept.count() < docs.count()
    assert kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()
