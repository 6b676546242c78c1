"""Whole texts, whole URLs, uneven sizes and awkward columns; all rows are made up for the tests."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonlens.llm import decontaminate, language_model, license_scan, quality, repeated_passages, simhash, source_mix, toxicity, url_filter, vector_search


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def clashing(spark):
    """Documents whose other columns have the names that operators use inside."""
    rng = random.Random(21)
    shared = " ".join(words(rng, 60))
    rows = [(i, " ".join(words(rng, 30)) + (f" {shared}" if i % 9 == 0 else ""), "ab"[i % 2], "x", 7, 7, 7, 7, 7, "y", 7)
            for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, label string, copies int, copy int, cuts int, "
                                       "cut_id int, taken_id int, bits string, size int")


def test_columns_with_internal_names_pass_through(spark, clashing):
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0), "z") for i in range(40)], "doc_id long, quality int, toxic int, label string")
    benchmark = spark.createDataFrame([(1, " ".join(words(random.Random(1), 20)))], "item_id long, text string")
    kept = {"quality": quality.keep_good_documents(clashing, labels, 0.0), "copies": simhash.drop_near_copies(clashing),
            "passages": repeated_passages.drop_repeated_passages(clashing), "benchmark": decontaminate.drop_contaminated(clashing, benchmark)}
    for name, rows in kept.items():
        assert rows.columns == clashing.columns, name
        assert {tuple(r)[3:] for r in rows.collect()} == {tuple(r)[3:] for r in clashing.collect()}, name
    mixed = source_mix.mixed_documents(clashing)
    assert mixed.columns == [*clashing.columns, "copy_1"] and mixed.where("copies <> 7 OR copy <> 7").isEmpty()
    field = toxicity.fit_field(clashing, labels)
    assert clashing.select(toxicity.toxicity(F.col("text"), field).alias("t")).where("t.score IS NULL").isEmpty()
    assert language_model.score_texts(clashing, clashing).count() == 60
    assert license_scan.scan_licenses(clashing).count() == 0


def test_tags_equal_sums_over_all_taggings():
    """Probabilities of a short chain by listing every tagging, and of long chains by passing all words one by one."""
    rng = np.random.default_rng(3)
    moves = np.array([[0.3, -1.0], [-0.5, 0.8]])
    lengths = [0, 1, 9, 64, 65, 200, 0, 128]
    first = np.concatenate(([0], np.cumsum(lengths)))
    scores = rng.normal(0, 2, first[-1])
    row, column, place = toxicity.stretches(first)
    table = np.full((toxicity.STRETCH, len(place)), -np.inf)
    table[column, row] = scores
    odds, changes = toxicity.marginals(table, moves, place)
    change, total = np.exp(moves), np.zeros((2, 2))
    for begin, end in itertools.pairwise(first):
        emitted = np.stack([np.ones(end - begin), np.exp(scores[begin:end])], axis=1)
        if end - begin == 9:
            weight = {tags: np.prod([emitted[i, t] for i, t in enumerate(tags)]) * np.prod([change[p] for p in itertools.pairwise(tags)])
                      for tags in itertools.product((0, 1), repeat=9)}
            want = [sum(w for tags, w in weight.items() if tags[i]) / sum(weight.values()) for i in range(9)]
            np.testing.assert_allclose(odds[column, row][begin:end], want, rtol=1e-9)
        ahead = [np.ones(2)]
        for e in emitted[:0:-1]:
            ahead.append(change @ (e * ahead[-1]) / 4)
        behind = None
        for i, (e, later) in enumerate(zip(emitted, reversed(ahead[:len(emitted)]))):
            if i:
                pair = behind[:, None] * change * (e * later)
                total += pair / pair.sum()
            behind = e if behind is None else (behind @ change) * e / 4
            both = behind * later
            assert odds[column[begin + i], row[begin + i]] == pytest.approx(both[1] / both.sum(), rel=1e-9)
    np.testing.assert_allclose(changes, total, rtol=1e-9)


def test_url_model_reads_queries_and_fragments(spark):
    rng = random.Random(4)
    rows = [f"http://{'a.org/fr/' if i % 2 else 'b.net/'}?{'good' if i % 2 else 'spam'}={rng.randrange(10 ** 6)}" for i in range(400)]
    unruled = ["http://c.com/x?good=123", "http://c.com/x?spam=123", "http://c.com/x#spam=77"]
    table = spark.createDataFrame(list(enumerate(rows + unruled)), "page_id long, url string")
    good, spam, fragment = url_filter.judge_urls(table).where("page_id >= 400").orderBy("page_id").collect()
    assert {(r.host, r.path, r.rule) for r in (good, spam, fragment)} == {("c.com", "/x", None)}
    assert good.score > 0.1 + max(spam.score, fragment.score)


def test_a_few_long_documents_do_not_decide_the_mix(spark):
    rng = random.Random(11)
    rows = [(i, " ".join(["w"] * (20_000 if i % 97 == 0 else rng.randint(1, 60))), "abc"[i % 3]) for i in range(1500)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = defaultdict(int)
    for r in mixed:
        taken[r.source, r.target] += r.copies * r.size
    assert len(taken) == 3
    # The nearest that copies of 20,000 words can come is half such a document.
    assert all(abs(words_taken - target) <= max(0.02 * target, 10_000) for (_, target), words_taken in taken.items())
    assert max(r.copies for r in mixed) <= 3


def test_an_id_with_several_texts_keeps_its_best_coverage(spark):
    item = words(random.Random(5), 40)
    table = spark.createDataFrame([(1, " ".join(item[:34])), (1, " ".join(item)), (1, " ".join(item[:36]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [r.coverage for r in decontaminate.benchmark_overlaps(table, benchmark).collect()] == [1.0]


def test_search_passes_over_all_ranges_of_length(spark):
    """More vectors than give the first scores to beat, of very uneven and of equal lengths, against all scores."""
    rng = np.random.default_rng(9)
    rows = rng.normal(0, 0.3, (9000, 6)) * np.where(np.arange(9000) % 3, 1.0, rng.exponential(1, 9000))[:, None]
    rows[6000:] = rows[5999]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    vectors = vector_search.whole_vectors(table)
    found = vector_search.top_k_products(vectors, vectors.where("vec_id % 100 = 0"), leading=2).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    whole = np.floor(rows * 1024).astype(np.int64)
    assert len(got) == len(found) == 900
    for q in range(0, 9000, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(9000), -scores)) if i != q][:10]
        assert [got[q, n + 1] for n in range(10)] == [(i, scores[i]) for i in order]


def plain_tiling(text, item, least=5):
    """Share of the item that greedy tiles cover, comparing all pairs of positions."""
    free_text, free_item, covered = [True] * len(text), [True] * len(item), 0
    while True:
        runs = defaultdict(list)
        for j in range(len(item)):
            for i in range(len(text)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and free_text[i + n] and free_item[j + n]):
                    n += 1
                runs[n].append((i, j))
        longest = max(runs)
        if longest < least:
            return covered / len(item)
        for i, j in runs[longest]:
            if all(free_text[i:i + longest]) and all(free_item[j:j + longest]):
                free_text[i:i + longest] = free_item[j:j + longest] = [False] * longest
                covered += longest


def test_overlaps_equal_plain_tiling_when_items_share_phrases(spark):
    rng = random.Random(17)
    phrase = words(rng, 9)
    items = [phrase + words(rng, rng.randint(12, 30)) + phrase[:rng.choice((0, 6))] for _ in range(12)] + [phrase, phrase[:5] * 4]
    texts = [phrase, phrase * 3]
    for item in items * 4:
        at, parts = 0, []
        while at < len(item):
            size = rng.randint(5, 12)
            parts.append(item[at:at + size] + words(rng, rng.randint(0, 2)))
            at += size + rng.choice((0, 0, 1, 3))
        rng.shuffle(parts)
        texts.append([w for part in parts for w in part])
    want = {(d, i): plain_tiling(text, item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()}
    assert got == pytest.approx({pair: c for pair, c in want.items() if c >= 0.8})
    assert len(got) > 20 and len({c for c in got.values()}) > 5
