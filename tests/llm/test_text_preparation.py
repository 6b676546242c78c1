"""Text preparation operators against brute-force versions, on small rows made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lessonlens.llm import (
    decontaminate,
    language_model,
    license_scan,
    quality,
    repeated_passages,
    simhash,
    source_mix,
    toxicity,
    url_filter,
    vector_search,
)

DOCS = "doc_id long, text string, source string, label string, bits string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null and empty texts, a repeated row, and columns that clash with internal names."""
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "ünï code")]
    for i in range(5, 65, 4):
        text = words(rng, rng.randint(60, 120))
        near = list(text)
        near[rng.randrange(len(near))] = "changed"
        rows += [(i, " ".join(text)), (i + 1, " ".join(text).upper()), (i + 2, " ".join(near)),
                 (i + 3, " ".join(words(rng, 5)) + "\n" + " ".join(text))]
    rows += [rows[7], (None, "no id at all"), (900, " ".join(words(rng, 60_000)))]
    return spark.createDataFrame([(i, t, (None, "b", "a")[(i or 0) % 3], "x", "y") for i, t in rows], DOCS).persist()


def groups_of(items, linked):
    """Smallest member of each item's component, by comparing all pairs."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in items:
        for j in items:
            if i < j and linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in items}


def test_simhash_groups_match_all_pairs(docs):
    def bits(text):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        runs = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    named = {r.doc_id: bits(r.text) for r in docs.collect() if r.doc_id is not None}
    want = groups_of(named, lambda i, j: (named[i] ^ named[j]).bit_count() <= 4)
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{named[row.doc_id]:016x}", want[row.doc_id])
    kept = [r.doc_id for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(want.values())) and kept.count(None) == 1


def test_fine_keys_find_the_same_pairs(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), n)) for n, p in zip([1, 2, 3, 4, 5, 6] * 7, prints)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4}
    for fine in (False, True):
        rows = simhash.close_pairs(table, 4, fine).collect()
        assert len(rows) == len(want) and {(r.a, r.b) for r in rows} == want


def test_passage_groups_match_all_pairs(docs):
    lines = {}
    for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        for i, line in enumerate((r.text or "").split("\n")):
            w = line.lower().split()
            if len(w) >= 50:
                lines[r.doc_id, i] = set(zip(*(w[k:] for k in range(5))))
    root = groups_of(lines, lambda i, j: len(lines[i] & lines[j]) >= 0.8 * len(lines[i] | lines[j]))
    members = defaultdict(list)
    for place, first in root.items():
        members[first].append(place)
    want = {p: min(m) for m in members.values() if len({d for d, _ in m}) > 1 for p in m}
    got = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in repeated_passages.passage_groups(docs).collect()}
    assert got == want and want
    left = {r.doc_id for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert {0, 1, 2, 3, 4, None, 900} <= left and 6 not in left and 8 in left


def test_passages_are_found_across_and_inside_lines(spark):
    # Made-up texts share passages that are wrapped, spliced into longer lines, or too short by a word.
    rng = random.Random(12)
    passage, short, other = words(rng, 54), words(rng, 49), words(rng, 70)
    wrapped = "\n".join(" ".join(passage[i:i + 9]) for i in range(0, 54, 9))
    texts = {1: " ".join(words(rng, 40) + passage + words(rng, 30) + short), 2: "Head\n\n" + wrapped + "\nTail",
             3: " ".join(words(rng, 9) + short + other[:60]) + "\n" + " ".join(words(rng, 60) + passage[2:]), 4: wrapped,
             5: " ".join(other[5:]), 6: "same " * 130, 7: "same " * 120, 8: None, 9: ""}
    cut = {i: (t or "").lower().split() for i, t in texts.items()}
    places = defaultdict(list)
    for i, w in cut.items():
        for at in range(len(w) - 49):
            places[tuple(w[at:at + 50])].append((i, at))
    want = {(i, at + k) for p in places.values() if p[0][0] < p[-1][0] for i, at in p if i > p[0][0] for k in range(50)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeated_passages.passage_groups(table).where("repeated").collect()
    assert {(r.doc_id, r.first_word + k) for r in rows for k in range(r.words) if r.first_doc_id < r.doc_id} == want
    assert {(r.doc_id, r.line, r.words, r.first_doc_id) for r in rows} >= {(2, 2, 54, 1), (3, 1, 52, 1), (4, 0, 54, 1), (5, 0, 55, 3)}
    left = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(table).collect()}
    assert left[1] == texts[1] and left[2] == "Head\n\nTail" and 4 not in left and 7 not in left
    assert left[5].split() == other[60:] and len(left[3].split()) == len(cut[3]) - 52 and {8, 9} <= set(left)


def test_benchmark_items_are_found_whole_and_reordered(spark):
    rng = random.Random(8)
    item, filler = words(rng, 40), words(rng, 300)
    parts = [item[:14], item[14:27], item[27:]]
    texts = {1: filler + item, 2: filler[:50] + parts[2] + filler[50:60] + parts[0] + filler[60:70] + parts[1],
             3: filler, 4: filler + item[:20], 5: [w.upper() + "," for w in item]}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(6, None), (7, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_overlaps(table, benchmark).collect()}
    assert set(got) == {1, 2, 5} and len(got[2].tiles) == 3 and got[2].coverage == 1.0
    assert {r.doc_id for r in decontaminate.drop_contaminated(table, benchmark).collect()} == {3, 4, 6, 7}


def test_top_products_match_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)]) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)] + [(5000, None), (5001, [1.0, None]), (5002, [float("nan")])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows if i < 5000}
    got = defaultdict(list)
    for r in vector_search.top_k_products(vectors, vectors.where("vec_id % 50 = 0"), leading=3).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    for q in (i for i in whole if i % 50 == 0):
        assert got[q] == sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
    assert vector_search.top_k_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_source_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), ("a", "b", "c", None)[min(3, i % 7)]) for i in range(2000)] + [(9999, None, "d")]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights, total, target, full = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), sum(sizes.values()), {}, {}
    while True:
        left = total - sum(full.values())
        target = full | {s: left * w / sum(v for k, v in weights.items() if k not in full) for s, w in weights.items() if s not in full}
        over = {s: 3 * sizes[s] for s in weights if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    taken = defaultdict(int)
    for r in mixed.collect():
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 40 for s in weights)


def test_quality_and_toxicity_separate_held_out_texts(spark):
    # Made-up insults and symbol noise stand for toxic and poor texts.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        poor, toxic, w = i % 4 == 0, i % 3 == 0, words(rng, rng.randint(20, 150))
        if toxic:
            w[rng.randrange(len(w))] = rng.choice(["Nitwit!", "dunce", "oaf,"])
        rows.append((i, " ".join(x + "%%%" if poor else x for x in w)))
        labels.append((i, int(not poor), int(toxic)))
    table = spark.createDataFrame(rows + [(998, None), (999, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good = quality.fit_quality(table, known.where("doc_id < 300"))
    field = toxicity.fit_field(table, known.where("doc_id < 300"))
    scored = table.select("doc_id", "text", good.score(F.col("text")).alias("good"), toxicity.toxicity(F.col("text"), field).alias("bad"))
    right = [0, 0]
    for r in scored.collect():
        assert 0 <= r.good <= 1 and 0 <= r.bad.score <= 1
        if 300 <= r.doc_id < 400:
            right[0] += (r.good >= 0.5) == (r.doc_id % 4 != 0)
            right[1] += (r.bad.score >= 0.5) == (r.doc_id % 3 == 0)
            for s in r.bad.spans if r.doc_id % 3 == 0 else ():
                assert r.text[s.start:s.end].lower() in ("nitwit", "dunce", "oaf")
    assert min(right) >= 95
    assert table.select(quality.fit_quality(table, known.limit(0)).score(F.col("text")).alias("s")).first().s == 0.5


def test_language_model_counts_and_beats_word_frequencies(spark):
    rng = random.Random(7)
    tongues = [words(rng, 60), [w.upper() + "x" for w in words(rng, 60)]]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=80))) for i in range(200)] + [(500, None), (501, "Unseen words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    counts = defaultdict(int)
    for i, text in rows[:150]:
        for w in [*text.lower().split(), None]:
            counts[w] += 1
    total, distinct = sum(counts.values()), len(counts)
    better = 0
    for r in language_model.score_texts(table, table.where("doc_id < 150")).collect():
        own = [*(dict(rows)[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in own))
        better += 150 <= r.doc_id < 200 and r.score > r.base_score
    assert better >= 48


def test_url_rules_and_model(spark):
    urls = [("https://a.net/x", "net/", "block"), ("http://www.EXAMPLE.net/en/1?q#f", "example.net/en/", "allow"),
            ("http://notexample.com/de/1", None, None), ("http://b.org/fr/", "org/fr/", "allow"), ("http://a.net", None, None),
            (None, None, None), ("no scheme", None, None), ("", None, None)]
    table = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    for r in url_filter.judge_urls(table).collect():
        assert r.rule == urls[r.page_id][1] and r.verdict in (urls[r.page_id][2] or r.verdict, "allow", "block")
        assert urls[r.page_id][2] is None or r.verdict == urls[r.page_id][2]
    assert url_filter.judge_urls(table.limit(0)).count() == 0


def test_license_notices_with_edits(spark):
    rng = random.Random(9)
    header = license_scan.NOTICES["MIT permission"].split()
    edited = " ".join([*words(rng, 30), *header[:20], "inserted", *header[21:], *words(rng, 30)])
    table = spark.createDataFrame([(1, edited), (2, "released UNDER the mit license"), (3, "the license of the work"), (4, None), (5, "")],
                                  "doc_id long, text string")
    got = {(r.doc_id, r.license): r.first_word for r in license_scan.scan_licenses(table).collect()}
    assert got == {(1, "MIT permission"): 30, (2, "MIT"): 0}
    assert license_scan.increasing([3, 1, 2, 5, 4]) in ([1, 2, 4], [1, 2, 3])


def test_license_notices_behind_decoys_and_repeated(spark):
    # Made-up rows of numbers and repeated words hold more words of the notices than the notices themselves.
    rng = random.Random(10)
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    texts = ["2.0 " * 9 + " ".join(words(rng, 20)) + " " + apache, "the " * 30 + " ".join(words(rng, 20)) + " " + mit,
             " ".join([mit, *words(rng, 9), mit, mit])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.first_word, r.last_word) for r in license_scan.scan_licenses(table).collect())
    assert got == [(0, "Apache-2.0", 38, 45), (1, "MIT", 50, 54), (2, "MIT", 0, 4), (2, "MIT", 14, 18), (2, "MIT", 19, 23)]
    text, uses = np.array([rng.randint(-1, 4) for _ in range(200)]), np.array([1, 2, 0, 3, 1])
    assert license_scan.overlaps(text, uses, 12).tolist() == [
        sum(min(uses[w], (text[i:i + 12] == w).sum()) for w in range(5)) for i in range(200)]


def test_class_weights_learn_contexts_with_one_next_class(spark):
    # Made-up counts: each of 3,000 contexts is always followed by one class of its own.
    rng = np.random.default_rng(4)
    context = rng.choice(language_model.CLASSES ** 2, 3000, replace=False)
    following = rng.integers(0, language_model.CLASSES, 3000)
    rows = [(int(c), int(f), 50) for c, f in zip(context, following)]
    weights = language_model.fit_classes(spark.createDataFrame(rows, "context long, next long, n long"))
    assert language_model.log_softmax(weights, context)[np.arange(3000), following].mean() > -0.27
