"""Exact and near duplicates against brute force, on made-up texts."""

import random

import pandas as pd
import pytest

from ontime.llm.components import connected_components
from ontime.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ontime.llm.ngram_join import drop_near_duplicates, link_documents


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = {0: None, 1: "", 2: " \t", 3: "one", 4: "ONE", 5: "one two", 6: "Änd", 7: "änd"}
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            made[len(made)] = " ".join(copy)
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, keys string")


def test_exact_duplicates(spark, docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault((t or "").encode().lower(), []).append(i)
    for share in (0.5, 0.002):
        rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, share).collect()}
        assert rows == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert drop_exact_duplicates(docs).count() == len(groups)
    assert exact_duplicates(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, "a"), (1, "b"), (2, "A"), (None, "a"), (None, "c")], "doc_id long, text string")
    assert {tuple(r) for r in drop_exact_duplicates(odd).collect()} == {(1, "b"), (2, "A"), (None, "c")}


def _brute_force(texts, n, percent):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_links_match_brute_force(docs, texts, n, percent):
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs, n, percent).collect()}
    assert rows == _brute_force(texts, n, percent)


def test_small_tiles_and_blocks_lose_no_link(docs, texts, monkeypatch):
    monkeypatch.setattr("ontime.llm.ngram_join.BLOCK_SHINGLES", 200)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs, 3, 90).collect()}
    assert rows == _brute_force(texts, 3, 90)


def test_one_of_each_group_stays(docs, texts):
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {i for i, (_, label) in _brute_force(texts, 5, 80).items() if i == label}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_cost_no_text(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, first), (2, first + " more"), (2, second), (None, third), (None, third + " more"), (None, "other"), (2, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(odd).collect()]
    assert sorted(kept, key=str) in (sorted([rows[0], rows[2], third_kept, *rows[5:]], key=str) for third_kept in rows[3:5])
    links = [(r.doc_id, r.component_id) for r in link_documents(odd).collect()]
    assert sorted(links, key=str) == sorted([(1, 1), (2, 1), (2, 2), (2, 2), *[(None, None)] * 3], key=str)


def test_components_of_edges_that_differ_on_each_run(spark):
    def star(batches):
        for _ in batches:
            centre = random.SystemRandom().randrange(1000)
            yield pd.DataFrame({"a": [centre] * 1000, "b": range(1000)})

    edges = spark.range(1, numPartitions=1).mapInPandas(star, "a long, b long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
