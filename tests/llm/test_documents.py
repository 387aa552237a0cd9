"""Operators on whole documents, against brute force over small invented texts."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from aerocast.llm import language, near_duplicates, repeated_text, toxicity

LOREM = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch marsh north ocean pines quartz river stone tulip".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(LOREM) + rng.choice(["", "s", "y"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(4)
    base = prose(rng, 120)
    shared = prose(rng, 40)
    near = base.split()
    near[60] = "changed"
    texts = [base, " ".join(near), base, None, "", " \n ", "one", "two words", "two words", shared + " " + prose(rng, 50),
             prose(rng, 30) + " " + shared, "ab" * 300, "ü" * 120 + prose(rng, 20), "x" * 99, "x" * 99, "x" * 250]
    return [(i, t, "left alone") for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_near_duplicates_match_brute_force(spark, corpus):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} if w else set()

    sets = {i: shingles(t) for i, t, _ in corpus}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(frame(spark, corpus), words=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_texts_just_alike_enough_meet_in_a_tree(similarity):
    together = similarity ** near_duplicates.LEVELS  # in one tree, if their node is large on all levels
    assert 1 - (1 - together) ** near_duplicates.trees(similarity) >= 0.999


def test_edited_copies_of_a_large_template_are_linked(spark):
    """Pages that differ in one field, and copies with two edits more, which share 83 percent with each of the pages."""
    rng = random.Random(9)
    core = [f"{a}{b}" for a in LOREM for b in LOREM[:5]]
    rows = []
    for i in range(500):
        page = core.copy()
        page[50] = f"field{i}"
        if i >= 400:
            for at in rng.choice([(10, 30), (20, 70), (65, 90), (5, 85)]):
                page[at + i % 4] = f"edit{i}"
        rows.append((i, " ".join(page), ""))
    got = near_duplicates.near_duplicates(frame(spark, rows), words=3, percent=83).collect()
    assert {r["component_id"] for r in got} == {0}


def test_repeated_bytes_match_brute_force(spark, corpus, tmp_path):
    frame(spark, corpus).write.parquet(str(tmp_path / "documents.parquet"))
    seen, want = set(), {}
    for i, text, _ in corpus:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[i] = (len(data), sum(gone), runs, sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    got = repeated_text.repeated_bytes(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_cleaning_keeps_columns_and_other_rows(spark, corpus):
    docs = frame(spark, corpus)
    for stage in (near_duplicates.drop_near_duplicates, repeated_text.drop_repeated_text):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert {3, 4, 6} <= {r["doc_id"] for r in out.collect()}
        assert stage(spark, docs.limit(0), "").count() == 0


def test_repeated_text_with_repeated_ids(spark, corpus):
    """Texts that share a doc_id stay apart: each loses only what stood before it. Clashing and odd column names do no harm."""
    rng = random.Random(12)
    shared, own = prose(rng, 40), [prose(rng, 60) for _ in range(3)]
    rows = [(1, own[0]), (5, own[1] + " " + shared), (5, "short"), (5, "short"), (7, shared + " " + own[2]), (7, own[2]), (None, own[0]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as repeated", "2 as again", "3 as `a.b`", "4 as version")
    out = repeated_text.drop_repeated_text(spark, docs, "")
    assert out.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)
    assert [g for g in got if g[0] != 7] == sorted([(1, ""), *(r for r in rows if r[0] not in (1, 7))], key=str)
    left = sorted((t for i, t in got if i == 7), key=len)  # which of the two comes first is open
    assert len(left[0]) < 10 and own[2] in left[1] and len(left[1]) < len(own[2]) + 10


def test_documents_without_an_id_are_kept(spark, corpus):
    rng = random.Random(6)
    rows = [*corpus, (None, prose(rng, 50), "unique"), (None, corpus[0][1], "copy"), (None, None, "empty")]
    out = near_duplicates.drop_near_duplicates(spark, frame(spark, rows), "").collect()
    assert sorted(r["score"] for r in out if r["doc_id"] is None) == ["copy", "empty", "unique"]
    assert {r["doc_id"] for r in out if r["doc_id"] is not None} == {
        r["doc_id"] for r in near_duplicates.drop_near_duplicates(spark, frame(spark, corpus), "").collect()}


def test_toxicity_on_held_out_documents(spark):
    """The insults and labels are made up for this test."""
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) + (" grubling snarkwort " * 3 if i % 4 == 0 else " "), "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400) if i % 5] + [(999, None)], "doc_id long, toxic int")
    docs = frame(spark, rows + [(1000, None, ""), (1001, "", "")])
    model = toxicity.fit(docs, labels)
    got = {r["doc_id"]: r["p"] for r in docs.withColumn("p", model.scorer()("text")).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(0, 400, 5))
    assert got[1000] == got[1001] < 0.3
    assert toxicity.fit(docs, labels.limit(0)).weights == ()


def test_language_on_held_out_documents(spark):
    rng = random.Random(3)
    kinds = {"aa": "lorani tasu mekoli ravo", "bb": "schtrum zwerk pflont grutz"}
    rows = [(i, " ".join(rng.choices(t.split(), k=15)), lang) for i in range(100) for lang, t in kinds.items()]
    docs = spark.createDataFrame(rows + [(5, None, None), (6, "12 !?", "aa"), (7, "mekoli", None)], "doc_id long, text string, lang string")
    trees = language.fit(docs.where("doc_id % 4 > 0"))
    got = docs.withColumn("p", trees.predictor()("text")).select("text", "lang", "p.lang", "p.score").collect()
    assert all(r[2] == r[1] for r in got if r[1] and r[0] != "12 !?")
    assert [r[2] for r in got[-3:]] == ["und", "und", "aa"]
    assert language.fit(docs.limit(0)) is None
