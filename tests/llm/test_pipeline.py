"""Each pipeline stage on small documents made up for the test, with awkward rows and columns."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

EXTRA = ["toxicity", "removed", "col", "copies", "taken", "size", "slot", "row", "component_id", "kept", "spans", "pattern"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in EXTRA)


def prose(rng, n):
    return " ".join("".join(rng.choices(["ta", "re", "no", "li", "mu", "sen"], k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents, and the folder of their labels; "grumblat" stands in for an insult."""
    rng = random.Random(8)
    texts = [prose(rng, 60) + (" grumblat" * 3 if i % 4 == 0 else "") for i in range(400)]
    passage = prose(rng, 70)
    texts[1], texts[2] = f"{texts[1]}. {passage}. {texts[3]}", f"{texts[5]}. {passage}. {texts[2]}"
    texts += [texts[7], None, "", " \n"]
    rows = [(i, t, None, ["web", "books", None][i % 3], len(t or ""), *[f"{n}{i}" for n in EXTRA]) for i, t in enumerate(texts)]
    rows += [rows[9], (None, texts[11], "en", "web", 5, *EXTRA)]
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return spark.createDataFrame(rows, SCHEMA), folder, passage


def by_id(docs):
    return {r.doc_id: r for r in docs.collect()}


def same_but_text(docs, stage_result):
    """Extra columns must come out as they went in."""
    before = by_id(docs)
    assert stage_result.columns == docs.columns
    return all(getattr(r, n) == getattr(before[r.doc_id], n) for r in stage_result.collect() for n in (*EXTRA, "source", "lang"))


def test_toxic_documents_go(spark, corpus):
    docs, folder, _ = corpus
    left = pipeline.without_toxic(spark, docs, folder)
    assert same_but_text(docs, left)
    assert Counter(r.doc_id for r in left.collect()) == Counter(
        r.doc_id for r in docs.collect() if "grumblat" not in (r.text or ""))


def test_one_of_each_group_stays(spark, corpus):
    docs, folder, _ = corpus
    left = pipeline.one_of_each(spark, docs, folder)
    assert same_but_text(docs, left)
    assert Counter(r.doc_id for r in left.collect()) == Counter([*range(400), 401, 402, 403, 9])


def test_repeated_passages_go_once(spark, corpus):
    docs, folder, passage = corpus
    docs = docs.where("doc_id < 400 or doc_id > 400").dropDuplicates(["doc_id"])
    left = pipeline.without_repeats(spark, docs, folder)
    rows = by_id(left)
    assert same_but_text(docs, left) and len(rows) == docs.count()
    assert passage in rows[1].text and passage not in rows[2].text and rows[401].text is None
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())
    before = by_id(docs)
    assert all(rows[i].text == before[i].text for i in range(12, 400))


def test_mix_takes_every_copy_of_a_row_alike(spark, corpus):
    docs, folder, _ = corpus
    left = pipeline.mixed(spark, docs, folder)
    assert same_but_text(docs, left)
    taken = Counter(r.doc_id for r in left.collect())
    assert max(n for i, n in taken.items() if i != 9) == 2 and taken[9] in (0, 2, 4)
    assert not {None, 401, 402, 403} & set(taken)


def test_stages_pass_on_no_documents(spark, corpus):
    docs, folder, _ = corpus
    none = docs.limit(0)
    for _name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, none, folder).select(docs.columns).isEmpty()


def test_token_ids_take_the_place_of_text(spark, corpus):
    docs, folder, _ = corpus
    tokens = pipeline.tokenized(spark, docs, folder)
    assert set(tokens.columns) == {*docs.columns, "token_ids"} - {"text"}
    lengths = {r.doc_id: len(r.token_ids) for r in tokens.collect()}
    assert lengths[401] == lengths[402] == 0 < min(lengths[i] for i in range(400))
