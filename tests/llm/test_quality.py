"""Test that the quality classifier learns feature interactions and rejects synthetic junk text."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_documents_equal,
    collect_multiset,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan
from tillhouse.llm.factorization import FactorizationMachine, SparseRows
from tillhouse.llm.quality import QualityClassifier


def make_example_text(seed: int) -> str:
    """Return prose for odd seeds and one of three kinds of low-quality text for even seeds."""
    text = generate_text(seed, 30 + seed % 50)
    junk_variants = {
        0: text.upper().replace(" ", "!! "),
        2: text.replace(" ", " | "),
        4: text[:9] * 40,
    }
    return junk_variants.get(seed % 6, text)


def labels(spark, rows):
    return add_conflicting_columns(create_df(spark, "doc_id long, label int", rows))


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    docs_df = create_documents_df(
        spark, [(n, make_example_text(n)) for n in range(300)]
    )
    return QualityClassifier.fit(
        docs_df, labels(spark, [(n, n % 2) for n in range(300)]), ["n_chars"]
    )


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.4, (4, 9))
    values = rng.random(6)
    features = np.array([0, 2, 3, 5, 7, 8])
    terms = (parameters[:, features] * values).T
    logit = (
        0.2 + terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    rows = SparseRows(features, values, np.array([0, 6]))
    assert FactorizationMachine(0.2, parameters).predict(rows) == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def test_held_out_junk_is_rejected_without_a_shuffle(spark, classifier):
    rows = [(n, make_example_text(n)) for n in range(1000, 1100)]
    docs_df = create_documents_df(spark, rows)
    assert_documents_equal(classifier.filter(docs_df, 0.3), docs_df, rows[1::2])
    assert "Exchange" not in get_physical_plan(classifier.filter(docs_df, 0.3))


def test_learns_interactions_between_words_and_metadata(spark):
    rows = [
        (n, "yes no".split()[n % 2], "left right".split()[n // 2 % 2])
        for n in range(40)
    ]
    docs_df = create_df(spark, "doc_id long, text string, shelf string", rows)
    label_rows = [(n, int(n % 2 == n // 2 % 2)) for n in range(40)]
    scored_df = QualityClassifier.fit(
        docs_df, labels(spark, label_rows), ["shelf"]
    ).score(docs_df)
    assert all(
        abs(row.score - dict(label_rows)[row.doc_id]) < 0.1
        for row in scored_df.collect()
    )


def test_fit_and_score_handle_edge_case_rows(spark, rows):
    docs_df = create_documents_df(spark, rows)
    labels_df = labels(
        spark, [(None, 1), (2001, 0), (2006, 1), (2008, 1), (2008, 0), (2002, None)]
    )
    scored_df = QualityClassifier.fit(docs_df, labels_df, ["n_chars", "host"]).score(
        docs_df
    )
    assert scored_df.columns == docs_df.columns
    scores = [(row.text or "", row.score) for row in scored_df.collect()]
    assert len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and score == dict(scores)[text] for text, score in scores
    )


def test_scores_default_to_half_without_labels(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, None)])
    assert collect_multiset(
        QualityClassifier.fit(docs_df, labels(spark, [])).score(docs_df), "score"
    ) == {(0.5,): 2}


def test_fit_respects_max_training_rows(spark):
    docs_df = create_documents_df(spark, [(n, "text") for n in range(100)])
    positive_labels_df = labels(spark, [(n, 1) for n in range(-100, 100)])
    bias = QualityClassifier.fit(
        docs_df, positive_labels_df, max_training_rows=9
    ).machine.bias
    assert bias == pytest.approx(np.log(9 + 1))


def test_save_and_load_preserve_scores(spark, classifier, tmp_path):
    docs_df = create_documents_df(
        spark, [(n, make_example_text(n)) for n in range(12)]
    ).withColumn("n_chars", F.lit(70))
    classifier.save(spark, str(tmp_path / "model"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "model"))
    assert collect_multiset(loaded.score(docs_df)) == collect_multiset(
        classifier.score(docs_df)
    )
