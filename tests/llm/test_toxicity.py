import numpy as np
import pytest

from tests.llm.made_up import create_documents_df, make_edge_case_rows, generate_text
from tickloom.llm import toxicity
from tickloom.llm.toxicity import train_chain

SCHEMA = "text string, insult int, threat int, toxic int, draw int"
CATEGORIES = ["insult", "threat", "toxic"]


def example(seed):
    """Generate a labelled row in which "zorblax" is an insult and "grummit" a threat, each with a random suffix."""
    is_insult = seed % 7 == 0
    is_threat = seed % 11 == 0
    suffix = generate_text(seed, 1)
    text = f"{generate_text(seed, 30)} {f'Zorblax{suffix},' * is_insult} {f'grummit{suffix}!' * is_threat} {generate_text(-seed, 9)}"
    return text, int(is_insult), int(is_threat), int(is_insult or is_threat), 0


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        *map(example, range(1, 400)),
        example(7),
        (None, 0, 0, 0, 0),
        ("unknown", None, None, None, None),
    ]
    return train_chain(
        spark.createDataFrame([*rows, ("partly known", None, 0, None, 0)], SCHEMA),
        CATEGORIES,
        350,
    )


def test_predicts_categories_for_unseen_texts(spark, chain):
    unseen_rows = [example(seed) for seed in range(1000, 1200)]
    predictions = chain.score(
        create_documents_df(
            spark, [(doc_id, row[0]) for doc_id, row in enumerate(unseen_rows)]
        )
    ).collect()
    assert [
        tuple(row[f"p_{category}"] >= 0.5 for category in CATEGORIES)
        for row in predictions
    ] == [row[1:4] for row in unseen_rows]


def test_chain_uses_previous_categories_as_features(chain):
    assert [len(link.chain_weights) for link in chain.links] == [0, 1, 2]
    assert (chain.links[2].chain_weights > 0).all()


def test_drops_only_rejected_rows_regardless_of_text_length(spark, chain):
    docs = create_documents_df(
        spark, [*make_edge_case_rows(), (1, f"{generate_text(5, 30_000)} zorblaxing")]
    )
    assert (
        chain.drop_rejected(docs, ["toxic"]).collect()
        == docs.where("doc_id is distinct from 1").collect()
    )


def test_chain_trains_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(matches, feature_count, previous_probs, targets):
        link = original_fit_link(matches, feature_count, previous_probs, targets)
        fit_calls.append(
            (previous_probs, targets, link.probabilities(matches, previous_probs))
        )
        return link

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    train_chain(
        spark.createDataFrame([*map(example, range(1, 91))], SCHEMA),
        ["insult", "toxic"],
        folds=3,
    )
    _, *fold_calls, (chain_features, _, _) = fit_calls
    assert (sum(targets < 0 for _, targets, _ in fold_calls) == 1).all()
    assert np.array_equal(
        chain_features[:, 0],
        sum((targets < 0) * probs for _, targets, probs in fold_calls),
    )


def test_scoring_and_training_handle_empty_input(spark, chain):
    assert chain.score(create_documents_df(spark, [])).isEmpty()
    untrained_chain = train_chain(spark.createDataFrame([], SCHEMA), CATEGORIES)
    assert (
        untrained_chain.drop_rejected(
            create_documents_df(spark, [(1, "zorblax")]), CATEGORIES
        ).count()
        == 1
    )
