import pytest

from tests.llm.made_up import create_documents_df, generate_text
from tickloom.llm.language_id import train_language_model

# Three synthetic languages, one of which is written in two scripts.
SYLLABLES = [
    ("aa", "ka lo mi ren tu"),
    ("bb", "sch ber ung ei zü"),
    ("cc", "qui eau ço pé"),
    ("cc", "ра то ми вел"),
]
SCHEMA = "lang string, text string, draw int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 20 + seed, syllables), 0)
        for lang, syllables in SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "unlabelled", 0), ("dd", None, 0), ("dd", "123", None), rows[0]]
    return train_language_model(spark.createDataFrame(rows, SCHEMA), sample_size=30)


def test_predicts_language_for_unseen_texts_of_any_length(spark, model):
    examples = [
        (lang, generate_text(-num_words, num_words, syllables).upper())
        for lang, syllables in SYLLABLES
        for num_words in (3, 45, 20_000)
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(examples)]
    predictions = model.predict(
        create_documents_df(spark, [*rows, rows[0], (None, rows[0][1])])
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in examples] + [
        "aa",
        "aa",
    ]
    assert all(0 < row.score <= 1 for row in predictions)
    assert not any(row.rejected for row in predictions if row.n_letters > 100)
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_rejects_unknown_language(spark, model):
    (prediction,) = model.predict(
        create_documents_df(spark, [(1, generate_text(1, 45, "the wh ough ly ka"))])
    ).collect()
    assert prediction.rejected and prediction.lang_pred in model.languages


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = model.predict(
        create_documents_df(spark, list(enumerate([None, "", " 12 + 3 ½ 😀"])))
    ).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions] == [
        ("und", 0.0, True)
    ] * 3


def test_prediction_and_training_handle_empty_input(spark, model):
    assert model.predict(create_documents_df(spark, [])).isEmpty()
    untrained_model = train_language_model(spark.createDataFrame([], SCHEMA))
    assert (
        untrained_model.predict(create_documents_df(spark, [(1, "word")]))
        .first()
        .lang_pred
        == "und"
    )
