import random
from dataclasses import astuple

import numpy as np
import pytest

from martwright.llm.byte_network import WINDOW_BYTES, ByteNetwork, softmax
from martwright.llm.language_id import UNDETERMINED, LanguageModel
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.inputs import make_df
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_sorted_tuples

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {"aa": "kal mis tor", "bb": "lak sim rot", "cc": "да но ми"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = [
        (generate_random_text(rng, 60, SYLLABLES[lang]), lang)
        for lang in ["aa"] * 2000 + ["bb", "cc"] * 15
    ]
    return with_conflicting_columns(
        make_df(spark, "text string, lang string", [*rows, (None, "zz"), ("kal", None)])
    )


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return LanguageModel.fit(labelled, sample_rows=45, steps=150)


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rng = random.Random(5)
    languages = list(SYLLABLES) * 30
    texts = [
        generate_random_text(rng, rng.randint(2, 80), SYLLABLES[lang])
        for lang in languages
    ]
    predictions = collect_sorted_tuples(model.predict(make_documents_df(spark, texts)))
    assert model.languages == tuple(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == languages
    assert all(0.5 < score <= 1 for *_, score in predictions)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(6)
    mostly_bb_text = f"{generate_random_text(rng, 3000, SYLLABLES['aa'])} {generate_random_text(rng, 30_000, SYLLABLES['bb'])}"
    documents = make_documents_df(spark, [mostly_bb_text, None, "", "12 ² 😀 !"])
    predictions = collect_sorted_tuples(model.predict(documents))
    assert predictions[0][1] == "bb"
    assert predictions[1:] == [(doc_id, UNDETERMINED, 0) for doc_id in (1, 2, 3)]
    filtered = model.drop_unidentified(documents)
    assert (
        get_physical_plan(filtered).count("run("),
        get_physical_plan(filtered).count("Exchange"),
    ) == (1, 0)
    assert collect_sorted_tuples(filtered, "doc_id", "score") == [(0, "extra")]


def test_partitioning_does_not_change_the_model(labelled, model):
    retrained_model = LanguageModel.fit(
        labelled.repartition(5), sample_rows=45, steps=150
    )
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


def test_model_fit_without_labels_predicts_undetermined(spark, labelled):
    untrained_model = LanguageModel.fit(labelled.filter("lang IS NULL"))
    assert collect_sorted_tuples(
        untrained_model.predict(make_documents_df(spark, ["kal"]))
    ) == [(0, UNDETERMINED, 0)]


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(7)
    windows = rng.integers(256, size=(4, WINDOW_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1])
    trained = ByteNetwork.train(
        windows.ravel(), np.arange(5) * WINDOW_BYTES, labels, steps=1, seed=0
    )
    weights = [values.astype(float) for values in astuple(trained)]
    perturbations = [rng.normal(0, 1e-7, values.shape) for values in weights]

    def compute_loss(index: int, sign: int) -> float:
        network = ByteNetwork(
            *weights[:index],
            weights[index] + sign * perturbations[index],
            *weights[index + 1 :],
        )
        return -np.log(softmax(network.scores(windows))[np.arange(4), labels]).mean()

    for index, gradient in enumerate(ByteNetwork(*weights).gradients(windows, labels)):
        assert compute_loss(index, 1) - compute_loss(index, -1) == pytest.approx(
            2 * (gradient * perturbations[index]).sum(), rel=1e-4
        )
