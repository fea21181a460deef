import zlib
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from returnrisk.llm import queries, recurrent
from returnrisk.llm.language_id import (
    LanguageTrainingSettings,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import documents, random_text, records
from tests.support import assert_same_rows


@pytest.fixture
def network():
    weights = astuple(recurrent.initialize_network(3, 4, np.random.default_rng(1)))
    return recurrent.Network(*(array.astype(float) for array in weights))


def test_gradients_match_finite_differences(network):
    windows = np.random.default_rng(2).integers(0, 3, (7, 4))
    windows[4:, 1] = recurrent.PADDING
    labels = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(label_probs[windows != recurrent.PADDING]).mean()

    gradients = network.gradients(windows, labels)
    for name in ("inputs", "recurrent", "outputs"):
        weights = getattr(network, name)
        gradient = getattr(gradients, name)
        assert np.count_nonzero(gradient) >= 24
        for index in map(tuple, np.argwhere(gradient)):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_network_ignores_padding_and_is_bidirectional(network):
    window = np.array([[1], [2], [3]])
    padded = np.vstack([window, np.full((5, 1), recurrent.PADDING)])
    baseline_probs = network.probabilities(window)
    assert np.allclose(network.probabilities(padded)[:3], baseline_probs)
    for perturbed in ([[9], [2], [3]], [[1], [2], [9]]):
        assert not np.allclose(
            network.probabilities(np.array(perturbed))[1], baseline_probs[1]
        )


def test_distinguishes_languages_by_character_order_and_handles_edge_cases(spark):
    def make_text(seed: int, language: str, num_words: int = 40) -> str:
        syllables = {"up": ["abc", "def"], "down": ["cba", "fed"]}[language]
        return random_text(seed, num_words, syllables)

    rows = [
        (n, make_text(n, language), language)
        for n in range(30)
        for language in ("up", "down")
    ]
    rows += [
        (1, None, "lost"),
        (2, "123", "lost"),
        (None, make_text(1, "up"), None),
        rows[0],
    ]
    model = train_language_model(
        documents(spark, rows), LanguageTrainingSettings(steps=80)
    )
    assert model.languages == ("down", "up")

    mixed_text = f"{make_text(98, 'up', 5000)} {make_text(99, 'down', 40_000)}"
    cases = {
        make_text(90, "up"): "up",
        make_text(91, "down"): "down",
        mixed_text: "down",
    }
    cases |= dict.fromkeys([None, "", "12 ?!"], "und")
    rows = [(n or None, text, "misleading") for n, text in enumerate(cases)] * 2
    result_df = identify_languages(documents(spark, rows), model)
    assert_same_rows(result_df.drop("score"), [(n, cases[text]) for n, text, _ in rows])
    assert result_df.filter(
        "NOT if(lang_pred = 'und', score = 0, score BETWEEN 0.5 AND 1)"
    ).isEmpty()
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "text")]), model), [(1, "und", 0.0)]
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    rows = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    expected = {
        r["doc_id"]: r["lang"]
        for r in rows
        if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in expected else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    actual = records(queries.language_id(spark, tmp_path))
    predicted = {row["doc_id"]: row["lang_pred"] for row in actual if row["held_out"]}
    assert len(actual) == len(rows) and predicted.keys() == expected.keys()
    assert "hidden" not in {row["lang_pred"] for row in actual}
    assert len(predicted.items() & expected.items()) > 0.97 * len(expected)
