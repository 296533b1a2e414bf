import random
import string

import numpy as np
import pyarrow as pa
import pytest

from botwatch.llm import kneser_ney
from botwatch.llm.quality import fit_quality_classifier
from botwatch.llm.supervision import Calibration, labelled_sample
from botwatch.llm.toxicity import fit_toxicity_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table
from tests.support import make_df, collect_sorted

LABELS_SCHEMA = "doc_id long, label int"


def plain(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def junk(rng: random.Random, count: int) -> str:
    """Generate synthetic low-quality text: uppercase words with noisy punctuation."""
    return " ".join(
        word.upper() + rng.choice(["!!", "###", " |"])
        for word in random_words(rng, count)
    )


def rude(rng: random.Random, count: int) -> str:
    """Generate text with synthetic toxic words that share a stem and vary in suffix."""
    words = random_words(rng, count)
    words[::25] = [f"grx{word}" for word in words[::25]]
    return " ".join(words)


CASES = pytest.mark.parametrize(
    ("fit", "kinds"),
    [(fit_quality_classifier, (junk, plain)), (fit_toxicity_classifier, (plain, rude))],
    ids=["quality", "toxicity"],
)


def scores(spark, classifier, texts) -> list[float]:
    scored = table(spark, enumerate(texts)).select("doc_id", classifier.score("text"))
    return [score for _, score in collect_sorted(scored)]


def make_labelled_examples(spark, text_generators, count=300):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(count)]
    docs = [
        (doc_id, text_generators[label](rng, rng.randint(40, 300)))
        for doc_id, label in labels
    ]
    docs += [docs[0], (-1, None), (-2, ""), (None, "no id")]
    labels += [labels[0], (-1, 0), (-2, None), (None, 1), (10**6, 1)]
    return table(spark, docs), make_df(spark, labels, LABELS_SCHEMA)


@CASES
def test_classifies_unseen_documents_using_full_text(spark, fit, kinds):
    rng = random.Random(2)
    true_labels = [i % 2 for i in range(100)]
    texts = [kinds[label](rng, rng.randint(40, 300)) for label in true_labels]
    # Add long texts that begin with a short prefix from the opposite class.
    texts += [
        kinds[1 - label](rng, 300) + " " + kinds[label](rng, 50_000) for label in (0, 1)
    ]
    actual = scores(
        spark, fit(*make_labelled_examples(spark, kinds)), texts + EDGE_CASE_TEXTS
    )
    assert [round(score) for score in actual[:102]] == [*true_labels, 0, 1]
    assert all(0 <= score <= 1 for score in actual)
    null_score, empty_score = actual[102:104]
    assert null_score == empty_score


@CASES
@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1)], 0.75)])
def test_falls_back_to_smoothed_base_rate_with_too_few_labels(
    spark, fit, kinds, labels, expected
):
    docs = table(spark, [(doc_id, "a few words") for doc_id, _ in labels])
    classifier = fit(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert scores(spark, classifier, ["a text", None]) == pytest.approx(
        [expected] * 2, abs=0.01
    )
    assert scores(spark, classifier, []) == []


def test_threshold_separates_toxic_and_non_toxic_texts(spark):
    rng = random.Random(3)
    classifier = fit_toxicity_classifier(*make_labelled_examples(spark, (plain, rude)))
    non_toxic_score, toxic_score = scores(
        spark, classifier, [plain(rng, 200), rude(rng, 200)]
    )
    assert non_toxic_score < 0.3 < toxic_score


def test_learns_rare_toxic_word_among_600_000_more_frequent_ngrams(spark):
    # All words, including the toxic one, are synthetic.
    rng = random.Random(5)
    common_words = [
        "".join(rng.choices(string.ascii_lowercase, k=1000)) for _ in range(600)
    ]
    texts = [" ".join(rng.sample(common_words, len(common_words))) for _ in range(10)]
    texts += [f"{word} grxqzvk" for word in common_words[:4]]
    labels = make_df(
        spark, [(i, int(i >= 10)) for i in range(len(texts))], LABELS_SCHEMA
    )
    margin_fn = fit_toxicity_classifier(
        table(spark, enumerate(texts)), labels
    ).margins.get()
    toxic, misspelled, non_toxic = margin_fn(
        pa.array(["grxqzvk", "ogrxqzvk", "meadow"])
    )
    assert min(toxic, misspelled) > 5 and non_toxic < 1


def test_log_ratios_match_log_probability_difference_with_small_blocks(monkeypatch):
    rng = random.Random(6)
    ngrams, word_indices = kneser_ney.extract_ngrams(
        pa.array([*random_words(rng, 500), *["grx"] * 20])
    )
    counts = np.eye(2)[(word_indices >= 450).astype(int)]
    training_data = (np.full(len(ngrams), kneser_ney.ORDER), ngrams, counts)
    queries, _ = kneser_ney.extract_ngrams(
        pa.array([*random_words(rng, 200), "grxba", "é"])
    )
    expected = np.diff(
        kneser_ney.log_probabilities(kneser_ney.estimate(*training_data), queries)
    )[:, 0]
    monkeypatch.setattr(kneser_ney, "_BLOCK_CONTEXTS", 7)
    actual = kneser_ney.log_ratios(
        kneser_ney.to_log_ratio_levels(kneser_ney.estimate(*training_data)), queries
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_language_models_sum_to_one_and_agree_on_rare_words():
    common_words = random_words(random.Random(4), 3000)
    ngrams, word_indices = kneser_ney.extract_ngrams(
        pa.array([*common_words, *common_words, "zyq", *["grx"] * 60])
    )
    counts = np.eye(2)[[0] * 3000 + [1] * 61 + [0] * 2700 + [1] * 300][word_indices]
    levels = kneser_ney.estimate(np.full(len(ngrams), kneser_ney.ORDER), ngrams, counts)
    for context in (b"      ", b"    ba", b"    gr", b"unseen"):
        continuations = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp(kneser_ney.log_probabilities(levels, continuations)).sum(
            0
        ) == pytest.approx(1)

    def log_ratio(word):
        log_probs = kneser_ney.log_probabilities(
            levels, kneser_ney.extract_ngrams(pa.array([word]))[0]
        )
        return np.diff(log_probs).sum()

    assert abs(log_ratio("zyq")) < 0.5 < 3 < log_ratio("grx")


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.random(40_000)
    calibration = Calibration.fit(margins, rng.random(40_000) < margins**2)
    grid = np.linspace(0.05, 0.95, 19)
    assert calibration(grid) == pytest.approx(grid**2, abs=0.05)
    assert (np.diff(calibration(grid)) > 0).all()


def test_training_sample_is_bounded_and_deterministic(spark):
    docs, labels = make_labelled_examples(spark, (plain, plain))
    first, second = (
        set(collect_sorted(labelled_sample(docs.repartition(n), labels, 20)))
        for n in (1, 4)
    )
    assert first == second and len(first) == 20
