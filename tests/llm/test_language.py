import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from staygrid.llm.language import fit_language_model, identify_language
from tests.llm.support import SYLLABLES, random_text
from tests.support import frame, collect_sorted

LABELLED_SCHEMA = "text string, lang string"
TEXTS_SCHEMA = "n int, text string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(7)
    return [
        (random_text(rng, 40, language), language)
        for language in [*SYLLABLES, "aa"] * 10
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(
        frame(spark, LABELLED_SCHEMA, [*examples, (None, "zz"), ("text", None)])
    )


def grams(text):
    padded = "  " + re.sub(r"[\W\d_]", " ", text.lower()) + "  "
    ngrams = (
        padded[start : start + n] for n in (1, 2, 3) for start in range(len(padded) - 2)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_posteriors_match_unhashed_naive_bayes(spark, model, examples):
    ngram_counts = {language: Counter() for language in SYLLABLES}
    for text, language in examples:
        ngram_counts[language] += grams(text)
    vocab = set().union(*ngram_counts.values())
    doc_counts = Counter(language for _, language in examples)

    def joint_likelihood(text, language):
        total = ngram_counts[language].total() + 0.1 * len(vocab)
        ngrams = [ngram for ngram in grams(text).elements() if ngram in vocab]
        return doc_counts[language] * math.prod(
            (ngram_counts[language][ngram] + 0.1) / total for ngram in ngrams
        )

    texts = ["an", "Anan!", "n", "ANE", "e", "ов an"]
    predictions_df = identify_language(
        frame(spark, TEXTS_SCHEMA, list(enumerate(texts))), model
    )
    for text, language, score in collect_sorted(
        predictions_df, "text", "lang_pred", "score"
    ):
        likelihoods = {
            candidate: joint_likelihood(text, candidate) for candidate in SYLLABLES
        }
        assert language == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[language] / sum(likelihoods.values()), rel=1e-3
        )


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    rng = random.Random(8)
    texts = [
        random_text(rng, 60_000, "aa") + " " + random_text(rng, 150_000, "cc"),
        *["an", "", "n"] * 9000,
    ]
    docs_df = frame(spark, TEXTS_SCHEMA, list(enumerate(texts))).coalesce(1)
    predictions_df = identify_language(docs_df, model).cache()
    assert predictions_df.filter("n = 0").first().lang_pred == "cc"
    assert (
        predictions_df.select("text", "lang_pred", F.round("score", 9))
        .distinct()
        .count()
        == 4
    )


def test_model_is_independent_of_partitioning(spark, model, examples):
    repartitioned_model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, examples).repartition(5)
    )
    assert repartitioned_model.languages == model.languages == ("aa", "bb", "cc")
    np.testing.assert_array_equal(
        repartitioned_model.log_likelihood, model.log_likelihood
    )


def test_handles_non_alphabetic_text_ties_and_empty_model(spark, model):
    docs_df = frame(
        spark, TEXTS_SCHEMA, list(enumerate([None, "", "12 !? \u0301", "漢字", "漢字"]))
    )
    docs_df = docs_df.withColumns({"score": lit("old"), "guess": lit("kept")})
    assert collect_sorted(
        identify_language(docs_df, model), "lang_pred", "score", "guess"
    ) == [
        *[("aa", pytest.approx(0.5), "kept")] * 2,
        *[("und", 0.0, "kept")] * 3,
    ]
    tied_model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, [("漢字", "y"), ("漢字", "x")])
    )
    predictions_df = identify_language(docs_df.filter("n = 3"), tied_model)
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("x", 0.5)]
    empty_model = fit_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert set(
        collect_sorted(identify_language(docs_df, empty_model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert identify_language(docs_df.limit(0), model).isEmpty()


def test_familiarity_is_fraction_of_text_matching_predicted_language(spark, model):
    known_text = random_text(random.Random(9), 300, "aa")
    # Synthetic words in a script that is absent from the training data.
    greek_text = known_text.translate(
        {letter: letter - ord("a") + ord("α") for letter in range(97, 123)}
    )
    texts = [known_text, f"{known_text} {greek_text}", greek_text, "12 34", "", None]
    docs_df = frame(spark, TEXTS_SCHEMA, list(enumerate(texts))).withColumn(
        "Familiarity", lit("old")
    )
    actual = [
        value
        for _, value in collect_sorted(
            identify_language(docs_df, model), "n", "familiarity"
        )
    ]
    assert actual == pytest.approx([1, 0.5, 0, 0, 0, 0], abs=0.02)


def test_rare_script_in_training_data_has_low_familiarity(spark):
    rng = random.Random(10)
    rare_word = random_text(rng, 1, "cc")
    model = fit_language_model(
        frame(
            spark, LABELLED_SCHEMA, [(f"{random_text(rng, 60_000)} {rare_word}", "aa")]
        )
    )
    prediction = identify_language(
        frame(spark, TEXTS_SCHEMA, [(0, rare_word)]), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        1,
    ) and prediction.familiarity < 0.1
