import random

import numpy as np
import pyarrow as pa

from homeground.llm.additive_model import AdditiveModel
from homeground.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    is_held_out,
    score_quality,
    extract_text_features,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts():
    """Yield (doc_id, text, label) rows of random sentences, corrupting every fourth text in one of three ways."""
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: words[:2] * 40,
        " | ".join,
    ]
    for doc_id in range(600):
        words = generate_words(doc_id, random.Random(doc_id).randint(20, 200))
        words[8::9] = [f"{word}." for word in words[8::9]]
        yield doc_id, " ".join(
            words if doc_id % 4 else corruptions[doc_id % 3](words)
        ), int(doc_id % 4 > 0)


def test_classifies_held_out_documents(spark):
    rows = list(generate_labelled_texts())
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS] + [
        rows[1][:2],
        (900, " ".join(generate_words(0, 100_000))),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame([row[:2] for row in rows] + edge_cases, DOCS_SCHEMA),
        "score",
        "row",
        "label",
    )
    labels_df = spark.createDataFrame(
        [row[::2] for row in rows] + [(None, 0), (1, None), (1, 1), (999, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs_df, labels_df.filter(~is_held_out()), max_rows=300)

    scored = (
        score_quality(docs_df, model)
        .select("doc_id", "score", is_held_out().alias("held_out"))
        .collect()
    )
    assert len(scored) == len(rows) + len(edge_cases) and all(
        0 <= row.score <= 1 for row in scored
    )
    is_correct = [
        (row.score >= 0.3) == rows[row.doc_id][2]
        for row in scored
        if row.held_out and row.doc_id < 600
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.score >= 0.3 for row in scored
    )


def test_model_without_labels_returns_neutral_score(spark):
    empty_df = spark.createDataFrame([], DOCS_SCHEMA)
    model = fit_quality_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(spark.createDataFrame([(1, None)], DOCS_SCHEMA), model)
        .first()
        .score
        == 0.5
    )


def test_text_features_are_independent_of_batch():
    features = {
        name: values[1]
        for name, values in extract_text_features(
            pa.array(["go go", "go go go\nSTOP!", ""])
        ).items()
    }
    expected = {
        "words": 4,
        "words_per_line": 2,
        "top_word": 0.75,
        "repeated_2_grams": 1 / 3,
    }
    assert (
        features.items()
        >= (
            expected | {"upper_case_characters": 4 / 14, "exclamation_endings": 0.25}
        ).items()
    )


def test_model_learns_pairwise_feature_interaction():
    features = np.random.default_rng(0).random((6, 4000))
    labels = ((features[1] > 0.5) != (features[4] > 0.5)).astype(float)
    model = AdditiveModel.fit(features[:, :3000], labels[:3000])
    assert model.terms[len(features)].features == (1, 4)
    assert (
        np.mean((model.probability(features[:, 3000:]) > 0.5) == labels[3000:]) > 0.95
    )
