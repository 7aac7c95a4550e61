import pytest

import corpus_pipeline
from homeground.llm import jobs
from homeground.sinks.output import Output
from tests.llm.corpora import generate_words, with_clashing_columns
from tests.llm.test_quality import LABELS_SCHEMA, generate_labelled_texts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = " ".join(generate_words("question", 15))


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in generate_labelled_texts()],
        LABELS_SCHEMA,
    )
    labels.coalesce(1).write.parquet(str(tmp_path / "labels.parquet"))
    benchmark = spark.createDataFrame([(0, QUESTION)], "item_id bigint, text string")
    benchmark.coalesce(1).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    text_by_id = {doc_id: text for doc_id, text, _ in generate_labelled_texts()}
    high_quality_ids = {
        doc_id for doc_id, _, label in generate_labelled_texts() if label
    }
    # The email address is synthetic test data.
    text_by_id |= {
        1: f"{text_by_id[1]} {QUESTION}",
        2: f"{text_by_id[2]} ann [at] example.org",
        700: text_by_id[3],
        701: f"{text_by_id[5]} more",
    }
    rows = [
        (doc_id, text, None, "web", len(text)) for doc_id, text in text_by_id.items()
    ]
    rows += [
        rows[6],
        (702, None, None, None, None),
        (703, "", "en", None, 0),
        (None, text_by_id[7], None, None, None),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "score",
        "row",
        "n_hit",
        "spans",
        "ids",
    )
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")

    result = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").toArrow()
    output = Output.at(spark, f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(output.current(name).path)
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    ids_by_stage = [
        [row.doc_id for row in df.filter("text != ''").select("doc_id").collect()]
        for df in stage_dfs
    ]
    assert set(ids_by_stage[0]) == high_quality_ids | {700, 701, None}
    assert [sorted(ids) for ids in ids_by_stage[1:]] == [sorted(high_quality_ids)] + [
        sorted(high_quality_ids - {1})
    ] * 3

    masked = next(row for row in result.to_pylist() if row["doc_id"] == 2)
    assert masked["text"].endswith(" [EMAIL]") and masked["n_chars"] == len(
        masked["text"]
    )
    assert (
        result["ids"].to_pylist()
        == jobs.load_vocabulary().encode(result["text"].combine_chunks()).to_pylist()
    )


def test_empty_corpus_returns_empty_result(spark, data_dir):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
