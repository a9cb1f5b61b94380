from collections import Counter
from functools import partial
from itertools import pairwise

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from firmline.llm.queries import read_table
from tests.compare import collect_sorted_rows
from tests.llm.texts import get_reference_token_ids, generate_prose, with_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy value for testing; not a real credential.
SECRET = 'password = "made-up-and-long-enough"'
PLANTED_DOCUMENTS = {
    "long": generate_prose(1000, 30_000),
    "copy": generate_prose(1000, 30_000),
    "near copy": generate_prose(1000, 30_000) + " More.",
    "junk": generate_prose(1001, 200).replace(" ", " ### "),
    "null": None,
    "empty": "",
    "quoting": f"{generate_prose(1002, 150)} {generate_prose(2000, 40)}",
    "leaking": f"{generate_prose(1003, 200)} {SECRET}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a data directory with 120 labelled documents (every fourth low quality), then PLANTED_DOCUMENTS."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labelled_texts = [
        (
            generate_prose(seed, 200)
            if seed % 4
            else generate_prose(seed, 200).replace(" ", " ### ")
        )
        for seed in range(120)
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*labelled_texts, *PLANTED_DOCUMENTS.values()])
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    tables = {
        "documents": with_extra_columns(
            spark.createDataFrame([*rows, rows[1]], DOCUMENTS_SCHEMA),
            "score root secrets start",
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_prose(2000, 40))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_each_stage_affects_only_expected_documents(spark, folder, monkeypatch):
    stage_inputs = []
    case_names = dict(enumerate(PLANTED_DOCUMENTS, 120))

    def stage_spy(stage, session, docs, data_dir):
        assert docs.dtypes == read_table(spark, folder, "documents").dtypes
        stage_inputs.append(Counter(docs.collect()))
        return stage(session, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(stage_spy, stage)) for name, stage in STAGES],
    )
    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert [
        {case_names.get(row.doc_id, row.doc_id) for row in before - after}
        for before, after in pairwise(stage_inputs)
    ] == [
        {*range(0, 120, 4), "junk", "null", "empty"},
        {1, "copy", "near copy"},
        {"quoting"},
        {"leaking"},
    ]
    (redacted,) = stage_inputs[-1] - stage_inputs[-2]
    assert (
        stage_inputs[-1].total() == 92
        and redacted.n_chars == len(redacted.text)
        and "made-up" not in redacted.text
    )
    assert dict(token_counts_df.collect()) == {
        row.doc_id: len(get_reference_token_ids(row.text)) + 1
        for row in stage_inputs[-1]
    }


def test_written_sequences_match_packing_layout(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", STAGES[-1:])
    corpus_pipeline.write_sequences(spark, folder, f"{tmp_path}/sequences")
    written_df = spark.read.parquet(f"{tmp_path}/sequences").select(
        "sequence_id", "n_tokens"
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        corpus_pipeline.run(spark, folder).groupBy("sequence_id").sum("length")
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_empty_input_and_null_rows(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), folder).isEmpty()
    output_count = stage(
        spark, spark.createDataFrame([(None,) * 5] * 2, DOCUMENTS_SCHEMA), folder
    ).count()
    assert output_count == {"quality_classifier": 0, "near_dedup": 1}.get(name, 2)
