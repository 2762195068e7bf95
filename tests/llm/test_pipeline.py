"""Tests for the corpus pipeline stages using injected cases. All texts and credentials are synthetic."""

import json
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from storepulse.llm import queries
from storepulse.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    ids,
    generate_text,
)
from tests.llm.test_credentials import key
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import create_df

BENCHMARK_ITEM = generate_text("item", 30)
BASELINE_DOCS = [
    (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 48))
    for n in range(200)
]
INJECTED_DOCS = [
    (500, generate_text("copied", 300)),
    (501, generate_text("copied", 300)),
    (502, replace_words(generate_text("copied", 300), 1, 2)),
    (503, f"{generate_text('before', 40)} {replace_words(BENCHMARK_ITEM, 1, 3)}"),
    (504, f"the token = {key(1)} leaked"),
]


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, BASELINE_DOCS + INJECTED_DOCS),
        "labels": create_df(
            spark,
            "doc_id BIGINT, toxic INT",
            [(n, int(n % 4 == 0)) for n in range(200)],
        ),
        "benchmark": create_df(
            spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_target_rows_with_edge_case_input(
    spark, corpus_folder
):
    docs_df = documents(spark, BASELINE_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS)
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_folder))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids[name] = sorted(
            (ids(input_df.collect()) - ids(docs_df.collect())).elements()
        )
    toxic_ids = list(range(0, 200, 4))
    duplicate_ids = [501, 502, 902, 906]
    assert removed_ids == {
        "toxicity": toxic_ids,
        "near_duplicates": duplicate_ids,
        "decontamination": [503],
        "secrets": [],
    }
    assert docs_df.filter("doc_id = 504").select("text", "n_chars").collect() == [
        ("the token = [SECRET] leaked", 27)
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_folder)
    assert ids(packed_df.filter("piece = 0").collect()) == ids(docs_df.collect())


def test_pipeline_output_decodes_to_cleaned_texts(spark, corpus_folder):
    encoder = queries.load_encoder()
    tokenizer = Tokenizer.from_str(encoder.definition)
    pieces = corpus_pipeline.run(spark, corpus_folder).collect()
    decoded_texts = {
        row.doc_id: tokenizer.decode(
            np.frombuffer(row.ids, encoder.id_type)[:-1].tolist()
        )
        for row in pieces
    }
    clean_texts = {n: text for n, text in BASELINE_DOCS if n % 4}
    assert decoded_texts == clean_texts | dict(INJECTED_DOCS[:1]) | {
        504: "the token = [SECRET] leaked"
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_folder, tmp_path, monkeypatch, capsys
):
    argv = ["--input", corpus_folder, "--output", str(tmp_path)]
    clean_spy = Mock(wraps=corpus_pipeline.drop_contaminated)
    failing_stage = (
        "packing",
        lambda spark, docs_df, folder: docs_df.selectExpr(
            "string(raise_error('stopped')) AS text"
        ),
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", clean_spy), failing_stage]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.main(argv, spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("clean", clean_spy), ("packing", corpus_pipeline.pack_sequences)],
    )
    corpus_pipeline.main(argv, spark)

    counts = json.loads(capsys.readouterr().out)
    assert (
        clean_spy.call_count == 1
        and counts["clean"]
        == counts["packing"]
        == len(BASELINE_DOCS + INJECTED_DOCS) - 1
    )
    pieces, sequences = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("packing", "sequences")
    )
    assert sum(len(row.ids) for row in sequences) == sum(len(row.ids) for row in pieces)
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run_pipeline(spark, f"{corpus_folder}-other", str(tmp_path))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus_folder, stage):
    assert not stage(spark, documents(spark, []), corpus_folder).collect()
