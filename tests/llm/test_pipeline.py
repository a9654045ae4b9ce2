"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

import random

import numpy as np
from pyspark import TaskContext

import corpus_pipeline
from lakeferry.llm.queries import PACKING_TOKENIZER
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, write_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(folder, texts=(), labels=(), benchmark_items=()) -> str:
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    write_table(folder / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    write_table(folder / "labels.parquet", labels, "doc_id long, quality int")
    write_table(
        folder / "benchmark.parquet", benchmark_items, "item_id long, text string"
    )
    return str(folder)


def test_each_stage_consumes_previous_output_despite_task_failures(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    clean_rows = [(n, generate_prose(rng, 200)) for n in [*range(30), None]]
    clean_rows += [clean_rows[0], (30, generate_prose(rng, 20_000))]
    boilerplate_rows = [
        (n, generate_prose(rng, 60).replace(" ", " | ")) for n in range(40, 50)
    ]
    benchmark_text = generate_prose(rng, 25)
    text_after_secret = generate_prose(rng, 60)
    rejected_rows = [
        (50, None),
        (51, ""),
        (52, clean_rows[1][1]),
        (53, f"{clean_rows[2][1]} more."),
    ]
    rejected_rows += [(54, f"{generate_prose(rng, 90)} {benchmark_text}")]
    # The password is a dummy test value.
    texts = [
        *clean_rows,
        *boilerplate_rows,
        *rejected_rows,
        (55, f"password=madeup {text_after_secret}"),
    ]
    labels = [
        (doc_id, int(doc_id < 40))
        for doc_id, _ in clean_rows[:30] + boilerplate_rows[:7]
    ]
    folder = write_corpus(tmp_path, texts, labels, [(1, benchmark_text)])
    stage_dfs = []
    row_counts = []
    original_materialize = corpus_pipeline.materialize

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    def materialize_with_failures(df):
        stage_dfs.append(
            original_materialize(df.mapInArrow(fail_first_attempt, df.schema))
        )
        row_counts.append(stage_dfs[-1].count())
        return stage_dfs[-1]

    input_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    input_df = input_df.drop(*CONFLICTING_COLUMN_NAMES[-2:])
    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_with_failures)
    monkeypatch.setattr(corpus_pipeline, "read_documents", lambda *_: input_df)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert row_counts[:4] == [len(clean_rows) + extra for extra in (4, 2, 1, 1)]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:4])
    assert stage_dfs[3].filter("n_chars <> length(text)").isEmpty()
    doc_ids, expected_texts = zip(
        *clean_rows, (55, f"[REDACTED] {text_after_secret}"), strict=True
    )
    assert to_multiset(
        (piece.doc_id, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ) == to_multiset(
        (doc_id, ids[start : start + 2048])
        for doc_id, ids in zip(
            doc_ids, brute_force.encode_texts(expected_texts, PACKING_TOKENIZER)
        )
        for start in range(0, len(ids), 2048)
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
