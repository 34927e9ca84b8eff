import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from postloom.operators.lineage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.support import rows

FOOTER = "Thanks for reading, see you soon."
BENCHMARK_ITEM = generate_text(500, 30)


def write_corpus(output_dir, docs: list[tuple]) -> str:
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    char_counts = pa.array([doc[1] and len(doc[1]) or 0 for doc in docs], pa.int64())
    labelled_ids = [doc_id for doc_id, _ in docs if doc_id is not None]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": char_counts,
            "row": ids,
            "identity": ids,
            "length": ids,
        },
        "labels": {
            "doc_id": pa.array(labelled_ids, pa.int64()),
            "quality": pa.array(
                [int(doc_id < 200) for doc_id in labelled_ids], pa.int32()
            ),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [
        (doc_id, f"{generate_text(doc_id, 200, 40)}\n{FOOTER}") for doc_id in range(60)
    ]
    clean += [(60, generate_text(60, 30_000, 50)), (None, generate_text(61, 100))]
    duplicates = [
        (100, clean[5][1]),
        (101, apply_random_edits(generate_text(6, 200, 40), 1, 2)),
        clean[7],
    ]
    contaminated = [(102, f"{generate_text(62, 100)} {BENCHMARK_ITEM}")]
    # Synthetic, deliberately low-quality texts.
    low_quality = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "### ".join(generate_text(63, 80).split()),
                "buy now " * 50,
            ],
            200,
        )
    ]
    data_dir = write_corpus(tmp_path, clean + duplicates + contaminated + low_quality)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        clean + duplicates + contaminated,
        clean + duplicates + contaminated,
        clean + contaminated,
        clean,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert rows(docs_df.select("doc_id")) == rows([doc[:1] for doc in expected])
    assert rows(docs_df.filter(docs_df.text.contains(FOOTER)).select("doc_id")) == [
        (0,)
    ]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert rows(packed_df.filter("piece = 0").select("doc_id")) == rows(
        [doc[:1] for doc in clean]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []


def test_runs_without_package_installed_on_executors(tmp_path):
    data_dir = write_corpus(tmp_path, [(1, BENCHMARK_ITEM), (2, generate_text(2, 50))])
    script = (
        f"import runpy, sys; sys.path.insert(0, {str(Path(__file__).parents[2])!r}); "
    )
    script += "runpy.run_module('postloom.llm', run_name='__main__')"
    command = [
        sys.executable,
        "-c",
        script,
        "benchmark_contamination",
        data_dir,
        "--save",
        "found",
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=300,
    )
    assert rows(
        pq.read_table(tmp_path / "found", columns=["doc_id", "contaminated"])
    ) == [(1, True), (2, False)]
