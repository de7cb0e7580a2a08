"""Test that each pipeline stage removes exactly the rows it targets. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from closebook.llm.corpus import read_table
from closebook.llm.rounds import CheckpointTables
from tests.comparison import collect_rows
from tests.llm.samples import generate_text

COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "score": "string",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(data_dir, **rows_by_table) -> str:
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns.items()))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_toxic_text(number: int) -> str:
    words = [*generate_text(100, number).split(), *["zorkface", "blargish"] * 2]
    return " ".join(Random(number).sample(words, len(words)))


def test_each_stage_removes_only_targeted_rows(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(200, doc_id)) for doc_id in range(120)]
    benchmark_text = generate_text(30, 999)
    removed_by_stage = {
        "quality_rules": [
            (200, None),
            (201, "too short"),
            (202, " | ".join(generate_text(200, 202).split())),
        ],
        "toxicity": [
            (doc_id, generate_toxic_text(doc_id)) for doc_id in range(300, 340)
        ],
        "simhash_near_dedup": [
            (400, clean_rows[0][1]),
            (401, clean_rows[1][1].replace(" ", "\n")),
            clean_rows[2],
        ],
        "decontamination": [(500, f"{generate_text(200, 500)} {benchmark_text}")],
    }
    rows = [*clean_rows, *(row for cases in removed_by_stage.values() for row in cases)]
    labels = [(i, 0) for i, _ in clean_rows] + [
        (i, 1) for i, _ in removed_by_stage["toxicity"]
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[(*row, "xx", "extra") for row in rows],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs_df = read_table(spark, data_dir, "documents")
    checkpoints = CheckpointTables(spark, "test")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(removed_by_stage)
    for name, stage in filter_stages:
        docs_df = checkpoints.store(stage(spark, docs_df, data_dir))
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert collect_rows(docs_df) == [
            (*row, "xx", "extra") for row in sorted(rows)
        ], name
    assert collect_rows(pack_stage(spark, docs_df, data_dir), "doc_id") == [
        (doc_id,) for doc_id, _ in clean_rows
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
