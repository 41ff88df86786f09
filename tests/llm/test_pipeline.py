"""Tests for the corpus pipeline and for each job on empty and edge-case input tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollbook.cli import main
from rollbook.jobs import get_module_jobs
from rollbook.llm import jobs
from rollbook.llm.corpus import store, materialize_and_clean_up
from rollbook.llm.shards import read_sequences
from tests.llm.support import prose, with_clashing_columns, words
from tests.support import arrow_table, collect_rows

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
# Expected output row count per job for the input tables with nulls and duplicates.
JOBS = {
    jobs.quality_verdicts: 6,
    jobs.deduplicated_lines: 6,
    jobs.near_duplicate_classes: 5,
    jobs.benchmark_overlap: 5,
    jobs.license_report: 6,
    jobs.secret_report: 6,
    jobs.toxicity_scores: 6,
    jobs.page_texts: 3,
    jobs.packed_pieces: 6,
    jobs.training_shards: 1,
    corpus_pipeline.run: 3,
}


def write_corpus(corpus_dir: Path, **rows_by_table) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert collect_rows(job(spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_handles_nulls_and_duplicates_in_every_table(spark, tmp_path, job):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            *[(1, prose(1))] * 2,
            (None, prose(2)),
            (None, None),
            (2, None),
            (3, ""),
        ],
        labels=[(1, 1, 1), (1, 1, 1), (None, 0, 0), (2, 0, 0), (3, None, None)],
        benchmark=[(None, None), (1, ""), (2, prose(3)), (2, prose(3))],
        pages=[(None, None, None), (1, "", ""), (1, "", "")],
    )
    assert len(collect_rows(job(spark, corpus_dir))) == JOBS[job]


@pytest.mark.parametrize(
    "job", get_module_jobs(jobs).values(), ids=lambda job: job.__name__
)
def test_job_handles_invalid_utf8(spark, tmp_path, job):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(1,)],
        labels=[(1, 1, 1)],
        benchmark=[(1, "item")],
        pages=[(1,)],
    )
    # The text is intentionally invalid UTF-8, and the password is a dummy value.
    corrupted = pa.array([b"caf\xe9 \xff\xfe password=abcdefgh \xf0\x9f"]).view(
        pa.string()
    )
    for name, column in (("documents", "text"), ("pages", "html")):
        path = tmp_path / f"{name}.parquet"
        table = pq.read_table(path).drop_columns(column)
        pq.write_table(table.append_column(column, corrupted), path)
    assert len(job(spark, corpus_dir).collect()) == 1


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "Sign up for our weekly letter and never miss a story"
    texts = {
        0: f"{prose(0, 200)}\n{footer}",
        1: "too short",
        2: f"{prose(2)}\n{footer}!",
        3: f"{prose(0, 200)}\n{footer}",
        4: f"{prose(0, 200)} and a longer ending",
        5: f"{prose(5)} {prose(99, 12)}",
        6: " | ".join(words(6, 30)),
    }
    low_quality = {doc_id: " | ".join(words(doc_id, 30)) for doc_id in range(10, 19)}
    high_quality = {doc_id: prose(doc_id, 59) for doc_id in range(20, 29)}
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", len(text))
            for doc_id, text in (texts | low_quality | high_quality).items()
        ],
        labels=[
            (doc_id, int(doc_id in high_quality))
            for doc_id in low_quality | high_quality
        ],
        benchmark=[(1, prose(99, 20))],
    )

    docs_df = with_clashing_columns(jobs.read_table(spark, corpus_dir, "documents"))
    input_columns = docs_df.columns
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, store(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == input_columns
        dropped_ids_by_stage[name] = {
            row.doc_id for row in previous_df.join(docs_df, "doc_id", "anti").collect()
        }
    assert dropped_ids_by_stage == {
        "quality_rules": {1, 6, *low_quality},
        "line_dedup": {3},
        "jaccard_join": {4},
        "decontamination": {5},
    }
    shortened_df = docs_df.filter("doc_id = 2").select("text", "n_chars")
    assert collect_rows(shortened_df) == [(prose(2), len(prose(2)))]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == {0, 2, *high_quality}


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(store(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert collect_rows(materialize_and_clean_up(build_result).orderBy("id")) == [
        (1,),
        (2,),
    ]
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_dfs[0].inputFiles()
    )


def test_cli_exposes_all_jobs_and_writes_shards(spark, tmp_path, output_dir):
    assert set(get_module_jobs(jobs).values()) == JOBS.keys() - {corpus_pipeline.run}
    corpus_dir = write_corpus(tmp_path, documents=[(1, "text")])
    main(
        ["training_shards", corpus_dir, output_dir, "--key", "7"], get_module_jobs(jobs)
    )
    assert [len(sequence) for sequence in read_sequences(output_dir)] == [2048]
