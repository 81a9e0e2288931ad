"""End-to-end tests for the corpus pipeline and the CLI."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import read_table_rows
from tests.llm.test_decontamination import reference_hits
from tests.llm.test_jaccard import reference_components
from tillmark import cli
from tillmark.llm import corpus, jobs
from tillmark.llm.token_files import read_token_files
from tillmark.plans.scratch import materialize, shared_root


def test_each_stage_processes_previous_stage_output(spark, sample_dir, monkeypatch):
    # Disable broadcasting of rejected rows to exercise the large-corpus code path.
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    results = [jobs.read_table(spark, sample_dir, "documents")]
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(materialize(apply_stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduped, decontaminated, mixed = (
        result.select("doc_id", "text").collect() for result in results[:-1]
    )

    is_toxic = dict(
        jobs.toxicity_scores(spark, sample_dir).select("doc_id", "predicted").collect()
    )
    assert_same_rows(non_toxic, [row for row in raw if not is_toxic[row.doc_id]])
    canonical_ids = {min_id for _, _, min_id, _ in reference_components(non_toxic)}
    assert_same_rows(deduped, [row for row in non_toxic if row.doc_id in canonical_ids])
    hits = reference_hits(
        deduped, read_table_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert_same_rows(
        decontaminated,
        [row for row, (_, _, positions, _) in zip(deduped, hits) if not positions],
    )
    assert len(raw) > len(non_toxic) > len(deduped) > len(decontaminated)
    assert set(mixed) < set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    assert_same_rows(results[-1].select("doc_id"), [row[:1] for row in mixed])


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_run_handles_edge_cases_and_cleans_up_intermediate_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    dirs_before = set(os.listdir(shared_root(spark)))
    manifest_df = corpus_pipeline.run(spark, data_dir)
    assert manifest_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert manifest_df.isEmpty() == (folder == "empty_corpus")
    assert manifest_df.filter("doc_id = 2000").count() <= 2
    new_dirs = set(os.listdir(shared_root(spark))) - dirs_before
    assert sorted(name.split("-")[0] for name in new_dirs) == ["step", "tokens"]


def test_run_writes_tokens_to_out_dir_and_fails_fast_on_existing_corpus(
    spark, odd_corpus, tmp_path, monkeypatch
):
    out_dir = f"{tmp_path}/tokens"
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    manifest_rows = (
        corpus_pipeline.run(spark, odd_corpus, out_dir).drop("ids_crc32").collect()
    )
    assert len(manifest_rows) == len(read_table_rows(odd_corpus, "documents", "doc_id"))

    dirs_before = set(os.listdir(shared_root(spark)))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, odd_corpus, out_dir)
    assert set(os.listdir(shared_root(spark))) == dirs_before
    assert_same_rows(read_token_files(spark, out_dir).drop("ids"), manifest_rows)


@pytest.mark.parametrize("name", ["toxicity", "decontamination"])
def test_keeps_all_documents_without_labels_or_benchmark(
    spark, odd_corpus, empty_corpus, name
):
    docs = jobs.read_table(spark, odd_corpus, "documents")
    assert_same_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus), docs.collect()
    )


def test_filters_preserve_columns_with_any_name(spark, odd_corpus):
    docs = jobs.read_table(spark, odd_corpus, "documents")
    filtered_df = corpus.exclude_by_key(
        docs, corpus.select_keyed_texts(docs.filter("doc_id IS NULL"))
    )
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df, docs.filter("doc_id IS NOT NULL").collect())


def test_cli_passes_options_and_saves_result(spark, odd_corpus, tmp_path):
    argv = [
        "benchmark_contamination",
        odd_corpus,
        "--window",
        "3",
        "--save",
        f"{tmp_path}/out",
    ]
    cli.run(spark, cli.parse_arguments(argv, {job.__name__: job for job in jobs.JOBS}))
    expected = jobs.benchmark_contamination(spark, odd_corpus, window=3).collect()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
