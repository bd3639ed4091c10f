"""Test the pipeline on a corpus seeded with known cases, and every query on empty tables."""

import random

import pytest

import corpus_pipeline
from packlens.llm import queries
from packlens.llm.corpus import read_documents
from packlens.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TOXIC_WORDS,
    generate_labelled_corpus,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, run_selected_queries
from tests.test_lost_tasks import fail_first_attempt

CLEAN, TOXIC, JUNK, COPY, NEAR_COPY, QUOTING, VERY_LONG = range(1000, 1007)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(26)
    clean_text = generate_text(rng, 290)
    return {
        CLEAN: clean_text,
        TOXIC: generate_text(rng, 80) + " ".join(TOXIC_WORDS),
        JUNK: "!! ".join(generate_text(rng, 80).split()).upper(),
        COPY: clean_text,
        NEAR_COPY: f"{clean_text}\n",
        QUOTING: f"{generate_text(rng, 90)}x{clean_text[500:900]}x {generate_text(rng, 90)}",
        VERY_LONG: generate_text(rng, 150_000),
    }


@pytest.fixture(scope="module")
def corpus_dir(planted, tmp_path_factory):
    rows, labels = generate_labelled_corpus(27, 400)
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*planted.items(), *enumerate(EDGE_CASE_TEXTS, 2000)]
    ]
    rows += [
        rows[1],
        {"doc_id": None, "text": generate_text(random.Random(28), 99)},
        {},
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


def test_each_stage_filters_expected_documents_and_preserves_clean_ones(
    spark, corpus_dir, planted
):
    docs_df = with_conflicting_columns(read_documents(spark, corpus_dir))
    input_dtypes = docs_df.dtypes
    remaining_ids = set(planted)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{TOXIC}, {JUNK}, {COPY, NEAR_COPY}, set()]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        remaining_ids -= dropped_ids
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert (
            docs_df.dtypes == input_dtypes
            and set(rows_by_id) & set(planted) == remaining_ids
        )
    assert {i for i in range(400) if i % 6 and i % 7} == set(rows_by_id) & set(
        range(400)
    )
    assert docs_df.count() == len(rows_by_id) and None in rows_by_id
    assert (
        rows_by_id[CLEAN].text == planted[CLEAN]
        and rows_by_id[CLEAN].kept_text == rows_by_id[CLEAN].score == "mine"
    )
    assert rows_by_id[QUOTING].text == planted[QUOTING].replace(
        planted[CLEAN][500:900], ""
    )
    assert rows_by_id[QUOTING].n_chars == len(planted[QUOTING]) - 400
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == set(rows_by_id)


@pytest.mark.parametrize(
    "name", ["simhash_near_dedup", "suffix_array_dedup", "packing"]
)
def test_task_retries_do_not_change_results(spark, corpus_dir, name):
    docs_df = read_documents(spark, corpus_dir).filter("doc_id >= 380")
    stage = dict(corpus_pipeline.STAGES)[name]
    assert_same_rows(
        stage(spark, fail_first_attempt(docs_df), corpus_dir),
        stage(spark, docs_df, corpus_dir),
    )


def test_resumed_run_reuses_completed_stages_and_models(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise ConnectionError("stopped on purpose")

    def count_versions():
        return {
            stage_dir.name: len(list(stage_dir.iterdir()))
            for stage_dir in tmp_path.iterdir()
        }

    filter_stages = corpus_pipeline.STAGES[:2]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, ("last", failing_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*filter_stages, ("last", lambda spark, docs_df, data_dir: docs_df)],
    )
    assert not corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).isEmpty()
    initial_counts = dict.fromkeys(
        ["toxicity_model", "toxicity", "quality_model", "quality", "last"], 1
    )
    assert count_versions() == initial_counts
    monkeypatch.setattr(queries, "GOOD_FROM", 2)
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).isEmpty()
    assert count_versions() == initial_counts | {"quality": 2, "last": 2}


QUERIES = {
    query.__name__: query
    for query in (
        queries.token_counts,
        queries.toxicity_scores,
        queries.repeated_span_report,
        queries.byte_bpe_round_trip,
        queries.quality_scores,
        queries.simhash_components,
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.packed_pieces,
        queries.quality_rule_verdicts,
        queries.embedding_clusters,
        corpus_pipeline.run,
    )
}


@pytest.fixture(scope="module")
def of_empty_corpus(request, spark, tmp_path_factory):
    empty_corpus_dir = write_corpus(tmp_path_factory.mktemp("empty-corpus"))
    return run_selected_queries(
        request, lambda name: QUERIES[name](spark, empty_corpus_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(of_empty_corpus, name):
    assert of_empty_corpus(name).rows == []
