"""Tests for streams that ingest their input over several micro-batches, with restarts in between."""

from dataclasses import replace
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from packlens.models.classifiers import LinearClassifier
from packlens.models.encoders import MODEL_ENCODER
from packlens.models.naive_bayes import NaiveBayesClassifier
from packlens.models.scoring import CATEGORY_MODEL, with_category
from packlens.operators.features import with_features
from packlens.operators.sections import newest_sections
from packlens.plans import streams
from packlens.schemas import (
    COMPONENT,
    COMPONENT_COLUMNS,
    DESCRIPTION,
    TYPE_CODE,
    UNIT_CODE,
)
from packlens.session import MAX_BYTES_PER_BATCH
from packlens.sources.tables import read_table, read_tables, table_path
from packlens.streaming.lines import (
    best_labels,
    coverage_by_day,
    new_components,
    scored_descriptions,
)
from packlens.streaming.narration import ended_jobs, live_cues, section_store
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_records,
    settings,
)


class FileFeed:
    """Simulates a streaming file source by writing a table's edge-case rows to a directory in chunks."""

    def __init__(self, data_dir, work_dir):
        self.data_dir, self.folder = data_dir, work_dir
        self.arrivals = str(work_dir / "arrivals")
        self.output = str(work_dir / "output")
        (work_dir / "arrivals").mkdir()

    def deliver(self, table_name, chunk_index, num_chunks):
        rows = read_records(self.data_dir, table_name)[chunk_index::num_chunks]
        pq.write_table(
            arrow_table(table_name, rows), f"{self.arrivals}/{chunk_index}.parquet"
        )

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entries to simulate a crash after the write but before the commit."""
        for stage_dir, file_name in product(
            ("output", "output/intake"), (str(batch_id), f".{batch_id}.crc")
        ):
            (self.folder / stage_dir / "checkpoint" / "commits" / file_name).unlink()

    def run(self, table_name, make_stream):
        """Ingest half of the rows, simulate a crash before the commit, then restart and ingest the rest.

        The first half arrives with an intentionally truncated file, and the second half has schema drift.
        """
        self.deliver(table_name, 0, 2)
        (self.folder / "arrivals" / "cut.parquet").write_bytes(b"PAR1 and no more")
        make_stream().run()
        self.forget_commit(0)
        second_half = arrow_table(
            table_name, read_records(self.data_dir, table_name)[1::2]
        )
        drifted_columns = {
            column.upper(): _cast_to_mismatched_type(second_half[column])
            for column in reversed(second_half.column_names)
        }
        pq.write_table(
            pa.table({"extra": pa.nulls(len(second_half)), **drifted_columns}),
            f"{self.arrivals}/1.parquet",
        )
        result_df = (stream := make_stream()).run()
        assert_same_rows(
            stream.rejected().select("file_name", "status"),
            [("cut.parquet", "unreadable")],
        )
        return result_df


def _cast_to_mismatched_type(values):
    return values.cast(
        {pa.int64(): pa.string(), pa.int32(): pa.float64()}.get(
            values.type, values.type
        )
    )


@pytest.fixture
def feed(odd_dir, tmp_path):
    return FileFeed(odd_dir, tmp_path)


def test_components_are_deduplicated_by_earliest_arrival(spark, odd_dir, feed):
    result_df = feed.run(
        "bom_lines", lambda: new_components(spark, feed.arrivals, feed.output)
    )
    lines = read_records(odd_dir, "bom_lines")
    expected = {}
    for batch in (lines[0::2], lines[1::2]):
        for line in sorted(batch, key=lambda row: (row["src_file"], row["src_row"])):
            if None not in (line[COMPONENT], line[DESCRIPTION]):
                expected.setdefault(
                    line[COMPONENT], [line[name] for name in COMPONENT_COLUMNS]
                )
    assert_same_rows(result_df, expected.values())


def test_late_lines_are_aggregated_by_event_date(spark, odd_dir, feed):
    mapping_df = read_table(spark, odd_dir, "direct_mappings")
    result_df = feed.run(
        "bom_lines",
        lambda: coverage_by_day(spark, feed.arrivals, mapping_df, feed.output),
    )
    assert_matches_sql(result_df, odd_dir, streams.STREAM_DAILY_COVERAGE_SQL)


def test_stream_loads_mapping_from_csv(spark, feed, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "Component_Title,Mapped_File_Category,Mapped_File_Subcategory\nfilm,PKG,FILM\n"
    )
    pq.write_table(
        arrow_table("bom_lines", [{"cmpnt_matl_title": "Film"}, {}]),
        f"{feed.arrivals}/a.parquet",
    )
    result_df = coverage_by_day(
        spark, feed.arrivals, str(tmp_path / "sheet.csv"), feed.output
    ).run()
    assert_same_rows(result_df, [(None, None, 2, 1, 1, 1)])


def test_streaming_scores_match_batch_scores(spark, odd_dir, feed, model_registry):
    lines_df, abbreviations_df = read_tables(
        spark, odd_dir, "bom_lines", "abbreviations"
    )
    result_df = feed.run(
        "bom_lines",
        lambda: scored_descriptions(
            spark, feed.arrivals, abbreviations_df, model_registry, feed.output
        ),
    )
    distinct_df = (
        lines_df.select(DESCRIPTION, TYPE_CODE, UNIT_CODE)
        .dropna(subset=[DESCRIPTION])
        .distinct()
    )
    model = LinearClassifier.load(spark, model_registry, CATEGORY_MODEL, MODEL_ENCODER)
    batch_df = with_category(
        with_features(distinct_df, abbreviations_df), MODEL_ENCODER, model
    )
    assert_same_rows(result_df, batch_df.select(*result_df.columns))
    for row in result_df.collect():
        assert row.reason == (
            "Low Confidence" if row.confidence < 0.6 else "category_model"
        )
        assert (row.category == "Other") == (row.confidence < 0.6)


@pytest.mark.parametrize("forget_after", [None, "1 day"])
def test_duplicate_events_produce_one_cue(spark, odd_dir, feed, forget_after):
    subtitles_path = table_path(odd_dir, "subtitle_files")
    result_df = feed.run(
        "playback_events",
        lambda: live_cues(
            spark, feed.arrivals, subtitles_path, feed.output, forget_after
        ),
    )
    assert_matches_sql(result_df, odd_dir, streams.STREAM_ACTIVE_CUE_SQL)


def test_expired_keys_are_evicted_from_state(spark, feed):
    feed.deliver("bom_lines", 0, 1)
    query = (
        new_components(spark, feed.arrivals, feed.output, forget_after="0 seconds")
        .start()
        .updates
    )
    query.awaitTermination()
    initial_state_rows, final_state_rows = (
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    )
    assert initial_state_rows > final_state_rows == 0


def test_late_poll_can_update_job_end(spark, odd_dir, feed):
    result_df = feed.run(
        "synthesis_responses", lambda: ended_jobs(spark, feed.arrivals, feed.output)
    )
    assert_matches_sql(result_df, odd_dir, streams.STREAM_JOB_OUTCOMES_SQL)


def test_late_revision_does_not_overwrite_newer_revision(spark, odd_dir, feed):
    result_df = feed.run(
        "leaflets", lambda: section_store(spark, feed.arrivals, feed.output)
    )
    assert_same_rows(result_df, newest_sections(read_table(spark, odd_dir, "leaflets")))


def test_backlog_is_processed_in_micro_batches_and_compacted(spark, odd_dir, feed):
    with settings(spark, {MAX_BYTES_PER_BATCH.key: 1}):
        stream = replace(
            best_labels(spark, feed.arrivals, feed.output), compact_every=3
        )
    assert stream.run().isEmpty()
    for chunk_index in range(5):
        feed.deliver("bom_lines", chunk_index, 5)
    result_df = stream.run()
    assert_matches_sql(result_df, odd_dir, streams.STREAM_BEST_LABELS_SQL)
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "version=3",
        "version=4",
    }


def test_appended_batches_are_compacted_and_state_holds_only_keys(spark, odd_dir, feed):
    with settings(spark, {MAX_BYTES_PER_BATCH.key: 1}):
        stream = live_cues(
            spark, feed.arrivals, table_path(odd_dir, "subtitle_files"), feed.output
        )
    for chunk_index in range(5):
        feed.deliver("playback_events", chunk_index, 5)
    result_df = replace(stream, compact_every=2).run()
    assert_matches_sql(result_df, odd_dir, streams.STREAM_ACTIVE_CUE_SQL)
    input_dirs = {"/".join(path.split("/")[-3:-1]) for path in result_df.inputFiles()}
    assert input_dirs == {"bundles/version=3", "table/version=4"}
    state_schema = (
        spark.read.format("statestore")
        .load(f"{feed.output}/checkpoint")
        .schema.simpleString()
    )
    assert "event_id" in state_schema and "position_ms" not in state_schema


def test_stream_scores_with_named_model_of_any_type(spark, odd_dir, feed):
    models_dir = str(feed.folder / "models")
    abbreviations_df = read_table(spark, odd_dir, "abbreviations")
    NaiveBayesClassifier({"CHM": 3, "PKG": 2}, {"zz": {}}).save(
        spark, models_dir, "mine"
    )
    feed.deliver("bom_lines", 0, 9)
    result_df = scored_descriptions(
        spark,
        feed.arrivals,
        abbreviations_df,
        models_dir,
        feed.output,
        model_name="mine",
    ).run()
    assert_same_rows(
        result_df.select("category", "confidence", "reason").distinct(),
        [("CHM", 0.6, "mine")],
    )
