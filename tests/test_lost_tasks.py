"""Jobs must produce the same output when every task that reads their input fails once, as on executor loss."""

from pyspark import TaskContext

from packlens.jobs.keys import register_new_keys
from packlens.jobs.narration import upsert_sections
from packlens.jobs.speech import unpack_archives
from packlens.sources.tables import read_table
from tests.support import assert_same_rows, read_files_recursively, settings


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after it has emitted its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_task_retry_rewrites_output_files(spark, odd_dir, tmp_path):
    archives = read_table(spark, odd_dir, "synthesis_archives")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        retried = unpack_archives(
            spark, fail_first_attempt(archives), str(tmp_path / "retried")
        )
    assert_same_rows(
        retried, unpack_archives(spark, archives, str(tmp_path / "smooth"))
    )
    assert (
        read_files_recursively(tmp_path / "smooth").items()
        <= read_files_recursively(tmp_path / "retried").items()
    )


def test_task_retry_does_not_duplicate_keys(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "bom_lines")
    retried = register_new_keys(
        spark, fail_first_attempt(lines), str(tmp_path / "retried")
    )
    assert_same_rows(retried, register_new_keys(spark, lines, str(tmp_path / "smooth")))


def test_task_retry_preserves_section_numbers(spark, odd_dir, tmp_path):
    leaflets = read_table(spark, odd_dir, "leaflets")
    retried = upsert_sections(
        spark, fail_first_attempt(leaflets), str(tmp_path / "retried")
    )
    assert_same_rows(
        retried, upsert_sections(spark, leaflets, str(tmp_path / "smooth"))
    )
