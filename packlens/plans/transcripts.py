"""Queries on the speech recognition transcripts of the recordings."""

from pyspark.sql import DataFrame, SparkSession

from packlens.jobs.narration import write_read_along_pages
from packlens.operators import transcripts
from packlens.operators.highlighting import annotate_with_offsets
from packlens.plans import shared_sql as sql
from packlens.plans.leaflets import CLEAN_LEAFLET_TEXT_SQL
from packlens.sources.scratch import scratch_folder
from packlens.sources.tables import read_table, read_tables


def recognition_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recognised word, with its start and end times."""
    return transcripts.list_recognised_words(
        read_table(spark, data_dir, "recognitions")
    ).drop("end_ticks")


RECOGNITION_WORDS_SQL = f"""
WITH {sql.RECOGNISED_WORDS}
SELECT doc_id, word_no, word, offset_ticks, offset_ticks / 1e7 AS start_seconds, end_ticks / 1e7 AS end_seconds
FROM recognised_words"""


def word_highlight_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a read-along page per leaflet, and return its markup with a timed span around each word."""
    leaflets, recognitions = read_tables(spark, data_dir, "leaflets", "recognitions")
    return write_read_along_pages(
        spark, leaflets, recognitions, scratch_folder(spark, "read-along")
    )


def _seconds_sql(ticks: str) -> str:
    return rf"regexp_replace(({ticks}::DECIMAL(25, 0) * 0.0000001)::VARCHAR, '(\.[0-9]+?)0*$', '\1')"


WORD_HIGHLIGHT_PAGES_SQL = rf"""
WITH {sql.RECOGNISED_WORDS},
texts AS (SELECT doc_id, regexp_extract_all(plain_text, '[\pL\pN_]+') AS found FROM leaflets WHERE plain_text NOTNULL),
tokens AS (SELECT doc_id, generate_subscripts(found, 1) - 1 AS word_no, unnest(found) AS token FROM texts)
SELECT doc_id, count(token)::INT AS token_count, count(end_ticks)::INT AS timed_count,
    coalesce(string_agg(coalesce(
        '<span id="word' || word_no || '" data-start="' || {_seconds_sql("offset_ticks")}
            || '" data-end="' || {_seconds_sql("end_ticks")} || '">' || token || '</span>',
        token), ' ' ORDER BY word_no), '') AS markup
FROM texts LEFT JOIN tokens USING (doc_id) LEFT JOIN recognised_words USING (doc_id, word_no) GROUP BY doc_id"""


def annotate_text_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each leaflet's text with the audio offset at which each word was recognised."""
    return annotate_with_offsets(
        *read_tables(spark, data_dir, "leaflets", "recognitions")
    )


ANNOTATE_TEXT_WITH_OFFSETS_SQL = rf"""
WITH {sql.RECOGNISED_WORDS},
heard AS (
    SELECT doc_id, lower(word) AS form, arg_max(offset_ticks, word_no) AS ticks FROM recognised_words GROUP BY ALL),
text_lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS line_no,
        regexp_extract_all(unnest(lines), '[^{sql.WHITESPACE_CHARS}]+') AS found
    FROM (
        SELECT doc_id, string_split(regexp_replace({sql.normalize_file_text("plain_text")}, '\n$', ''), chr(10)) AS lines
        FROM leaflets)),
tokens AS (
    SELECT *, lower(trim(token, ',.!?')) AS form
    FROM (SELECT doc_id, line_no, generate_subscripts(found, 1) AS token_no, unnest(found) AS token FROM text_lines)),
annotated AS (
    SELECT doc_id, line_no, count(token) AS tokens, count(ticks) AS matched,
        coalesce(string_agg(token || coalesce(' (' || ticks || ')', ''), ' ' ORDER BY token_no), '') AS line
    FROM text_lines LEFT JOIN tokens USING (doc_id, line_no) LEFT JOIN heard USING (doc_id, form)
    GROUP BY doc_id, line_no)
SELECT doc_id, sum(tokens)::INT AS token_count, sum(matched)::INT AS matched_count,
    string_agg(line, chr(10) ORDER BY line_no) AS aligned_text
FROM annotated GROUP BY doc_id"""


def narration_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word error rate of each narration's transcript against the full leaflet text."""
    return transcripts.word_error_rates(
        *read_tables(spark, data_dir, "leaflets", "recognitions")
    ).drop("lang")


def most_missed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words per language most often missing from transcripts, to find poorly synthesised terms."""
    return transcripts.rank_missed_words(
        *read_tables(spark, data_dir, "leaflets", "recognitions")
    )


def _tokenize_sql(text: str) -> str:
    normalized = rf"regexp_replace({sql.to_lowercase(text)}, '[^\pL\pM\pN{sql.WHITESPACE_CHARS}]', '', 'g')"
    return f"unnest(regexp_extract_all({normalized}, '[^{sql.WHITESPACE_CHARS}]+'))"


MOST_MISSED_WORDS_SQL = f"""
WITH transcripts AS (
    SELECT doc_id, (CASE WHEN json_valid(result_json) THEN result_json END) ->> 'DisplayText' AS text
    FROM recognitions),
written AS (
    SELECT *, count(*) AS times_written
    FROM (SELECT doc_id, {_tokenize_sql("paragraph")} AS word FROM ({CLEAN_LEAFLET_TEXT_SQL})) GROUP BY ALL),
heard AS (
    SELECT *, count(*) AS times_heard
    FROM (SELECT doc_id, {_tokenize_sql("text")} AS word FROM transcripts) GROUP BY ALL)
SELECT lang, word, sum(greatest(times_written - coalesce(times_heard, 0), 0))::BIGINT AS missed,
    sum(times_written)::BIGINT AS occurrences,
    (row_number() OVER (PARTITION BY lang ORDER BY missed DESC, word))::INT AS word_rank
FROM written JOIN leaflets USING (doc_id) JOIN transcripts USING (doc_id) LEFT JOIN heard USING (doc_id, word)
WHERE text IS NOT NULL GROUP BY lang, word HAVING missed > 0 QUALIFY word_rank <= 20"""


def narration_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report section timing coverage and transcript accuracy per language."""
    return transcripts.quality_by_language(
        *read_tables(spark, data_dir, "leaflets", "subtitle_files", "recognitions")
    )


def match_narration_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each leaflet's words with its transcript, allowing for deletions and insertions."""
    return transcripts.align_words(
        *read_tables(spark, data_dir, "leaflets", "recognitions")
    )


def unheard_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of three or more words that are missing from a recording, with the time range to review."""
    return transcripts.find_unmatched_passages(match_narration_to_text(spark, data_dir))
