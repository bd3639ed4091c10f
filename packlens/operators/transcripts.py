"""Validates narration by comparing speech recognition transcripts with the leaflet text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.functions.alignment import partners
from packlens.functions.arrays import count_where, null_if_empty
from packlens.functions.edit_distance import word_edits
from packlens.functions.paragraphs import paragraphs
from packlens.functions.speech import recognised_words, transcript
from packlens.functions.text import normalize_spoken_word, spoken_words
from packlens.functions.times import TICKS_PER_SECOND
from packlens.operators.rows import named, union_all, unnest, select_where_not_null
from packlens.operators.timeline import timed_documents

_TIMES = {"start_seconds": "offset_ticks", "end_seconds": "end_ticks"}


def list_recognised_words(recognitions: DataFrame) -> DataFrame:
    """Return one row per word of each recording's first hypothesis, with timings in ticks and seconds."""
    words = unnest(recognitions, ["doc_id"], recognised_words(F.col("result_json")))
    return words.withColumns(
        {
            name: F.col(ticks_col) / TICKS_PER_SECOND
            for name, ticks_col in _TIMES.items()
        }
    )


def _word_pairs(
    leaflets: DataFrame, recognitions: DataFrame, reference_text: Column
) -> DataFrame:
    """Tokenize the reference text (``original``) and transcript (``heard``) of each leaflet that has both."""
    joined = leaflets.filter(F.isnotnull("plain_text")).join(recognitions, "doc_id")
    transcribed = select_where_not_null(
        joined,
        ["doc_id", "lang", "plain_text"],
        transcript(F.col("result_json")),
        "heard",
    )
    return transcribed.select(
        "doc_id",
        "lang",
        spoken_words(reference_text).alias("original"),
        spoken_words("heard").alias("heard"),
    )


def word_error_rates(leaflets: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Compute the word-level edit distance and word error rate between each leaflet's full text and its transcript."""
    return (
        _word_pairs(leaflets, recognitions, F.col("plain_text"))
        .select(
            "doc_id",
            "lang",
            F.size("original").alias("original_words"),
            F.size("heard").alias("transcript_words"),
            word_edits("original", "heard").alias("word_edits"),
        )
        .withColumn("error_rate", F.try_divide("word_edits", "original_words"))
    )


def align_words(leaflets: DataFrame, recognitions: DataFrame) -> DataFrame:
    """Return each word of a leaflet's cleaned text with the position and timings of its aligned transcript word.

    Alignment uses the longest common subsequence of the full texts, so deletions and insertions do not shift other
    matches. Unmatched words get nulls, and ``paired_words`` is the leaflet's match count. Leaflets with no text or no
    recognised words produce no rows. Alignment runs within each leaflet's row, so individual words are not shuffled.
    """
    joined = leaflets.filter(F.isnotnull("plain_text")).join(recognitions, "doc_id")
    timed_words = null_if_empty(recognised_words(F.col("result_json")))
    token_exprs = {
        "written": spoken_words(F.array_join(paragraphs("plain_text"), " ")),
        "heard": F.transform("timed", lambda word: normalize_spoken_word(word["word"])),
    }
    transcribed = select_where_not_null(
        joined, ["doc_id", "plain_text"], timed_words, "timed"
    )
    tokenized = unnest(
        transcribed, ["doc_id", "timed"], F.array(F.struct(*named(token_exprs)))
    )
    aligned = tokenized.withColumn("partners", partners("written", "heard"))

    def build_word_struct(word: Column, index: Column) -> Column:
        matched_word = F.get("timed", F.get("partners", index))
        fields = {"word_no": index, "word": word, "heard_no": matched_word["word_no"]}
        return F.struct(
            *named(
                fields
                | {
                    name: matched_word[ticks_col] / TICKS_PER_SECOND
                    for name, ticks_col in _TIMES.items()
                }
            )
        )

    with_match_count = aligned.withColumn(
        "paired_words", F.size(F.array_compact("partners"))
    )
    words = unnest(
        with_match_count,
        ["doc_id", "paired_words"],
        F.transform("written", build_word_struct),
    )
    return words.select(*words.drop("paired_words").columns, "paired_words")


def find_unmatched_passages(aligned: DataFrame, min_words: int = 3) -> DataFrame:
    """Find runs of at least ``min_words`` unmatched words in ``align_words`` output, with the audio range to review.

    The range runs from the end of the preceding word to the start of the following word. A bound is null at the
    start or end of the leaflet, and where the recogniser returned no timing.
    """
    word_window = Window.partitionBy("doc_id").orderBy("word_no")
    neighbour_times = {
        "before": F.lag("end_seconds").over(word_window),
        "after": F.lead("start_seconds").over(word_window),
    }
    with_run_ids = aligned.withColumns(
        {**neighbour_times, "pairs_before": F.count("heard_no").over(word_window)}
    )
    aggregations = {
        "first_word_no": F.min("word_no"),
        "words": F.count("*"),
        "passage": F.array_join(
            F.sort_array(F.collect_list(F.struct("word_no", "word")))["word"], " "
        ),
        "listen_from_seconds": F.min_by("before", "word_no"),
        "listen_to_seconds": F.max_by("after", "word_no"),
    }
    runs = (
        with_run_ids.filter(F.isnull("heard_no"))
        .groupBy("doc_id", "pairs_before")
        .agg(*named(aggregations))
    )
    return runs.filter(F.col("words") >= min_words).drop("pairs_before")


def rank_missed_words(
    leaflets: DataFrame, recognitions: DataFrame, top_n: int = 20
) -> DataFrame:
    """Rank words per language by how many occurrences in the cleaned leaflet text are missing from the transcripts."""
    pairs = _word_pairs(
        leaflets, recognitions, F.array_join(paragraphs("plain_text"), " ")
    )
    words_by_side = F.posexplode(F.array("original", "heard")).alias("side", "words")
    is_original = F.col("side") == 0
    rank_window = Window.partitionBy("lang").orderBy(F.desc("missed"), "word")
    return (
        pairs.select("doc_id", "lang", words_by_side)
        .select("doc_id", "lang", "side", F.explode("words").alias("word"))
        .groupBy("doc_id", "lang", "word")
        .agg(
            F.count_if(is_original).alias("written"),
            F.count_if(~is_original).alias("heard"),
        )
        .groupBy("lang", "word")
        .agg(
            F.sum(F.greatest(F.col("written") - F.col("heard"), F.lit(0))).alias(
                "missed"
            ),
            F.sum("written").alias("occurrences"),
        )
        .filter(F.col("missed") > 0)
        # Spark also applies this rank filter within each task, so only the top rows per language are shuffled.
        .withColumn("word_rank", F.row_number().over(rank_window))
        .filter(F.col("word_rank") <= top_n)
    )


def quality_by_language(
    leaflets: DataFrame, subtitle_files: DataFrame, recognitions: DataFrame
) -> DataFrame:
    """Aggregate section timing coverage and transcript word error rate per language."""
    timing_metrics = {
        "leaflet_count": F.lit(1),
        "with_cues": F.when(F.size("cues") > 0, 1),
        "sections": F.size("sections"),
        "valid_sections": count_where("sections", lambda section: section["is_valid"]),
        "missing_start": count_where(
            "sections", lambda section: section["start_ms"].isNull()
        ),
        "missing_end": count_where(
            "sections", lambda section: section["end_ms"].isNull()
        ),
    }
    timing_stats = timed_documents(leaflets, subtitle_files).select(
        "lang", *named(timing_metrics)
    )
    error_rates = word_error_rates(leaflets, recognitions).withColumn(
        "scored_leaflets", F.lit(1)
    )
    return (
        union_all(timing_stats, error_rates)
        .groupBy("lang")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in (*timing_metrics, "scored_leaflets")
            ),
            F.try_divide(F.sum("word_edits"), F.sum("original_words")).alias(
                "error_rate"
            ),
        )
    )
