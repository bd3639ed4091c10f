"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_SQL`` statements.

They reimplement the rules and constants independently of the Spark code, so that tests can detect discrepancies.
"""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
DETAIL_COLUMNS = "cmpnt_matl_desc, cmpnt_matl_type_cd, cmpnt_cat_cd_desc, cmpnt_uom_cd"
LABEL_COLUMNS = """ai_final_category, ai_final_category_confidence, ai_matching_reason_final_category,
    ai_final_subcategory, ai_final_subcategory_confidence, ai_matching_reason_final_subcategory"""


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def normalize_file_text(text: str) -> str:
    return rf"regexp_replace(regexp_replace({text}, '^\x{{FEFF}}', ''), '\r\n?', chr(10), 'g')"


def to_lowercase(text: str) -> str:
    """Lowercase ``text``, keeping the dot of a capital dotted I as a combining mark (DuckDB's ``lower`` drops it)."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def key(text: str) -> str:
    return f"nullif(upper({trim_whitespace(text)}), '')"


def label(text: str) -> str:
    return f"CASE WHEN {trim_whitespace(text)} NOT IN ('', 'nan', 'NaN') THEN {trim_whitespace(text)} END"


def number(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def lookup_label(level: str, key_column: str, value: str) -> str:
    return f"""(SELECT label FROM dictionary
        WHERE level = '{level}' AND key_column = '{key_column}' AND lookup_key = {key(value)})"""


def lookup_by_group_then_type(level: str) -> str:
    lookups = (
        lookup_label(level, "direct_mapping", column)
        for column in ("cmpnt_cat_cd_desc", "cmpnt_matl_type_cd")
    )
    return f"coalesce({', '.join(lookups)})"


_MAPPING_ENTRIES = " UNION ALL ".join(
    f"""SELECT '{column}' AS key_column, '{level}' AS level, {key(column)} AS lookup_key,
        {label("mapped_file_" + level)} AS label, map_row FROM sheet"""
    for column in ("direct_mapping", "component_title", "component_description")
    for level in ("category", "subcategory")
)

DICTIONARY_FROM_SHEET = f"""
dictionary AS (
    SELECT key_column, level, lookup_key, arg_max(label, map_row) AS label, max(map_row) AS map_row,
        count(*) AS label_count
    FROM (
        SELECT key_column, level, lookup_key, label, min(map_row) AS map_row FROM ({_MAPPING_ENTRIES})
        WHERE lookup_key IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
    GROUP BY key_column, level, lookup_key)"""

DICTIONARY = f"sheet AS (SELECT * FROM direct_mappings), {DICTIONARY_FROM_SHEET}"

DEDUPLICATED_LINES = """
first_lines AS (
    SELECT * FROM bom_lines WHERE logl_key_comb_col_val IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY logl_key_comb_col_val ORDER BY src_file, src_row) = 1)"""

COMPONENTS_FROM_DICTIONARY = f"""
components AS (
    SELECT *, {lookup_by_group_then_type("category")} AS category, {lookup_by_group_then_type("subcategory")} AS subcategory
    FROM (
        SELECT cmpnt_matl_num, {DETAIL_COLUMNS} FROM bom_lines
        WHERE cmpnt_matl_num IS NOT NULL AND cmpnt_matl_desc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cmpnt_matl_num ORDER BY src_file, src_row) = 1))"""

COMPONENTS = f"{DICTIONARY}, {COMPONENTS_FROM_DICTIONARY}"


def _line_label_columns(level: str) -> str:
    label_col = f"ai_final_{level}"
    confidence = f"ai_final_{level}_confidence"
    reason = f"ai_matching_reason_final_{level}"
    has_label = f"({label(label_col)}) IS NOT NULL AND NOT isnan({confidence}) AND {reason} IS NOT NULL"
    return f"""
        CASE WHEN {has_label} THEN {label(label_col)} ELSE found_{level} END AS {label_col},
        CASE WHEN {has_label} THEN {confidence} WHEN found_{level} IS NOT NULL THEN 1 END AS {confidence},
        CASE WHEN {has_label} THEN {reason} WHEN found_{level} IS NULL THEN 'unmapped' ELSE 'direct_mapping' END AS {reason}
    """


def _lookup_by_title_then_description(level: str) -> str:
    by_title = lookup_label(level, "component_title", "cmpnt_matl_title")
    return f"coalesce({by_title}, {lookup_label(level, 'component_description', 'cmpnt_matl_desc')}) AS found_{level}"


LABELLED_LINES = f"""{DICTIONARY},
labelled_lines AS (
    SELECT *, ai_final_category IS NULL AS needs_category_model,
        ai_final_subcategory IS NULL AS needs_subcategory_model,
        ai_final_category IS NULL OR ai_final_subcategory IS NULL AS needs_model
    FROM (
        SELECT src_file, src_row, src_sys_cd, created_dttm, cmpnt_matl_num,
            {_line_label_columns("category")}, {_line_label_columns("subcategory")}
        FROM (
            SELECT *, {_lookup_by_title_then_description("category")}, {_lookup_by_title_then_description("subcategory")}
            FROM bom_lines)))"""

BEST_PREDICTIONS = f"""
best_predictions AS (
    SELECT cmpnt_matl_num, {LABEL_COLUMNS}, src_file, src_row, count(*) OVER (PARTITION BY cmpnt_matl_num) AS predictions
    FROM (
        SELECT * REPLACE (
            {number("ai_final_category_confidence")} AS ai_final_category_confidence,
            {number("ai_final_subcategory_confidence")} AS ai_final_subcategory_confidence)
        FROM bom_lines)
    WHERE cmpnt_matl_num IS NOT NULL AND coalesce(ai_final_category, ai_final_subcategory) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cmpnt_matl_num
        ORDER BY ai_final_category_confidence DESC NULLS LAST, ai_final_subcategory_confidence DESC NULLS LAST,
            src_file, src_row) = 1)"""


def training_table(columns: str) -> str:
    return f"""
training_table AS (
    SELECT descriptive.*, final_category
    FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM (SELECT {columns} FROM bom_lines)) descriptive
    LEFT JOIN (
        SELECT DISTINCT nullif(cmpnt_cat_cd_desc, '') AS material_group, nullif(final_category, '') AS final_category
        FROM target_labels) ON cmpnt_cat_cd_desc IS NOT DISTINCT FROM material_group)"""


TRAINING_TABLE = training_table(f"matl_shrt_desc, {DETAIL_COLUMNS}")


def _timecode_to_ms(timecode: str) -> str:
    return f"""CASE WHEN regexp_full_match({timecode}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}')
        THEN {timecode}[1:2]::BIGINT * 3600000 + {timecode}[4:5]::BIGINT * 60000
            + {timecode}[7:8]::BIGINT * 1000 + {timecode}[10:12]::BIGINT END"""


CUES = f"""
subtitle_blocks AS (
    SELECT *, {_timecode_to_ms("start_time")} AS start_ms, {_timecode_to_ms("end_time")} AS end_ms
    FROM (
        SELECT *, {trim_whitespace("sides[1]")} AS start_time, {trim_whitespace("sides[2]")} AS end_time
        FROM (
            SELECT *, string_split(block_text, chr(10)) AS lines,
                string_split(string_split(block_text, chr(10))[2], ' --> ') AS sides
            FROM (
                SELECT doc_id, generate_subscripts(blocks, 1)::INT AS block_no, unnest(blocks) AS block_text
                FROM (
                    SELECT doc_id, string_split(nullif({trim_whitespace(normalize_file_text("srt"))}, ''), chr(10) || chr(10)) AS blocks
                    FROM subtitle_files))))),
cues AS (
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY block_no))::INT AS cue_no,
        start_time, end_time, start_ms, end_ms, {trim_whitespace("array_to_string(lines[3:], ' ')")} AS cue_text
    FROM subtitle_blocks WHERE len(lines) >= 3 AND len(sides) = 2)"""

ACTIVE_CUES = f"""{CUES},
active_cues AS (
    SELECT e.*, cue_no, cue_text
    FROM playback_events e LEFT JOIN cues c ON e.doc_id = c.doc_id AND position_ms BETWEEN start_ms AND end_ms
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY cue_no) = 1)"""

RECOGNISED_WORDS = """
recognised_words AS (
    SELECT doc_id, word_no, entry ->> 'Word' AS word,
        coalesce(entry ->> 'Offset', entry ->> 'OffsetInTicks')::BIGINT AS offset_ticks,
        offset_ticks + (entry ->> 'Duration')::BIGINT AS end_ticks
    FROM (
        SELECT doc_id, (generate_subscripts(entries, 1) - 1)::INT AS word_no, unnest(entries) AS entry
        FROM (
            SELECT doc_id,
                json_extract(CASE WHEN json_valid(result_json) THEN result_json END, '$.NBest[0].Words[*]') AS entries
            FROM recognitions)))"""

POLLS = """
polls AS (
    SELECT poll_id, doc_id, polled_at, body ->> 'id' AS job_id, body ->> 'status' AS status,
        CASE status WHEN 'Succeeded' THEN 'succeeded' WHEN 'Failed' THEN 'failed' ELSE 'running' END AS outcome,
        CASE WHEN status = 'Succeeded' THEN body ->> '$.outputs.result' END AS result_url,
        CASE WHEN status = 'Failed' THEN body ->> '$.properties.error.code' END AS error_code,
        CASE WHEN status = 'Failed' THEN body ->> '$.properties.error.message' END AS error_message
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(response_json) THEN response_json END AS body
        FROM synthesis_responses)
    WHERE (body ->> 'id') IS NOT NULL)"""
