"""Input table schemas and the column groups shared across jobs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Level:
    """A level of the classification hierarchy and its column names."""

    name: str

    @property
    def label(self) -> str:
        return f"ai_final_{self.name}"

    @property
    def confidence(self) -> str:
        return f"ai_final_{self.name}_confidence"

    @property
    def reason(self) -> str:
        return f"ai_matching_reason_final_{self.name}"

    @property
    def columns(self) -> tuple[str, str, str]:
        return self.label, self.confidence, self.reason

    @property
    def needs_model(self) -> str:
        return f"needs_{self.name}_model"

    @property
    def sheet_label(self) -> str:
        return f"mapped_file_{self.name}"

    @property
    def dictionary_label(self) -> str:
        return f"dictionary_{self.name}"


CATEGORY = Level("category")
SUBCATEGORY = Level("subcategory")
LEVELS = (CATEGORY, SUBCATEGORY)

LINE_ORDER = ("src_file", "src_row")
LINE_KEY = "logl_key_comb_col_val"
MATERIAL = "matl_num"
COMPONENT = "cmpnt_matl_num"
DESCRIPTION = "cmpnt_matl_desc"
TYPE_CODE = "cmpnt_matl_type_cd"
MATERIAL_GROUP = "cmpnt_cat_cd_desc"
UNIT_CODE = "cmpnt_uom_cd"

COMPONENT_DETAILS = (DESCRIPTION, TYPE_CODE, MATERIAL_GROUP, UNIT_CODE)
COMPONENT_COLUMNS = (COMPONENT, *COMPONENT_DETAILS)
LABEL_COLUMNS = (*CATEGORY.columns, *SUBCATEGORY.columns)
FLAG_COLUMNS = (CATEGORY.needs_model, SUBCATEGORY.needs_model, "needs_model")
BUSINESS_KEY = ("src_sys_cd", MATERIAL, "plnt_cd", COMPONENT)
# A BOM line file is invalid if any of these columns is missing.
REQUIRED_LINE_COLUMNS = (LINE_KEY, *COMPONENT_COLUMNS)
TRAINING_COLUMNS = ("matl_shrt_desc", *COMPONENT_DETAILS)

CLEAN_DESCRIPTION = "cmpnt_matl_desc_clean"
DESCRIPTION_LENGTH = "cmpnt_matl_desc_len"
UNIT_GROUP = "unit_group"
TYPE_CATEGORY = "cmpnt_matl_type_category"
FEATURE_COLUMNS = (CLEAN_DESCRIPTION, DESCRIPTION_LENGTH, UNIT_GROUP, TYPE_CATEGORY)

# Full column name -> the truncated name used by some source systems.
COLUMN_ALIASES = {SUBCATEGORY.reason: "ai_matching_reason_final_subcateg"}

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


BOM_LINES = _build_schema(
    src_file=_STRING,
    src_row=_LONG,
    logl_key_comb_col_val=_STRING,
    src_sys_cd=_STRING,
    matl_num=_STRING,
    plnt_cd=_STRING,
    matl_shrt_desc=_STRING,
    cmpnt_matl_num=_STRING,
    cmpnt_matl_title=_STRING,
    cmpnt_matl_desc=_STRING,
    cmpnt_matl_type_cd=_STRING,
    cmpnt_cat_cd_desc=_STRING,
    cmpnt_uom_cd=_STRING,
    created_dttm=_TIME,
    extracted_ns=_LONG,
    ai_final_category=_STRING,
    ai_final_category_confidence=_DOUBLE,
    ai_matching_reason_final_category=_STRING,
    ai_final_subcategory=_STRING,
    ai_final_subcategory_confidence=_DOUBLE,
    ai_matching_reason_final_subcategory=_STRING,
)
LINE_KEYS = select_fields(BOM_LINES, *LINE_ORDER, LINE_KEY, *COMPONENT_COLUMNS)
PREDICTIONS = select_fields(BOM_LINES, *LINE_ORDER, COMPONENT, *LABEL_COLUMNS)
LABELLED_LINES = select_fields(
    BOM_LINES, LINE_KEY, *COMPONENT_COLUMNS, *LABEL_COLUMNS
).add("file_name", _STRING)
KEY_FILE = select_fields(
    BOM_LINES, "src_file", *BUSINESS_KEY, *COMPONENT_DETAILS, "created_dttm"
).add("file_name", _STRING)

DIRECT_MAPPINGS = _build_schema(
    map_row=_LONG,
    direct_mapping=_STRING,
    component_title=_STRING,
    component_description=_STRING,
    mapped_file_category=_STRING,
    mapped_file_subcategory=_STRING,
    added_at=_TIME,
)
ABBREVIATIONS = _build_schema(
    map_row=_LONG, abbreviation_list=_STRING, abbreviation_expension=_STRING
)
TARGET_LABELS = _build_schema(
    cmpnt_cat_cd_desc=_STRING, final_category=_STRING, final_subcategory=_STRING
)
PRODUCT_SUMMARY = _build_schema(
    product_id=_LONG,
    source_system=_STRING,
    matl_num=_STRING,
    new_match_matl_num=_STRING,
    erp_part_num=_STRING,
)
PAGE_SCANS = _build_schema(
    file_name=_STRING,
    page_num=_INT,
    qr_gtin=_STRING,
    ean_gtin=_STRING,
    qr_url=_STRING,
    qr_width_mm=_DOUBLE,
    qr_height_mm=_DOUBLE,
)
LEAFLETS = _build_schema(
    doc_id=_LONG,
    leaflet_code=_STRING,
    revision=_INT,
    lang=_STRING,
    voice=_STRING,
    received_at=_TIME,
    html=_STRING,
    plain_text=_STRING,
)
SUBTITLE_FILES = _build_schema(doc_id=_LONG, srt=_STRING)
RECOGNITIONS = _build_schema(doc_id=_LONG, result_json=_STRING)
SYNTHESIS_RESPONSES = _build_schema(
    poll_id=_LONG, doc_id=_LONG, polled_at=_TIME, response_json=_STRING
)
SYNTHESIS_ARCHIVES = _build_schema(job_id=_STRING, doc_id=_LONG, zip_bytes=BinaryType())
PLAYBACK_EVENTS = _build_schema(
    event_id=_LONG,
    session_id=_LONG,
    doc_id=_LONG,
    event_time=_TIME,
    event_kind=_STRING,
    position_ms=_LONG,
    span_start=_INT,
    span_end=_INT,
)

TABLES = {
    "bom_lines": BOM_LINES,
    "direct_mappings": DIRECT_MAPPINGS,
    "abbreviations": ABBREVIATIONS,
    "target_labels": TARGET_LABELS,
    "product_summary": PRODUCT_SUMMARY,
    "page_scans": PAGE_SCANS,
    "leaflets": LEAFLETS,
    "subtitle_files": SUBTITLE_FILES,
    "recognitions": RECOGNITIONS,
    "synthesis_responses": SYNTHESIS_RESPONSES,
    "synthesis_archives": SYNTHESIS_ARCHIVES,
    "playback_events": PLAYBACK_EVENTS,
}
