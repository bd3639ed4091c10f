"""Read and write leaflet sections as JSON objects keyed by title."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.functions.html_structure import parse_stored_sections
from packlens.functions.json_text import array_to_map, to_json
from packlens.functions.text import concat_text
from packlens.sources.documents import read_documents, write_documents


def write_sections(documents_df: DataFrame, folder: str) -> int:
    """Write one ``{title: markup}`` JSON file per document."""
    content_by_title = array_to_map(
        "sections", "title", lambda section: section["content"]
    )
    return write_documents(documents_df, folder, ".json", to_json(content_by_title))


def write_timed_sections(documents_df: DataFrame, folder: str) -> int:
    """Write one ``{title: {content, start_time, end_time}}`` JSON file per document."""

    def build_section_struct(section: Column) -> Column:
        return F.struct(
            *(
                section[name].alias(name)
                for name in ("content", "start_time", "end_time")
            )
        )

    return write_documents(
        documents_df,
        folder,
        ".json",
        to_json(array_to_map("sections", "title", build_section_struct)),
    )


def read_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Read timed or untimed section files as ``(doc_id, sections)`` rows. A malformed file raises an error."""
    parse_error = F.raise_error(
        concat_text("The section file of document ", F.col("doc_id"), " is damaged")
    )
    files_df = read_documents(spark, folder, ".json", "json")
    return files_df.select(
        "doc_id",
        F.coalesce(parse_stored_sections("json"), parse_error).alias("sections"),
    )
