"""Extracts leaflet sections, tags them and merges them across revisions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.arrays import bind_once
from packlens.functions.html_structure import sections
from packlens.functions.text import collapse_spaces
from packlens.operators.rows import last_per_key, unnest
from packlens.operators.skew import rank_within

# Maps each tag to its keywords, in priority order.
SECTION_KEYWORDS = {
    "Side Effects": ("side effect", "reaction"),
    "Warnings": ("warning", "caution"),
    "Risks": ("risk",),
    "Usage Instructions": ("how to use", "dosage", "dose"),
    "Product Information": ("product information", "contains"),
}

SECTION_KEY = ("leaflet_code", "title")
REVISION_ORDER = ("revision", "doc_id")


def list_sections(
    leaflets: DataFrame, keep: Sequence[str] = ("doc_id",), with_content: bool = True
) -> DataFrame:
    """Return one row per titled section, with the ``keep`` columns followed by the section fields."""
    return unnest(leaflets, keep, sections("html", with_content=with_content))


def tag_by_keyword(
    sections_df: DataFrame, keywords: Mapping[str, Sequence[str]] = SECTION_KEYWORDS
) -> DataFrame:
    """Add the first ``tag`` with a keyword in the title, falling back to the text. ``matched_in`` records which."""

    def find_first_tag(column: str, location: str) -> Column:
        def match_keywords(text: Column) -> Column:
            matches = (
                F.when(
                    text.contains(keyword.lower()),
                    F.struct(
                        F.lit(tag).alias("tag"), F.lit(location).alias("matched_in")
                    ),
                )
                for tag, tag_keywords in keywords.items()
                for keyword in tag_keywords
            )
            return F.coalesce(*matches)

        return bind_once(collapse_spaces(F.lower(column)), match_keywords)

    tagged = sections_df.withColumn(
        "_hit",
        F.coalesce(
            find_first_tag("title", "title"), find_first_tag("section_text", "text")
        ),
    )
    return tagged.select(*sections_df.columns, "_hit.*")


def newest_sections(leaflets: DataFrame) -> DataFrame:
    """Return the latest text for each leaflet and title, with the number of ``versions`` that have that title."""
    sections_df = list_sections(
        leaflets, ("leaflet_code", *REVISION_ORDER), with_content=False
    )
    return merge_latest_sections(sections_df.withColumn("versions", F.lit(1)))


def merge_latest_sections(candidates: DataFrame) -> DataFrame:
    """Merge multiple results of ``newest_sections``. Supports streaming input."""
    columns = [*REVISION_ORDER, "section_text"]
    return last_per_key(
        candidates, SECTION_KEY, REVISION_ORDER, columns, versions=F.sum("versions")
    )


def merge_sections(stored: DataFrame | None, leaflets: DataFrame) -> DataFrame:
    """Upsert the sections of leaflet revisions into a previous result of this function.

    Each title keeps the position of its first occurrence and takes the content of its latest revision. Every row
    tracks both, so the merge is idempotent and revisions can be applied in any order.
    """
    first_seen = F.struct(*REVISION_ORDER, "section_no")
    candidates = list_sections(leaflets, ("leaflet_code", *REVISION_ORDER)).withColumn(
        "first_seen", first_seen
    )
    if stored is not None:
        candidates = candidates.unionByName(stored)
    value_cols = [*REVISION_ORDER, "section_text", "content"]
    merged = last_per_key(
        candidates,
        SECTION_KEY,
        REVISION_ORDER,
        value_cols,
        first_seen=F.min("first_seen"),
    )
    ranked = rank_within(merged, "leaflet_code", ["first_seen"], "section_no")
    return ranked.withColumn("section_no", F.col("section_no").cast("int"))


def changed_sections(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current sections that are new (``added``) or whose text has changed (``replaced``)."""
    previous_text = previous.select(
        *SECTION_KEY, F.col("section_text").alias("earlier_text")
    )
    changed = current.join(previous_text, list(SECTION_KEY), "left").filter(
        "earlier_text IS DISTINCT FROM section_text"
    )
    change_type = (
        F.when(F.isnull("earlier_text"), "added").otherwise("replaced").alias("change")
    )
    return changed.select(
        *SECTION_KEY,
        "section_no",
        "doc_id",
        change_type,
        "earlier_text",
        "section_text"
    )
