"""Turns raw documents into packed training sequences: filter, deduplicate, tokenise and pack.

Each stage takes the session, what the stage before it kept, and the folder of tables. The classifiers learn from
that folder's labelled documents, so what an earlier stage removes does not change what a later one considers good.

In every stage an empty table gives an empty one, and a text is handled whole, however long it is. All stages but the
last pass further columns on unchanged, whatever their names.
"""

import argparse
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm import queries
from packlens.llm.corpus import read_documents
from packlens.llm.packing import assemble_sequences, pack_pieces
from packlens.llm.quality import QualityModel
from packlens.llm.repeated_spans import remove_repeated_spans
from packlens.llm.simhash import drop_near_duplicates
from packlens.llm.toxicity import ToxicityModel
from packlens.session import build_session
from packlens.sources import filesystem
from packlens.sources.parquet_files import write_parquet
from packlens.sources.scratch import scratch_folder
from packlens.sources.stages import StagedRun, compute_listing_checksum
from packlens.sources.tables import table_path

Model = TypeVar("Model", ToxicityModel, QualityModel)


def _tables_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    return compute_listing_checksum(
        spark, table_path(sf_dir, "documents"), table_path(sf_dir, "labels")
    )


def _model(
    kind: type[Model],
    train: Callable[[SparkSession, str], Model],
    spark: SparkSession,
    sf_dir: str,
    work: str | None,
) -> Model:
    """A newly trained model, or the one in ``work`` if that was trained on these very tables."""
    if work is None:
        return train(spark, sf_dir)

    def write(folder: str) -> None:
        filesystem.write_text(
            spark, filesystem.join(folder, "model.json"), train(spark, sf_dir).to_json()
        )
        filesystem.write_success_marker(spark, folder)

    folder = StagedRun(spark, work).stage(
        train.__name__, write, tables=_tables_fingerprint(spark, sf_dir)
    )
    return kind.from_json(
        filesystem.read_text(spark, filesystem.join(folder, "model.json"))
    )


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, work: str | None = None
) -> DataFrame:
    """Keep, unchanged, the rows that score below the toxicity threshold.

    A null text is scored as an empty one. Copies of a row all stay or all go.
    """
    model = _model(ToxicityModel, queries.toxicity_model, spark, sf_dir, work)
    return docs.filter(model.score(docs) < queries.TOXIC_FROM)


def drop_poor(
    spark: SparkSession, docs: DataFrame, sf_dir: str, work: str | None = None
) -> DataFrame:
    """Keep, unchanged, the rows that reach the quality threshold.

    A null text is scored as an empty one. Copies of a row all stay or all go.
    """
    return docs.filter(
        _model(QualityModel, queries.quality_model, spark, sf_dir, work).score()
        >= queries.GOOD_FROM
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of near duplicates. Null and blank texts are one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cut out of each text what repeats an earlier passage, and update ``n_chars``.

    Every row stays, even if nothing of its text does, and copies of a row are cut alike. A null text stays null.
    """
    cut = remove_repeated_spans(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(
        *(changed.get(name, F.col("others")[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document, with its id, token ids and place. Its other columns go.

    A null or empty text is a piece of the end token alone. Each copy of a row is packed, also one without an id.
    """
    return pack_pieces(queries.build_document_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents. Each one's result is stored, by default in the checkpoint folder.

    A run with the same ``work`` folder as an earlier one reuses the stages and models that it finished, as long as
    the tables' files and the thresholds are unchanged. So a run that has lost its driver goes on where it stopped.
    """
    staged = StagedRun(spark, work or scratch_folder(spark, "pipeline"))
    settings = {
        drop_toxic: queries.TOXIC_FROM,
        drop_poor: queries.GOOD_FROM,
        pack_sequences: queries.SEQUENCE_LENGTH,
    }

    def write(stage: Callable[..., DataFrame], docs: DataFrame, folder: str) -> None:
        options = {"work": work} if stage in (drop_toxic, drop_poor) else {}
        write_parquet(stage(spark, docs, sf_dir, **options), folder)

    docs, source = read_documents(spark, sf_dir), work and _tables_fingerprint(
        spark, sf_dir
    )
    for name, stage in STAGES:
        source = staged.stage(
            name,
            partial(write, stage, docs),
            source=source,
            setting=settings.get(stage),
        )
        docs = spark.read.parquet(source)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write one row per sequence to")
    parser.add_argument(
        "--work",
        help="a folder that keeps finished stages and models, so that a rerun can go on",
    )
    options = parser.parse_args()
    write_parquet(
        assemble_sequences(
            run(build_session("corpus pipeline"), options.tables, options.work)
        ),
        options.output,
    )


if __name__ == "__main__":
    main()
