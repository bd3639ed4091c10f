"""The ``packlens`` CLI: one subcommand per batch or streaming job, with options generated from its signature."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from packlens.jobs import (
    classification,
    deliveries,
    direct_mapping,
    keys,
    narration,
    products,
    remote,
    speech,
    training,
)
from packlens.plans.catalog import all_queries
from packlens.session import build_session
from packlens.sources.parquet_files import write_parquet
from packlens.streaming import lines as line_streams
from packlens.streaming import narration as narration_streams
from packlens.streaming.classification import classified_lines


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query over a directory of tables and write its result as Parquet."""
    return write_parquet(all_queries()[name](spark, data_dir), output)


JOBS = {
    "classify": classification.classify_lines,
    "extract-and-map": classification.extract_and_map,
    "prepare-features": classification.prepare_features,
    "score": classification.score_features,
    "merge-labels": classification.merge_labels,
    "classify-delivery": deliveries.classify_delivery,
    "revise-labels": deliveries.revise_labels,
    "labelled-lines": deliveries.labelled_lines,
    "direct-map": direct_mapping.direct_map,
    "store-labels": direct_mapping.store_component_labels,
    "update-labels": direct_mapping.update_component_labels,
    "validate-lines": keys.load_valid_lines,
    "key-files": keys.write_key_files,
    "register-keys": keys.register_new_keys,
    "publish-keys": keys.publish_keys,
    "pull": keys.pull_dataset,
    "training-extract": training.write_training_extract,
    "training-table": training.write_training_table,
    "frequent-terms": training.write_frequent_terms,
    "embed": training.embed_lines,
    "train": training.train_models,
    "number-products": products.write_numbered_products,
    "check-barcodes": products.write_barcode_report,
    "timeline": narration.build_timeline,
    "split-sections": narration.split_sections,
    "extract-cues": narration.extract_cues,
    "retime-sections": narration.retime_sections,
    "upsert-sections": narration.upsert_sections,
    "fetch-sections": narration.fetch_sections,
    "section-changes": narration.section_changes,
    "read-along": narration.write_read_along_pages,
    "locate-words": narration.locate_words,
    "ssml": speech.write_ssml,
    "speech-requests": speech.write_requests,
    "summarize-polls": speech.summarize_polls,
    "unpack": speech.unpack_downloads,
    "subtitles": speech.write_subtitles,
    "publish-library": speech.publish_library,
    "fetch-recording": speech.fetch_recording,
    "synthesize": remote.synthesize_audio,
    "transcribe": remote.transcribe_audio,
    "restructure": remote.restructure_text,
    "query": run_query,
}

STREAMS = {
    "stream-intake": line_streams.line_intake,
    "stream-classify": classified_lines,
    "stream-components": line_streams.new_components,
    "stream-coverage": line_streams.coverage_by_day,
    "stream-labels": line_streams.best_labels,
    "stream-scores": line_streams.scored_descriptions,
    "stream-cues": narration_streams.live_cues,
    "stream-polls": narration_streams.ended_jobs,
    "stream-sections": narration_streams.section_store,
}

# Help text for parameters shared by several jobs.
_PARAMETER_HELP = {
    "lines": "a Parquet file or folder of bill-of-materials lines",
    "mapping": "the dictionary: a CSV file, or a folder whose first CSV file counts",
    "abbreviations": "the abbreviations: a CSV file, or a folder whose first CSV file counts",
    "targets": "CSV files with the training labels of each material group",
    "models": "the folder in which the models are stored by name",
    "encoder": "the text encoder, if it is neither the built-in one nor stored with the models",
    "embeddings": "the folder that keeps the vectors of a costly encoder between runs",
    "verdicts": "the folder that remembers which files are sound, so that each is checked only once",
    "rescore": "also label again all components that depend on a model",
    "dry_run": "only report what would change",
    "rejects": "the folder for the table of what was rejected",
    "model_names": 'the models to use, such as {"category": "mine", "subcategories": {"CHM": "my_chemicals"}}',
    "text_rules": 'how to prepare descriptions, such as {"loose_ends": true, "whole_word_market": true}',
    "stop_words": 'the words to leave out, such as ["der", "die"]',
    "lemmas": 'the base form of each inflected word, such as {"tuben": "tube"}',
    "library": "the folder that holds the versions of the narration library",
    "registry": "the folder in which datasets are stored by name",
    "store": "the folder that keeps the state between runs",
    "html": "a folder of <doc_id>.html files, or a .parquet table of them",
    "subtitles": "a folder of <doc_id>.srt files, or a .parquet table of them",
    "leaflets": "a Parquet table of leaflets",
    "archives": "a Parquet table of speech result archives",
    "arrivals": "the folder in which Parquet files arrive",
    "limits": 'what the quota of the service allows, such as {"tasks": 4, "threads": 2}',
    "output": "the folder to write to",
}


def _structured_arg_parser(annotation: object) -> Callable[[str], object]:
    """Return a parser that loads a list, dict or dataclass from JSON, and anything else by ``module:object`` name."""

    def parse_value(text: str) -> object:
        if not text.startswith(("[", "{")):
            return pkgutil.resolve_name(text)
        return (
            annotation(**json.loads(text))
            if is_dataclass(annotation)
            else json.loads(text)
        )

    return parse_value


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` keyword arguments for a job parameter."""
    kwargs = {"help": _PARAMETER_HELP.get(parameter.name)}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = parameter.default
        if isinstance(parameter.default, str | int | float):
            kwargs["help"] = "default: %(default)s"
    annotation = parameter.annotation
    accepted_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    if bool in accepted_types:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    for scalar_type in (str, int, float):
        if scalar_type in accepted_types:
            return {**kwargs, "type": scalar_type}
    return {
        **kwargs,
        "type": _structured_arg_parser(annotation),
        "metavar": "JSON|MODULE:OBJECT",
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, generating subcommands, options and help text from ``JOBS`` and ``STREAMS``."""
    parser = argparse.ArgumentParser(
        "packlens", description="Classify components and align leaflets with narration."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print the first rows of the result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job_fn in {**JOBS, **STREAMS}.items():
        description = inspect.getdoc(job_fn).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _, *parameters = inspect.signature(job_fn).parameters.values()
        actions = {
            parameter.name: subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
            for parameter in parameters
        }
        if job_fn is run_query:
            actions["name"].choices, actions["name"].metavar = (
                list(all_queries()),
                "NAME",
            )
            actions["name"].help = "one of: %(choices)s"
        if name in STREAMS:
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, such as every '1 minute'",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code, which is 1 if the job had no output to write."""
    options = vars(build_parser().parse_args(argv))
    command, spark_conf, show_rows, interval = (
        options.pop(name, None) for name in ("command", "conf", "show", "every")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("packlens").setLevel(logging.INFO)
    spark = build_session(
        f"packlens {command}", dict(setting.split("=", 1) for setting in spark_conf)
    )
    if command in JOBS:
        result = JOBS[command](spark, **options)
    else:
        result = STREAMS[command](spark, **options).run(interval)
    if result is None:
        return 1
    if show_rows:
        result.show(show_rows)
    return 0
