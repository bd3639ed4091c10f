"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from packlens.cli import JOBS, STREAMS, build_parser, main
from packlens.models.encoders import COMPACT_ENCODER
from packlens.models.scoring import ModelNames
from packlens.operators.features import TextRules
from packlens.plans.descriptions import GROUP_UNITS_SQL
from packlens.sources.tables import table_path
from tests.support import assert_matches_sql


@pytest.mark.parametrize("command", [*JOBS, *STREAMS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: packlens {command}" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    def parse(command_line):
        return build_parser().parse_args(command_line.split())

    encoder = "packlens.models.encoders:COMPACT_ENCODER"
    score_args = parse(
        f"score --features a --models b --output c --threshold 0.7 --encoder {encoder}"
    )
    assert (score_args.models, score_args.threshold, score_args.encoder) == (
        "b",
        0.7,
        COMPACT_ENCODER,
    )
    assert parse("pull --registry a --name b --output c --version 2").version == 2
    assert (
        parse(
            "training-table --extract a --targets b --output c --no-multiline"
        ).multiline
        is False
    )
    assert (
        parse("restructure --leaflets a --output b --complete builtins:ascii").complete
        is ascii
    )
    model_args = parse(
        'score --features a --models b --output c --model-names {"category":"x","subcategories":{}}'
    )
    assert model_args.model_names == ModelNames("x", {})
    rule_args = parse(
        'prepare-features --components a --abbreviations b --output c --text-rules {"loose_ends":true}'
    )
    assert rule_args.text_rules == TextRules(loose_ends=True)
    term_args = parse(
        'frequent-terms --training a --output b --stop-words ["der"] --lemmas {"tuben":"tube"}'
    )
    assert (term_args.stop_words, term_args.lemmas) == (["der"], {"tuben": "tube"})


def test_query_command_writes_parquet(spark, odd_dir, tmp_path):
    output = str(tmp_path / "units")
    assert (
        main(
            [
                "query",
                "--name",
                "group_units",
                "--data-dir",
                odd_dir,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), odd_dir, GROUP_UNITS_SQL)


@pytest.mark.usefixtures("spark")
def test_stream_processes_available_data_and_exits(odd_dir, tmp_path, capsys):
    polls = table_path(odd_dir, "synthesis_responses")
    assert (
        main(
            [
                "--show",
                "2",
                "stream-polls",
                "--arrivals",
                polls,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "table").num_rows > 0
    assert "ended_at" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_exit_code_is_nonzero_when_no_output_is_written(tmp_path):
    (tmp_path / "broken.parquet").write_text("made up for the test")
    assert (
        main(
            [
                "merge-labels",
                "--predictions",
                str(tmp_path),
                "--keys",
                "unused",
                "--output",
                "unused",
            ]
        )
        == 1
    )
