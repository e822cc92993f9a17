"""Tests for the CLI commands, chained in the test Spark session as a scheduler would run them."""

import csv
import shlex
from pathlib import Path

import pytest

from moodmill import schemas
from moodmill.cli import build_parser, main
from moodmill.cli.options import search_from_args
from moodmill.jobs.archive import StatusArchive
from moodmill.jobs.capture import HEALTH_SEARCH, DailyCaptures
from moodmill.jobs.incremental import IncrementalCleaner
from moodmill.jobs.scoring import PredictionStore
from moodmill.jobs.stages import StagedRun
from moodmill.models.hashed import SentimentModel
from moodmill.operators.search import SearchConfig
from moodmill.plans import capture_sql, intake_sql
from moodmill.sources.csv_folders import read_csv
from moodmill.streaming.posts import CleaningStream
from tests import brute_force
from tests.helpers import assert_same_table, collect_sorted_column, post, run_sql


def run(command: str) -> None:
    main(shlex.split(command))


def write_csv(path: Path, rows) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)


def test_stage_commands_chain_via_output_directories(spark, odd_dir, tmp_path, capsys):
    out = tmp_path
    labelled_rows = brute_force.rows_of("raw_training", odd_dir)
    write_csv(out / "labelled.csv", [row.values() for row in labelled_rows])
    run(
        f"capture --statuses {odd_dir}/api_statuses.parquet --keyword good --out {out}/captured"
    )
    run(
        f"clean --captured {out}/captured/*.csv --require tweet --lenient-html --out {out}/clean"
    )
    run(
        f"prepare --labelled {out}/labelled.csv --multi-line --fraction 1 --out {out}/prepared"
    )
    run(
        f"train --prepared {out}/prepared --buckets 4096 --max-iterations 20 --out {out}/model"
    )
    run(f"evaluate --prepared {out}/prepared --model {out}/model")
    run(
        f"score --cleaned {out}/clean --model {out}/model --require tweet --out {out}/scored"
    )

    assert SentimentModel.load(f"{out}/model").train_rows == len(
        brute_force.train_rows(odd_dir)
    )
    assert "validation" in capsys.readouterr().out
    cleaned_df = read_csv(spark, f"{out}/clean", schemas.CLEAN_POSTS)
    scored_df = read_csv(spark, f"{out}/scored", schemas.PREDICTIONS)
    assert collect_sorted_column(scored_df, "id") == collect_sorted_column(
        cleaned_df.dropna(subset="cleaned_tweets"), "id"
    )
    assert None in collect_sorted_column(scored_df, "user_id")

    options = "--trusted --require tweet --lenient-html"
    run(f"clean --captured {out}/captured {options} --out {out}/quick")
    run(f"release --model {out}/model --prepared {out}/prepared --base {out}/releases")
    run(f"score-live --cleaned {out}/quick --releases {out}/releases --out {out}/live")
    assert read_csv(spark, f"{out}/live", schema=None).count() == scored_df.count()
    run(
        f"train-files --labelled {out}/labelled.csv --test-share 0.2 --base {out}/direct"
    )
    assert "unsampled" in capsys.readouterr().out and (out / "direct/model").exists()


def test_resume_skips_stage_only_if_settings_are_unchanged(spark, odd_dir, tmp_path):
    def run_stages(options: str) -> dict:
        run(f"run {input_args} --base {tmp_path} {options}")
        return StagedRun(spark, str(tmp_path)).completed()

    input_args = f"--statuses {odd_dir}/api_statuses.parquet --labelled {odd_dir}/raw_training.parquet"
    run_stages("--stages capture --page-size 2")
    resumed = run_stages("--stages capture clean --page-size 2 --resume")
    assert resumed["capture"][:2] == (1, 20) and resumed["clean"].attempt == 2
    reconfigured = run_stages("--stages capture --page-size 3 --resume")
    assert reconfigured["capture"][:2] == (3, 30) and "clean" not in reconfigured


def test_table_commands_persist_expected_rows(spark, odd_dir, tmp_path, model_folder):
    out = tmp_path
    statuses_arg = f"--statuses {odd_dir}/api_statuses.parquet"
    run(f"archive {statuses_arg} --base {out}/archive")
    run(f"backfill {statuses_arg} --out {out}/days")
    run(f"backfill {statuses_arg} --out {out}/days --day 2018-03-15")
    run(
        f"backfill {statuses_arg} --out {out}/day --since-date 2018-03-15 --until-date 2018-03-16"
    )
    assert [path.name for path in out.glob("day/capture_day*")] == [
        "capture_day=2018-03-15"
    ]
    run(f"clean-new --files {odd_dir}/capture_files.parquet --base {out}/clean")
    run(f"capture-pages --fetches {odd_dir}/search_pages.parquet --out {out}/pages")
    rescore_command = (
        f"rescore {statuses_arg} --model {model_folder} --base {out}/scores"
    )
    run(f"{rescore_command} --model-version 1")
    run(f"{rescore_command} --model-version 2 --since-date 2018-03-15")
    tables_by_sql = {
        capture_sql.UPSERT_STATUS_ARCHIVE: StatusArchive(
            spark, f"{out}/archive"
        ).read(),
        capture_sql.BACKFILL_DAILY_CAPTURES: DailyCaptures(spark, f"{out}/days").read(),
        intake_sql.CLEAN_NEW_FILES: IncrementalCleaner(spark, f"{out}/clean").read(),
        capture_sql.CAPTURE_FROM_PAGES: spark.read.parquet(f"{out}/pages/items"),
    }
    for sql, table in tables_by_sql.items():
        assert_same_table(table, run_sql(sql, odd_dir))
    versions = collect_sorted_column(
        PredictionStore(spark, f"{out}/scores").read(), "model_version"
    )
    days = [row["created_at"].day for row in brute_force.scorable_statuses(odd_dir)]
    assert versions == sorted(1 + (day >= 15) for day in days)


def test_streams_and_ingests_csv_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    for name in ("One", "Two"):
        # Synthetic input: a header, a valid record and a malformed record.
        rows = [post().keys(), post(tweet=f"{name}\nline").values(), ["too", "few"]]
        write_csv(landing_dir / f"{name}.csv", rows)
        run(f"stream-clean --csv --landing {landing_dir} --base {tmp_path}/stream")
    cleaned_df = CleaningStream(spark, f"{tmp_path}/stream").read()
    assert collect_sorted_column(cleaned_df, "cleaned_tweets") == [
        "one line",
        "two line",
    ]
    run(f"take-in capture_files --csv --source {landing_dir} --out {tmp_path}/intake")
    assert (
        collect_sorted_column(
            spark.read.parquet(f"{tmp_path}/intake/rejected"), "record"
        )
        == ["too,few"] * 2
    )


@pytest.mark.parametrize(
    ("command", "table", "output"),
    [
        ("stream-capture --searches {searches}", "api_statuses", "hits"),
        ("stream-keywords --searches {searches}", "api_statuses", "volume"),
        ("stream-score --model {model}", "raw_posts", "predictions"),
        ("stream-hourly --model {model}", "raw_posts", "totals"),
        ("stream-frequencies", "raw_training", "totals"),
        ("stream-learn", "raw_training", "models"),
    ],
)
def test_stream_commands_process_available_data(
    spark, odd_dir, tmp_path, model_folder, command, table, output
):
    command = command.format(
        searches=f"{odd_dir}/saved_searches.parquet", model=model_folder
    )
    run(f"{command} --landing {odd_dir}/{table}* --base {tmp_path}")
    assert not spark.read.parquet(
        f"{tmp_path}/{output}", recursiveFileLookup=True
    ).isEmpty()


def test_query_writes_its_result(spark, odd_dir, tmp_path):
    run(f"query validate_posts --data {odd_dir} --out {tmp_path}")
    result_df = spark.read.parquet(str(tmp_path))
    assert_same_table(result_df, run_sql(intake_sql.VALIDATE_POSTS, odd_dir))


def test_keyword_option_replaces_default_search():
    def parse_search(options: str) -> SearchConfig:
        argv = f"capture --statuses a --out b {options}".split()
        return search_from_args(build_parser().parse_args(argv))

    assert parse_search("") == HEALTH_SEARCH
    assert parse_search("--radius-km 5").lat == HEALTH_SEARCH.lat
    assert parse_search("--keyword flu --lang fr") == SearchConfig("flu", lang="fr")
