"""Tests for CSV I/O, search responses and persisted state. All corrupt inputs are synthetic."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, xxhash64

from moodmill import limits, schemas
from moodmill.sources import landed_files, scratch, storage
from moodmill.sources.csv_folders import read_csv, write_counted_csv, write_csv
from moodmill.sources.csv_records import (
    parse_capture_records,
    parse_valid_capture_records,
    parse_training_records,
)
from moodmill.sources.landed_files import read_file_lines, read_whole_files
from moodmill.sources.merge_table import MergeTable
from moodmill.sources.search_pages import parse_fetches
from moodmill.sources.tables import read_parquet
from moodmill.sources.versions import VersionStore
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    assert_same_table,
    collect_sorted_column,
    count_jobs,
    make_df,
    physical_plan,
    collect_tuples,
)
from tests.odd_tables import FRAGMENTS

PAIRS_SCHEMA = "left string, right string"
COUNTS_SCHEMA = schemas.record(key=schemas.INT, count=schemas.LONG)


def make_counts_table(spark, table_dir) -> MergeTable:
    def sum_counts(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    return MergeTable(spark, str(table_dir), COUNTS_SCHEMA, sum_counts)


def test_csv_round_trips_text_with_spark_and_python_readers(spark, tmp_path):
    texts = [
        None,
        "",
        "x" * 100_000,
        *(a + b for a in FRAGMENTS for b in FRAGMENTS[-25:]),
    ]
    texts += FRAGMENTS
    df = make_df(spark, PAIRS_SCHEMA, zip(texts, texts)).repartition(3)
    write_csv(df, str(tmp_path))
    result_df = read_csv(spark, f"{tmp_path}/*.csv", df.schema, keep_empty=True)
    assert_rows(result_df, PAIRS_SCHEMA, zip(texts, texts))

    parsed_texts = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_texts += [record["right"] for record in csv.DictReader(file)]
    assert sorted(parsed_texts) == sorted(text or "" for text in texts)


def test_write_csv_overwrites_directory(spark, tmp_path):
    df = make_df(spark, PAIRS_SCHEMA, [("a", "b")] * 9)
    write_csv(df.repartition(3), str(tmp_path))
    write_csv(df.limit(0), str(tmp_path))
    assert read_csv(spark, str(tmp_path), df.schema).isEmpty()


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "posts.csv").write_text(
        "id,created_at,tweet\n9000000001,2018-03-14 12:00:00,hi\n"
    )
    inferred = read_csv(spark, str(tmp_path), schema=None).dtypes
    assert inferred == [
        ("id", "bigint"),
        ("created_at", "timestamp"),
        ("tweet", "string"),
    ]


def test_malformed_record_does_not_affect_other_records(spark):
    expected = [
        ('1,t,"two\r\nlines, ""quoted""",s,u,n,sn,back\\', "ok"),
        ("2,too,few", "field_count"),
        ('3,t,a 5" nail,s,u,n,sn,l', "bad_quote"),
        ("4,t," + '"' + 'long "" ' * 100_000 + '"' + ",s,u,n,sn,", "ok"),
        ('5,t,"cut\noff', "bad_quote"),
    ]
    content = "\r\n".join([",".join(schemas.RAW_POSTS.names), "", *dict(expected)])
    parsed_df = parse_capture_records(make_df(spark, "content string", [(content,)]))
    assert collect_tuples(parsed_df.select("record", "verdict")) == expected
    assert parsed_df.first()["tweet"] == 'two\r\nlines, "quoted"'


def test_parses_valid_records_from_python_csv_writer(spark):
    rng = random.Random(4)

    def generate_field() -> str | None:
        return "".join(rng.choices(FRAGMENTS[-28:], k=rng.randrange(5))) or None

    posts = [tuple(generate_field() for _ in schemas.RAW_POSTS) for _ in range(20_000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([schemas.RAW_POSTS.names, *posts[::2]])
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
        posts[1::2]
    )
    parsed_df = parse_valid_capture_records(
        make_df(spark, "content string", [(buffer.getvalue(),)])
    )
    assert_same_table(parsed_df, make_arrow_table(schemas.RAW_POSTS, posts))


def test_unicode_noncharacter_is_not_a_line_terminator(spark):
    fields = {
        "ab\uffffcd": "ab\uffffcd",
        '"""a,\uffff"""': '"a,\uffff"',
        "\uffff": "\uffff",
    }
    content = "".join(f'1,"",{field},s,,n,sn,l\n' for field in fields)
    posts_df = parse_valid_capture_records(
        make_df(spark, "content string", [(content,)])
    )
    assert collect_tuples(posts_df) == [
        ("1", None, t, "s", None, "n", "sn", "l") for t in fields.values()
    ]
    lines_df = make_df(
        spark, "line string", [(f"4,1,t,q,u,{field}",) for field in fields]
    )
    assert [
        row[-1] for row in collect_tuples(parse_training_records(lines_df))
    ] == list(fields.values())


def test_read_whole_files_rejects_oversized_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landed_files, "MAX_WHOLE_FILE_BYTES", 3)
    (tmp_path / "a.csv").write_text("1234")
    files_df = read_whole_files(spark.read, str(tmp_path))
    exc_info, job_count = count_jobs(
        spark, lambda: pytest.raises(Exception, files_df.collect)
    )
    assert exc_info.match("too large") and job_count == 0


def test_counted_write_adds_no_job_and_does_not_break_mllib(spark, tmp_path):
    df = spark.newSession().range(5, numPartitions=2)
    assert count_jobs(spark, lambda: write_counted_csv(df, str(tmp_path))) == (5, 1)
    train_df = df.select(df.id % 2, array_to_vector(array("id"))).toDF(
        "label", "features"
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 5
    )


def test_parse_fetches_assigns_failure_reasons(spark):
    expected = [
        (None, None, "no_answer"),
        (429, '{"statuses": []}', "http_error"),
        (200, None, "unreadable_body"),
        (200, "<html>", "unreadable_body"),
        (200, '{"statuses": [], "more": {', "unreadable_body"),
        (200, '{"statuses": []} x', "unreadable_body"),
        (200, '{"statuses":[{"id":1}]},"x":1', "unreadable_body"),
        (200, '{"errors":[]},"page":{"statuses":[{"id":2}]}', "unreadable_body"),
        (200, '{"statuses": []},{"statuses": []}', "unreadable_body"),
        (200, '{"statuses": []}],"x":[1', "unreadable_body"),
        (200, '{"errors": []}', "no_statuses"),
        (200, '{"statuses": null}', "no_statuses"),
        (200, '{"statuses": []}', None),
        (200, '{"statuses": [{"id": 1, "user": 5}]}', None),
    ]
    fetches_df = make_df(spark, "http_status int, body string", expected)
    assert collect_tuples(parse_fetches(fetches_df).drop("statuses")) == expected


def test_landed_files_match_declared_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"1\r\n2\n")
    (tmp_path / "b.csv").write_bytes(b"3")
    files_df = read_whole_files(spark.read, str(tmp_path))
    lines_df = read_file_lines(spark.read, str(tmp_path))
    assert files_df.schema.simpleString() == schemas.CAPTURE_FILES.simpleString()
    assert lines_df.schema.simpleString() == schemas.TRAINING_LINES.simpleString()
    assert collect_sorted_column(files_df, "content") == ["1\r\n2\n", "3"]
    assert collect_sorted_column(lines_df, "line") == ["1", "2", "3"]
    assert (
        len(set(collect_sorted_column(files_df, "file_id"))) == 2
        and len(set(collect_sorted_column(lines_df, "line_id"))) == 3
    )


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (64, False)])
def test_repartitions_only_input_with_too_few_splits(spark, tmp_path, files, shuffled):
    df = spark.range(400_000, numPartitions=files).select(xxhash64("id").alias("id"))
    df.write.mode("overwrite").parquet(str(tmp_path))
    result_df = read_parquet(spark, str(tmp_path), df.schema, spread=True)
    has_enough_cores = spark.sparkContext.defaultParallelism >= 3
    assert ("Exchange" in physical_plan(result_df)) == (shuffled and has_enough_cores)


def test_merge_table_includes_each_batch_once_and_skips_superseded_dirs(
    spark, tmp_path
):
    table = make_counts_table(spark, tmp_path)
    assert table.read().isEmpty()
    for batch_id in range(1, 8):
        table.merge(make_df(spark, COUNTS_SCHEMA, [(0, 1), (batch_id, 1)]))
        assert dict(collect_tuples(table.read())) == {0: batch_id} | dict.fromkeys(
            range(1, batch_id + 1), 1
        )
    active = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded = {Path(directory).name for directory in table.superseded()}
    assert (
        len(active) == 3 and len(active | superseded) == 7 and not active & superseded
    )


def test_repeated_merges_bound_directory_count_without_listing(
    spark, tmp_path, configure, monkeypatch
):
    configure(limits.GRACE_VERSIONS.key, 2)
    batch_df = make_df(spark, COUNTS_SCHEMA, [(0, 1)])
    make_counts_table(spark, tmp_path).merge(batch_df)
    table = make_counts_table(spark, tmp_path)
    calls = []
    locate = storage.locate
    monkeypatch.setattr(storage, "child_names", None)
    monkeypatch.setattr(
        storage, "locate", lambda *args: calls.append(args) or locate(*args)
    )
    for merge_count in range(2, 21):
        snapshot_df = table.read()
        calls.clear()
        table.merge(batch_df)
        assert len(calls) <= 12 and len(list(tmp_path.glob("v*"))) <= 7
        assert collect_tuples(snapshot_df) == [(0, merge_count - 1)]
    assert (tmp_path / "v00000001").exists(), "a writer removes only its own folders"


@pytest.mark.parametrize("pointer", ["[1]", "[", "[9]"])
def test_finds_latest_version_with_stale_or_corrupt_pointer(spark, tmp_path, pointer):
    store = VersionStore(spark, str(tmp_path))
    for version in (1, 2, 3):
        store.commit(version)
    storage.overwrite_text(spark, f"{tmp_path}/_LATEST", pointer)
    assert store.latest() == 3


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, fail_once):
    batch_df = make_df(spark, COUNTS_SCHEMA, [(0, 1)])
    fail_once(VersionStore, "commit", call=2)
    make_counts_table(spark, tmp_path).merge(batch_df)
    with pytest.raises(InterruptedError):
        make_counts_table(spark, tmp_path).merge(batch_df)
    table = make_counts_table(spark, tmp_path)
    assert collect_tuples(table.read()) == [(0, 1)]
    table.merge(batch_df)
    assert collect_tuples(table.read()) == [(0, 2)]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(shared_dir.iterdir())
    with scratch.stored_briefly(spark.range(3)) as temp_df:
        assert (
            all(str(shared_dir) in file for file in temp_df.inputFiles())
            and temp_df.count() == 3
        )
    assert set(shared_dir.glob("moodmill-*")) <= existing_paths
    assert scratch.checkpoint_rows(spark.range(3)).count() == 3
    assert str(shared_dir) in spark.sparkContext.getCheckpointDir()


def test_delete_on_exit_applies_to_checkpoint_but_not_parent_dirs(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(shared_dir.glob("*/rdd-*"))
    scratch.checkpoint_rows(spark.range(0))
    [rdd_dir] = set(shared_dir.glob("*/rdd-*")) - existing_paths
    locations = (
        storage.locate(spark, f"file:{directory}")
        for directory in (rdd_dir, rdd_dir.parent, shared_dir)
    )
    assert [fs.cancelDeleteOnExit(path) for fs, path in locations] == [
        True,
        False,
        False,
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
