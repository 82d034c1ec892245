"""Tests for ZIP archives, landing files and collectors. Edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
import random
import zipfile
from datetime import date
from types import SimpleNamespace

import pyarrow.csv as arrow_csv
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    BASE_TIMESTAMP,
    make_landing_df,
    make_landing_row,
    table,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from tillcast.operators import extracts
from tillcast.plans.collect import collect
from tillcast.plans.onboarding import onboard
from tillcast.queries.dataset import Dataset
from tillcast.queries.statements import statement
from tillcast.session import changed_settings
from tillcast.sources import archives, schemas
from tillcast.sources.archives import BLOCK_BYTES, read_zipped_csv
from tillcast.sources.downloads import Downloads
from tillcast.sources.landing import Landing, read_csv

RETAIL_HEADER = "REF_DATE,GEO,Industry (NAICS),UOM,VALUE,STATUS,SEGMENT_ID\n"


def write_archive(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("utf-8-sig"))


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1])
def test_reads_first_data_member_of_each_archive(spark, tmp_path, block_bytes):
    non_data_members = {
        "t_MetaData.csv": "GEO\nmetadata\n",
        "notes.txt": "GEO\nnotes\n",
    }
    data_members = {"t.csv": 'GEO,V\n"Québec,\n""QC""",\n', "u.csv": "GEO,V\nlater,1\n"}
    write_archive(tmp_path / "one é.zip", {**non_data_members, **data_members})
    write_archive(tmp_path / "two.zip", {"t.csv": "V,EXTRA,GEO\r\n007,x,NA\r\n"})
    write_archive(tmp_path / "three.zip", {"t.csv": "GEO,V\n"})
    result_df = read_zipped_csv(
        spark, f"{tmp_path}/*.zip", {"geo": "^GEO$", "value": "^V$"}, block_bytes
    )
    assert collect_sorted_tuples(result_df, "geo", "value") == [
        ("NA", "007"),
        ('Québec,\n"QC"', None),
    ]


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "note"), *rows])
    return buffer.getvalue()


def make_random_note_rows(count, alphabet):
    rng = random.Random(count)
    return [(f"{i:06d}", "".join(rng.choices(alphabet, k=40))) for i in range(count)]


class UnseekableStream(io.FileIO):
    """Stream that forces a ZIP writer to put each member's size and checksum after its data."""

    def seek(self, *_):
        raise OSError


@pytest.mark.parametrize(
    ("sink", "method", "long_sizes"),
    [
        (UnseekableStream, zipfile.ZIP_DEFLATED, True),
        (UnseekableStream, zipfile.ZIP_DEFLATED, False),
        (io.FileIO, 0, True),
    ],
)
def test_reads_multi_split_archive_from_hadoop_filesystem(
    spark, tmp_path, sink, method, long_sizes
):
    rows = [*make_random_note_rows(20_000, 'abé,"\n'), ("long", "x\n" * 400_000)]
    with sink(tmp_path / "large.zip", "w") as file, zipfile.ZipFile(
        file, "w", method
    ) as archive:
        for name in ("t_MetaData.csv", "t.csv"):
            with archive.open(name, "w", force_zip64=long_sizes) as member:
                member.write(to_csv_text(rows).encode())
    mount = f"store{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./in", tmp_path.as_uri()
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        result_df = read_zipped_csv(
            spark,
            f"viewfs://{mount}/in/*.zip",
            {"id": "id", "note": "note"},
            block_bytes=100_000,
        )
        assert sorted(map(tuple, result_df.drop("path").collect())) == rows


def test_archive_blocks_are_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    def read_csv_and_record_task(*args, **kwargs):
        (tmp_path / f"task-{TaskContext.get().partitionId()}").touch()
        return arrow_csv.read_csv(*args, **kwargs)

    option_classes = {
        name: getattr(arrow_csv, name)
        for name in ("ReadOptions", "ParseOptions", "ConvertOptions")
    }
    monkeypatch.setattr(
        archives,
        "arrow_csv",
        SimpleNamespace(read_csv=read_csv_and_record_task, **option_classes),
    )
    rows = make_random_note_rows(40_000, 'abé,"\n')
    write_archive(tmp_path / "large.zip", {"t.csv": to_csv_text(rows)})
    size_configs = "advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"
    with changed_settings(
        spark, {f"spark.sql.adaptive.{name}": "20k" for name in size_configs}
    ):
        result_df = read_zipped_csv(
            spark,
            f"{tmp_path}/*.zip",
            {"id": "id", "note": "note"},
            block_bytes=100_000,
        )
        assert sorted(map(tuple, result_df.drop("path").collect())) == rows
    assert len(list(tmp_path.glob("task-*"))) > 3


@pytest.mark.parametrize(
    "damage", [lambda data: data[:60], lambda data: data[:14] + b"0000" + data[18:]]
)
def test_corrupt_archive_raises(spark, tmp_path, damage):
    # The archive is deliberately truncated or given an invalid checksum.
    path = tmp_path / "damaged.zip"
    write_archive(path, {"t.csv": to_csv_text(make_random_note_rows(50, "abc"))})
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException, match="is damaged"):
        read_zipped_csv(spark, str(path), {"id": "id"}).collect()


@pytest.mark.parametrize("letters", ['ab,"', 'ab,"\n'], ids=["plain", "line_breaks"])
def test_large_landing_file_is_split_across_partitions(spark, tmp_path, letters):
    rows = make_random_note_rows(5000, letters)
    (tmp_path / "large one.csv").write_bytes(to_csv_text(rows[:-1]).encode())
    (tmp_path / "small.csv").write_bytes(to_csv_text(rows[-1:]).encode())
    size_configs = (
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
        "adaptive.coalescePartitions.minPartitionSize",
    )
    with changed_settings(spark, {f"spark.sql.{name}": "20k" for name in size_configs}):
        df = read_csv(
            spark, f"{tmp_path}/*.csv", {"id": "string", "note": "string"}, large=20_000
        )
        actual = df.select("id", "note", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == rows
    assert len({row[2] for row in actual}) > 5


def test_onboards_downloads_without_segment_column(spark, tmp_path, warehouse):
    header = RETAIL_HEADER.replace(",SEGMENT_ID", "")
    for segment in (7, 8):
        (tmp_path / f"segment_id={segment}").mkdir()
    monthly_lines = [
        f"{2020 + n // 12}-{n % 12 + 1:02d},Ontario,Food [445],$,{n},A"
        for n in range(14)
    ]
    write_archive(
        tmp_path / "segment_id=7/20100056.zip",
        {"data.csv": header + "\n".join(monthly_lines)},
    )
    write_archive(
        tmp_path / "segment_id=8/20100057.zip",
        {"data.csv": "REF_DATE,GEO,VALUE,STATUS\nlater,Yukon,,"},
    )
    trends_csv = ",".join(list(schemas.TREND_EXTRACT)[1:]) + "\n2020-01-01,50" + "," * 9
    (tmp_path / "segment_id=8/search_interest.csv").write_text(trends_csv)
    first_month = date(2020, 1, 1)
    last_month = date(2021, 2, 1)
    for _ in range(2):
        report_df = onboard(
            Downloads(spark, str(tmp_path), optional=True), warehouse.landing, warehouse
        )
        assert sorted(report_df.collect()) == [
            (7, "bronze_retail", 14, 14, 91, first_month, last_month),
            (7, "gold_features", 2, 2, 25, date(2021, 1, 1), last_month),
            (7, "silver_retail", 14, 14, 91, first_month, last_month),
            (8, "bronze_retail", 1, 0, None, None, None),
            (8, "bronze_signals", 1, 1, 50, first_month, first_month),
            (8, "silver_signals", 6, 6, 300, first_month, first_month),
        ]


def test_retail_archive_without_category_column_raises(spark, tmp_path, warehouse):
    write_archive(
        tmp_path / "20100056.zip",
        {"data.csv": RETAIL_HEADER.replace("NAICS", "sector")},
    )
    with pytest.raises(PythonException, match="no naics_label column"):
        collect("retail", Downloads(spark, str(tmp_path)), warehouse.landing)


@pytest.mark.parametrize(
    ("prepare", "source", "name"),
    [
        (extracts.standardize_retail, "retail_extract", "collected_retail"),
        (extracts.prepare_cpi, "price_extract", "collected_cpi"),
        (extracts.prepare_fuel_prices, "price_extract", "collected_fuel"),
        (extracts.prepare_trends, "trend_extract", "collected_trends"),
    ],
)
def test_prepared_extracts_match_reference_sql(
    spark, rough_data, prepare, source, name
):
    prepared_df = prepare(Dataset(spark, rough_data).table(source), BASE_TIMESTAMP)
    assert_same_rows(
        prepared_df.drop("pulled_at"), run_sql(statement(name), rough_data)
    )


def test_branch_total_includes_parents_and_one_leaf_is_selected(spark):
    base_row = {
        "segment_id": 1,
        "table_id": "20100056",
        "ref_date": "2020-01",
        "geo": "Yukon",
    }
    sales_by_label = {"[445]": 100, "[4451]": 60, "[4452]": 40, "[457]": None}
    rows = [
        {**base_row, "naics_label": label, "value": value}
        for label, value in sales_by_label.items()
    ]
    retail_df = extracts.standardize_retail(table(spark, schemas.RETAIL_EXTRACT, rows))
    assert collect_sorted_tuples(
        extracts.sum_sales_by_branch(retail_df), "naics_3", "value"
    ) == [("445", 200), ("457", 0)]
    assert collect_sorted_tuples(
        extracts.select_leaf_categories(retail_df), "naics_code", "value"
    ) == [("4452", 40), ("457", None)]


def test_landing_round_trips_edge_case_strings(spark, warehouse):
    texts = [
        " padded ",
        " ",
        'a "b", c',
        '"',
        '""',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#x",
        "null",
        "店 🙂",
    ]
    landing_df = make_landing_df(
        spark,
        [
            make_landing_row(naics_description=text, pulled_at=text)
            for text in [*texts, "é" * 50_000, None]
        ],
    )
    warehouse.landing.deliver("retail", landing_df, "awkward")
    assert_same_rows(warehouse.landing.read("retail"), landing_df)


def test_landing_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "retail.csv").write_text(
        ",".join(reversed(schemas.BRONZE_RETAIL)) + "\n,,,,,,,,1\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        Landing(spark, str(tmp_path)).read("retail").collect()


def test_gzip_reduces_landing_size_and_preserves_rows(spark, tmp_path):
    landing_df = make_landing_df(
        spark,
        [
            make_landing_row(value=str(i), naics_description=' a,\n"b" ')
            for i in range(2000)
        ],
    )
    results, sizes = [], []
    for compression in ("none", "gzip"):
        landing = Landing(spark, str(tmp_path / compression), compression=compression)
        landing.deliver("retail", landing_df, "all")
        results.append(
            collect_sorted_tuples(landing.read("retail"), *landing_df.columns)
        )
        sizes.append(
            sum(
                part_file.stat().st_size
                for part_file in (tmp_path / compression).rglob("part-*")
            )
        )
    assert (
        results[0]
        == results[1]
        == collect_sorted_tuples(landing_df, *landing_df.columns)
    )
    assert sizes[1] < sizes[0] / 10


def test_file_listing_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    num_files = 40 + 2 * sc.defaultParallelism
    for i in range(num_files):
        write_archive(tmp_path / f"[{i}].zip", {"t.csv": f"id\n{i}\n"})
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        result_df = read_zipped_csv(spark, f"{tmp_path}/*.zip", {"id": "id"})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(int(row.id) for row in result_df.collect()) == list(range(num_files))
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= sc.defaultParallelism
    )
    with pytest.raises(FileNotFoundError):
        read_zipped_csv(spark, f"{tmp_path}/other*.zip", {"id": "id"})


def test_parser_receives_one_block_at_a_time(spark, tmp_path, monkeypatch):
    original_parse = archives._parse

    def parse_with_size_check(names, group):
        if len(group) != 1 or group.nbytes > 2**19:
            raise MemoryError("more than one block at once")
        return original_parse(names, group)

    monkeypatch.setattr(archives, "_parse", parse_with_size_check)
    rows = make_random_note_rows(40_000, "abc")
    write_archive(tmp_path / "large.zip", {"t.csv": to_csv_text(rows)})
    result_df = read_zipped_csv(
        spark, f"{tmp_path}/*.zip", {"id": "id", "note": "note"}, block_bytes=100_000
    )
    assert sorted(map(tuple, result_df.drop("path").collect())) == rows
