"""A CSV file read in many small byte ranges; all values are made up for the test."""

import os
import random

import pytest
from trendlens.session import work_dir
from trendlens.sources.large_csv import read_large_export

VALUES = ["plain", "with, comma", 'say "hi"', "two\nlines", "crlf\r\ninside", " edge ", "back\\slash", None, "漢字 🎉",
          '"', ",", "\n\n\n", "lone\rreturn", "x" * 700, "many\n" * 60, '""\n"']
NAMES = ["video_id", "title", "views", "Country"]


def text(rows, line_end="\n", final=True):
    fields = [",".join("" if v is None else '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n ') else v
                       for v in row) for row in [NAMES, *rows]]
    return line_end.join(fields) + line_end * final


def write(spark, files):
    folder = work_dir(spark, "large-csv-test").removeprefix("file:")
    os.makedirs(folder)
    for number, content in enumerate(files):
        with open(f"{folder}/{number}.csv", "w", newline="", encoding="utf-8") as file:
            file.write(content)
    return folder


def made_up(seed, count=150):
    rng = random.Random(seed)
    return [(str(i), rng.choice(VALUES), rng.choice(VALUES), rng.choice(VALUES)) for i in range(count)]


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("line_end, final", [("\n", True), ("\r\n", True), ("\n", False), ("\r\n", False)])
def test_records_across_any_border(spark, small_blocks, line_end, final):
    first, second = made_up(1), made_up(2, 40)
    got = read_large_export(spark, write(spark, [text(first, line_end, final), "﻿" + text(second, line_end), text([])]))
    assert got.columns == NAMES
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, first + second))


def test_other_headers_stop_the_job(spark):
    with pytest.raises(Exception, match="another header"):
        read_large_export(spark, write(spark, [text(made_up(3, 3)), "title,views\na,1\n"])).collect()
    with pytest.raises(ValueError, match="no header"):
        read_large_export(spark, write(spark, [""]))
