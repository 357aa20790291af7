"""Reading archives kept as text files: bare month folders, gzip, malformed lines."""

import gzip
import os
import tempfile

import pytest

from worked_archive import WORKED_ARCHIVE
from mentionlens.sources.text_files import (read_labeled_text_file, read_post_tsv,
                                            read_tsv_archive)


def _archive_folder():
    root = tempfile.mkdtemp(prefix="tsv-archive-")
    lines = WORKED_ARCHIVE.strip("\n").split("\n")
    october, november = lines[:9], lines[9:]
    os.makedirs(f"{root}/2015-10")
    with open(f"{root}/2015-10/part-0.tsv", "w") as fh:
        fh.write("\n".join(october) + "\n")
    os.makedirs(f"{root}/2015-11")
    with gzip.open(f"{root}/2015-11/part-0.tsv.gz", "wt") as fh:
        fh.write("\n".join(november) + "\n")
    return root


def test_month_folders_plain_and_gzip(spark, worked):
    root = _archive_folder()
    got = read_tsv_archive(spark, root, "2015-10-01", "2015-11-30")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, worked.collect()), key=repr)
    only_oct = read_tsv_archive(spark, root, "2015-10-01", "2015-10-31")
    assert only_oct.count() == 9
    assert read_tsv_archive(spark, root, "2016-01-01", "2016-02-01").count() == 0


def test_malformed_line_fails_or_is_dropped(spark):
    folder = tempfile.mkdtemp(prefix="tsv-bad-")
    # Made-up lines: one valid, one with an impossible date.
    with open(f"{folder}/part-0.tsv", "w") as fh:
        fh.write("1\tu1\tThu Oct 01 00:00:00 +0000 2015\tnull;\t1 -1\n")
        fh.write("2\tu2\tMon Feb 30 10:00:00 +0000 2015\tnull;\t1 -1\n")
    assert read_post_tsv(spark, folder, "drop").count() == 1
    with pytest.raises(Exception, match="malformed archive line"):
        read_post_tsv(spark, folder, "fail").collect()


def test_labeled_text_file_keeps_commas(spark):
    folder = tempfile.mkdtemp(prefix="labeled-")
    with open(f"{folder}/train.csv", "w") as fh:
        fh.write("1,ham,lunch, then a meeting\n2,Ham,free prize\n3,spam,\n")
    rows = sorted(map(tuple, read_labeled_text_file(spark, folder).collect()))
    assert rows == [("1", 1.0, "lunch, then a meeting"), ("2", 0.0, "free prize"), ("3", 0.0, "")]
