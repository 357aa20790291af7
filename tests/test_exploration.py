"""Jobs that explore an archive, against plain Python over the same small tables."""

import collections
import math

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from compare import tables_dir
from mentionlens.operators.exploration import central_entities
from mentionlens.sources.tables import read_table


def test_nothing_is_central_without_company(spark):
    posts = read_table(spark, tables_dir("sf0.001"), "posts").where(F.size("mentions") < 2)
    assert central_entities(posts).collect() == []
