"""Properties that hold for any archive, checked on the stored tables."""

import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from mentionlens.operators import measures, networks
from mentionlens.operators.selection import posts_between


@pytest.fixture(scope="module")
def posts(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/posts.parquet")


def test_shares_and_controversiality_are_bounded(posts):
    rows = measures.all_entity_profiles(posts, "2015-01-01", "2015-12-31").collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.post_share <= 1.0 and 0.0 <= r.user_share <= 1.0
        assert r.controversiality is None or 0.0 <= r.controversiality <= 1.0


def test_uncut_k_network_scores_sum_to_one(posts):
    c = posts_between(posts, "2015-10-01", "2015-11-04")
    total = networks.k_network(c, "Marlo_Vintrell", 100_000, ["the"]).agg(F.sum("score")).first()[0]
    assert total == pytest.approx(1.0)


def test_profiles_do_not_depend_on_partitioning(posts):
    a = measures.entity_profile(posts, "Marlo_Vintrell", "2015-01-01", "2015-12-31").first()
    b = measures.entity_profile(posts.repartition(11, "user_id"), "Marlo_Vintrell",
                                "2015-01-01", "2015-12-31").first()
    assert tuple(a) == pytest.approx(tuple(b))
