"""The chain from crawl to measures, checked against the files that it leaves."""

import gzip
from collections import Counter
from pathlib import Path

from compare import tables_dir
from mentionlens.plans.crawl_chain import crawl_to_monthly_profiles


def test_measures_come_from_the_published_files(spark, tmp_path):
    folder = tables_dir("sf0.001")
    found = {(r.entity_id, r.month): r for r in crawl_to_monthly_profiles(spark, folder, str(tmp_path), num_features=20_000).collect()}
    posts, mentioning = Counter(), Counter()
    for file in Path(tmp_path, "published").glob("month=*/*.gz"):
        month = file.parent.name[6:]
        for line in gzip.open(file, "rt", encoding="utf-8", newline="\n"):
            fields = line.rstrip("\n").split("\t")
            assert len(fields) == 5 and len(fields[1]) == 32
            posts[month] += 1
            ids = {item.split(":")[1] for item in fields[3].split(";") if item} if fields[3] != "null;" else set()
            mentioning.update((e, month) for e in ids)
    assert len({m for _, m in found}) == 49 and sum(posts.values()) > 20
    for (entity, month), r in found.items():
        assert (r.n_posts, r.n_entity_posts) == (posts[month], mentioning[entity, month])
        assert r.n_entity_posts <= r.n_posts <= r.n_lines
        assert r.post_share == (r.n_entity_posts / r.n_posts if r.n_posts else None)

    # a later run takes up what is complete: here it measures a published archive that lost a month
    kept = next(Path(tmp_path, "published").glob("month=*"))
    kept.rename(tmp_path / "elsewhere")
    again = crawl_to_monthly_profiles(spark, folder, str(tmp_path), num_features=20_000).collect()
    assert {r.n_posts for r in again if r.month == kept.name[6:]} == {0}
    assert sum(r.n_posts for r in again) == sum(r.n_posts for r in found.values()) - posts[kept.name[6:]] * len({e for e, _ in found})
