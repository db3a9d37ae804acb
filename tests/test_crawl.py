"""Link reports against a plain reading of the stored schedule pages."""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict

import pytest

from conftest import data_root
from tipoff.functions.scalars import ARCHIVE_HOST
from tipoff.jobs import crawl


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def linked(spark, root):
    """League and URL of every box-score link on the stored schedule pages."""
    pages = spark.read.parquet(f"{root}/crawl_pages.parquet").where("kind = 'schedule' and status = 200 and html is not null")
    found = []
    for page in pages.select("league", "html").collect():
        text = re.sub(r"<!--.*?-->", "", page["html"], flags=re.DOTALL)
        links = [html.unescape(h) for h in re.findall(r'<a\b[^>]*?\shref="([^"]*)"', text)]
        found += [(page["league"], ARCHIVE_HOST + h) for h in links if "boxscore" in h and ".html" in h]
    return found


def test_link_counts_per_league(spark, root, linked):
    urls = defaultdict(list)
    for league, url in linked:
        urls[league].append(url)
    got = {r["league"]: r for r in crawl.approx_link_counts(spark, root).collect()}
    assert {league: r["n_links"] for league, r in got.items()} == {league: len(u) for league, u in urls.items()}
    assert all(abs(got[league]["approx_distinct_urls"] / len(set(u)) - 1) <= 0.05 for league, u in urls.items())


def test_keys_reached_by_several_urls(spark, root, linked):
    urls = defaultdict(set)
    for name in ("crawl_pages", "boxscore_pages"):
        for r in spark.read.parquet(f"{root}/{name}.parquet").drop("html").collect():
            urls[r["kind"] if name == "crawl_pages" else "boxscore", r["page_key"]].add(r["url"])
    for _, url in linked:
        urls["boxscore", url.rsplit("/", 1)[-1]].add(url)
    want = {key: sorted(u) for key, u in urls.items() if len(u) > 1}
    got = {(r["kind"], r["page_key"]): r for r in crawl.page_key_collisions(spark, root).collect()}
    assert {key: r["urls"] for key, r in got.items()} == want
    assert all(r["n_urls"] == len(r["urls"]) and r["kept_url"] == r["urls"][0] for r in got.values())
