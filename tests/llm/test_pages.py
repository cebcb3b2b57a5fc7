"""Operators on web pages: URL verdicts and archives, over made-up pages."""

import gzip
import hashlib

from pyarrow import fs

from tidewater.llm import url_filter, warc
from tidewater.session import scratch_path

RULES = url_filter.RULES


def judge(url):
    """Host, path and the longest fitting rule, by hand."""
    rest = (url or "").partition("://")[2]
    host = rest
    for c in "/?#":
        host = host.partition(c)[0]
    path = rest[len(host):].partition("?")[0].partition("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), v, r) for v, r in RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, *(max(fits)[:0:-1] if fits else (None, None))


def test_rules_and_learned_verdicts(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/en/12?x=://a", "http://a.org", "http://É.org/",
            "http://notorg/x", "http://a.com/fr/?q", "x://b.com/de/1#f", "http://example.org/es/"]
    urls += [f"http://h{i}.{s}/{p}/{i}" for i in range(30) for s in ("org", "example.org", "com", "net") for p in ("es", "de", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = {r["page_id"]: r for r in url_filter.judged_urls(pages, trees=3, depth=2).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = judge(url)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule), url
        assert rows[i]["verdict"] == (verdict or rows[i]["verdict"]) and rows[i]["verdict"] in ("allow", "block")
    assert url_filter.judged_urls(pages.limit(0)).count() == 0


def test_archives_read_back(spark):
    body = "<p>é</p>" * 40
    html = [None, "", "tiny", "tiny", body, body, "a\r\n\r\nb" * 50, body, "z" * 300_000]
    rows = [(i, None if i == 2 else f"http://x.example/{i} a\n", h) for i, h in enumerate(html)] + [(None, "u", body)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    folder = scratch_path(spark, "test_warc")
    index = warc.write_archives(pages, folder)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_records(index, folder).collect()}
    for i, _, h in rows:
        data = (h or "").encode()
        first = 4 if h == body and i != 4 else None
        assert got[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first)
    some = warc.read_records(index.filter("page_id in (1, 8)"), folder).collect()
    assert sorted(r["page_id"] for r in some) == [1, 8]
    place = index.filter("page_id = 8").first()
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/{place['file']}") as f:
        assert gzip.decompress(f.read_at(place["length"], place["offset"])).startswith(b"WARC/1.1\r\n")
