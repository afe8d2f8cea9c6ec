import base64
import hashlib

import pytest

from loanbook.llm.capture_index import ArchiveSettings, look_up, read_record, record, url_key, write_archives, write_index

SMALL = ArchiveSettings(archive_bytes=2000, block_lines=3, index_files=4)


def test_keys_reverse_the_host():
    assert url_key("https://www.A.org:8080/x/y?q=1#z") == "org,a,www:8080)/x/y?q=1"
    assert [url_key(u) for u in (None, "", "no url", "http://[bad")] == ["", "", "no url", "http://[bad"]


def test_every_page_is_read_back(spark, scratch_dir):
    texts = ["<p>é</p>", None, "", "same" * 300, *(f"page {k}" * k for k in range(40)), *["same" * 300] * 20]
    urls = [None, "", "http://a.org/\r\nX: 1", "http://b.org/é", *(f"http://h{k % 5}.org/{k}" for k in range(30))]
    urls += ["http://hot.org/"] * (len(texts) - len(urls))
    pages = spark.createDataFrame(
        [(k, u, t, "x") for k, (u, t) in enumerate(zip(urls, texts))], "page_id bigint, url string, html string, page string"
    )
    index = write_index(write_archives(pages, f"file://{scratch_dir}/w", "2020-01-01T00:00:00Z", SMALL), f"file://{scratch_dir}/w", SMALL)
    assert len(index) > 1
    found = {r.page: r for r in look_up(pages, index, f"file://{scratch_dir}/w").collect()}
    assert sorted(found) == list(range(len(texts)))
    first = {}
    for k, text in enumerate(texts):
        payload = (text or "").encode()
        r, original = found[k], first.setdefault(payload, k)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == k else ("revisit", original))
        assert r.payload == (payload if original == k else None)
    some = look_up(pages.where("page_id = 7").union(pages.where("page_id = 7")), index, f"file://{scratch_dir}/w")
    assert [r.page for r in some.collect()] == [7]


def test_no_pages(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    index = write_index(write_archives(none, f"file://{scratch_dir}/n", "2020-01-01T00:00:00Z"), f"file://{scratch_dir}/n")
    assert index == [] and look_up(none, index, f"file://{scratch_dir}/n").count() == 0


def test_damage_is_noticed():
    data = record(1, "http://a.org", b"payload", "WRONG", None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        read_record(data)
