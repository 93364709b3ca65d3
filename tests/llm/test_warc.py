import hashlib

from achatlake.llm.warc import archived_pages, read_captures, url_key, write_archive


def check(pages, found):
    rows, first = pages.collect(), {}
    for r in sorted(rows, key=lambda r: r.page_id):
        first.setdefault(r.html or "", r.page_id)
    expected = {}
    for r in rows:
        payload = (r.html or "").encode()
        again = len(payload) >= 100 and first[r.html] != r.page_id
        expected[r.page_id] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                               first[r.html] if again else None)
    got = found.collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected
    assert len(got) == len(rows)


def test_archive_round_trip(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    check(pages, archived_pages(pages))


def test_odd_pages_and_single_lookups(spark, scratch):
    large = "é\r\n\r\nWARC/1.1\r\n" * 20_000
    rows = [(1, None, None), (2, "", "x" * 100), (3, "http://a.b/", "x" * 100), (2 ** 60 + 1, "http://a.b/", "x" * 100),
            (5, "http://[bad", "x" * 99), (6, "no url\r\nat all", "x" * 99), (7, "HTTPS://www.A.b:443/p?q=1#f", large)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = write_archive(pages, scratch)
    check(pages, read_captures(pages, scratch, index))
    wanted = spark.createDataFrame([(7, "https://www.a.b/p?q=1"), (8, "http://a.b/"), (0, None)], "page_id long, url string")
    found = read_captures(wanted, scratch, index).collect()
    assert [(r.page_id, bytes(r.payload).decode()) for r in found] == [(7, large)]
    assert archived_pages(pages.limit(0)).count() == 0


def test_pages_without_id_and_repeated_pages(spark, scratch):
    large, text = 2 ** 60 + 1, "x" * 100
    rows = [(None, None, "first"), (None, None, "first"), (large, "http://a.b/", text), (None, "http://a.b/", text),
            (None, "http://a.b/", text), (5, "http://c.d/", "short"), (5, "http://c.d/", "short"),
            (None, "http://e.f/", "y" * 100), (None, "http://e.f/", "y" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = [(r.page_id, r.record_type, r.payload_bytes, r.refers_to) for r in archived_pages(pages).collect()]
    assert sorted(got, key=str) == sorted([
        (None, "response", 5, None), (None, "response", 5, None), (large, "response", 100, None),
        (None, "revisit", 100, large), (None, "revisit", 100, large), (5, "response", 5, None), (5, "response", 5, None),
        (None, "response", 100, None), (None, "revisit", 100, None)], key=str)
    few = pages.where("html = 'short' or url = 'http://a.b/'").distinct()
    found = read_captures(few, scratch, write_archive(few, scratch)).collect()
    assert sorted((str(r.page_id), r.refers_to) for r in found) == [(str(large), None), ("5", None), ("None", large)]


def test_url_keys():
    assert url_key("https://www.Example.com:443/a?b=1#c") == "com,example,www)/a?b=1"
    assert url_key("http://example.com:8080") == "com,example:8080)/"
    assert url_key(None) == "" and url_key("Plain") == "plain"
