"""Archives: an exact round trip, and bundles that any Zstandard reader unpacks."""

import base64
import hashlib
import io

import zstandard

from climatlas.llm.warc import read_archives, write_archives

PAGES = [(1, "http://a/ b", "<p>é</p>"), (2, None, "same"), (3, "http://c", "same"), (4, "http://d", None), (5, "http://e", ""),
         (6, "http://f", "\r\n\r\nWARC/1.1\r\n"), (7, "http://g", "x" * 600_000)]


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "bundles")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    first = {}
    for page, _, html in PAGES:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        origin = first.setdefault(data, page)
        assert tuple(rows[page])[1:5] == (len(data), digest, *(("response", None) if origin == page else ("revisit", origin)))
    for file in (f for f in (tmp_path / "bundles").glob("part-*") if f.stat().st_size):  # an empty task leaves an empty file
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read_bytes()), read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
