"""Archives read back, also by a plain Zstandard decoder."""

import base64
import hashlib

import zstandard

from wharf.llm import archive


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(rows, least=0):
    """{page: (bytes, digest, type, refers_to)} of (page, url, html) rows."""
    first = {}
    for page, _, html in sorted(rows):
        first.setdefault(html or "", page)
    out = {}
    for page, _, html in rows:
        size, origin = len((html or "").encode()), first[html or ""]
        revisit = origin != page and size >= least
        out[page] = (size, digest(html), "revisit" if revisit else "response", origin if revisit else None)
    return out


def test_round_trip_with_odd_pages(spark, tmp_path):
    # made-up pages: copies, a missing one, one that holds the frame separator, incompressible text, odd addresses
    noise = "".join(chr(0x4E00 + hash((7, i)) % 20000) for i in range(500))
    rows = [(5, "http://a/ b\r\nX: y", "<p>é</p>"), (-3, None, "<p>é</p>"), (1, "u", None), (2, "u", ""), (9, "u", archive.SEPARATOR * 3 + noise),
            (1 << 62, "u", noise), (-(1 << 63), "u", "\r\n\r\n"), (10, "u", "x" * 3_000_000)]
    frame = spark.createDataFrame(rows + [(None, "u", "<p>é</p>")], "page_id bigint, url string, html string").repartition(3)
    folder = archive.write_archive(frame, f"{tmp_path}/a")
    got = archive.read_archive(spark, folder).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got} == expected(rows)
    assert {r["page_id"]: r["payload"] for r in got if r["record_type"] == "response"} == {
        p: h or "" for p, _, h in rows if expected(rows)[p][2] == "response"}
    folder = archive.write_archive(frame, f"{tmp_path}/b", least_bytes=1)
    assert {r["page_id"]: r["refers_to"] for r in archive.read_archive(spark, folder).collect()}[2] is None


def test_files_are_plain_zstandard_streams(spark, tmp_path, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archive.write_archive(pages, f"{tmp_path}/a")
    records = 0
    for file in tmp_path.glob("a/part-*"):
        data = file.read_bytes()
        assert data[:4] == archive.DICTIONARY_MAGIC
        size = int.from_bytes(data[4:8], "little")
        decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
        with decoder.stream_reader(data[8 + size:], read_across_frames=True) as stream:
            records += stream.read().count(b"WARC/1.1\r\n")
    assert records == pages.count()


def test_all_pages(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    got = archive.archived_pages(spark, data_dir).collect()
    assert {r[0]: tuple(r)[1:5] for r in got} == expected(rows)


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert archive.read_archive(spark, archive.write_archive(empty, f"{tmp_path}/a")).count() == 0
