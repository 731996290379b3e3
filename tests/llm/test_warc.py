"""Web archives read back from their ZIP directories."""

import io
import struct
import zipfile

from textloom.llm import warc, zipdir


def test_pages_come_back_with_revisits(spark, scratch):
    page = "<p>grün</p>" * 20
    htmls = ["", None, "short", "short", page, page, page + "!", "x" * 300_000, page]
    rows = [(i, None if i == 2 else f"http://a.example/{i} b\n", h, "clash") for i, h in enumerate(htmls)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archives = warc.write_archives(warc.with_revisits(df), f"file://{scratch}/archives")
    got = {int(r.record_id): r for r in warc.read_records(warc.locate_records(archives)).collect()}
    assert len(got) == len(htmls)
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        revisit = i in (5, 8)
        assert got[i].payload_bytes == len(data) and got[i].payload == (None if revisit else data)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", "4") if revisit else ("response", None))
        assert got[i].payload_digest == got[4].payload_digest if revisit else True
    none = warc.write_archives(warc.with_revisits(df.limit(0)), f"file://{scratch}/none")
    assert warc.read_records(warc.locate_records(none)).count() == 0


def _listed(data):
    return zipdir.members(lambda at, n: data[at : at + n], len(data))


def test_directory_with_comment_and_packed_members():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as made:
        made.writestr("a.txt", b"stored")
        made.writestr("grün.txt", b"packed" * 50, zipfile.ZIP_DEFLATED)
        made.comment = b"holds PK\x05\x06 itself"
    data = out.getvalue()
    a, b = _listed(data)
    assert (a.name, a.stored, data[a.start : a.start + a.length]) == ("a.txt", True, b"stored")
    assert (b.name, b.stored) == ("grün.txt", False)


def test_zip64_directory(monkeypatch):
    # With a tiny limit the library writes the 64-bit records of huge archives.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as made:
        made.writestr("first", b"0123456789 and more")
        made.writestr("second", b"another long member")
    data = out.getvalue()
    assert b"PK\x06\x06" in data and struct.pack("<L", zipdir.FULL) in data
    assert [data[m.start : m.start + m.length] for m in _listed(data)] == [b"0123456789 and more", b"another long member"]
