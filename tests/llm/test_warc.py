import hashlib
import io
import random

import pyarrow.fs
import pytest
import zstandard

from tallyspark.llm import warc
from tallyspark.llm.warc import read_records, write_archives

SCHEMA = "page_id long, url string, html string, digest string, keeper int"


def made_up_pages():
    """Made-up pages: equal ones of every length, odd urls, missing values and a very long page."""
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc é\r\n<p>", k=rng.choice([0, 5, 999, 1000, 1001, 4000]))) for _ in range(60)]
    texts += [texts[7]] * 5 + ["x" * 999, "x" * 999, "é" * 500, "é" * 500, None, "", "WARC/1.1\r\n\r\n" * 200, "long " * 600_000]
    return [(k * 7 - 40, rng.choice(["http://a.example/?q=1&b=%20", "http://é.example/a b\r\nX: y", None]), t, "d", 1)
            for k, t in enumerate(texts)]


def expected(rows):
    payloads = {i: (t or "").encode() for i, _, t, *_ in rows}
    keeper = {}
    for i, p in payloads.items():
        keeper[p] = max(i, keeper.get(p, i))
    return {(i, len(p), hashlib.sha1(p).hexdigest(), *(("response", None) if len(p) < 1000 or keeper[p] == i else ("revisit", keeper[p])))
            for i, p in payloads.items()}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rows = made_up_pages()
    folder = f"{tmp_path_factory.mktemp('warc')}/new"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "ARCHIVE_BYTES", 5000)
        patch.setattr(warc, "FRAME_BYTES", 20_000)
        index = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder).cache()
        assert index.count() == len(rows)
    return rows, folder, index


def test_records_come_back_whole(written):
    rows, folder, index = written
    found = read_records(index, folder).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected(rows)
    texts = {i: (t or "").encode() for i, _, t, *_ in rows}
    assert all(r.payload == texts[r.page_id] for r in found if r.record_type == "response")
    assert {r.url for r in found} == {"http://a.example/?q=1&b=%20", "http://%C3%A9.example/a%20b%0D%0AX:%20y", None}


def test_some_records_are_read_by_their_frames(written):
    rows, folder, index = written
    some = index.where("page_id % 5 = 0")
    assert {r.page_id for r in read_records(some, folder).collect()} == {r[0] for r in rows if r[0] % 5 == 0}


def test_archives_are_plain_zstandard_files(written):
    """Any Zstandard reader sees the records one after the other and skips the seek table."""
    rows, folder, index = written
    names = {r.archive for r in index.select("archive").distinct().collect()}
    assert len(names) > 3
    records = 0
    for name in names:
        with pyarrow.fs.LocalFileSystem().open_input_file(f"{folder}/{name}") as file:
            data = file.read()
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        records += text.count(b"\r\nWARC-Record-ID: <urn:uuid:")
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
    assert records == len(rows)


@pytest.mark.parametrize("page_id", [0, 1, -1, 2 ** 63 - 1, -2 ** 63, 123456789012])
def test_record_identifiers_hold_the_page(page_id):
    assert warc.page_of(warc.record_id(page_id)) == page_id


def test_no_pages_and_repeated_pages(spark, tmp_path):
    assert read_records(write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none"), f"{tmp_path}/none").collect() == []
    same = [(None, None, "y" * 2000, None, None)] * 2 + [(4, None, "z" * 2000, None, None)] * 2
    index = write_archives(spark.createDataFrame(same, SCHEMA), f"{tmp_path}/same")
    assert [(r.page_id, r.record_type) for r in read_records(index.orderBy("page_id"), f"{tmp_path}/same").collect()].count((4, "response")) == 2
