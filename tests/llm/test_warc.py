"""Archives read back as they were written; all pages are made up for the tests."""

import gzip
import hashlib

import pytest

from innkeep.llm import warc

LONG = "<p>é</p>" * 200


@pytest.fixture(scope="module")
def pages(spark):
    warc.register(spark)
    rows = [
        (1, "http://a/ x\r\nWARC-Type: false", LONG, 1),
        (2, "http://a/2", LONG, 2),
        (7, "http://b/é", LONG, 3),
        (3, None, None, 4),
        (4, "", "", 5),
        (5, "http://b/5", "short", 6),
        (6, "http://b/6", "short", 7),
        (None, "http://c/", LONG, 8),
        (8, "http://c/8", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 30, 9),
        (9, "http://c/9", "x" * 1000, 10),
        (10, "http://c/10", "x" * 1000, 11),
        (11, "http://c/11", "y" * 999, 12),
        (12, "http://c/12", "y" * 999, 13),
        (13, "http://c/13", "z" * 3_000_000, 14),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(3)


def page_id(urn):
    return int(urn.removeprefix("urn:page:") or -1)


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives"))
    warc.page_records(pages).write.format("warc").mode("append").option("file_bytes", "2000").save(path)
    return path


def test_every_page_comes_back(spark, pages, folder):
    source = {-1 if r.page_id is None else r.page_id: (r.html or "").encode() for r in pages.collect()}
    records = {page_id(r.record_id): r for r in spark.read.format("warc").option("partition_bytes", "3000").load(folder).collect()}
    assert records.keys() == source.keys()
    for key, payload in source.items():
        r = records[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        equal = [k for k, p in source.items() if p == payload and len(p) >= 1000]
        if equal and max(equal) != key:
            assert (r.record_type, page_id(r.refers_to), r.payload) == ("revisit", max(equal), None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
    assert records[7].target_uri == "http://b/é" and records[1].target_uri == "http://a/%20x%0D%0AWARC-Type:%20false"


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'revisit'",
        "record_type != 'revisit' and target_uri like 'http://c/%'",
        "refers_to is null and record_id in ('urn:page:2', 'urn:page:8')",
        "not (refers_to <=> 'urn:page:7')",
        "payload_bytes > 999 and target_uri like '%9'",
        "target_uri is null or record_type = 'revisit'",
    ],
)
def test_filters_on_headers_give_what_filtering_afterwards_gives(spark, folder, condition):
    columns = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long"
    plain, pushed = (spark.read.format("warc").schema(columns).option("push_filters", p).load(folder) for p in (False, True))
    everything = spark.createDataFrame(plain.collect(), plain.schema)
    wanted = sorted(map(str, everything.where(condition).collect()))
    assert sorted(map(str, pushed.where(condition).collect())) == sorted(map(str, plain.where(condition).collect())) == wanted


def test_unwanted_payloads_are_not_read(folder):
    class Counted:
        def __init__(self, file):
            self.file, self.size = file, 0

        def read(self, n):
            self.size += n
            return self.file.read(n)

        def __getattr__(self, name):
            return getattr(self.file, name)

    schema = lambda *names: type("Schema", (), {"names": list(names)})
    for columns, least, most in [(("record_id", "payload_bytes"), 0, 0), (("record_id", "payload"), 3_000_000, 3_100_000)]:
        reader, size = warc.WarcReader(schema(*columns), {"path": folder}), 0
        for part in reader.partitions():
            for path in part.paths:
                with open(path, "rb") as file:
                    counted = Counted(file)
                    assert list(reader._records(counted))
                    size += counted.size
        assert least <= size <= most


def test_compressed_archives_and_unlisted_files(spark, folder, tmp_path):
    archive = next(p for part in warc.WarcReader(type("S", (), {"names": []}), {"path": folder}).partitions() for p in part.paths)
    with open(archive, "rb") as file:
        content = file.read()
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(content) + gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nab\r\n\r\n\r\n"))
    read = spark.read.format("warc").load(str(tmp_path))
    assert read.where("record_type = 'warcinfo'").select("payload_bytes", "payload").collect() == [(4, bytearray(b"ab\r\n"))]
    before = read.count()
    read.limit(0).drop("headers").write.format("warc").mode("append").save(str(tmp_path))
    assert before > 1 and spark.read.format("warc").load(str(tmp_path)).count() == 0


def test_archives_are_never_overwritten(spark, pages, folder):
    with pytest.raises(Exception, match="only added to"):
        warc.page_records(pages).write.format("warc").mode("overwrite").save(folder)


def test_an_empty_table_gives_no_records(spark, pages, tmp_path):
    warc.page_records(pages.limit(0)).write.format("warc").mode("append").save(str(tmp_path))
    assert spark.read.format("warc").load(str(tmp_path)).count() == 0
