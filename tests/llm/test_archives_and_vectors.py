import uuid

import pytest
from pyspark.sql import functions as F

from daymart.llm import neighbours, warc


def written(tmp_path, records, version=b"WARC/1.1"):
    """A folder with one archive of records, each its fields and block."""
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    made = []
    for fields, block in records:
        lines = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items())
        made.append(version + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n")
    (folder / "made.warc").write_bytes(b"".join(made))
    return str(folder)


@pytest.mark.parametrize("version", [b"WARC/1.0", b"WARC/1.1"])
def test_both_versions_are_read(spark, tmp_path, version):
    # Made-up records of another writer: no chunked framing, and a description of the archive first.
    info = ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<info>"}, b"software: made up")
    pages = [({"WARC-Type": "response", "WARC-Record-ID": f"<{i}>"}, b"HTTP/1.1 200 OK\r\n\r\n" + body) for i, body in enumerate([b"one\r\n\r\ntwo", b""])]
    path = written(tmp_path, [info, *pages], version)
    assert {r["record_id"]: bytes(r["payload"]) for r in warc.read_pages(spark, path).collect()} == {"<0>": b"one\r\n\r\ntwo", "<1>": b""}
    assert warc.read_records(spark, path).count() == 3


def test_segments_are_joined_only_when_whole(spark, tmp_path):
    # Made-up pages in three segments each, most of them damaged on purpose.
    block = b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(97, 123)) * 3
    cuts = [block[:40], block[40:70], block[70:]]

    def segments(name, order=(1, 2, 3), total=len(block), pieces=cuts):
        for n in order:
            fields = {"WARC-Type": "response" if n == 1 else "continuation", "WARC-Record-ID": f"<{name}>" if n == 1 else f"<{name}:{n}>", "WARC-Segment-Number": n}
            more = {"WARC-Segment-Origin-ID": f"<{name}>"} if n > 1 else {}
            yield fields | more | ({"WARC-Segment-Total-Length": total} if n == 3 else {}), pieces[n - 1]

    records = [
        *segments("whole"), *segments("reordered", (3, 1, 2)), *segments("missing", (1, 3)), *segments("no end", (1, 2)),
        *segments("wrong total", total=len(block) + 1), *segments("short", pieces=[cuts[0], cuts[1][:-1], cuts[2]]), *segments("no start", (2, 3)),
    ]
    found = {r["record_id"]: r["payload"] for r in warc.read_pages(spark, written(tmp_path, records)).collect()}
    whole = block.partition(b"\r\n\r\n")[2]
    assert {k: v and bytes(v) for k, v in found.items()} == {
        "<whole>": whole, "<reordered>": whole, "<missing>": None, "<no end>": None, "<wrong total>": None, "<short>": None,
    }


def test_vectors_of_other_lengths_are_no_neighbours(spark):
    rows = [(i, [float(i + 1)] * (2 + i % 3)) for i in range(30)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") < 3, top=4).collect()
    near = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(3)}
    assert near == {q: [27 + q, 24 + q, 21 + q, 18 + q] for q in range(3)}
