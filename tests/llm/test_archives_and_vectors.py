"""Archive conversion and exact top-k search."""

from __future__ import annotations

import hashlib
import math
import random

from riskatlas.llm.inner_products import top_inner_products
from riskatlas.llm.web_archives import arc_captures, convert_arc, read_warc


def arc_file(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A small ARC file; all pages are made up for the test."""
    block = f"{version} 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20000101000000 text/plain {len(block)}\n".encode() + block
    more = "" if version == 1 else " 200 - - 0 x.arc"
    for uri, time, body in records:
        out += f"\n{uri} 192.0.2.1 {time} text/html{more} {len(body)}\n".encode() + body
    return out


def test_reading_goes_on_behind_damaged_headers():
    records = [(f"http://a/{i}", "20010101000000", b"line one\nline 2\n" * 3) for i in range(4)]
    whole = arc_file(1, records)
    assert [r["skipped_bytes"] for r in arc_captures(whole, "x")] == [0] * 4
    # Made-up damage: a header without its length, and one with a wrong length.
    for damage in (b"http://a/1 192.0.2.1 \x00\x00", b"http://a/1 192.0.2.1 20010101000000 text/html 7"):
        line = next(l for l in whole.split(b"\n") if l.startswith(b"http://a/1 "))
        found = list(arc_captures(whole.replace(line, damage), "x"))
        assert {"http://a/0", "http://a/2", "http://a/3"} <= {r["uri"] for r in found}
        assert found[-2]["skipped_bytes"] > 0 and found[-1]["skipped_bytes"] == 0


def test_arc_becomes_warc_with_revisits(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    page, small = "é\r\n\r\nWARC/1.0\r\n".encode() * 100, b"short"
    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "one.arc").write_bytes(arc_file(1, [
        ("http://a/ b", "20010101000000", http + page), ("http://c", "20010102000000", small)]))
    (folder / "two.arc").write_bytes(arc_file(2, [
        ("http://d", "20020101000000", http + page), ("http://e", "bad", small),
        ("http://f", "20000101", b"")]))
    convert_arc(spark, str(folder), f"{tmp_path}/warc")
    got = {r.uri: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a/ b": "revisit", "http://c": "resource", "http://d": "response",
        "http://e": "resource", "http://f": "resource"}
    assert got["http://a/ b"].refers_to == got["http://d"].record_id
    assert got["http://a/ b"].payload is None and bytes(got["http://d"].payload) == page
    for uri, payload in {"http://a/ b": page, "http://c": small, "http://d": page, "http://f": b""}.items():
        assert got[uri].payload_bytes == len(payload)
        assert got[uri].payload_digest == hashlib.sha1(payload).hexdigest()
    assert got["http://e"].captured_at is None


def test_a_broken_arc_header_ends_the_file():
    sound = arc_file(1, [("http://a", "20010101000000", b"x")])
    assert len(list(arc_captures(sound + b"\nno header at all\n", "x"))) == 1
    assert list(arc_captures(b"", "x")) == []


def test_top_inner_products_match_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) * rng.choice([0.1, 1, 3]) for _ in range(24)]) for i in range(1500)]
    rows += [(2000, rows[3][1]), (2001, rows[3][1]), (2002, None), (2003, [math.nan] * 24),
             (2004, [None] * 24), (None, rows[5][1]), (2005, []), (2006, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for query in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i)
                        for i, v in whole.items() if i != query)[:7]
        assert got[query] == {n + 1: (i, -s) for n, (s, i) in enumerate(scores)}


def test_top_inner_products_of_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_inner_products(vectors, vectors.where("vec_id = 1")).collect()] == [
        (1, 1, 2, 1024 * 512)]
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).collect() == []
