"""Archive conversion and preference formatting on small rows made up for the tests."""

from __future__ import annotations

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import preferences, web_archives

ABOUT = {
    1: b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}
BODIES = [b"", b"same", b"same", b"\r\n\r\nWARC/1.1\r\n", "é\n".encode(), b"\xff\x00raw", b"same"]


def arc_file(version: int) -> bytes:
    rest = b" " if version == 1 else b" 200 - - 0 x.arc "
    data = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain" + rest + b"%d\n" % len(ABOUT[version]) + ABOUT[version] + b"\n"
    for number, body in enumerate(BODIES):
        block = b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n" % number + body
        data += b"http://example.com/a b%d 192.0.2.1 20010203040506 text/html" % number + rest + b"%d\n" % len(block) + block + b"\n"
    return data


@pytest.mark.parametrize("version", [1, 2])
def test_arc_versions(version):
    records = list(web_archives.parse_arc(io.BytesIO(arc_file(version)), "x.arc"))
    assert [record["payload"] for record in records] == BODIES
    assert records[1]["url"] == "http://example.com/a b1" and records[1]["date"] == "2001-02-03T04:05:06Z"
    assert len({record["record_id"] for record in records}) == len(BODIES)
    assert not list(web_archives.parse_arc(io.BytesIO(arc_file(version)[:-4]), "x.arc"))[-1]["whole"]
    with pytest.raises(ValueError, match="no valid header line"):
        list(web_archives.parse_arc(io.BytesIO(arc_file(version) + b"junk\n"), "x.arc"))


def test_damaged_archives_give_their_readable_records(spark, tmp_path):
    whole = gzip.compress(arc_file(1) + random.Random(1).randbytes(5000))
    (tmp_path / "cut.arc.gz").write_bytes(whole[:-2000])
    (tmp_path / "junk.arc").write_bytes(arc_file(2) + b"junk\n")
    (tmp_path / "empty.arc").write_bytes(b"")
    rows = web_archives.read_arc(spark, str(tmp_path)).collect()
    assert len([row for row in rows if row.type == "response"]) == 2 * len(BODIES)
    assert sorted(row.url.split(":")[0] for row in rows if row.type == "damaged") == ["cut.arc.gz", "junk.arc"]


def test_archives_survive_the_round_trip(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "x.arc").write_bytes(arc_file(1))
    number = F.regexp_extract(F.col("http").cast("string"), r"X-Number: (\d+)", 1).cast("int")
    records = web_archives.mark_revisits(web_archives.read_arc(spark, str(tmp_path / "arc")), order=number)
    web_archives.write_warc(records, str(tmp_path / "warc"))
    rows = web_archives.read_warc(spark, str(tmp_path / "warc")).withColumn("number", number).orderBy("number").collect()
    assert [row.type for row in rows] == ["response", "revisit", "revisit"] + ["response"] * 4
    assert {row.refers_to for row in rows[1:3]} == {rows[6].record_id}
    assert [row.payload for row in rows if row.type == "response"] == [b for i, b in enumerate(BODIES) if i not in (1, 2)]
    assert all(row.payload_digest == web_archives.digest(body) for row, body in zip(rows, BODIES, strict=True))


def test_preferences_share_the_longest_prefix(spark):
    # Chat turns made up for the test.
    start = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", None)]
    sides = {
        1: (start + [(3, "assistant", "Yes"), (4, "user", "Ok")], start + [(3, "assistant", "No")]),
        2: (start, start),
        3: (start, []),
        4: ([(0, "user", "a")], [(0, "user", "b")]),
    }
    rows = [(pair, side == 0, *turn) for pair, both in sides.items() for side in (0, 1) for turn in both[side]]
    rows += [rows[0], (None, True, 0, "user", "x"), (9, None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn int, role string, text string")
    found = {row.pair_id: row for row in preferences.format_preferences(turns).collect()}
    assert {pair: row.prompt_turns for pair, row in found.items()} == {1: 3, 2: 3, 3: 0, 4: 0}
    one = found[1]
    assert one.prompt == "<|start|>user\nHi<|end|>\n<|start|>assistant\nHello<|end|>\n<|start|>user\n<|end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["Yes<|end|>\n"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["No<|end|>\n"]
    assert found[2].chosen == found[2].rejected == found[3].rejected == ""
    assert preferences.format_preferences(turns.limit(0)).count() == 0
