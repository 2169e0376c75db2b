"""Archives written by others: broken transfer framing, other names and compression."""

import gzip

import pytest

from forgemetrics.llm.warc import read_archives, unframed

HEAD = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"


@pytest.mark.parametrize("body, payload", [
    (b"3\r\nabc\r\n2;x=1\r\nde\r\n0\r\n\r\n", b"abcde"), (b"0\r\n\r\n", b""), (b"A \r\n0123456789\r\n0\r\n\r\n", b"0123456789"),
    (b"3\r\nabc\r\n", None), (b"9\r\nabc\r\n0\r\n\r\n", None), (b"3\r\nabcd\r\n0\r\n\r\n", None), (b"zz\r\nabc", None), (b"", None),
    (b"-1\r\nabc\r\n0\r\n\r\n", None),
])
def test_framing(body, payload):
    assert unframed(HEAD + body) == payload
    assert unframed(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_one_broken_response_leaves_the_others(spark, scratch_dir):
    def record(name, body):
        block = HEAD + body
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    good = b"3\r\nabc\r\n0\r\n\r\n"
    with open(f"{scratch_dir}/crawl-1.warc", "wb") as plain, open(f"{scratch_dir}/crawl-2.warc.gz", "wb") as packed:
        plain.write(record("a", good) + record("b", b"5\r\nabc"))
        packed.write(gzip.compress(record("c", good)) + gzip.compress(record("d", good)))
    found = {r.record_id: r.payload and bytes(r.payload) for r in read_archives(spark, scratch_dir).collect()}
    assert found == {"<a>": b"abc", "<b>": None, "<c>": b"abc", "<d>": b"abc"}
