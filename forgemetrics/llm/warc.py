"""Writing pages to WARC archives and reading archives back, segmented records included.

The writer stores each payload once: of equal payloads one record is a response, the others
revisit it. Responses use chunked transfer framing, and blocks longer than a segment continue
in further records. The reader parses every archive by its content lengths, brings the
segments of a record together by the identifier of their first one, puts them in order,
verifies the total length and removes the framing.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.catalog import new_version, state_root
from forgemetrics.llm.shared import read_table, staged

END = "\r\n"
SEGMENT = 32_768  # characters of a record's block before it continues in another record
CHUNK = 8_192  # characters in a chunk of the transfer framing
SHARED_FROM = 1_000  # bytes from which equal payloads are stored once
RECORDS_PER_FILE = 1_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Transfer-Encoding: chunked{END}{END}"
COLUMNS = ["record_id", "origin_id", "segment", "total_length", "fields", "block"]
TYPES = ["string", "string", "int", "bigint", "map<string, string>", "binary"]


def _record(fields: dict[str, object], block: str) -> str:
    """A record without the two line ends that close it."""
    fields = fields | {"Content-Length": len(block.encode())}
    return "".join([f"WARC/1.1{END}", *(f"{k}: {v}{END}" for k, v in fields.items() if v is not None), END, block])


def _chunked(payload: str) -> str:
    chunks = (payload[at : at + CHUNK] for at in range(0, len(payload), CHUNK))
    return "".join(f"{len(c.encode()):x}{END}{c}{END}" for c in chunks) + f"0{END}{END}"


def records_of(page: dict) -> list[str]:
    """The records of one page: a revisit, or a response in as many segments as it needs."""
    url = None if page["url"] is None else "".join(page["url"].splitlines())
    named = lambda: f"<urn:uuid:{uuid.uuid4()}>"
    first = named()
    common = {
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Payload-Length": page["length"],
    }
    if page["refers_to"] is not None:
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": first, "WARC-Profile": PROFILE}
        return [_record(fields | common | {"Refers-To-Page-ID": page["refers_to"]}, "")]
    block = HTTP_HEAD + _chunked(page["html"] or "")
    parts = [block[at : at + SEGMENT] for at in range(0, len(block), SEGMENT)]
    response = {"WARC-Type": "response", "WARC-Record-ID": first} | common
    if len(parts) == 1:
        return [_record(response, block)]
    records = [_record(response | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        fields = {
            "WARC-Type": "continuation", "WARC-Record-ID": named(), "WARC-Date": common["WARC-Date"],
            "WARC-Segment-Origin-ID": first, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block.encode()) if number == len(parts) else None,
        }
        records.append(_record(fields, part))
    return records


#: The first line of a chunk: its size, and extensions that mean nothing here.
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?$")


def unpacked(data: bytes) -> bytes:
    """An archive without compression, which packs each record by itself."""
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one uncompressed archive, found by their content lengths."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        head = data[at:end].decode("utf-8", "replace").split(END)
        if end < 0 or not head[0].startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        fields = dict(line.split(": ", 1) for line in head[1:])
        first = end + 4
        at = first + int(fields["Content-Length"])
        if data[at : at + 4] != b"\r\n\r\n":
            raise ValueError(f"the record {fields.get('WARC-Record-ID')} does not end where it says")
        yield {"fields": fields, "block": data[first:at]}
        at += 4


def unframed(block: bytes) -> bytes | None:
    """The payload of an HTTP response, with chunked transfer framing removed; None where the
    framing is broken or was cut off."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    chunks, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = CHUNK_SIZE.match(body, at, max(line, 0))
        if size is None:
            return None
        at = line + 2 + int(size[1], 16)
        if at == line + 2:
            return b"".join(chunks)
        if body[at : at + 2] != b"\r\n":
            return None
        chunks.append(body[line + 2 : at])
        at += 2


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` to a new folder of archives.

    Of pages with an equal payload of ``SHARED_FROM`` bytes or more, those with the largest
    id become responses and the others revisit it. Null pages have an empty payload; null ids
    are smaller than any other, and pages that share only a null id are all responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select(
        "page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("length")
    )
    shared = (
        hashed.where(F.col("length") >= SHARED_FROM)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.max("page_id").alias("kept"))
        .where((F.col("n") > 1) & F.col("kept").isNotNull())
        .select("digest", "kept")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    pages = hashed.join(staged(shared, "shared-payloads"), "digest", "left").withColumn("refers_to", refers_to)

    @F.pandas_udf("array<string>")
    def records(pages: pd.DataFrame) -> pd.Series:
        return pd.Series([records_of(page) for page in pages.to_dict("records")])

    # Numbers travel as text: a null among them would turn the others into fractions.
    page = F.struct(
        F.col("page_id").cast("string").alias("page_id"), "url", "digest", "length",
        F.col("refers_to").cast("string").alias("refers_to"),
        F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"),
    )
    lines = pages.select(F.explode(records(page)).alias("record"))
    # Two line ends close every record, as the text writer puts them after each row.
    lines.write.option("lineSep", END + END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``: ``record_id``, its header
    ``fields``, and the ``payload`` without transfer framing (null for revisits).

    Archives may have any name and be compressed. Segments may lie in different archives. A record
    whose segments are incomplete or don't add up to its total length has a null payload, as has
    one with broken transfer framing. An empty archive has no records.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in parse_archive(unpacked(content)):
                    fields, block = record["fields"], record["block"]
                    number = fields.get("WARC-Segment-Number")
                    if number is None:
                        block = unframed(block) if fields["WARC-Type"] == "response" else None
                    total = fields.get("WARC-Segment-Total-Length")
                    origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
                    rows.append((
                        fields["WARC-Record-ID"], origin, int(number or 0), None if total is None else int(total),
                        fields, block,
                    ))
                yield pd.DataFrame(rows, columns=COLUMNS)

    records = files.mapInPandas(parsed, ", ".join(map(" ".join, zip(COLUMNS, TYPES))))
    whole = records.where("segment = 0").select("record_id", "fields", F.col("block").alias("payload"))
    return whole.unionByName(_reassembled(records.where("segment > 0")))


def _reassembled(segments: DataFrame) -> DataFrame:
    part = F.struct("segment", "block")
    together = segments.groupBy("origin_id").agg(
        F.array_sort(F.collect_list(part)).alias("parts"),
        F.max("total_length").alias("total"),
        F.max_by("fields", -F.col("segment")).alias("fields"),
    )

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series, total: pd.Series) -> pd.Series:
        whole = [b"".join(b) for b in blocks]
        return pd.Series([unframed(b) if len(b) == n else None for b, n in zip(whole, total)], dtype=object)

    in_order = F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    blocks = F.when(in_order, F.transform("parts", lambda p: p["block"])).otherwise(F.array())
    return together.select(
        F.col("origin_id").alias("record_id"), "fields", payload(blocks, F.coalesce("total", F.lit(-1))).alias("payload")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back; per page: the size and digest of its
    payload, and whether its record holds it or refers to that of another page."""
    path = f"{state_root(spark)}/llm/archives/{new_version()}"
    write_archives(read_table(spark, data_dir, "pages"), path)
    field = lambda name: F.col("fields")[name]
    revisit = field("WARC-Type") == "revisit"
    return read_archives(spark, path).select(
        field("Page-ID").cast("long").alias("page_id"),
        F.when(revisit, field("Payload-Length").cast("long")).otherwise(F.octet_length("payload")).cast("long")
        .alias("payload_bytes"),
        F.when(revisit, F.substring_index(field("WARC-Payload-Digest"), ":", -1)).otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )
