"""Web archive files written and read as a table of record chunks.

A payload longer than a chunk becomes several archive records, the first one and
its continuations, as the format provides. Both ways, the table has one row per
record and chunk number, and digests grow chunk by chunk, so no step needs a
whole long record in memory at once.

Of pages with equal payloads the one with the smallest page_id is stored; the
others are revisits that refer to it. A null page counts as an empty payload.
Rows without a page_id have no record. Repeated rows have a record each, named by
page_id and a key of the row; one of them is stored and the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm.storage import stored, with_row_key

VERSION = "WARC/1.1\r\n"
CHUNK_BYTES = 1 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FIELD = re.compile(r"^([\w-]+): (.*?)\r?$", re.M)


def payload_chunks(payload: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[str]:
    """Cut a payload at characters, also inside anything that looks like a new record."""
    # A character takes 4 bytes at most.
    ends = [m.start() + 5 for m in re.finditer(re.escape(VERSION[:-1]), payload)]
    start = 0
    for end in [*ends, len(payload)]:
        while start < end or not payload:
            stop = min(end, start + max(1, chunk_bytes // 4))
            yield payload[start:stop]
            start = stop
            if not payload:
                return


def _record(kind: str, name: str, block: str, fields: dict[str, object]) -> str:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{name}>", **fields, "Content-Length": len(block.encode())}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + block + "\r\n"


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One text per archive record; the line separator that follows ends it."""
    for batch in batches:
        for name, url, html, first, date in batch.itertuples(index=False, name=None):
            html = html or ""
            digest = hashlib.sha1()
            size = 0
            for chunk in payload_chunks(html):
                digest.update(data := chunk.encode())
                size += len(data)
            common = {"WARC-Date": date, "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest.digest()).decode(),
                      "X-Payload-Length": size}
            if isinstance(url, str):
                common["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
            if first != name:
                refers = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                          "WARC-Refers-To": f"<urn:page:{first}>"}
                yield pd.DataFrame({"value": [_record("revisit", f"page:{name}", "", common | refers)]})
                continue
            chunks = payload_chunks(html)
            chunk, following, number = next(chunks), next(chunks, None), 1
            parts = {"Content-Type": "application/http;msgtype=response"}
            if following is not None:
                parts["WARC-Segment-Number"] = 1
            yield pd.DataFrame({"value": [_record("response", f"page:{name}", _HTTP + chunk, common | parts)]})
            while following is not None:
                chunk, following, number = following, next(chunks, None), number + 1
                parts = {"WARC-Date": date, "WARC-Segment-Origin-ID": f"<urn:page:{name}>", "WARC-Segment-Number": number}
                if following is None:
                    parts["WARC-Segment-Total-Length"] = size + len(_HTTP)
                yield pd.DataFrame({"value": [_record("continuation", f"page:{name}:{number}", chunk, parts)]})


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to compressed archive files in ``folder``.

    Pages whose payload is shorter than ``min_revisit_bytes`` are always stored.
    """
    pages, row = with_row_key(pages)
    payload = F.coalesce("html", F.lit(""))
    record = F.struct("page_id", F.hex(row).alias("row"))
    keyed = pages.where("page_id is not null").select(record.alias("record"), "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    # Stored, the table of repeated payloads has a known size: a small one is broadcast and no page moves.
    first = stored(keyed.where(F.octet_length(payload) >= min_revisit_bytes).groupBy("digest")
                   .agg(F.min("record").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    name = lambda r: F.concat_ws(":", r["page_id"], r["row"])
    placed = keyed.join(first, "digest", "left").select(
        name(F.col("record")).alias("name"), "url", "html", name(F.coalesce("first", "record")).alias("first"), F.lit(date).alias("date"))
    placed.mapInPandas(_records, "value string").write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["value"]:
            head, _, block = text.partition("\r\n\r\n")
            if not head:
                continue
            field = dict(_FIELD.findall(head))
            # Two line ends follow the block.
            block = block[:-4]
            if len(block.encode()) != int(field["Content-Length"]):
                raise ValueError(f"damaged record {field['WARC-Record-ID']}")
            kind = field["WARC-Type"]
            page, row = field["WARC-Segment-Origin-ID" if kind == "continuation" else "WARC-Record-ID"].strip("<>").split(":")[2:]
            refers = field.get("WARC-Refers-To")
            rows.append((int(page), row, int(field.get("WARC-Segment-Number", 0)), kind,
                         int(refers.strip("<>").split(":")[2]) if refers else None,
                         field.get("WARC-Payload-Digest", "").removeprefix("sha1:"), int(field.get("X-Payload-Length", 0)),
                         block.removeprefix(_HTTP) if kind == "response" else block))
        out = pd.DataFrame(rows, columns=["page_id", "row", "chunk", "record_type", "refers_to", "digest", "bytes", "data"])
        yield out.astype({"refers_to": "Int64"})


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The archives' payloads as rows of page_id, row (a record's own key), chunk (0: the only one, else from 1) and data."""
    return spark.read.option("lineSep", VERSION).text(folder).mapInPandas(
        _chunks, "page_id bigint, row string, chunk int, record_type string, refers_to bigint, digest string, bytes bigint, data string")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Check each record's payload against its stated digest; chunks of a record follow each other."""
    current = None  # page, row, type, refers_to, stated digest, bytes so far, running digest

    def finished() -> tuple:
        page, _, kind, refers, stated, size, digest = current
        found = base64.b32encode(digest.digest()).decode()
        if found != stated:
            raise ValueError(f"payload of page {page} does not match its digest")
        return page, size, found, kind, refers

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        rows = []
        for page, row, chunk, kind, refers, stated, size, data in batch.itertuples(index=False, name=None):
            if chunk > 1:
                if current is None or current[:2] != [page, row]:
                    raise ValueError(f"page {page} lacks its first chunk")
            elif current is not None:
                rows.append(finished())
                current = None
            if kind == "revisit":  # the payload is the other record's
                rows.append((page, size, stated, kind, int(refers)))
                continue
            if current is None:
                current = [page, row, kind, None, stated, 0, hashlib.sha1()]
            raw = data.encode()
            current[5] += len(raw)
            current[6].update(raw)
        yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
    if current is not None:
        yield pd.DataFrame([finished()], columns=columns).astype({"refers_to": "Int64"})


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Only records of several chunks are brought together, in order of their chunks.
    """
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    chunks = read_chunks(spark, folder)
    long = chunks.where("chunk > 0").repartition("page_id", "row").sortWithinPartitions("page_id", "row", "chunk")
    return chunks.where("chunk = 0").mapInPandas(_digests, schema).union(long.mapInPandas(_digests, schema))
