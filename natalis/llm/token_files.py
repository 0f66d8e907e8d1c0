"""Token ids in files of independently compressed documents.

A file is a row of zstandard frames, one for each document, each with a checksum
of its content, and ends with a seek table that says where every document's frame
lies, how many ids it holds and what their CRC-32 is. A reader decompresses the
frames it wants and no others. After every frame, and after the table, stands an
empty skippable frame, so any zstandard tool can read a whole file.

Ids are little-endian: 2 bytes each where the vocabulary fits, else 4.

    frame, empty frame, frame, empty frame, ..., seek table, empty frame

Documents lie in ascending order of doc_id, within files and from file to file;
those without a doc_id come first. Repeated rows are repeated in the files. Null
and empty texts hold the end id alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.llm.byte_bpe import byte_encoder
from natalis.llm.storage import stored

# An empty skippable frame. Spark writes it after every row.
BREAK = "P*M\x18\0\0\0\0"

_TABLE = b"\x5e\x2a\x4d\x18"
_ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("at", "<u8"), ("size", "<u4"), ("tokens", "<u8"), ("crc", "<u4")])
# Documents, bytes per id, mark of this format.
_FOOT = "<QB4s"
_MARK = b"ntok"


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text), each ended by ``end_id``, to ``folder``.

    Rows are dealt to files by ranges of doc_id; rows of one much repeated
    doc_id are split by their text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        encoder = byte_encoder(tokenizer)
        width = 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4
        frames = zstandard.ZstdCompressor(level=3, write_checksum=True)
        entries, at = [np.zeros(0, _ENTRY)], 0
        for batch in batches:
            rows, own = [], np.zeros(len(batch), _ENTRY)
            own["known"] = batch["doc_id"].notna()
            own["doc_id"] = batch["doc_id"].fillna(0)
            for i, text in enumerate(batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(end_id))
                frame = frames.compress(ids.astype(f"<u{width}").tobytes())
                own[i]["at"], own[i]["size"], own[i]["tokens"], own[i]["crc"] = at, len(frame), ids.size, zlib.crc32(ids.astype("<u4").tobytes())
                at += len(frame) + len(BREAK)
                rows.append(frame)
            entries.append(own)
            yield pd.DataFrame({"frame": rows})
        table = np.concatenate(entries)
        body = table.tobytes() + struct.pack(_FOOT, table.size, width, _MARK)
        yield pd.DataFrame({"frame": [_TABLE + struct.pack("<I", len(body)) + body]})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    rows.mapInPandas(write, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", BREAK).text(folder)


def seek_table(content: bytes) -> tuple[np.ndarray, int]:
    """The documents of a file's content (doc_id, known, at, size, tokens, crc) and the bytes an id takes."""
    end = len(content) - len(BREAK) - struct.calcsize(_FOOT)
    count, width, mark = struct.unpack_from(_FOOT, content, end)
    if mark != _MARK:
        raise ValueError("this is no file of token ids, or its end is missing")
    return np.frombuffer(content, _ENTRY, count, end - count * _ENTRY.itemsize), width


def read_token_files(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None, keep_ids: bool = True) -> DataFrame:
    """Documents of the token files in ``folder``: doc_id, start, n_tokens, ids_crc32 and token_ids.

    ``start`` is the number of ids of all documents before this one. With
    ``doc_ids`` only those documents are decompressed and returned. Every
    document read is checked against its two checksums. Without ``keep_ids`` the
    ids themselves are left out of the result.
    """
    wanted = None if doc_ids is None else np.array(sorted(set(doc_ids)), np.int64)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        frames = zstandard.ZstdDecompressor()
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                table, width = seek_table(content)
                start = np.cumsum(table["tokens"]) - table["tokens"]
                at = np.arange(table.size) if wanted is None else np.flatnonzero(np.isin(table["doc_id"], wanted) & (table["known"] == 1))
                for part in np.array_split(at, 1 + at.size // 1000):
                    rows = []
                    for doc in table[part]:
                        raw = frames.decompress(content[doc["at"]:int(doc["at"]) + int(doc["size"])])
                        ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                        crc = zlib.crc32(ids.tobytes())
                        if crc != doc["crc"] or ids.size != doc["tokens"]:
                            raise ValueError(f"the ids of document {doc['doc_id']} in {path} are damaged")
                        rows.append((crc, ids.tolist() if keep_ids else None))
                    yield pd.DataFrame({
                        "path": path, "doc_id": pd.array(np.where(table["known"][part] == 1, table["doc_id"][part], 0), "Int64"),
                        "known": table["known"][part] == 1, "start": start[part].astype(np.int64), "n_tokens": table["tokens"][part].astype(np.int64),
                        "ids_crc32": [r[0] for r in rows], "token_ids": [r[1] for r in rows]})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"], "tokens": [int(seek_table(c)[0]["tokens"].sum()) for c in batch["content"]]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    # One row a file; files are numbered in the order of their documents.
    sizes = stored(files.mapInPandas(measure, "path string, tokens bigint"))
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("bigint")
    before = sizes.select("path", (F.sum("tokens").over(Window.orderBy(number)) - F.col("tokens")).alias("before"))
    found = files.mapInPandas(read, "path string, doc_id bigint, known boolean, start bigint, n_tokens bigint, ids_crc32 bigint, token_ids array<int>")
    return found.join(before, "path").select(
        F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32",
        *(["token_ids"] if keep_ids else []))
