"""WARC archives: from one gzip stream per file to one gzip member per record.

An archive compressed as a whole can only be read from its start.  The
normaliser inflates such a stream once, writes every record as a gzip member
of its own and notes each member's place in an index, so that later readers
fetch single records.

Archives lie in shared storage.  Spark writes them and lists them; tasks
stream them through ``pyarrow.fs``, which opens the same addresses.  A task
that is run again writes a new file under a new name, and the index names
only the files of tasks that counted.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.sources.report_writer import materialize, scratch_dir

CRLF = "\r\n"
GZIP = 31  # zlib window bits for the gzip format
CHUNK = 1 << 20
LEVEL = 5
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

INDEX = (
    "archive string, offset long, length long, record_id string, record_type string, "
    "refers_to string, payload_digest string"
)
RECORDS = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of the payload's UTF-8 bytes in upper-case base32, as WARC
    headers hold it: five hexadecimal digits make four base32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(digest.substr(5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """One WARC record per row of ``pages (page_id, url, html)`` as text in
    column ``record``, without the two line ends that close a record.

    Of pages with equal html of at least ``min_revisit_bytes`` bytes, the one
    with the smallest page_id is a ``response`` and the others are
    ``revisit`` records that refer to it and repeat no payload.  Null html is
    an empty payload; a null url leaves out the target address; line ends in
    a url become blanks.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"))
    long_enough = F.octet_length("html") >= min_revisit_bytes
    firsts = rows.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Only payloads that repeat need a partner, so this side stays small.
    tagged = rows.join(firsts.where("n > 1").drop("n"), "digest", "left")
    revisit = F.coalesce(long_enough & (F.col("first") != F.col("page_id")), F.lit(False))
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    record = F.concat(
        F.lit("WARC/1.1" + CRLF),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.translate("url", "\r\n", "  ")),
        header("WARC-Refers-To", F.when(revisit, urn("first"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )
    return tagged.select(record.alias("record"))


def write_streams(records: DataFrame, out: str) -> None:
    """Write text records as archives of one gzip stream each, one per task."""
    records.write.option("compression", "gzip").option("lineSep", CRLF * 2).text(out)


class StreamReader:
    """Bytes of a gzip file of one or more members, inflated as needed."""

    def __init__(self, stream):
        self.stream, self.inflater, self.buffer = stream, zlib.decompressobj(GZIP), bytearray()
        self.packed = b""

    def _fill(self) -> bool:
        if not self.packed:
            self.packed = self.stream.read(CHUNK)
            if not self.packed:
                return False
        if self.inflater.eof:
            self.inflater = zlib.decompressobj(GZIP)
        self.buffer += self.inflater.decompress(self.packed, CHUNK)
        self.packed = self.inflater.unused_data or self.inflater.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to and including ``mark``; None at the end."""
        start = 0
        while (at := self.buffer.find(mark, start)) < 0:
            start = max(0, len(self.buffer) - len(mark) + 1)
            if not self._fill():
                return None
        return self._take(at + len(mark))

    def parts(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in parts of bounded length."""
        while size:
            if not self.buffer and not self._fill():
                raise EOFError("archive ends within a record")
            part = self._take(min(size, len(self.buffer)))
            size -= len(part)
            if part:
                yield part

    def _take(self, size: int) -> bytes:
        out = bytes(self.buffer[:size])
        del self.buffer[:size]
        return out


def parse_head(head: bytes) -> dict[str, str]:
    """Header fields of a record by lower-case name."""
    lines = head.decode("utf-8", "replace").split(CRLF)[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _open(address: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(address)


def _normalise(frames: Iterator[pd.DataFrame], out: str) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for source in frame["path"]:
            name = f"{out}/{uuid.uuid4().hex}.warc.gz"
            store, path = _open(name)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            files, place = _open(source)
            rows, offset = [], 0
            with files.open_input_stream(place, compression=None) as packed, store.open_output_stream(path, compression=None) as target:
                reader = StreamReader(packed)
                while head := reader.until(b"\r\n\r\n"):
                    fields = parse_head(head)
                    member, length = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), 0
                    length += target.write(member.compress(head)) or 0
                    for part in reader.parts(int(fields["content-length"]) + 4):
                        length += target.write(member.compress(part)) or 0
                    length += target.write(member.flush()) or 0
                    length, offset = target.tell() - offset, target.tell()
                    rows.append((
                        name, offset - length, length, fields["warc-record-id"], fields["warc-type"],
                        fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                    ))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])


def normalise_archives(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Rewrite every gzip file in folder ``source`` with one member per
    record, in folder ``out`` (by default a new one in shared scratch).

    Returns the index, which also lies beside the archives: archive, offset
    and length of each member, record_id, record_type, refers_to and
    payload_digest.  Files are streamed, so neither a long archive nor a long
    record has to fit in memory.  Empty files give no rows.
    """
    out = out or scratch_dir(spark, "warc")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    index = f"{out}/index"
    files.mapInPandas(lambda frames: _normalise(frames, out), INDEX).write.parquet(index)
    return spark.read.parquet(index)


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for archive, members in frame.groupby("archive"):
            files, path = _open(archive)
            with files.open_input_file(path) as source:
                for m in members.sort_values("offset").itertuples():
                    source.seek(m.offset)
                    head, _, body = zlib.decompress(source.read(m.length), GZIP).partition(b"\r\n\r\n")
                    fields = parse_head(head)
                    block = body[: int(fields["content-length"])]
                    size, digest = None, fields.get("warc-payload-digest", "").rpartition(":")[2]
                    if fields["warc-type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), size, digest))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"payload_bytes": "Int64"})


def read_records(index: DataFrame) -> DataFrame:
    """Fetch every record of ``index`` by its place and describe its payload:
    record_id, record_type, refers_to, payload_bytes and payload_digest, both
    of the full payload.  Revisits take the length from the record they refer
    to."""
    read = materialize(index.select("archive", "offset", "length").mapInPandas(_read, RECORDS), "warc_records")
    full = read.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full"))
    revisits = read.where("refers_to is not null").join(full, "refers_to", "left")
    first = read.where("refers_to is null")
    return first.unionByName(revisits.withColumn("payload_bytes", F.col("full")).drop("full"))


def page_payloads(archives: DataFrame) -> DataFrame:
    """Records read back by :func:`read_records`, by page: page_id,
    payload_bytes, payload_digest, record_type, refers_to (a page_id)."""
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)")
    return archives.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
