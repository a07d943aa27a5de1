"""Web archives (WARC 1.1) with an index that is written first.

Every task packs the pages it reads into an archive file of its own and returns
a line of the index for each record: file, offset, length, URL and digest. Only
files named in the index count, so what a lost task left behind is never read.
Records are compressed one by one, so each can be read alone.

To read, select lines of the index. They are sorted by place, neighbours are
joined into one read, and the records are cut out of it.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.session import materialize, run_folder

#: Payloads below this size are always stored: a record that refers to another is no smaller.
LEAST = 100
#: An archive file is closed at this size.
FILE_BYTES = 1 << 30
#: Records at most so far apart are read at once, up to so many bytes.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
#: Neighbouring part of an archive that goes to one task, and what a task reads in all.
STRETCH_BYTES, TASK_BYTES = 1 << 24, 1 << 27

INDEX = ("key string, url string, record_type string, refers_to string, payload_digest string, "
         "payload_bytes long, file string, offset long, length long")
RECORDS = ("key string, record_type string, refers_to string, url string, payload_digest string, "
           "payload_bytes long, payload binary")

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PERCENT = {c: f"%{c:02X}" for c in (*range(33), ord("<"), ord(">"), 127)}


def record(page: dict, date: str) -> bytes:
    """One record, not compressed. Headers of the page's own response stand before its payload."""
    name = "urn:page:{}".format
    first = page["refers_to"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    block = http if first is not None else http + page["payload"]
    headers = ["WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if page["key"] is not None:
        headers.append(f"WARC-Record-ID: <{name(page['key'])}>")
    if page["url"] is not None:
        headers.append(f"WARC-Target-URI: {page['url'].translate(_PERCENT)}")
    if first is not None:
        headers += [f"WARC-Refers-To: <{name(first)}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """Headers (names in lower case), those of the response (with ``http-`` before), and payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    found = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[:int(found["content-length"])].partition(b"\r\n\r\n")
    found |= {f"http-{k.lower()}": v
              for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}
    return found | {"payload": payload}


def repeated(pages: DataFrame) -> DataFrame:
    """key, payload_digest and refers_to of pages whose payload an earlier one (by ``id``) has."""
    seen = materialize(pages.filter(F.col("payload_bytes") >= LEAST)
                       .select("id", "payload_digest"), "payload_digests")
    shared = materialize(seen.groupBy("payload_digest")
                         .agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                         .filter("n > 1").drop("n"), "shared_payloads")
    return materialize(seen.join(shared, "payload_digest").filter("id != refers_to").distinct(),
                       "repeated_payloads")


def write_archives(pages: DataFrame, root: str, key: str = "page_id", url: str = "url",
                   html: str = "html", date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` to archives below ``root`` and return their index, stored there too.

    The payload is ``html`` in UTF-8 (null: empty). Of pages with equal payloads
    of at least ``LEAST`` bytes, that with the smallest key is a response and the
    others are revisits that refer to it; all smaller ones are responses. Rows
    equal in key and payload are alike: all responses or all revisits. A page
    without key is a response, without url its record has none. ``date`` is the
    time of capture (now, if not given). An empty table gives an empty index.
    """
    spark, folder = pages.sparkSession, f"{root.rstrip('/')}/archives/{uuid.uuid4().hex}"
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    taken = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    rows = taken.join(repeated(taken), ["id", "payload_digest"], "left").select(
        F.col("id").cast("string").alias("key"), "url",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("refers_to").cast("string").alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, at = None, 0
        for batch in batches:
            places = []
            for row in range(batch.num_rows):
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(6, wbits=31)
                page = {c: batch.column(i)[row].as_py() for i, c in enumerate(batch.schema.names)}
                data = packer.compress(record(page, date)) + packer.flush()
                out.write(data)
                places.append((f"{folder}/{name}", at, len(data)))
                at += len(data)
            files, offsets, lengths = zip(*places) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(files, pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], [*batch.schema.names[:-1], "file", "offset", "length"])
        if out:
            out.close()

    path = f"{root.rstrip('/')}/index/{uuid.uuid4().hex}"
    rows.mapInArrow(pack, INDEX).write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


def stretches(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """First and last place and end of each joined read; ``places`` are offsets and lengths, sorted."""
    first = 0
    for i in range(1, len(places) + 1):
        end = sum(places[i - 1])
        if (i == len(places) or places[i][0] - end > GAP_BYTES
                or sum(places[i]) - places[first][0] > READ_BYTES):
            yield first, i, end
            first = i


def read_records(selected: DataFrame) -> DataFrame:
    """The records at the places (file, offset, length) of ``selected`` lines of an index.

    All columns come from the records themselves. A revisit has no payload; its
    payload_digest and payload_bytes are those of the payload it refers to.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = opened = None
        for batch in batches:
            files = batch.column(0).to_pylist()
            places = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            cuts = [i for i in range(1, len(files)) if files[i] != files[i - 1]]
            for low, high in zip([0, *cuts], [*cuts, len(files)]):
                if low == high:
                    continue
                if files[low] != opened:
                    store, path = fs.FileSystem.from_uri(files[low])
                    source, opened = store.open_input_file(path), files[low]
                mine = places[low:high]
                for first, last, end in stretches(mine):
                    start = mine[first][0]
                    data, rows = source.read_at(end - start, start), []
                    for offset, length in mine[first:last]:
                        member = data[offset - start:offset - start + length]
                        rows.append(described(parsed(zlib.decompress(member, wbits=31))))
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    # the lines are small, but not what they stand for: without a number, few tasks would get them all
    size = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return (selected.select("file", "offset", "length").repartition(tasks, "file", stretch)
            .sortWithinPartitions("file", "offset").mapInArrow(look, RECORDS))


SCHEMA = pa.schema([("key", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("url", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def described(found: dict) -> dict:
    """A record's headers and payload as a row of ``RECORDS``."""
    def page(field: str) -> str | None:
        return found[field][len("<urn:page:"):-1] if field in found else None

    first = page("warc-refers-to")
    return {"key": page("warc-record-id"), "record_type": found["warc-type"], "refers_to": first,
            "url": found.get("warc-target-uri"),
            "payload_digest": found["warc-payload-digest"].removeprefix("sha256:"),
            "payload_bytes": int(found["http-content-length"]),
            "payload": found["payload"] if first is None else None}


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and read every record back: its type, and size and digest of its payload."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    kind = dict(pages.dtypes)["page_id"]
    back = read_records(write_archives(pages, run_folder(spark, "archives")))
    stored = F.col("payload").isNotNull()
    return back.select(
        F.col("key").cast(kind).alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
