"""Web archives (WARC) with a two-level index of their captures.

An archive is a set of files of separately compressed records. Its index has a line for each capture, sorted
by reversed host, path and page. Lines are compressed in blocks, and a small directory per index file names the
first key of each block. A lookup searches the index files' first keys, then one directory, and then reads one
block and one record, each by its byte range.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.llm.staging import ROW_KEY, fields, send_package, stored, with_row_keys
from achatlake.session import work_folder

# Payloads of at least this many bytes are stored once; later captures refer to the first.
LEAST_REVISIT_BYTES = 100
# Captures in a compressed block of the index, and bytes of a WARC file before the next begins.
BLOCK_LINES = 500
FILE_BYTES = 256 << 20
DATE = "1970-01-01T00:00:00Z"
# Captures that a task reads back.
TASK_CAPTURES = 5_000
# Payloads that it holds at once.
BATCH_BYTES = 16 << 20


def url_key(url: str | None) -> str:
    """Host labels reversed and joined by commas, then path and query: ``com,example,www)/a?b=1``.

    A text that is no URL is its own key, in lower case; null gives an empty key.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").lower()
    if not host:
        return (url or "").lower()
    default = {"http": 80, "https": 443}.get(parts.scheme)
    port = f":{port}" if port and port != default else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def warc_record(fields: dict[str, object], payload: bytes) -> bytes:
    """A WARC 1.1 record, compressed on its own so that it can be read alone.

    Its content is an HTTP answer with the payload as body, as archives of web pages have it.
    """
    answer = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
              .encode() + payload)
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(answer)}.items())
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + answer + b"\r\n\r\n") + packer.flush()


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    whole = zlib.decompress(record, wbits=31)
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """Write every page (columns ``page_id``, ``url``, ``html``) as a record under ``folder``, then the index.

    Among payloads that are equal and long enough, the one with the smallest page_id is stored, nulls last;
    the others are ``revisit`` records that refer to it. Files carry unique names and the index lists only those
    of finished tasks, so a task that runs twice leaves an unused file and no wrong entry.

    Returns the index files, one row each: ``first_key`` and ``first_name`` of their first line, and ``name``.
    Null html is an empty payload, null URLs have an empty key, and other columns are ignored. Records are
    named by the column ``key``, which must tell pages with the same URL apart; null is a name like others.
    """
    send_package(pages)
    whole = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select(_record_name(key).alias("name"), "page_id", "url", whole.alias("payload"),
                         F.sha2(whole, 256).alias("digest"))
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "name")
    firsts = (named.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
              .groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Ids travel as text: pandas would turn a column of numbers with a null into floats.
    records = (named.join(firsts, "digest", "left")
               .select("name", F.col("page_id").cast("string").alias("page_id"), "url", "digest",
                       F.octet_length("payload").alias("n_bytes"),
                       F.expr("if(first.name <> name, first.name, null)").alias("refers_to"),
                       F.expr("if(first.name <> name, string(first.page_id), null)").alias("refers_to_page"),
                       F.expr("if(first.name <> name, null, payload)").alias("payload")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, at = None, 0
        for batch in batches:
            lines = []
            for page in batch.itertuples(index=False):
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    file, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(posixpath.join(base, file), compression=None)
                record = warc_record(_fields(page), page.payload or b"")
                out.write(record)
                lines.append((url_key(page.url), page.name, file, at, len(record)))
                at += len(record)
            yield pd.DataFrame(lines, columns=["key", "name", "file", "start", "length"])
        if out:
            out.close()

    captures = stored(records.mapInPandas(write, "key string, name string, file string, start long, length long"),
                      "captures")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        directory, waiting, at, out = [], [], 0, None
        name = uuid.uuid4().hex

        def flush(lines: list) -> int:
            block = zlib.compress(json.dumps(lines).encode(), 1)
            out.write(block)
            directory.append([lines[0][:2], at, len(block)])
            return at + len(block)

        for batch in batches:
            if out is None and len(batch):
                out = store.open_output_stream(posixpath.join(base, f"{name}.idx"), compression=None)
            waiting += batch.values.tolist()
            while len(waiting) >= BLOCK_LINES:
                at = flush(waiting[:BLOCK_LINES])
                waiting = waiting[BLOCK_LINES:]
        if waiting:
            at = flush(waiting)
        if out:
            out.close()
            with store.open_output_stream(posixpath.join(base, f"{name}.dir"), compression=None) as small:
                small.write(json.dumps(directory).encode())
            first_key, first_name = directory[0][0]
            yield pd.DataFrame({"first_key": [first_key], "first_name": [first_name], "name": [name]})

    return stored(captures.repartitionByRange("key", "name").sortWithinPartitions("key", "name")
                  .mapInPandas(index, "first_key string, first_name string, name string"), "capture-index")


def _record_name(key: str) -> Column:
    """The values of a column as names of records; null is the empty name."""
    return F.coalesce(F.col(key).cast("string"), F.lit(""))


def _fields(page) -> dict[str, object]:
    """Header fields of a page's record. The URL keeps no line breaks, which would end its field."""
    revisit = page.refers_to is not None
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page.name}>",
              "WARC-Date": DATE, "WARC-Target-URI": " ".join((page.url or "").split()),
              "WARC-Payload-Digest": f"sha256:{page.digest}", "Content-Type": "application/http; msgtype=response"}
    if page.page_id is not None:
        fields["X-Page-ID"] = page.page_id
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{page.refers_to}>", "X-Payload-Length": page.n_bytes}
        if page.refers_to_page is not None:
            fields["X-Refers-To-Page-ID"] = page.refers_to_page
    return fields


def read_captures(wanted: DataFrame, folder: str, index: DataFrame, key: str = "page_id") -> DataFrame:
    """Look up captures by ``url`` and the column ``key`` that named them, and read their records.

    ``index`` is what :func:`write_archive` returned: a row for each index file, hence short. Returns
    ``page_id``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``refers_to`` and ``payload`` (null for
    revisits). A page without an id comes back without one, and ``refers_to`` is null if the page that a
    revisit refers to has none. Digest and size are taken from the payload read, or from the header of a revisit. Pages that
    the archive lacks are left out. Requests are sorted like the index, so that a block is read about once.
    """
    send_package(wanted)
    files = sorted((r["first_key"], r["first_name"], r["name"]) for r in index.collect())
    starts = [f[:2] for f in files]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        opened, directory, lines = (None, None), [], {}

        def fetch(name: str, start: int, length: int) -> bytes:
            nonlocal opened
            if opened[0] != name:
                opened = name, store.open_input_file(posixpath.join(base, name))
            return opened[1].read_at(length, start)

        part = block = -1
        for batch in batches:
            places = []
            for line in zip(batch["key"], batch["name"]):
                at = bisect_right(starts, line) - 1
                if at < 0:
                    continue
                if at != part:
                    part, block = at, -1
                    with store.open_input_stream(posixpath.join(base, f"{files[at][2]}.dir"), compression=None) as small:
                        directory = json.loads(small.read())
                nth = bisect_right(directory, list(line), key=lambda d: d[0]) - 1
                if nth != block:
                    block = nth
                    lines = {tuple(x[:2]): x[2:] for x in json.loads(zlib.decompress(
                        fetch(f"{files[at][2]}.idx", *directory[nth][1:])))}
                if line in lines:
                    places.append(lines[line])
            found, n_bytes = [], 0
            for place in sorted(places):
                found.append(_capture(*read_record(fetch(*place))))
                n_bytes += len(found[-1][-1] or b"")
                if n_bytes > BATCH_BYTES:
                    yield pd.DataFrame(found, columns=columns)
                    found, n_bytes = [], 0
            yield pd.DataFrame(found, columns=columns)

    @F.pandas_udf("string")
    def keys(urls: pd.Series) -> pd.Series:
        return urls.map(url_key, na_action=None)

    columns = ["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    requests = stored(wanted.select(keys("url").alias("key"), _record_name(key).alias("name")), "capture-requests")
    n_tasks = -(-requests.count() // TASK_CAPTURES) or 1
    return (requests.repartitionByRange(n_tasks, "key", "name").sortWithinPartitions("key", "name")
            .mapInPandas(read, "page_id string, record_type string, payload_digest string, payload_bytes long, "
                               "refers_to string, payload binary")
            .withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")}))


def _capture(fields: dict[str, str], payload: bytes) -> tuple:
    page_id = fields.get("X-Page-ID")
    if fields["WARC-Type"] == "revisit":
        return (page_id, "revisit", fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                int(fields["X-Payload-Length"]), fields.get("X-Refers-To-Page-ID"), None)
    return page_id, "response", hashlib.sha256(payload).hexdigest(), len(payload), None, payload


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder, then read each back through the index.

    Repeated pages and pages without an id come back one by one.
    """
    folder = work_folder(pages.sparkSession, "warc")
    rows = with_row_keys(pages, "pages").select(*fields(["page_id", "url", "html"]), ROW_KEY)
    index = write_archive(rows, folder, ROW_KEY)
    return read_captures(rows, folder, index, ROW_KEY).drop("payload")
