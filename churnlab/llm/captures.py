"""Web archives: writing captures as WARC files and merging their indexes into one history.

Archives are written by Spark's text writer, so they land on any file system
Spark can reach, and the file of a lost task is written again.  Each archive
is read back into a run of index entries sorted by URL key and time.  The runs
are dealt out by key range and every range is merged from its runs with a
loser tree, which gives one globally ordered capture history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored in full each time.
SMALL = 100
#: Index entries that one task merges in memory.
RANGE = 200_000
#: What a revisit record has in common with the one it refers to, in the standard's terms.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"

ENTRY = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("url_key", pa.string()),
    ("captured_at", pa.string()), ("archive", pa.string()), ("offset", pa.int64()),
])
_ENTRY_SQL = ", ".join(f"`{f.name}` {'long' if f.type == pa.int64() else 'string'}" for f in ENTRY)


def url_key(url: str | None) -> str:
    """The URL without scheme and with its host labels reversed, so that one site's captures sort together.

    A null URL has an empty key; text that has no host is its own key.
    """
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname, parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}"


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with size and digest of each payload, and ``refers_to`` for payloads held before.

    Of equal payloads of at least SMALL bytes, the one with the smallest
    page_id is stored and the others refer to it.  Repeated rows of that
    page_id are stored too.  A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select(
        "page_id", "url", "captured_at", html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(F.encode(html, "UTF-8"), 256).alias("payload_digest"),
    )
    originals = (
        sized.where(F.col("payload_bytes") >= SMALL)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .withColumnsRenamed({"payload_digest": "key"})
        .drop("copies")
    )
    # Small payloads have no original; a key of their own spreads them, since very many may be empty.
    own = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    keyed = sized.withColumn("key", F.when(F.col("payload_bytes") >= SMALL, F.col("payload_digest")).otherwise(own))
    is_original = F.col("page_id").eqNullSafe(F.col("original"))
    return keyed.join(originals, "key", "left").withColumn("refers_to", F.when(~is_original, F.col("original"))).drop("key")


def _field(name: str, value: Column) -> Column:
    """A header line; none for a null value.  Line breaks inside the value are percent-encoded."""
    text = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), text, F.lit("\r\n")), F.lit(""))


def _page_urn(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to archives in the new ``folder``.

    ``captured_at`` dates the rows for which the table has no date in a column of
    that name.  A revisit record holds only the HTTP header, which tells the
    payload's size.  Other columns of the table are not used.  A gzipped archive
    is one stream; with ``compression="none"`` archives take more room, but
    ``record_at`` reads single records by their offset.
    """
    dates = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(None)
    pages = pages.withColumn("captured_at", F.coalesce(dates, F.lit(captured_at)))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(END),
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.coalesce(_page_urn("page_id"), F.lit("<urn:page:>"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.col("captured_at")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("WARC-Refers-To", _page_urn("refers_to")),
        _field("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", F.octet_length(http) + F.octet_length(body)),
        F.lit("\r\n"), http, body,
    )
    rows = with_originals(pages).select(record.alias("value"))
    rows.write.option("lineSep", END).option("compression", compression).text(folder)


def record_at(file: BinaryIO, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and content of the record that starts at ``offset`` of an unpacked WARC file."""
    file.seek(offset)
    file.readline()
    headers = {}
    while (line := file.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers, file.read(int(headers["content-length"]))


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked archive, headers and content of every record of a WARC file, gzipped or not."""
    packed = archive.startswith(b"\x1f\x8b")
    with gzip.open(io.BytesIO(archive)) if packed else io.BytesIO(archive) as file:
        while True:
            offset, line = file.tell(), file.readline()
            if not line:
                return
            if line.strip():
                yield offset, *record_at(file, offset)


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def index_entry(archive: str, offset: int, headers: dict[str, str], content: bytes) -> dict:
    """What the index tells of one record; size and digest of stored payloads come from the payload itself."""
    http, _, payload = content.partition(END.encode())
    url = headers.get("warc-target-uri")
    if headers["warc-type"] == "revisit":
        size = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _page_number(headers["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
        "record_type": headers["warc-type"], "refers_to": _page_number(headers.get("warc-refers-to")),
        "url": url, "url_key": url_key(url), "captured_at": headers["warc-date"], "archive": archive, "offset": offset,
    }


def _place(entry: dict) -> tuple[str, str, int]:
    return entry["url_key"], entry["captured_at"], -1 if entry["page_id"] is None else entry["page_id"]


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name = path.as_py().rpartition("/")[2]
            entries = [index_entry(name, *record) for record in records(content.as_py())]
            yield pa.RecordBatch.from_pylist(sorted(entries, key=_place), schema=ENTRY)


def write_index(spark: SparkSession, archives: str, folder: str) -> None:
    """Read every archive back and write its index entries, sorted, as one run to the new ``folder``."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    files.mapInArrow(_sorted_runs, _ENTRY_SQL).write.parquet(folder)


def merge_order(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The items of sorted runs in order, by a tree of losers.

    Every inner node keeps the run that lost there, so the next item after an
    output needs one comparison per level.
    """
    done = (True,)
    rest = [iter(run) for run in runs]
    heads = [next(((False, item) for item in run), done) for run in rest]
    losers = [-1] * len(runs)

    def play(run: int) -> int:
        node = (run + len(runs)) // 2
        while node:
            if losers[node] < 0:  # the first of two to arrive while the tree is built waits here
                losers[node] = run
                return -1
            if heads[losers[node]] < heads[run]:
                run, losers[node] = losers[node], run
            node //= 2
        return run

    winner = max((play(run) for run in range(len(runs))), default=-1)
    while winner >= 0 and heads[winner] != done:
        yield heads[winner][1]
        heads[winner] = next(((False, item) for item in rest[winner]), done)
        winner = play(winner)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, schema=ENTRY).combine_chunks()
    runs: dict[str, list[tuple]] = {}
    columns = (table[name].to_pylist() for name in ("archive", "url_key", "captured_at", "page_id"))
    for row, (archive, key, time, page_id) in enumerate(zip(*columns)):
        runs.setdefault(archive, []).append((key, time, -1 if page_id is None else page_id, row))
    order = [item[-1] for item in merge_order(list(runs.values()))]
    yield from table.take(pa.array(order, pa.int64())).to_batches()


def capture_history(index: DataFrame) -> DataFrame:
    """All index entries in one order by URL key, time and page id, over the partitions in turn.

    ``index`` holds the runs of ``write_index``.  The range bounds include
    time and page, so captures of one much-visited URL spread over many tasks.
    There are as many ranges as keep each near RANGE entries.
    """
    place = ("url_key", "captured_at", F.coalesce("page_id", F.lit(-1)))
    ranges = index.select(*ENTRY.names).repartitionByRange(index.count() // RANGE + 1, *place)
    # Spark restores the runs, which the shuffle has mixed, and spills where they are long.
    return ranges.sortWithinPartitions("archive", *place).mapInArrow(_merged, _ENTRY_SQL)
