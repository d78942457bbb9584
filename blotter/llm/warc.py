"""Write web archives (WARC 1.1, ISO 28500) and read them through a Parquet index.

Every record is a separate gzip member. While writing, each task emits the file, offset, length,
URL and digest of its records, and these rows become the index. A reader filters the index like any
table and fetches only the selected byte ranges, coalescing nearby ranges into a few large reads.

Each task attempt writes its own files, and only the attempt that Spark commits is indexed. A lost
executor can therefore leave an orphan file behind, but never an incorrect or duplicate record.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, startswith, xxhash64

from blotter.llm.batches import slice_batches
from blotter.operators.joins import broadcast_if_small
from blotter.sources.files import HadoopFolder

_MIB = 1024 * 1024
_STREAM_BYTES = 256 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_ID_PREFIX = "urn:page:"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_METADATA_COLUMNS = {
    "page_id": "long",
    "record_id": "string",
    "url": "string",
    "record_type": "string",
    "digest": "string",
}
_INDEX_COLUMNS = _METADATA_COLUMNS | {
    "file": "string",
    "offset": "long",
    "length": "long",
}
_RECORD_COLUMNS = _METADATA_COLUMNS | {
    "refers_to": "long",
    "payload_bytes": "long",
    "payload": "binary",
}
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


class Archive:
    """A folder of ``records/*.warc.gz`` and their ``index``, on storage that executors share.

    Args:
        records: Where the files lie instead, such as the folder of a crawl that is to be indexed.
    """

    def __init__(
        self, spark: SparkSession, path: str, records: str | None = None
    ) -> None:
        self._spark = spark
        self._index_path = f"{path}/index"
        self._records_path = records or f"{path}/records"
        self._records_uri = HadoopFolder(spark, self._records_path).uri

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1024 * _MIB,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> None:
        """Write one record per page to a new archive, with the UTF-8 HTML as its payload.

        Payloads are deduplicated: among pages with the same payload, the one with the smallest id
        is a ``response`` and the others are ``revisit`` records that refer to it, unless the
        payload is shorter than ``min_revisit_bytes``. Null HTML becomes an empty payload, a null
        URL becomes ``about:blank``, and invalid URL characters are percent-encoded. Duplicate input
        rows are each written, and rows with a null id are dropped.
        """
        pages = pages.select(
            pages[id_col].cast("long").alias("doc_id"),
            pages[url_col].cast("string").alias("url"),
            coalesce(pages[html_col].cast("binary"), lit(b"")).alias("text"),
        ).filter("doc_id IS NOT NULL")
        fast_hash = xxhash64("text")
        strong_hash = sha2("text", 256)
        duplicates = (
            pages.filter(
                F.length("text") >= min_revisit_bytes if min_revisit_bytes else "true"
            )
            .groupBy(fast_hash.alias("quick"), strong_hash.alias("strong"))
            .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
            .filter("original < last")
        )
        # Only xxhash64 is an equi-join key, so SHA-256 is recomputed only for matching rows.
        join_condition = (fast_hash == col("quick")) & startswith(strong_hash, "strong")
        write_partition = partial(
            _write_files,
            uri=self._records_uri,
            date=(captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ"),
            file_bytes=file_bytes,
        )
        (
            pages.join(broadcast_if_small(duplicates), join_condition, "left")
            .selectExpr(
                "doc_id", "url", "text", "nullif(original, doc_id) AS refers_to"
            )
            .mapInArrow(write_partition, _to_ddl(_INDEX_COLUMNS))
            .write.parquet(self._index_path)
        )

    def build_index(self, task_bytes: int = 256 * _MIB) -> None:
        """Index WARC files written by another tool, streaming through each file once.

        Their records have a null ``page_id``. A truncated or corrupt file fails the job.
        """
        reader = self._spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.warc.gz"
        )
        files = reader.load(self._records_path).select("_metadata.file_name", "length")
        [(total_bytes,)] = files.selectExpr("coalesce(sum(length), 0)").collect()
        (
            files.repartition(1 + total_bytes // task_bytes, "file_name")
            .mapInArrow(
                partial(_index_files, uri=self._records_uri), _to_ddl(_INDEX_COLUMNS)
            )
            .write.parquet(self._index_path)
        )

    def index(self) -> DataFrame:
        """Return each record's ids, ``url``, ``record_type``, payload ``digest`` and location."""
        return self._spark.read.schema(_to_ddl(_INDEX_COLUMNS)).parquet(
            self._index_path
        )

    def read(
        self,
        where: Column | str = "true",
        payloads: bool = True,
        gap_bytes: int = 64 * 1024,
        read_bytes: int = 4 * _MIB,
    ) -> DataFrame:
        """Read and parse the records whose index rows match the ``where`` predicate.

        A record that does not match its checksum or its index row fails the job.

        Args:
            payloads: Whether to return payloads. If false, they are still read, measured and
                verified.
            gap_bytes: Maximum gap between records that are fetched in a single read.
            read_bytes: Size of the file splits that are distributed across tasks. A read extends
                at most one record past the end of its split.

        Returns:
            ``page_id``, ``record_id``, ``url``, ``record_type``, and the base32 SHA-1 ``digest``
            and ``payload_bytes`` of the full payload. For a revisit, ``refers_to`` is the id of the
            page that holds the payload; every other record has its own ``payload``.
        """
        entries = self.index().filter(where)
        entries = entries.selectExpr(
            "file", f"offset div {read_bytes} AS stretch", "offset", "length", "digest"
        )
        # Index rows are tiny, so derive the partition count from the bytes they reference.
        [(total_bytes,)] = entries.selectExpr("coalesce(sum(length), 0)").collect()
        read_partition = partial(
            _read_ranges, uri=self._records_uri, gap_bytes=gap_bytes, payloads=payloads
        )
        return (
            entries.repartition(1 + total_bytes // (2 * read_bytes), "file", "stretch")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, _to_ddl(_RECORD_COLUMNS))
        )


def coalesce_ranges(entries: Iterable[dict], gap_bytes: int) -> Iterator[list[dict]]:
    """Group sorted index rows so that each group can be fetched with a single range read."""
    group = []
    for entry in entries:
        if group and (
            (entry["file"], entry["stretch"])
            != (group[-1]["file"], group[-1]["stretch"])
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > gap_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to new WARC files and yield their index rows."""
    fs, directory = FileSystem.from_uri(uri)
    pending_batches = slice_batches(batches, min(file_bytes, 2 * _MIB))
    batch = next(pending_batches, None)
    while batch is not None:
        fs.create_dir(directory)
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(
            f"{directory}/{file_name}", compression=None
        ) as stream:
            while batch is not None and offset < file_bytes:
                entries, members = [], []
                for page in batch.to_pylist():
                    entry, member = _format_record(page, date)
                    entries.append(
                        entry
                        | {"file": file_name, "offset": offset, "length": len(member)}
                    )
                    members.append(member)
                    offset += len(member)
                stream.write(b"".join(members))
                yield _to_record_batch(entries, _INDEX_COLUMNS)
                batch = next(pending_batches, None)


def _index_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    for file_name in (
        name for batch in batches for name in batch["file_name"].to_pylist()
    ):
        with fs.open_input_stream(
            f"{directory}/{file_name}", compression=None
        ) as stream:
            entries = (
                _parse_record(record)
                | dict(payload=None, file=file_name, offset=offset, length=length)
                for offset, length, record in _iter_gzip_members(stream, file_name)
            )
            while chunk := list(islice(entries, 10_000)):
                yield _to_record_batch(chunk, _INDEX_COLUMNS)


def _iter_gzip_members(
    stream: pa.NativeFile, file_name: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, data = 0, b""
    while data := data or stream.read(_STREAM_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(data)
        parts = [decompressor.decompress(data)]
        while not decompressor.eof:
            if not (data := stream.read(_STREAM_BYTES)):
                raise ValueError(
                    f"{file_name} is cut off in the record at byte {offset}."
                )
            parts.append(decompressor.decompress(data))
            length += len(data)
        data = decompressor.unused_data
        yield offset, length - len(data), b"".join(parts)
        offset += length - len(data)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str, gap_bytes: int, payloads: bool
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for group in coalesce_ranges(entries, gap_bytes):
        start = group[0]["offset"]
        end = group[-1]["offset"] + group[-1]["length"]
        with fs.open_input_file(f"{directory}/{group[0]['file']}") as file:
            data = memoryview(file.read_at(end - start, start))
        records, batch_bytes = [], 0
        for entry in group:
            member = data[entry["offset"] - start :][: entry["length"]]
            record = _parse_record(zlib.decompress(member, wbits=_GZIP_WBITS))
            if record["digest"] != entry["digest"]:
                raise ValueError(
                    f"Wrong digest at byte {entry['offset']} of {entry['file']}."
                )
            records.append(record if payloads else record | {"payload": None})
            batch_bytes += len(record["payload"] or b"")
            if batch_bytes > 4 * _MIB or entry is group[-1]:
                yield _to_record_batch(records, _RECORD_COLUMNS)
                records, batch_bytes = [], 0


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index metadata and its gzip-compressed WARC record."""
    payload = page["text"]
    is_revisit = page["refers_to"] is not None
    entry = {
        "page_id": page["doc_id"],
        "record_id": f"{_RECORD_ID_PREFIX}{page['doc_id']}",
        "url": quote(page["url"] or _PLACEHOLDER_URL, safe=_URL_SAFE_CHARS),
        "record_type": "revisit" if is_revisit else "response",
        "digest": _digest(payload),
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": f"<{entry['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": entry["url"],
        "WARC-Payload-Digest": f"sha1:{entry['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = f"<{_RECORD_ID_PREFIX}{page['refers_to']}>"
        warc_headers["WARC-Truncated"] = "length"
    record = _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"
    return entry, zlib.compress(record, level=3, wbits=_GZIP_WBITS)


def _parse_record(content: bytes) -> dict:
    warc_headers, body = _parse_headers(content)
    http_headers = {}
    payload = body[: int(warc_headers["content-length"])]
    if body[len(payload) :] != b"\r\n\r\n":
        raise ValueError(
            f"Record {warc_headers['warc-record-id']} is not a gzip member of its own."
        )
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    record = {
        "page_id": _parse_page_id(warc_headers["warc-record-id"]),
        "record_id": warc_headers["warc-record-id"].strip("<>"),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": warc_headers["warc-type"],
    }
    if record["record_type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        return record | {
            "digest": warc_headers.get("warc-payload-digest", "").removeprefix("sha1:")
            or None,
            "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
            "payload_bytes": (
                int(content_length) if content_length.isdecimal() else None
            ),
            "payload": None,
        }
    return record | {
        "digest": _digest(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_block, _, body = message.partition(b"\r\n\r\n")
    headers = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in headers}, body


def _parse_page_id(record_id: str) -> int | None:
    _, has_prefix, page_id = record_id.strip("<>").partition(_RECORD_ID_PREFIX)
    return int(page_id) if has_prefix else None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def _to_record_batch(rows: list[dict], columns: dict[str, str]) -> pa.RecordBatch:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.RecordBatch.from_pylist(rows, schema)
