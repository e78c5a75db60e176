"""Read and write WARC 1.1 records (ISO 28500) in Zstandard files with an embedded dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame holding the
dictionary comes first, followed by one frame per record, which allows random access by offset.
"""

import io
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, cycle, islice
from typing import BinaryIO

import zstandard

DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
DICTIONARY_BYTES = 110 * 2**10
# The dictionary is trained on a file's first TRAINING_BYTES, split into samples of _SAMPLE_BYTES.
TRAINING_BYTES = 4 * 2**20
_SAMPLE_BYTES = 2**14
_MIN_SAMPLES = 16

Headers = dict[str, str]


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialise a complete WARC record, adding the ``Content-Length`` header."""
    fields = headers | {"Content-Length": str(len(block))}
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def write_archive(file: BinaryIO, records: Iterable[bytes], level: int) -> None:
    """Write one or more records, buffering only those used to train the dictionary."""
    records = iter(records)
    training_records = []
    buffered_bytes = 0
    while buffered_bytes < TRAINING_BYTES and (record := next(records, None)):
        training_records.append(record)
        buffered_bytes += len(record)
    dictionary = _train_dictionary(training_records, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    file.write(
        DICTIONARY_MAGIC + struct.pack("<I", len(compressed_dict)) + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(training_records, records):
        file.write(compressor.compress(record))


def read_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict | None:
    """Return the dictionary from the first frame, decompressing it if needed, or None if absent."""
    if not archive.startswith(DICTIONARY_MAGIC):
        return None
    content = archive[8 : 8 + struct.unpack_from("<I", archive, 4)[0]]
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)


def read_archive(archive: bytes) -> Iterator[tuple[int, Headers, bytes]]:
    """Yield the offset, headers (keyed by lowercase name) and content block of each record.

    A truncated or corrupt archive raises an error instead of silently dropping records.
    """
    decompressor = zstandard.ZstdDecompressor(read_dictionary(archive))
    view, position = memoryview(archive), 0
    while position < len(archive):
        offset = position
        frame_decompressor = decompressor.decompressobj()
        record_buffer = io.BytesIO()
        while not frame_decompressor.eof:
            if position == len(archive):
                raise ValueError(f"the record at offset {offset} is cut off")
            chunk = view[position : position + _SAMPLE_BYTES]
            record_buffer.write(frame_decompressor.decompress(chunk))
            position += len(chunk) - len(frame_decompressor.unused_data)
        if record_buffer.tell():
            yield offset, *_parse_record(record_buffer.getvalue())


def _parse_record(record: bytes) -> tuple[Headers, bytes]:
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    version, *header_lines = raw_headers.decode().split("\r\n")
    fields = (line.partition(":") for line in header_lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = int(headers.get("content-length", len(body)))
    if not version.startswith("WARC/") or body[content_length:] != b"\r\n\r\n":
        raise ValueError("a frame does not hold exactly one WARC record")
    return headers, body[:content_length]


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [
        record[start : start + _SAMPLE_BYTES]
        for record in records
        for start in range(0, min(len(record), TRAINING_BYTES), _SAMPLE_BYTES)
    ]
    # Training fails with too few samples, and a large dictionary isn't worthwhile for a small file.
    samples = list(islice(cycle(samples), max(len(samples), _MIN_SAMPLES)))
    dict_size = min(DICTIONARY_BYTES, max(sum(map(len, samples)) // 20, 2**10))
    return zstandard.train_dictionary(
        dict_size, samples, k=512, d=8, split_point=1.0, level=level
    )
