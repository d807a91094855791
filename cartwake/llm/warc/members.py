"""Read multi-member gzip files so that a corrupt member does not affect the others."""

import zlib
from io import SEEK_CUR, RawIOBase
from typing import BinaryIO

GZIP_WBITS = 31

# Magic bytes at the start of every gzip member (RFC 1952).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_CHUNK_BYTES = 1 << 14


class GzipMemberReader(RawIOBase):
    """Decompresses all members of a seekable gzip file as a single stream.

    A corrupt or truncated member raises `zlib.error`, after which reading can resume at the
    next member.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._member = None
        self._start = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            offset = self._file.tell()
            compressed = self._file.read(_READ_CHUNK_BYTES)
            if self._member is None or self._member.eof:
                if not compressed:
                    return 0
                self._member, self._start = zlib.decompressobj(GZIP_WBITS), offset
            try:
                content = self._inflate(compressed, len(buffer))
            except zlib.error:
                self._skip_member()
                raise
        buffer[: len(content)] = content
        return len(content)

    def _inflate(self, compressed: bytes, max_length: int) -> bytes:
        decompressor = self._member
        content = decompressor.decompress(compressed, max_length)
        if not (compressed or content):
            raise zlib.error("a gzip member is cut short")
        unconsumed = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        self._file.seek(-len(unconsumed), SEEK_CUR)
        return content

    def _skip_member(self) -> None:
        """Seek to the next gzip header.

        The scan begins at the current member's start, because decompressing a truncated member
        can consume bytes from the next one.
        """
        self._member = None
        self._file.seek(self._start + 1)
        while len(chunk := self._file.read(_READ_CHUNK_BYTES)) >= len(_GZIP_MAGIC):
            if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
                self._file.seek(magic_offset - len(chunk), SEEK_CUR)
                return
            self._file.seek(1 - len(_GZIP_MAGIC), SEEK_CUR)
