"""Detection and integrity checks for the supported image formats."""

import struct
import zlib

# Magic bytes and standard file extensions for each format.
SIGNATURES = {"png": b"\x89PNG\r\n\x1a\n", "jpeg": b"\xff\xd8\xff", "bmp": b"BM"}
EXTENSIONS = {"png": ("png",), "jpeg": ("jpg", "jpeg"), "bmp": ("bmp",)}

# JPEG start-of-scan (SOS) and end-of-image (EOI) markers.
_START_OF_SCAN = b"\xff\xda"
_END_OF_IMAGE = b"\xff\xd9"


def detect_format(data: bytes) -> str | None:
    return next(
        (name for name, magic in SIGNATURES.items() if data.startswith(magic)), None
    )


def is_complete(data: bytes) -> bool:
    """Check that an image file is not truncated. Codecs tolerate truncation, but handle it inconsistently."""
    match detect_format(data):
        case "jpeg":
            return data.find(_END_OF_IMAGE, data.find(_START_OF_SCAN)) >= 0
        case "bmp":
            return len(data) >= int.from_bytes(data[2:6], "little")
    offset = len(SIGNATURES["png"])
    while offset + 12 <= len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        crc_offset = offset + 8 + length
        if data[crc_offset : crc_offset + 4] != zlib.crc32(
            data[offset + 4 : crc_offset]
        ).to_bytes(4):
            return False
        if chunk_type == b"IEND":
            return True
        offset = crc_offset + 4
    return False
