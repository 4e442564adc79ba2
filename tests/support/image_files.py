"""Helpers to encode test images and to decode them with the JVM codecs as a reference implementation."""

import struct
import zlib

import numpy as np

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGB_ALPHA = 6
# Adam7 interlacing pass number for each pixel of an 8 x 8 tile.
ADAM7_PATTERN = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def random_pixels(seed, height=6, width=9, channels=3, levels=256):
    return np.random.default_rng(seed).integers(0, levels, (height, width, channels))


def encode_png(
    samples,
    colour_type=RGB,
    bit_depth=8,
    filters=(0, 1, 2, 3, 4),
    interlaced=False,
    palette=None,
):
    height, width, channels = samples.shape
    passes = np.tile(
        [list(map(int, row)) for row in ADAM7_PATTERN],
        (height // 8 + 1, width // 8 + 1),
    )[:height, :width]
    masks = (
        [passes == pass_number for pass_number in range(1, 8)]
        if interlaced
        else [passes > 0]
    )
    stream = b""
    for mask in masks:
        scanlines = [
            _pack_bits(row[row_mask].ravel(), bit_depth)
            for row, row_mask in zip(samples, mask)
            if row_mask.any()
        ]
        stream += _filter_scanlines(
            scanlines, max(1, channels * bit_depth // 8), filters
        )
    compressed = zlib.compress(stream)
    chunks = [
        (
            b"IHDR",
            struct.pack(
                ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
            ),
        )
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.astype(np.uint8).tobytes())]
    chunks += [(b"IDAT", compressed[:5]), (b"IDAT", compressed[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encode_png_chunk(*chunk) for chunk in chunks)


def encode_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _pack_bits(values, bit_depth):
    return np.packbits(
        [int(bit) for value in values for bit in format(value, f"0{bit_depth}b")]
    ).tolist()


def _filter_scanlines(scanlines, bytes_per_pixel, filters):
    stream = bytearray()
    for row, line in enumerate(scanlines):
        filter_type = filters[row % len(filters)]
        prev_line = scanlines[row - 1] if row else [0] * len(line)
        stream.append(filter_type)
        for value, left, up, upper_left in zip(
            line,
            [0] * bytes_per_pixel + line,
            prev_line,
            [0] * bytes_per_pixel + prev_line,
        ):
            paeth = min(
                left,
                up,
                upper_left,
                key=lambda candidate: abs(left + up - upper_left - candidate),
            )
            stream.append(
                (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
    return bytes(stream)


def encode_bmp(pixels, top_down=False):
    height, width, _ = pixels.shape
    scanlines = [
        line[:, ::-1].astype(np.uint8).tobytes()
        for line in (pixels if top_down else pixels[::-1])
    ]
    body = b"".join(line + bytes(-len(line) % 4) for line in scanlines)
    header = struct.pack(
        "<IiiHHI20x", 40, width, -height if top_down else height, 1, 24, 0
    )
    return b"BM" + struct.pack("<III", 54 + len(body), 0, 54) + header + body


def transcode_png(spark, png, format_name, progressive=False):
    """Convert PNG bytes to another image format using the JVM's ImageIO."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio
    image = image_io.ImageIO.read(java.io.ByteArrayInputStream(png))
    writer = image_io.ImageIO.getImageWritersByFormatName(format_name).next()
    output = java.io.ByteArrayOutputStream()
    options = writer.getDefaultWriteParam()
    stream = image_io.stream.MemoryCacheImageOutputStream(output)
    if progressive:
        options.setProgressiveMode(image_io.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream)
    writer.write(None, image_io.IIOImage(image, None, None), options)
    stream.close()
    return bytes(output.toByteArray())


def decode_with_spark(spark, files, temp_dir):
    """Decode the complete images in ``files`` with Spark's image data source and return their RGB pixels by key."""
    keys = [
        key for key, content in files.items() if content and _is_complete_image(content)
    ]
    temp_dir.mkdir()
    for i, key in enumerate(keys):
        (temp_dir / str(i)).write_bytes(files[key])
    decoded = {}
    for image in (
        spark.read.format("image")
        .load(str(temp_dir))
        .select("image.*")
        .filter("width > 0")
        .collect()
    ):
        samples = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, -1
        )
        key = keys[int(image.origin.rpartition("/")[2])]
        decoded[key] = (
            samples.repeat(3, axis=2) if image.nChannels == 1 else samples[:, :, 2::-1]
        )
    return decoded


def _is_complete_image(content):
    return content.startswith(b"BM") or content.endswith(
        (encode_png_chunk(b"IEND", b""), b"\xff\xd9")
    )
