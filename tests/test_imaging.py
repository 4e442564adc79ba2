"""Tests for the image helpers. All files are synthetic, including the corrupt ones."""

import struct
import sys
import zlib
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumavec.imaging.decode import load_decoder
from lumavec.operators.embedding import embed_images
from lumavec.operators.images import decode_images
from lumavec.queries.inputs import load_image_model
from tests.support import image_files
from tests.support.image_files import (
    encode_bmp,
    transcode_png,
    decode_with_spark,
    encode_png_chunk,
    encode_png,
    random_pixels,
)
from tests.support.vectors import create_df

ROWS, COLUMNS = np.mgrid[:37, :53]
GRADIENT_IMAGE = np.dstack([3 * COLUMNS + 20, 4 * ROWS + 10, 200 - ROWS - 2 * COLUMNS])


@pytest.fixture(scope="module")
def decode():
    with mock.patch.dict(sys.modules, PIL=None):
        return load_decoder()


@pytest.fixture(scope="module")
def files(spark):
    jpeg = transcode_png(spark, encode_png(GRADIENT_IMAGE[:9, :9]), "jpeg")
    return [encode_png(random_pixels(0)), encode_bmp(random_pixels(0)), jpeg]


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 2, 1, 3, 0)])
@pytest.mark.parametrize("size", [(1, 1), (9, 2), (11, 13)])
def test_png_filters_and_interlacing(decode, size, filters, interlaced):
    pixels = random_pixels(1, *size)
    assert np.array_equal(
        decode(encode_png(pixels, filters=filters, interlaced=interlaced)).pixels,
        pixels,
    )


@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_png_greyscale_and_palette(decode, depth):
    samples = random_pixels(2, channels=1, levels=2**depth)
    palette = random_pixels(3, 2**depth, 1)[:, 0]
    grey_pixels = decode(encode_png(samples, image_files.GREY, depth)).pixels
    assert np.array_equal(
        grey_pixels, (samples * 255 // (2**depth - 1)).repeat(3, axis=2)
    )
    palette_pixels = decode(
        encode_png(samples, image_files.PALETTE, depth, palette=palette)
    ).pixels
    assert np.array_equal(palette_pixels, palette[samples[:, :, 0]])


def test_png_drops_alpha_and_converts_16_bit_to_8_bit(decode):
    samples = random_pixels(4, channels=4, levels=65536)
    assert np.array_equal(
        decode(encode_png(samples, image_files.RGB_ALPHA, 16)).pixels,
        samples[:, :, :3] >> 8,
    )
    grey_pixels = decode(
        encode_png(samples[:, :, :2] >> 8, image_files.GREY_ALPHA)
    ).pixels
    assert np.array_equal(grey_pixels, samples[:, :, [0, 0, 0]] >> 8)


@pytest.mark.parametrize("top_down", [False, True])
def test_bmp(decode, top_down):
    assert np.array_equal(
        decode(encode_bmp(GRADIENT_IMAGE, top_down)).pixels, GRADIENT_IMAGE
    )


def test_bmp_with_palette(spark, decode):
    samples = random_pixels(5, channels=1, levels=16)
    palette = random_pixels(6, 16, 1)[:, 0]
    bmp = transcode_png(
        spark, encode_png(samples, image_files.PALETTE, 4, palette=palette), "bmp"
    )
    assert np.array_equal(decode(bmp).pixels, palette[samples[:, :, 0]])


def test_jpeg_matches_jvm_decoder(spark, decode, tmp_path):
    sources = {
        "subsampled colour": encode_png(GRADIENT_IMAGE),
        "noisy grey": encode_png(random_pixels(7, 20, 27, 1), 0),
    }
    jpegs = {name: transcode_png(spark, png, "jpeg") for name, png in sources.items()}
    expected = decode_with_spark(spark, jpegs, tmp_path / "files")
    for name, jpeg in jpegs.items():
        difference = np.abs(decode(jpeg).pixels.astype(int) - expected[name])
        assert difference.mean() < 1.5 and difference.max() <= 8


def test_jpeg_with_restart_markers(spark, decode):
    halves = [
        transcode_png(
            spark, encode_png(random_pixels(seed, 8, 8, 1), image_files.GREY), "jpeg"
        )
        for seed in (1, 2)
    ]
    scan_offset = halves[0].index(b"\xff\xda")
    size_offset = halves[0].index(b"\xff\xc0") + 5
    header = (
        halves[0][:size_offset]
        + struct.pack(">HH", 8, 16)
        + halves[0][size_offset + 4 : scan_offset]
    )
    restart_after_each_block = b"\xff\xdd" + struct.pack(">HH", 4, 1)
    joined = (
        header
        + restart_after_each_block
        + halves[0][scan_offset:-2]
        + b"\xff\xd0"
        + halves[1][scan_offset + 10 :]
    )
    assert np.array_equal(
        decode(joined).pixels, np.hstack([decode(half).pixels for half in halves])
    )


def test_progressive_jpeg(spark, decode):
    jpeg = transcode_png(spark, encode_png(GRADIENT_IMAGE), "jpeg", progressive=True)
    assert np.abs(decode(jpeg).pixels - GRADIENT_IMAGE).mean() < 2
    assert decode(jpeg[: len(jpeg) // 2]).problem == "damaged"


def test_truncated_jpeg_is_detected_despite_thumbnail_end_marker(spark, decode, files):
    jpeg = transcode_png(spark, encode_png(random_pixels(1, 40, 40)), "jpeg")
    with_thumbnail = (
        jpeg[:20]
        + b"\xff\xfe"
        + struct.pack(">H", 2 + len(files[2]))
        + files[2]
        + jpeg[20:]
    )
    assert [
        decode(data).problem for data in (with_thumbnail, with_thumbnail[:-200])
    ] == [None, "damaged"]


def test_bit_field_bmp(decode):
    height, width, _ = GRADIENT_IMAGE.shape
    body = (
        np.dstack([GRADIENT_IMAGE[::-1], np.zeros((height, width))])
        .astype(np.uint8)
        .tobytes()
    )
    header = struct.pack(
        "<IiiHHI20x3I", 40, width, height, 1, 32, 3, 0xFF, 0xFF00, 0xFF0000
    )
    bmp = b"BM" + struct.pack("<III", 66 + len(body), 0, 66) + header + body
    assert np.array_equal(decode(bmp).pixels, GRADIENT_IMAGE)


def test_large_image_embedding_matches_small_image(spark, small_dir):
    def make_white_png(size):
        header = encode_png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", size, size, 8, image_files.GREY, 0, 0, 0)
        )
        body = encode_png_chunk(
            b"IDAT", zlib.compress((b"\0" + b"\xff" * size) * size, 1)
        )
        return b"\x89PNG\r\n\x1a\n" + header + body + encode_png_chunk(b"IEND", b"")

    images_df = create_df(
        spark,
        [(make_white_png(3),), (make_white_png(11_600),), (b"junk",)],
        "image binary",
    ).coalesce(1)
    small, large, invalid = embed_images(
        images_df, load_image_model(spark, small_dir)
    ).collect()
    assert (
        large.image_embeddings == pytest.approx(small.image_embeddings)
        and invalid.problem == "not_an_image"
    )


def test_unreadable_bytes_report_failure_reason(decode):
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 10**6, 10**6, 8, 2, 0, 0, 0)
    )
    header_only = b"\x89PNG\r\n\x1a\n" + header + encode_png_chunk(b"IEND", b"")
    problems = [
        decode(data).problem
        for data in (None, b"", b"<html>", b"BMW notes", header_only)
    ]
    assert problems == ["empty", "empty", "not_an_image", "damaged", "damaged"]


def test_file_truncated_at_any_offset_is_unreadable(decode, files):
    for content in files:
        assert decode(content).problem is None
        assert all(decode(content[:length]).problem for length in range(len(content)))


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    choice=st.integers(0, 2),
    edits=st.lists(st.tuples(st.integers(0, 700), st.integers(0, 255)), max_size=3),
)
def test_decoding_corrupt_bytes_never_raises(decode, files, choice, edits):
    corrupted = bytearray(files[choice])
    for offset, value in edits:
        corrupted[offset % len(corrupted)] = value
    pixels, problem = decode(bytes(corrupted))
    assert problem or (
        pixels.dtype == np.uint8 and pixels.shape[2] == 3 and pixels.size
    )


def test_pillow_is_preferred_when_installed():
    image = mock.MagicMock(size=(1, 1))
    image.__enter__.return_value = image
    image.convert.return_value = [[[1, 2, 3]]]
    with mock.patch.dict(
        sys.modules, PIL=mock.Mock(**{"Image.open.return_value": image})
    ):
        assert load_decoder()(encode_png(GRADIENT_IMAGE)).pixels.tolist() == [
            [[1, 2, 3]]
        ]
