import hashlib
import struct
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from lumavec.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
    estimate_similarity,
    update_fingerprint,
)
from tests.llm.support import prose, sentence

# The increment and the two multipliers of the SplitMix64 generator.
INCREMENT = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash(value):
    value %= 2**64
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


@cache
def word_hash(word):
    blocks = (
        (int.from_bytes(word[offset : offset + 8], "little"), len(word) - offset)
        for offset in range(0, len(word), 8)
    )
    return sum(
        mix_hash(mix_hash(block) + remaining * INCREMENT) for block, remaining in blocks
    )


def phrases_of(text):
    lines = ([b"", b"", *line.split()] for line in (text or "").encode().split(b"\n"))
    return Counter(
        trigram for words in lines for trigram in zip(words, words[1:], words[2:])
    )


def exact_jaccard_similarity(*texts):
    a, b = map(phrases_of, texts)
    dot_ab, dot_aa, dot_bb = (
        sum(x[trigram] * y[trigram] for trigram in x)
        for x, y in ((a, b), (a, a), (b, b))
    )
    return dot_ab / (dot_aa + dot_bb - dot_ab) if dot_aa or dot_bb else 1


def plain_fingerprint(text):
    hash_sums, count_sketch = [0] * 8, [0] * 256
    for paragraph in filter(
        None, (line.strip() for line in (text or "").encode().split(b"\n"))
    ):
        lanes = struct.unpack("<8Q", hashlib.shake_128(paragraph).digest(64))
        hash_sums = [(total + lane) % 2**64 for total, lane in zip(hash_sums, lanes)]
    for trigram, count in phrases_of(text).items():
        digest = mix_hash(
            sum(
                word_hash(word) * INCREMENT**position
                for position, word in enumerate(trigram)
            )
        )
        for row, byte in enumerate(digest.to_bytes(8, "little")[:4]):
            count_sketch[64 * row + byte % 128 // 2] += count if byte % 2 else -count
    return struct.pack(
        "<8Q256H", *hash_sums, *(total % 2**16 for total in count_sketch)
    )


def test_fingerprint_is_sum_of_paragraph_fingerprints(spark):
    texts = [
        None,
        "",
        " \n",
        "a\nb",
        "b\r\n\n a",
        "a\nb\nb",
        "a b",
        "é\x00",
        prose(1),
        prose(1),
        prose(2, 17_000),
    ]
    documents_df = spark.createDataFrame(zip(texts), "text string").withColumn(
        "fingerprint", F.lit("clash")
    )
    actual = [
        row["fingerprint"] for row in fingerprint_documents(documents_df).collect()
    ]
    assert actual == list(map(plain_fingerprint, texts))
    assert (
        actual[0] == actual[1] == actual[2]
        and actual[3] == actual[4]
        and len(set(actual)) == 7
    )


def test_fingerprint_is_nonzero_when_16_bit_counters_overflow(spark):
    assert any(
        spark.range(1).select(fingerprint(F.repeat(F.lit("x\n"), 2**16))).first()[0]
    )


def test_incremental_update_matches_fingerprint_of_edited_text(spark):
    edits = [
        ("a\nb\nc\nb", "b\na", "d\nd", "c\nb\nd\nd"),
        ("a", "a", None, ""),
        (None, None, "new", "new"),
    ]
    df = spark.createDataFrame(
        edits, "old string, deleted string, inserted string, new string"
    )
    updated_df = df.select(
        update_fingerprint(fingerprint("old"), deleted="deleted", inserted="inserted")
    )
    assert [row[0] for row in updated_df.collect()] == [
        plain_fingerprint(edit[-1]) for edit in edits
    ]


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def make_text(seeds):
        return "\n".join(map(sentence, seeds))

    pairs = [
        (make_text(range(40)), make_text(range(shift, shift + 40)))
        for shift in (0, 4, 20, 40)
    ] + [("", None), ("a", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    actual = [
        row[0]
        for row in df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert actual[1:4] == pytest.approx([36 / 44, 20 / 60, 0], abs=0.1) and [
        actual[0],
        *actual[4:],
    ] == [1, 1, 0]


def test_similarity_reflects_edits_within_a_paragraph(spark):
    words = sentence(1, 200).split()
    replacements = sentence(2, 200).split()
    pairs = [
        (" ".join(words), " ".join(words[:prefix_len] + replacements[prefix_len:]))
        for prefix_len in (199, 150, 75, 0)
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    actual = [
        row[0]
        for row in df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert actual == pytest.approx(
        [exact_jaccard_similarity(*pair) for pair in pairs], abs=0.1
    )
    assert 1 > actual[0] > 0.9 and actual == sorted(actual, reverse=True)


def test_group_fingerprint_matches_concatenated_text(spark, either_size):
    rows = [("hot", sentence(i % 70)) for i in range(200)] + [
        (None, "a\nb"),
        (None, None),
        ("one", "a"),
    ]
    documents_df = fingerprint_documents(
        spark.createDataFrame(rows, "name string, text string")
    )
    group_texts = {
        name: "\n".join(text or "" for row_name, text in rows if row_name == name)
        for name, _ in rows
    }
    expected = {
        name: plain_fingerprint(group_text) for name, group_text in group_texts.items()
    }
    assert sorted(
        fingerprint_groups(documents_df, ["name"]).collect(), key=lambda row: row[1]
    ) == sorted(expected.items(), key=lambda pair: pair[1])
    assert fingerprint_groups(documents_df.limit(0), ["name"]).count() == 0
