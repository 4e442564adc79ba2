import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lumavec.llm.lattice import SCORE_UNIT, Vocabulary
from lumavec.llm.pieces import load_codec, segmentation_ids
from lumavec.llm.queries import PIECE_MODEL
from tests.llm.support import prose, sentence
from tests.support.compare import collect_dicts

SHORT_TEXTS = [
    "a",
    "the rest",
    "Hello, you",
    "aaaaaaa",
    "  x  ",
    "1\n2\t",
    "né 語😀",
    "▁ｆ\x00",
    "on on on",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(spark, model_file):
    return load_codec(spark, str(model_file))


def collect_n_best_lists(spark, codec, texts, n):
    encoded_df = codec.encode(
        spark.createDataFrame(
            [(text, text) for text in texts], "original string, text string"
        ),
        n,
    )
    n_best_col = F.transform(
        "segmentations", lambda seg, i: F.struct(seg["score"], segmentation_ids(i + 1))
    )
    return {
        text: list(map(tuple, n_best))
        for text, n_best in encoded_df.select("original", n_best_col).collect()
    }


def test_n_best_matches_brute_force_enumeration(spark, codec, model_file):
    vocabulary = Vocabulary.from_model(model_file.read_bytes())
    byte_pieces = vocabulary.byte_pieces.tolist()
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings)
        if piece_id not in byte_pieces
    }

    def enumerate_segmentations(text):
        prefixes = {end: text[:end].encode() for end in range(1, len(text) + 1)}
        heads = [
            (end, [piece_to_id[prefix]])
            for end, prefix in prefixes.items()
            if prefix in piece_to_id
        ]
        if text and text[0].encode() not in piece_to_id:
            heads.append((1, [byte_pieces[byte] for byte in text[0].encode()]))
        return (
            [
                head + tail
                for end, head in heads
                for tail in enumerate_segmentations(text[end:])
            ]
            if text
            else [[]]
        )

    for text, actual in collect_n_best_lists(spark, codec, SHORT_TEXTS, 12).items():
        candidates = [
            (vocabulary.scores[ids].sum() * SCORE_UNIT, ids)
            for ids in enumerate_segmentations(f" {text}")
        ]
        assert [score for score, _ in actual] == [
            score for score, _ in sorted(candidates, reverse=True)[:12]
        ]
        assert all(seg in candidates for seg in actual) and len(
            {tuple(ids) for _, ids in actual}
        ) == len(actual)


def test_unigram_n_best_matches_sentencepiece(spark, model_file, tmp_path):
    model = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto.FromString(model_file.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -4 - piece_id**0.5 / 17 if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [
        "Segmentation is ambiguous.",
        "unbelievable weather tomorrow",
        sentence(0, 4),
    ]
    for text, actual in collect_n_best_lists(
        spark, load_codec(spark, str(tmp_path / "unigram.model")), texts, 6
    ).items():
        assert [ids for _, ids in actual] == processor.nbest_encode(text, nbest_size=6)


def test_best_and_last_segmentations_round_trip(spark, codec, model_file):
    texts = [
        *SHORT_TEXTS,
        None,
        "",
        " ",
        prose(1),
        prose(1),
        prose(2, 15_000),
        "ab" * 10_000,
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).withColumn("ids", F.lit("x"))
    encoded_df = codec.encode(documents_df, n_best=3)
    last_segmentation_df = encoded_df.withColumn(
        "ids", segmentation_ids(F.array_size("segmentations"))
    )
    processor = SentencePieceProcessor(model_file=str(model_file))
    for df in (encoded_df, last_segmentation_df):
        rows = sorted(collect_dicts(codec.decode(df)), key=lambda row: row["doc_id"])
        assert [row["text"] for row in rows] == texts
        assert [processor.decode(row["ids"]) for row in rows if row["ids"]] == list(
            filter(None, texts)
        )
    assert [row["ids"] for row in rows[9:11]] == [None, []]
    assert [row["segmentations"] for row in rows[9:11]] == [
        None,
        [{"score": 0, "edits": []}],
    ]


def test_handles_invalid_ids_empty_input_and_invalid_n_best(spark, codec, model_file):
    word_id, byte_id = SentencePieceProcessor(model_file=str(model_file)).piece_to_id(
        ["▁word", "<0xFF>"]
    )
    encoded_df = spark.createDataFrame(
        [([1, word_id, None, -5, 10**12, byte_id, 2],)], "ids array<long>"
    )
    assert codec.decode(encoded_df).first()["text"] == "word�"
    assert (
        codec.decode(codec.encode(spark.createDataFrame([], "text string"))).count()
        == 0
    )
    with pytest.raises(ValueError, match="n_best"):
        codec.encode(encoded_df, 0)
