import json

import numpy as np
import pytest
from pyspark.errors import PythonException

from lumavec.limits import MODEL_BYTES
from lumavec.models.linear import WordAverage
from lumavec.models.registry import load_model
from lumavec.operators.embedding import embed_images, embed_prompt, embed_texts
from tests.support.image_files import encode_png
from tests.support.onnx_models import CHANNEL_MEANS_MODEL, SUM_OF_IDS_MODEL
from tests.support.settings import applied
from tests.support.vectors import create_df

WORD_WEIGHTS = [("dog", [1, 0]), ("snow", [0, 4])]


class BatchSizeModel:
    """Stub model that embeds each input as [batch size, number of model loads in the task]."""

    model_id, dimension, loads = "batch-sizes", 2, 0

    def load(self):
        self.loads += 1
        return lambda inputs: np.tile([len(inputs), self.loads], (len(inputs), 1))


def make_word_model(spark, rows=WORD_WEIGHTS):
    return WordAverage(create_df(spark, rows, "word string, weights array<float>"), 2)


def make_text_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], "text string").coalesce(1)


def collect_first_column(df):
    return [row[0] for row in df.collect()]


@pytest.mark.parametrize(
    ("rows", "batches"), [(0, []), (1, [1]), (16, [16]), (33, [16, 16, 1])]
)
def test_model_loads_once_and_receives_batches_of_16(spark, rows, batches):
    embeddings = collect_first_column(
        embed_texts(make_text_df(spark, ["x"] * rows), BatchSizeModel())
    )
    assert embeddings == [[size, 1] for size in batches for _ in range(size)]


@pytest.mark.parametrize("batch_size", [1, 2, 100])
def test_batch_size_does_not_change_embeddings(spark, batch_size):
    texts_df = make_text_df(spark, [None, "cat", "Dog, dog DOG;snow", "snow", "dogs"])
    embeddings = collect_first_column(
        embed_texts(texts_df, make_word_model(spark), batch_size=batch_size)
    )
    assert embeddings == [None, None, [0.75, 1], [0, 4], None]


def test_output_dimension_mismatch_fails_job(spark):
    model = BatchSizeModel()
    model.dimension = 3
    with pytest.raises(PythonException, match="the model gave shape"):
        embed_texts(make_text_df(spark, ["x"]), model).collect()


def test_model_id_depends_on_weights_not_row_order(spark):
    assert (
        make_word_model(spark).model_id
        == make_word_model(spark, WORD_WEIGHTS[::-1]).model_id
    )
    assert (
        make_word_model(spark).model_id
        != make_word_model(spark, [("dog", [1, 0]), ("snow", [0, 5])]).model_id
    )


def test_rejects_invalid_models_and_prompts(spark):
    with pytest.raises(ValueError, match="needs 2 weights"):
        make_word_model(spark, [("dog", [1]), ("snow", [1, 2, 3])])
    with applied(spark, {MODEL_BYTES.setting: 16}), pytest.raises(
        ValueError, match="larger than"
    ):
        make_word_model(spark)
    with pytest.raises(ValueError, match="no embedding"):
        embed_prompt("cat", make_word_model(spark))
    with pytest.raises(ValueError, match="unknown kind"):
        load_model(spark, {"kind": "magic"})
    with pytest.raises(ValueError, match="described wrongly"):
        load_model(spark, {"kind": "word_average", "folder": "words"})


def test_onnx_image_encoder_uses_model_specific_preprocessing(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(CHANNEL_MEANS_MODEL)
    spec = dict(kind="onnx_image", path=str(tmp_path / "model.onnx"), dimension=3)
    encoder = load_model(
        spark, spec | dict(size=8, resample="bicubic", mean=[0, 0.2, 0], deviation=0.5)
    )
    images_df = create_df(
        spark,
        [(encode_png(np.tile([255, 51, 102], (5, 20, 1))),), (b"junk",)],
        "image binary",
    )
    assert collect_first_column(embed_images(images_df, encoder)) == [
        pytest.approx([2, 0, 0.8], abs=1e-5),
        None,
    ]

    with pytest.raises(ValueError, match="needs mean, deviation"):
        load_model(spark, spec | dict(resample="bicubic"))
    config = dict(
        crop_size=dict(height=8, width=8),
        image_mean=[0.9, 0.1, 0],
        image_std=[0.1, 2, 4],
        resample=3,
    )
    (tmp_path / "preprocessor_config.json").write_text(json.dumps(config))
    assert collect_first_column(embed_images(images_df, load_model(spark, spec)))[
        0
    ] == pytest.approx([1, 0.05, 0.1], abs=1e-5)


def test_onnx_text_encoder_does_not_truncate_long_text(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "dog": 10, "snow": 100}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "words.json"))
    (tmp_path / "model.onnx").write_bytes(SUM_OF_IDS_MODEL)
    spec = dict(
        kind="onnx_text",
        path=str(tmp_path / "model.onnx"),
        vocabulary=str(tmp_path / "words.json"),
    )
    encoder = load_model(
        spark, spec | dict(dimension=1, start_id=1, end_id=2, context=5)
    )
    embeddings = collect_first_column(
        embed_texts(make_text_df(spark, ["dog", "", "dog dog dog snow", None]), encoder)
    )
    assert embeddings == [[13], [3], [(3 * 33 + 103) / 4], None]
