"""Recovery tests: each job crashes after writing a batch but before Spark commits it, then resumes with more data.

The truncated files and the requests used here are synthetic test data.
"""

import json
import os

import pytest
from lumavec.sources.filesystem import Location
from lumavec.sources.folders import stream_folder
from lumavec.streaming.images import build_library_ingest_job
from lumavec.streaming.job import IdempotentBatchSink
from tests.support.compare import collect_sorted_tuples
from tests.support.image_files import encode_png, random_pixels
from tests.support.vectors import create_df

PNG = encode_png(random_pixels(0))
TEXT_SCHEMA = "id bigint, text string"


def run_and_crash(job, job_dir):
    job.catch_up()
    last_batch_id = max(
        int(file.name) for file in (job_dir / "checkpoint/commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (job_dir / "checkpoint/commits" / name).unlink(missing_ok=True)
    return job


def resume_job(job):
    job.catch_up()
    return job


@pytest.fixture
def word_model(spark, tmp_path):
    def write_model(name, snow=(0, 1)):
        words_df = create_df(
            spark,
            [("dog", [1, 0]), ("snow", snow)],
            "word string, weights array<float>",
        )
        words_df.write.parquet(str(tmp_path / name), mode="ignore")
        return dict(kind="word_average", path=str(tmp_path / name), dimension=2)

    return write_model


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    sink = IdempotentBatchSink(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(Location, "_adopt", lambda *_: None)
        sink.add(spark.range(5), 0)
    assert sink.read("id bigint").isEmpty()
    sink.add(spark.range(5), 0)
    assert sink.read("id bigint").count() == 5


def test_library_ingest_from_local_directory_recovers_after_crash(spark, tmp_path):
    root = tmp_path / "my library"
    classes_df = create_df(spark, [(4, "car")], "label bigint, class_name string")
    (root / "Car/50%+").mkdir(parents=True)

    def build_job():
        return build_library_ingest_job(
            stream_folder(spark, str(root), f"{tmp_path}/ledger"),
            classes_df,
            str(root),
            tmp_path,
        )

    (root / "Car/50%+/a.txt").write_bytes(PNG)
    (root / "Car/notes.png").write_bytes(b"notes")
    run_and_crash(build_job(), tmp_path)
    (root / "old.png").write_bytes(PNG)
    (root / "Car/_DSC0001.jpg").write_bytes(PNG)
    (root / ".empty").touch()
    os.utime(root / "old.png", (10**9, 10**9))
    resumed_job = resume_job(build_job())
    labels = {"Car/50%+/a.txt": 4, "Car/_DSC0001.jpg": 4, "old.png": None}
    expected_accepted = [
        (f"{root}/{name}", label, PNG) for name, label in labels.items()
    ]
    assert (
        collect_sorted_tuples(resumed_job.accepted().select("path", "label", "image"))
        == expected_accepted
    )
    expected_quarantined = [
        (f"{root}/.empty", "empty"),
        (f"{root}/Car/notes.png", "not_an_image"),
    ]
    assert (
        collect_sorted_tuples(resumed_job.quarantined().select("path", "reason"))
        == expected_quarantined
    )
