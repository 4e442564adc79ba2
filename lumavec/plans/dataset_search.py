"""End-to-end pipeline from a dataset split to text search hits with their images, resumable by stage."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lumavec.indexes.vector_index import FLAT, VectorIndex
from lumavec.models.encoders import ImageEncoder, TextEncoder
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import text_queries
from lumavec.operators.joins import attach_records
from lumavec.operators.search import DEFAULT_NUM_RESULTS
from lumavec.plans.ingest import ingest_unverified
from lumavec.plans.vector_tables import embed_image_table
from lumavec.sources.catalog import open_table, overwrite_table
from lumavec.sources.filesystem import Location

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetSearchPipeline:
    """Writes the tables ``images``, ``vectors`` and ``hits`` to ``database``, and the index to ``folder``.

    ``folder`` also stores a completion marker for each stage. Rerunning with the same folder resumes
    after the last completed stage; use a new folder for new data.
    """

    edition: str
    split: str
    image_encoder: ImageEncoder
    text_encoder: TextEncoder
    database: str
    folder: str
    k: int = DEFAULT_NUM_RESULTS

    def run(
        self, records: DataFrame, prompts: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        """Search the records for ``prompts`` (query_id, query_text). Returns the hits and each stage's row count."""
        spark = records.sparkSession
        images_table, vectors_table, hits_table = (
            f"{self.database}.{name}" for name in ("images", "vectors", "hits")
        )
        index = VectorIndex(spark, self.folder, "index")

        def write_images() -> int:
            return ingest_unverified(
                records, self.edition, self.split, images_table
            ).count()

        def write_vectors() -> int:
            return embed_image_table(
                spark, images_table, vectors_table, self.image_encoder, element="double"
            ).written.count()

        def build_index() -> int:
            index.build(
                Corpus(
                    open_table(spark, vectors_table),
                    ("index",),
                    dimension=self.image_encoder.dimension,
                ),
                FLAT,
            )
            return index.describe()["rows"]

        def write_hits() -> int:
            hits = index.open().search(text_queries(prompts, self.text_encoder), self.k)
            hits_with_images = attach_records(
                hits.withColumnRenamed("index", "id"), open_table(spark, images_table)
            )
            return overwrite_table(hits_with_images, hits_table).count()

        stages = {
            "images": write_images,
            "vectors": write_vectors,
            "index": build_index,
            "hits": write_hits,
        }
        row_counts = {
            name: self._once(spark, name, stage) for name, stage in stages.items()
        }
        return open_table(spark, hits_table), row_counts

    def _once(self, spark: SparkSession, name: str, stage: Callable[[], int]) -> int:
        model_ids = [self.image_encoder.model_id, self.text_encoder.model_id]
        settings = [self.edition, self.split, self.database, self.k, *model_ids]
        marker = Location(spark, f"{self.folder}/finished/{name}.json")
        if not marker.exists():
            marker.create_json({"rows": stage(), "settings": settings})
        metadata = marker.read_json()
        if metadata["settings"] != settings:
            raise ValueError(
                f"{self.folder} belongs to a run with other settings: {metadata['settings']}"
            )
        logger.info("stage %s: %d rows", name, metadata["rows"])
        return metadata["rows"]
