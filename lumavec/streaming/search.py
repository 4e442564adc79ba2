"""Streaming search: incoming requests against a stored index, or standing queries against incoming vectors."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lumavec.indexes.text_index import ModelMismatch, TextIndex
from lumavec.indexes.vector_index import OpenIndex
from lumavec.operators.batches import empty_dataframe
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import embed_texts
from lumavec.operators.messages import BY_TEXT, decode_requests, refusal
from lumavec.operators.search import DEFAULT_NUM_RESULTS, SCORE_COLUMN, top_k, with_rank
from lumavec.sources.versioned import VersionedTable
from lumavec.streaming.job import IdempotentBatchSink, StreamingJob
from lumavec.workspace import materialize


class SearchRequestJob(StreamingJob):
    """Serves JSON text search requests (``request_id``, ``request_body``), deduplicated by ``request_id``."""

    def __init__(self, requests_df: DataFrame, index: TextIndex, folder: str):
        super().__init__(requests_df, folder)
        self._index = index
        self._opened: OpenIndex | None = None
        self._hits = IdempotentBatchSink(self.spark, f"{self.folder}/hits")
        self._quarantine = IdempotentBatchSink(self.spark, f"{self.folder}/quarantine")

    def hits(self) -> DataFrame:
        """Return the ranked hits as of the last completed batch."""
        entries = self._index.vectors.open().entries
        key_ddl = entries.rows.select(*entries.key).schema.toDDL()
        return self._hits.read(
            f"request_id bigint, rank int, {key_ddl}, {SCORE_COLUMN} double"
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected requests with their ``reason``."""
        return self._quarantine.read(
            "request_id bigint, reason string, request_body string"
        )

    def _writer(self) -> DataStreamWriter:
        encoder = self._index.encoder(self._index.vectors.open())
        deduplicated_df = self.source.select(
            "request_id", "request_body"
        ).dropDuplicates(["request_id"])
        decoded_df = decode_requests(deduplicated_df, encoder.dimension, ()).select(
            "request_id",
            "request_body",
            "query_text",
            "num_results",
            refusal(BY_TEXT, filtered=False).alias("reason"),
        )
        embedded_df = embed_texts(
            decoded_df, encoder, "query_text", "query_vector", element="double"
        )
        reason = F.coalesce("reason", F.when(F.isnull("query_vector"), "no_embedding"))
        return embedded_df.withColumn("reason", reason).writeStream.foreachBatch(
            partial(self._answer, encoder.model_id)
        )

    def _newest_index(self) -> OpenIndex:
        """Return the latest index, reusing the open one until its version changes so batches share cached search data."""
        latest_index = self._index.vectors.open()
        if self._opened is None or self._opened.version != latest_index.version:
            self._opened = latest_index
        return self._opened

    def _answer(self, model_id: str, requests_df: DataFrame, batch_id: int) -> None:
        index = self._newest_index()
        if index.settings["model_id"] != model_id:
            raise ModelMismatch(
                "the index was rebuilt with another model; start this job again"
            )
        requests_df = materialize(requests_df)
        hits_df = index.search(
            requests_df.filter("reason IS NULL").withColumnRenamed(
                "request_id", "query_id"
            )
        )
        self._hits.add(hits_df.withColumnRenamed("query_id", "request_id"), batch_id)
        rejected_df = requests_df.filter("reason IS NOT NULL").select(
            "request_id", "reason", "request_body"
        )
        self._quarantine.add(rejected_df, batch_id)


class StandingQueriesJob(StreamingJob):
    """Maintains the top ``k`` hits per query by searching each new batch and merging with the existing hits.

    Resuming with different queries raises an error, because they would have missed the earlier batches.
    """

    def __init__(
        self,
        corpus: Corpus,
        queries: DataFrame,
        folder: str,
        k: int = DEFAULT_NUM_RESULTS,
    ):
        super().__init__(corpus.source, folder)
        self._arriving, self._k = corpus, k
        self._queries = materialize(queries.select("query_id", "query_vector"))
        # Hash at float precision, since re-embedding the same text may change the low-order bits of a double.
        float_vector = F.col("query_vector").cast("array<float>")
        digest = self._queries.agg(
            F.bit_xor(F.xxhash64("query_id", float_vector))
        ).first()[0]
        self._asked = {"queries": digest, "k": k}
        self._best = VersionedTable(self.spark, f"{self.folder}/hits")

    def hits(self) -> DataFrame:
        """Return the ranked hits as of the last completed batch."""
        return self._best.read()

    def _writer(self) -> DataStreamWriter:
        latest_version = self._best.latest()
        if latest_version is None:
            self._publish(self._search(empty_dataframe(self.spark, self.source.schema)))
        elif latest_version.properties != self._asked:
            raise ValueError(
                f"{self.folder} holds the hits of other queries; start these in a new folder"
            )
        return self.source.writeStream.foreachBatch(self._merge)

    def _search(self, vectors_df: DataFrame) -> DataFrame:
        return top_k(self._queries, replace(self._arriving, source=vectors_df), self._k)

    def _merge(self, vectors_df: DataFrame, _batch_id: int) -> None:
        key = self._arriving.key
        candidates_df = (
            self.hits().unionByName(self._search(vectors_df)).repartition("query_id")
        )
        # Deduplicate, since a replayed batch produces hits that are already stored.
        self._publish(
            with_rank(candidates_df.dropDuplicates(["query_id", *key]), key).filter(
                F.col("rank") <= self._k
            )
        )

    def _publish(self, hits_df: DataFrame) -> None:
        self._best.overwrite(hits_df, ["query_id", "rank"], properties=self._asked)
