"""Access a directory of standard tables from Spark, DuckDB and plain Python."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property

import duckdb
import numpy as np
import pyarrow.parquet as pq

from lumavec.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.compare import arrow_to_dicts, collect_dicts
from tests.support.image_files import decode_with_spark


class Tables:
    def __init__(self, spark, folder, temp_dir):
        self.spark = spark
        self.folder = folder
        self._scratch = temp_dir
        self.rows, self.pixels = cache(self._rows), cache(self._pixels)
        self._finished = {}

    def run_ahead(self, queries):
        """Precompute query results concurrently, since a single query leaves most cores idle.

        Exceptions are deferred until the corresponding test calls ``run``.
        """
        with ThreadPoolExecutor(4) as pool:
            self._finished = {query: pool.submit(self._run, query) for query in queries}

    def run(self, query):
        return (
            self._finished.pop(query).result()
            if query in self._finished
            else self._run(query)
        )

    def _run(self, query):
        return collect_dicts(query(self.spark, str(self.folder)))

    def sql(self, statement):
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
            return arrow_to_dicts(conn.sql(statement).to_arrow_table())

    def _rows(self, table_name):
        """Return a table's rows keyed by its first column."""
        table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        return {row[table.column_names[0]]: row for row in arrow_to_dicts(table)}

    def _pixels(self, table_name, column):
        """Decode a table's readable images independently of lumavec."""
        files = {key: row[column] for key, row in self.rows(table_name).items()}
        return decode_with_spark(
            self.spark, files, self._scratch / f"files_of_{table_name}"
        )

    def usable_vectors(self, table_name, column):
        rows = self.rows(table_name).items()
        return {
            key: np.array(row[column], float)
            for key, row in rows
            if brute_force.is_valid_vector(row[column])
        }

    def embed_text(self, text):
        return brute_force.embed_text(text, self.rows("word_weights"))

    def text_embeddings(self, table_name, column):
        embeddings = {
            key: self.embed_text(row[column])
            for key, row in self.rows(table_name).items()
        }
        return {key: vector for key, vector in embeddings.items() if vector is not None}

    def image_embeddings(self, table_name, column):
        weights = np.array(
            [row["weights"] for _, row in sorted(self.rows("patch_weights").items())]
        )
        return {
            key: brute_force.embed_image(pixels, weights)
            for key, pixels in self.pixels(table_name, column).items()
        }

    @cached_property
    def vectors(self):
        return self.usable_vectors("image_vectors", "image_embeddings")

    @cached_property
    def units(self):
        return {
            key: brute_force.l2_normalize(vector)
            for key, vector in sorted(self.vectors.items())
        }

    @cached_property
    def labels(self):
        return {key: self.rows("image_vectors")[key]["label"] for key in self.vectors}

    @cached_property
    def query_vectors(self):
        return self.usable_vectors("saved_queries", "query_vector")
