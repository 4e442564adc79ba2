"""A vector table together with the column names and dimension that operators need to read it."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.functions.vectors import is_usable, vector_status
from lumavec.operators.batches import to_matrix
from lumavec.operators.joins import semi_join
from lumavec.workspace import materialize


@dataclass(frozen=True)
class Corpus:
    """The rows of ``source`` that have a usable vector.

    ``key`` lists the columns that identify a row; they also break ties between equal scores.
    ``filterable`` lists the integer columns that support per-query filters.
    ``checked`` indicates that ``source`` is already known to contain only usable vectors.
    ``decode`` converts the vector column to a matrix in search tasks; a compressed corpus overrides it.
    ``fixed`` indicates that the rows are immutable, so searches can share one materialised copy.
    """

    source: DataFrame
    key: tuple[str, ...] = ("id",)
    vector: str = "image_embeddings"
    dimension: int = 512
    filterable: tuple[str, ...] = ()
    checked: bool = False
    decode: Callable[[pa.ChunkedArray], np.ndarray] = to_matrix
    fixed: bool = False

    def __post_init__(self) -> None:
        missing = {*self.key, self.vector, *self.filterable} - set(self.source.columns)
        if missing:
            raise ValueError(
                f"the vector table has no column {', '.join(sorted(missing))}"
            )

    @cached_property
    def rows(self) -> DataFrame:
        """The rows with a usable vector."""
        return (
            self.source
            if self.checked
            else self.source.filter(is_usable(self.vector, self.dimension))
        )

    @cached_property
    def copies(self) -> dict:
        """Copies of a ``fixed`` corpus cached by searches, keyed by layout. Not shared with derived corpora."""
        return {}

    def rejected(self) -> DataFrame:
        """Return the rows that fail vector validation, each with its ``reason``."""
        with_reason = self.source.withColumn(
            "reason", vector_status(self.vector, self.dimension)
        )
        return with_reason.filter(F.col("reason") != "ok")

    def with_rows(self, rows: DataFrame) -> "Corpus":
        """Return this corpus backed by a DataFrame derived from ``self.rows``, skipping revalidation."""
        filterable = tuple(name for name in self.filterable if name in rows.columns)
        return replace(self, source=rows, filterable=filterable, checked=True)

    def with_column(self, name: str, value: Column) -> "Corpus":
        return replace(self, source=self.source.withColumn(name, value))

    def limited_to(self, records: DataFrame) -> "Corpus":
        """Filter to the rows whose key is in ``records``. Only the key columns of ``records`` are read."""
        return replace(self, source=semi_join(self.source, records, self.key))

    def stored(self, *columns: str) -> "Corpus":
        """Checkpoint the key, vector and ``columns`` for a job that reads them repeatedly."""
        rows = materialize(
            self.rows.select(*dict.fromkeys([*self.key, self.vector, *columns]))
        )
        return replace(self.with_rows(rows), fixed=True)

    @property
    def row_id(self) -> Column:
        """The key as a single column; a struct if the key is composite."""
        return F.struct(*self.key) if len(self.key) > 1 else F.col(self.key[0])

    def as_queries(self, *columns: Column) -> DataFrame:
        """Convert each row to a query, using its ``row_id`` as the ``query_id``."""
        return self.rows.select(
            self.row_id.alias("query_id"),
            F.col(self.vector).alias("query_vector"),
            *columns,
        )


def union_corpora(corpora: Mapping[str, Corpus]) -> Corpus:
    """Union corpora that share a vector space, keyed by ``modality`` (the corpus name) and ``id``."""
    dimensions = {corpus.dimension for corpus in corpora.values()}
    if len(dimensions) != 1:
        raise ValueError(f"corpora must share one dimension, not {sorted(dimensions)}")
    dfs = (
        corpus.rows.select(F.lit(name), *corpus.key, corpus.vector).toDF(
            "modality", "id", "embedding"
        )
        for name, corpus in corpora.items()
    )
    return Corpus(
        reduce(DataFrame.union, dfs),
        ("modality", "id"),
        "embedding",
        dimensions.pop(),
        checked=True,
    )
