"""Jobs that run a table of users' saved searches and record the invalid ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.functions.filters import parse_filter_conditions
from lumavec.functions.json_values import accept_repeated_names
from lumavec.functions.vectors import vector_status
from lumavec.models.encoders import ImageEncoder
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import embed_image_queries
from lumavec.operators.search import DEFAULT_NUM_RESULTS, SCORE_COLUMN, top_k
from lumavec.sources.catalog import overwrite_table
from lumavec.workspace import materialize


def run_vector_searches(
    searches: DataFrame,
    corpus: Corpus,
    rejected_table: str,
    k: int = DEFAULT_NUM_RESULTS,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Search for each ``query_vector``, and write invalid queries to ``rejected_table`` with a reason.

    ``searches`` may have the columns ``num_results``, ``filters_json`` and ``result_columns``. The last
    selects from the key and ``columns``; any that a query did not request are null in its hits.
    """
    allowed_columns = [*corpus.key, *columns]
    reasons = [F.nullif(vector_status("query_vector", corpus.dimension), F.lit("ok"))]
    if "num_results" in searches.columns:
        reasons.append(F.when(F.col("num_results") < 1, "bad_count"))
    if "filters_json" in searches.columns:
        accept_repeated_names(searches.sparkSession)
        searches = searches.withColumn(
            "conditions", parse_filter_conditions("filters_json", corpus.filterable)
        )
        reasons.append(F.when(F.isnull("conditions"), "bad_filter"))
    if "result_columns" in searches.columns:
        has_valid_columns = (F.size("result_columns") > 0) & F.forall(
            "result_columns", lambda name: name.isin(allowed_columns)
        )
        reasons.append(F.when(has_valid_columns, None).otherwise("bad_columns"))
    validated = searches.withColumn("reason", F.coalesce(*reasons))
    overwrite_table(
        validated.filter("reason IS NOT NULL").select("query_id", "reason"),
        rejected_table,
    )

    valid_queries = validated.filter("reason IS NULL")
    if "result_columns" not in searches.columns:
        return top_k(valid_queries, corpus, k, columns=columns)
    hits = top_k(
        valid_queries.withColumn("query_id", F.struct("query_id", "result_columns")),
        corpus,
        k,
        columns=columns,
    )
    output_columns = (
        F.when(F.array_contains("query_id.result_columns", name), F.col(name)).alias(
            name
        )
        for name in allowed_columns
    )
    return hits.select("query_id.query_id", "rank", *output_columns, SCORE_COLUMN)


def run_image_searches(
    searches: DataFrame,
    encoder: ImageEncoder,
    corpus: Corpus,
    rejected_table: str,
    k: int = DEFAULT_NUM_RESULTS,
) -> DataFrame:
    """Search for each ``query_image``, and write queries with an unreadable image to ``rejected_table`` with a reason."""
    queries = materialize(embed_image_queries(searches, encoder))
    overwrite_table(
        queries.filter("problem IS NOT NULL").selectExpr(
            "query_id", "problem AS reason"
        ),
        rejected_table,
    )
    return top_k(queries, corpus, k)
