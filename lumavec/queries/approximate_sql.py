"""DuckDB reference SQL for the queries in ``approximate``."""

from lumavec.queries.inputs_sql import IMAGE_CORPUS, LABEL_CELLS, VECTOR_QUERIES, best

_PROBED_PAIRS = """vector_queries JOIN probes USING (query_id) JOIN cells USING (cell) JOIN image_corpus USING (id)
    WHERE turn <= 4"""

PROBED_CELL_SEARCH = f"""WITH {IMAGE_CORPUS}, {VECTOR_QUERIES}, {LABEL_CELLS}
SELECT query_id, rank, id, cell, similarity_score FROM {best(_PROBED_PAIRS, 10)}"""
