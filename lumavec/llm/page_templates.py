"""Web page main text extraction using templates inferred from equivalence classes (Arasu and Garcia-Molina, 2003).

1. Tokens with identical occurrence counts on each page of a host form an equivalence class. Large, frequent
   classes are unlikely to arise by chance, so they are assumed to come from the host's template.
2. A class is valid if its tokens always appear in the same order and it nests between two consecutive
   tokens of each enclosing class.
3. The valid classes form the template, and the rest of a page fills its slots. The article is the
   innermost slot that contains most of the remaining prose across all pages of the host.

Every statistic is a sum over pages, so a host's pages never need to be collected into a single task.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lumavec.llm.arrays import chunks, map_column, offsets_to_run_ids, to_bytes
from lumavec.llm.page_slots import MIN_CONFIDENT_PAGES, Page, Template, TokenClass
from lumavec.llm.page_tokens import TEXT, TOKEN_DTYPE, tokenize_page
from lumavec.llm.urls import url_host
from lumavec.llm.words import GOLDEN_GAMMA, mix64
from lumavec.operators.joins import join_many_to_one
from lumavec.operators.sizing import ensure_parallelism
from lumavec.workspace import materialize, stored

_VOTES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("host", "vector", "order", "token", "pages", "prose", "page_prose"), pa.int64()
    )
)


@dataclass(frozen=True)
class TokenClassSettings:
    """Frequency and validity thresholds for token classes.

    A class is frequent if it appears on at least ``min_pages`` pages, and on either ``sure_pages``
    pages or a ``min_share`` fraction of its host's pages. It is valid if it is ordered and nested
    on at least a ``min_valid`` fraction of its pages.
    """

    min_pages: int = 2
    min_share: float = 0.1
    min_valid: float = 0.9
    sure_pages: int = MIN_CONFIDENT_PAGES


def extract_main_text(
    pages: DataFrame, settings: TokenClassSettings = TokenClassSettings()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and a ``by_template`` flag for each row ``(page_id, url, html)``.

    The text consists of the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It excludes markup, scripts, template text, everything outside
    the article's slot, and elements marked up as menus, headers, footers, sidebars, notices, ads,
    forms or comments. A page with no matching template, such as the only page of its host, is
    segmented by its own elements instead and has ``by_template`` set to false.

    Null or empty HTML produces an empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a host are treated as a single host. Duplicate rows produce duplicate results, extra
    columns are ignored, and empty input produces empty output.
    """
    hash_cols = F.xxhash64(url_host("url")).alias("host"), F.xxhash64("html").alias(
        "page"
    )
    raw = ensure_parallelism(pages.select("page_id", "url", "html"), "page_id").select(
        "*", *hash_cols
    )
    tokenized = stored(
        map_column(raw, "html", _tokenize, "tokens binary, blocks string")
    )

    classes = materialize(_find_frequent_classes(tokenized, settings))
    minority_pages = stored(_find_minority_class_pages(tokenized, classes))
    pages_with_classes = _with_templates(
        tokenized.drop("blocks", "url"), classes, minority_pages
    )
    valid_classes = materialize(
        _find_valid_classes(pages_with_classes, classes, settings)
    )

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "blocks"):
            texts, by_template = [], []
            for page, blocks in zip(_iter_pages(chunk), chunk["blocks"].to_pylist()):
                block_mask, template_matched = page.main_blocks()
                texts.append("\n".join(compress(blocks.split("\n"), block_mask)))
                by_template.append(template_matched)
            columns = [
                chunk["page_id"],
                chunk["url"],
                pa.array(texts),
                pa.array(by_template),
            ]
            yield pa.record_batch(
                columns, names=["page_id", "url", "text", "by_template"]
            )

    schema = (
        raw.select("page_id", "url")
        .schema.add("text", "string")
        .add("by_template", "boolean")
    )
    return _with_templates(tokenized, valid_classes, minority_pages).mapInArrow(
        extract_text, schema
    )


def _tokenize(markups: pa.Array) -> list[pa.Array]:
    encoded = markups.fill_null("").cast(pa.binary()).to_pylist()
    pages = [tokenize_page(markup.decode("utf-8-sig", "replace")) for markup in encoded]
    return [
        pa.array([tokens.tobytes() for tokens, _ in pages]),
        pa.array(["\n".join(blocks) for _, blocks in pages]),
    ]


def _find_frequent_classes(
    tokenized: DataFrame, settings: TokenClassSettings
) -> DataFrame:
    """Find the classes that are frequent on their host and have at least two tokens, including a tag.

    Occurrence vectors are never materialized. Instead, ``vector`` is derived from the sum, over pages,
    of a hash of the page and the token's count on it. A class is ``common`` if it appears on at least
    ``min_share`` of its host's pages. Its ``anchor`` is one of its tags.
    """
    partial_schema = "host long, token long, tag boolean, vector long, pages long, occurrences long, least long, most long"
    tokens = tokenized.select("host", "page", "tokens").mapInArrow(
        _sum_occurrence_hashes, partial_schema
    )
    tokens = tokens.groupBy("host", "token", "tag").agg(
        F.xxhash64(
            F.pmod(F.sum(F.col("vector").cast("decimal(20)")), F.lit(Decimal(2**64)))
        ).alias("vector"),
        F.sum("pages").alias("pages"),
        (F.sum("occurrences") > F.sum("pages")).alias("repeats"),
        (F.min("least") < F.max("most")).alias("on_different_pages"),
    )
    tokens = materialize(
        tokens.where(
            F.col("on_different_pages") & (F.col("pages") >= settings.min_pages)
        )
    )

    host_page_counts = tokens.groupBy("host").agg(F.max("pages").alias("host_pages"))
    tokens = join_many_to_one(
        tokens, materialize(host_page_counts), ["host"], "inner", salt=F.col("token")
    )
    tokens = tokens.withColumn(
        "common", F.col("pages") >= settings.min_share * F.col("host_pages")
    )
    classes = tokens.where(F.col("common") | (F.col("pages") >= settings.sure_pages))
    classes = classes.groupBy("host", "vector", "pages", "repeats", "common")
    anchor = F.min(F.when(F.col("tag"), F.col("token"))).alias("anchor")
    classes = classes.agg(F.collect_list("token").alias("members"), anchor)
    empty_shares = F.array().cast("array<double>")
    return classes.where(F.isnotnull("anchor") & (F.size("members") > 1)).withColumn(
        "shares", empty_shares
    )


def _sum_occurrence_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "tokens"):
        data, offsets = to_bytes(chunk["tokens"])
        tokens = data.view(TOKEN_DTYPE)
        row_ids = offsets_to_run_ids(offsets // TOKEN_DTYPE.itemsize)
        occurrences = pa.table(
            {
                "row": row_ids,
                "token": tokens["hash"].copy(),
                "tag": tokens["kind"] != TEXT,
            }
        )
        occurrences = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        page_hashes = chunk["page"].take(occurrences["row"]).to_numpy()
        counts = occurrences["count_all"].to_numpy()
        terms = mix64(
            page_hashes.view(np.uint64) + counts.view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        keys = {
            "host": chunk["host"].take(occurrences["row"]),
            "token": occurrences["token"],
            "tag": occurrences["tag"],
        }
        groups = pa.table(
            keys | {"term": terms, "count": counts, "page": page_hashes}
        ).group_by(keys, use_threads=False)
        aggregations = [
            ("term", "sum"),
            ("page", "count"),
            ("count", "sum"),
            ("page", "min"),
            ("page", "max"),
        ]
        yield from groups.aggregate(aggregations).to_batches()


def _find_minority_class_pages(tokenized: DataFrame, classes: DataFrame) -> DataFrame:
    """Find the pages containing each non-common class. Members always co-occur, so joining on the anchor is enough."""
    tags = tokenized.select("host", "page", "tokens").mapInArrow(
        _extract_page_tags, "host long, page long, anchor long"
    )
    anchors = classes.where("NOT common").select("host", "anchor", "vector")
    return (
        join_many_to_one(tags, anchors, ["host", "anchor"], "inner", salt=F.col("page"))
        .drop("anchor")
        .distinct()
    )


def _extract_page_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "tokens"):
        data, offsets = to_bytes(chunk["tokens"])
        tokens, row_ids = data.view(TOKEN_DTYPE), offsets_to_run_ids(
            offsets // TOKEN_DTYPE.itemsize
        )
        is_tag = tokens["kind"] != TEXT
        keys = {
            name: chunk[name].take(row_ids[is_tag]) for name in ("host", "page")
        } | {"anchor": tokens["hash"][is_tag]}
        yield from pa.table(keys).group_by(keys, use_threads=False).aggregate(
            []
        ).to_batches()


def _with_templates(
    tokenized: DataFrame, classes: DataFrame, minority_pages: DataFrame
) -> DataFrame:
    """Join each page with its host's common classes as ``template`` and its own non-common classes as ``minority``.

    Neither column grows with the host's page count: ``template`` holds at most the tokens of
    ``1 / min_share`` average pages, and ``minority`` at most those of one page.
    """
    classes_json = F.to_json(
        F.sort_array(F.collect_list(F.struct(*TokenClass._fields)))
    )
    templates = materialize(
        classes.where("common").groupBy("host").agg(classes_json.alias("template"))
    )
    minority_classes = join_many_to_one(
        minority_pages,
        classes.where("NOT common"),
        ["host", "vector"],
        "inner",
        salt=F.col("page"),
    )
    minority_classes = stored(
        minority_classes.groupBy("host", "page").agg(classes_json.alias("minority"))
    )
    pages = join_many_to_one(
        tokenized, minority_classes, ["host", "page"], "left", salt=F.col("page_id")
    )
    return join_many_to_one(
        pages, templates, ["host"], "left", salt=F.struct("page", "page_id")
    )


def _iter_pages(chunk: pa.RecordBatch) -> Iterator[Page]:
    encoded_cols = [
        chunk[name].fill_null("[]").dictionary_encode()
        for name in ("template", "minority")
    ]

    @cache
    def parse_template(*codes: int) -> Template:
        class_lists = (
            json.loads(column.dictionary[code].as_py())
            for column, code in zip(encoded_cols, codes)
        )
        return Template(
            [TokenClass(**fields) for classes in class_lists for fields in classes]
        )

    for tokens, *codes in zip(
        chunk["tokens"].to_pylist(),
        *(column.indices.to_pylist() for column in encoded_cols)
    ):
        yield Page(np.frombuffer(tokens, TOKEN_DTYPE), parse_template(*codes))


def _find_valid_classes(
    pages: DataFrame, classes: DataFrame, settings: TokenClassSettings
) -> DataFrame:
    """Find the classes that are nested and consistently ordered on enough pages, with each member's share of the prose."""
    members = pages.mapInArrow(
        _count_class_votes, from_arrow_schema(_VOTES_SCHEMA)
    ).groupBy("host", "vector", "order", "token")
    share = F.zeroifnull(F.try_divide(F.sum("prose"), F.sum("page_prose")))
    members = members.agg(F.sum("pages").alias("votes"), share.alias("share"))
    orderings = members.groupBy("host", "vector", "order", "votes")
    orderings = orderings.agg(F.collect_list(F.struct("token", "share")).alias("all"))
    classes_with_votes = classes.drop("members", "shares").join(
        orderings, ["host", "vector"]
    )
    valid_classes = classes_with_votes.where(
        F.col("votes") >= settings.min_valid * F.col("pages")
    )
    return valid_classes.withColumns(
        {"members": F.col("all.token"), "shares": F.col("all.share")}
    )


def _count_class_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class, ordering and member, count the pages on which the class is valid and sum their prose."""
    for chunk in chunks(batches, "tokens"):
        prose_by_ordering = defaultdict(list)
        for host, page in zip(chunk["host"].to_pylist(), _iter_pages(chunk)):
            prose = page.prose_under()
            for vector, positions in page.valid_classes().items():
                ordering = tuple(page.hashes[pos] for pos in positions)
                prose_by_ordering[host, vector, ordering].append(
                    [prose[0], *(prose[pos] for pos in positions)]
                )
        votes = []
        for (host, vector, ordering), page_stats in prose_by_ordering.items():
            (total, *member_sums), ordering_hash = np.sum(
                page_stats, axis=0
            ).tolist(), hash(ordering)
            votes += [
                (host, vector, ordering_hash, token, len(page_stats), prose, total)
                for token, prose in zip(ordering, member_sums)
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(votes, pa.struct(list(_VOTES_SCHEMA)))
        )
