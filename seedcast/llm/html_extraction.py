"""Extract the main text of web pages using a template inferred for each host; see `templates`.

Occurrence vectors are never materialized. Each is reduced to a hash in the aggregation that counts tokens. Grouping by
host and token spreads a skewed host across all tasks. Only a host's frequent tokens are collected in a single task,
and their count is at most 1 / `min_share` times the host's average token count per page.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seedcast.llm.corpus import apply_text_udf, sanitize_text
from seedcast.llm.markup import parse_page
from seedcast.llm.templates import Layout, Template
from seedcast.operators.joins import Lookup

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_TOKENS_SCHEMA = (
    "array<struct<token: bigint, count: int, position: int, parent: bigint, is_text: boolean, slot: bigint,"
    " share: double, slot_share: double>>"
)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(sanitize_text("url")), _HOST, 1).alias("host")
    return pages.select("page_id", "url", sanitize_text("html"), host)


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Infer a JSON `template` per `host` from tokens on at least `min_pages` and a `min_share` fraction of its pages."""
    pages = _with_host(pages).where("host != ''")
    hosts = (
        pages.groupBy("host")
        .agg(F.count("*").alias("n_host_pages"))
        .where(F.col("n_host_pages") >= min_pages)
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_TOKENS_SCHEMA))

    def tokenize_pages(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(Layout(parse_page(html)).tokens()) for html in batch.to_pylist()],
            arrow_type,
        )

    def infer_host_template(tokens: pa.Table) -> pa.Table:
        return pa.table(
            {
                "host": tokens["host"][:1],
                "template": [Template.deduce(tokens.to_pylist()).to_json()],
            }
        )

    exploded_tokens = F.inline(
        apply_text_udf(lambda: tokenize_pages, _TOKENS_SCHEMA, F.col("html"))
    )
    occurrences = pages.select(
        "host", F.xxhash64("page_id", "url").alias("page"), exploded_tokens
    )
    token_stats = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        F.count("*").alias("n_pages"),
        F.xxhash64(F.count("*"), F.sum("count"), F.sum(F.hash("page", "count"))).alias(
            "vector"
        ),
        F.avg("position").alias("position"),
        (F.max("count") > 1).alias("repeats"),
        F.max("slot").alias("slot"),
        F.round(F.sum("share"), 6).alias("share"),
        F.round(F.sum("slot_share"), 6).alias("slot_share"),
    )
    recurring_tokens = Lookup.of(hosts).join_to(
        token_stats.where(F.col("n_pages") >= min_pages), ["host"]
    )
    frequent_tokens = recurring_tokens.where(
        F.col("n_pages") >= min_share * F.col("n_host_pages")
    )
    return frequent_tokens.groupBy("host").applyInArrow(
        infer_host_template, "host string, template string"
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["template"].fill_null(Template().to_json()).dictionary_encode()
        templates = [
            Template.from_json(template_json)
            for template_json in encoded.dictionary.to_pylist()
        ]
        pages = zip(encoded.indices.to_pylist(), batch["html"])
        texts = [
            templates[template_idx].extract(parse_page(html.as_py()))
            for template_idx, html in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url`, `text` and its length `n_chars`.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed. Null HTML and pages
    without an article yield empty text. Pages without a URL or host template fall back to their own markup; ties go to
    the first slot. Null and duplicate ids are preserved. Templates are inferred from `pages` unless provided, and pages
    are shuffled only if the templates are too large to broadcast.
    """
    lookup = Lookup.of(
        infer_templates(pages)
        if templates is None
        else templates.select("host", "template")
    )
    joined = lookup.join_to(_with_host(pages), ["host"], "left").select(
        "page_id", "url", "html", "template"
    )
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return joined.mapInArrow(_extract_batches, schema).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
