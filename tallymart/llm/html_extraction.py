"""Extract the main text of web pages by wrapper induction, inferring one wrapper per host from all of its pages.

Each page is reduced to its structure (shape) and a few statistics per text slot. Pages with the same shape are
aggregated before the shuffle. A host's shapes are then aligned in a tree reduction with bounded fan-in, so no task
processes all pages of a large host. The merge order depends only on the data, so the wrappers are deterministic.
"""

from collections.abc import Iterable
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm import html_tokens, workers, wrappers
from tallymart.llm.main_content import extract_article_text
from tallymart.llm.text import text_or_empty
from tallymart.llm.wrappers import Term
from tallymart.scaling.joins import join_dimension
from tallymart.scaling.staging import materialize

FAN_IN = 256

SHAPE_SCHEMA = "struct<shape string, slots array<struct<chars long, link_chars long, digest long>>>"
SLOT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("chars", "link_chars", "digest")]
)
PARTIAL_WRAPPER_SCHEMA = (
    "host string, part long, parts long, pages long, wrapper string, pattern string"
)


def infer_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return one row per ``host`` with its count of ``pages`` with text, its ``wrapper`` and a readable ``pattern``."""
    shapes = materialize(_aggregate_shapes(pages))
    bucket_counts = shapes.groupBy("host").agg(
        F.ceil(F.count("*") / fan_in).alias("parts")
    )
    bucketed = join_dimension(
        shapes, bucket_counts, ["host"], spread_by="shape"
    ).withColumn("part", F.pmod(F.xxhash64("shape"), "parts"))
    merged = materialize(
        bucketed.groupBy("host", "part").applyInArrow(
            _merge_shapes, PARTIAL_WRAPPER_SCHEMA
        )
    )
    completed = merged.filter("parts = 1")
    while not (pending := merged.filter("parts > 1")).isEmpty():
        parent_cols = {
            "part": F.floor(F.col("part") / fan_in),
            "parts": F.ceil(F.col("parts") / fan_in),
        }
        merged = materialize(
            pending.withColumns(parent_cols)
            .groupBy("host", "part")
            .applyInArrow(_merge_partial_wrappers, PARTIAL_WRAPPER_SCHEMA)
        )
        completed = completed.union(merged.filter("parts = 1"))
    return completed.select("host", "pages", "wrapper", "pattern")


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Extract the article from the full ``html`` into ``text``, one block per line. Infer wrappers if not provided.

    Null HTML or a page with no article yields an empty string. A page whose ``url`` is null or has an unknown
    host is used as its own wrapper. Duplicate rows are preserved, and other columns may have any type.
    """
    workers.prepare_workers(pages.sparkSession)
    wrapper_lookup = (
        infer_wrappers(pages) if host_wrappers is None else host_wrappers
    ).select("host", "wrapper")
    keyed_pages = pages.select(
        _extract_host().alias("host"),
        F.xxhash64("url", "html").alias("spread"),
        F.struct("*").alias("page"),
    )
    joined = join_dimension(
        keyed_pages, wrapper_lookup, ["host"], spread_by="spread", how="left"
    )
    text = F.arrow_udf(_extract_main_text_batch, "string")(
        text_or_empty("page.html"), F.coalesce("wrapper", F.lit("[]"))
    )
    return joined.select(F.col("page").withField("text", text).alias("page")).select(
        "page.*"
    )


def _extract_host() -> Column:
    """Return the lowercase host of ``url``, or an empty string if there is none."""
    return F.lower(
        F.regexp_extract(
            text_or_empty("url"), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _aggregate_shapes(pages: DataFrame) -> DataFrame:
    """Aggregate page counts and slot totals by host and shape, keeping a slot's digest only if it is constant."""
    summary = workers.map_texts(
        pages.sparkSession, _summarize_pages, SHAPE_SCHEMA, "html"
    ).alias("summary")
    summaries = (
        pages.filter(_extract_host() != "")
        .select(_extract_host().alias("host"), summary)
        .select("host", "summary.*")
    )
    # Attach the shape to the first slot only, to avoid copying it to every exploded row.
    indexed_slots = F.transform(
        "slots",
        lambda slot, i: slot.withField("slot", i).withField(
            "shape", F.when(i == 0, F.col("shape"))
        ),
    )
    slots = summaries.withColumn("key", F.xxhash64("shape")).select(
        "host", "key", F.inline(indexed_slots)
    )
    totals = slots.groupBy("host", "key", "slot").agg(
        F.max("shape").alias("shape"),
        F.count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
        F.when(F.min("digest") == F.max("digest"), F.min("digest")).alias("digest"),
    )
    sorted_slots = F.sort_array(
        F.collect_list(F.struct("slot", "chars", "link_chars", "digest"))
    ).alias("slots")
    return totals.groupBy("host", "key").agg(
        F.max("shape").alias("shape"), F.max("pages").alias("pages"), sorted_slots
    )


def _summarize_pages(pages: pa.Array) -> pa.Array:
    shapes, slots = [], []
    for page in pages.to_pylist():
        expression, _ = wrappers.build_expression(html_tokens.parse(page))
        slots.append([])
        for term in _text_terms(expression):
            slots[-1].append((term.chars, term.link_chars, term.digest))
            term.chars = term.link_chars = term.digest = 0
        shapes.append(wrappers.dumps(expression))
    columns = {
        "shape": pa.array(shapes, pa.string()),
        "slots": pa.array(slots, pa.list_(SLOT_TYPE)),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_shapes(shapes: pa.Table) -> pa.Table:
    def load_with_stats(row: dict) -> list[Term]:
        expression = wrappers.loads(row["shape"])
        for term in wrappers.walk(expression):
            term.pages = row["pages"]
        for term, slot in zip(_text_terms(expression), row["slots"]):
            term.chars, term.link_chars, term.digest = (
                slot["chars"],
                slot["link_chars"],
                slot["digest"],
            )
        return expression

    return _merge_expressions(
        shapes,
        map(
            load_with_stats,
            shapes.sort_by(
                [("pages", "descending"), ("shape", "ascending")]
            ).to_pylist(),
        ),
    )


def _merge_partial_wrappers(parts: pa.Table) -> pa.Table:
    sorted_parts = parts.sort_by([("pages", "descending"), ("wrapper", "ascending")])
    return _merge_expressions(
        parts, map(wrappers.loads, sorted_parts["wrapper"].to_pylist())
    )


def _merge_expressions(group: pa.Table, expressions: Iterable[list[Term]]) -> pa.Table:
    wrapper = reduce(wrappers.generalize, expressions)
    row = {name: group[name][0].as_py() for name in ("host", "part", "parts")}
    row["pages"] = sum(group["pages"].to_pylist())
    return pa.Table.from_pylist(
        [
            row
            | {
                "wrapper": wrappers.dumps(wrapper),
                "pattern": wrappers.format_pattern(wrapper),
            }
        ]
    )


def _text_terms(expression: list[Term]) -> list[Term]:
    return [term for term in wrappers.walk(expression) if term.label == wrappers.TEXT]


def _extract_main_text_batch(pages: pa.Array, sources: pa.Array) -> pa.Array:
    load_wrapper = lru_cache(wrappers.loads)
    texts = (
        extract_article_text(
            *wrappers.build_expression(html_tokens.parse(page)),
            load_wrapper(serialized_wrapper),
        )
        for page, serialized_wrapper in zip(pages.to_pylist(), sources.to_pylist())
    )
    return pa.array(texts, pa.string())
