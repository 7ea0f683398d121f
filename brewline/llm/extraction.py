"""Main text extraction from web pages using per-host majority voting.

Pages on a host share a few templates. Scoring a page in isolation picks the wrong container when
it has a short article and a long sidebar; voting across the host avoids this. The first pass scores
each page's containers and casts a vote for the best one's generalised path, such as
``body/div.post-#/article``. The second pass extracts each page using a path selected for its host.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lower,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from brewline.llm.batches import split_batches_by_size
from brewline.llm.corpus import null_to_empty
from brewline.llm.page_outline import ROOT_PATH, PageOutline
from brewline.operators.keyed import join_lookup
from brewline.session import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(pages: DataFrame, quorum: float = 0.01) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``path``.

    The text has one line per block, with character references decoded and whitespace collapsed. It
    is empty if the page has no text or the HTML is null. A page falls back to its own best path if
    it has none of its host's content paths or its URL has no host; ties are broken by document
    order. Pages are not truncated, duplicate rows each vote and appear in the output, other columns
    are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            texts, paths = [], []
            for html, host_paths in zip(
                batch["html"].to_pylist(), batch["paths"].to_pylist()
            ):
                page = PageOutline(html)
                candidates = [path for path in host_paths or () if path in page.scores]
                paths.append(
                    max(candidates, key=page.scores.get)
                    if candidates
                    else page.best_path()
                )
                texts.append(page.text_at(paths[-1]))
            extracted = batch.select(["page_id", "url"])
            for name, values in {"text": texts, "path": paths}.items():
                extracted = extracted.append_column(name, pa.array(values, pa.string()))
            yield extracted

    # Materialize first so that Spark can broadcast a small result and avoid shuffling the pages.
    content_paths = materialize(select_content_paths(pages, quorum))
    schema = StructType([pages.schema["page_id"], pages.schema["url"]])
    schema = schema.add("text", "string").add("path", "string")
    return join_lookup(_with_host(pages), content_paths, ["host"]).mapInArrow(
        extract_batches, schema
    )


def select_content_paths(pages: DataFrame, quorum: float = 0.01) -> DataFrame:
    """Return each ``host`` with its content ``paths``, in descending order of votes.

    A path is selected if it scores best on a majority of the pages that contain it, on at least two
    pages, and on at least a ``quorum`` fraction of the host's pages. Each host therefore has at
    most ``1 / quorum`` content paths.
    """

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            paths, best_paths = [], []
            for page in map(PageOutline, batch["html"].to_pylist()):
                paths.append(list(page.scores))
                best_paths.append(page.best_path())
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "paths": paths,
                    "best": pa.array(best_paths, pa.string()),
                }
            )

    pages_with_host = _with_host(pages).select("host", "html").filter(col("host") != "")
    path_counts = materialize(
        pages_with_host.mapInArrow(
            compute_votes, "host string, paths array<string>, best string"
        )
        .filter(col("best").isNotNull())
        .select("host", "best", explode("paths").alias("path"))
        .groupBy("host", "path")
        .agg(
            count("*").alias("pages"),
            count_if(col("path") == col("best")).alias("votes"),
        )
    )
    # Every page contains the root path, so its count is the host's total number of voting pages.
    host_counts = path_counts.filter(col("path") == ROOT_PATH).select(
        "host", col("pages").alias("voters")
    )
    votes = col("votes")
    is_selected = (
        (votes >= 2) & (2 * votes > col("pages")) & (votes >= quorum * col("voters"))
    )
    sorted_paths = sort_array(collect_list(struct(-votes, "path")))["path"]
    return (
        join_lookup(path_counts, host_counts, ["host"])
        .filter(is_selected)
        .groupBy("host")
        .agg(sorted_paths.alias("paths"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(null_to_empty("url"), _HOST, 1)).alias("host")
    return pages.select(
        "page_id", "url", host, make_valid_utf8(null_to_empty("html")).alias("html")
    )
