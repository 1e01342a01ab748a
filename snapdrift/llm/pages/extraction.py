"""Select the nodes that contain a page's main text, and extract that text.

Boosted trees predict whether each node contains main text, given that its parent does. These
per-node predictions can conflict: a paragraph may score high inside a low-scoring sidebar, or a
column may score high while none of its children do. The whole tree is therefore decoded jointly,
to find the consistent selection that deviates least from the predictions.

Pages are parsed, scored and decoded in the task that reads them, with no shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from snapdrift.llm.batches import list_array, make_text_udf, slice_texts
from snapdrift.llm.pages.boosting import BoostedTrees, fit_boosted_trees
from snapdrift.llm.pages.dom import Page, parse_page
from snapdrift.llm.pages.features import Forest, build_node_features
from snapdrift.llm.pages.names import TokenMatrix

# Prior log-odds that a page has any main text.
PAGE_LOG_ODDS = 3.0

_EXAMPLE_SCHEMA = "features array<float>, names string, label boolean, page_key long"


@dataclass(frozen=True)
class Extractor:
    """A main text model: name token weights, and trees that use their sum as the last feature."""

    name_weights: np.ndarray
    trees: BoostedTrees

    def log_odds(self, forest: Forest) -> np.ndarray:
        """Predict the log-odds that each node contains main text, given that its parent does."""
        name_scores = (
            TokenMatrix(forest.names).scores(self.name_weights).astype(np.float32)
        )
        node_scores = self.trees.log_odds(
            np.vstack([build_node_features(forest), name_scores])
        )
        return np.where(forest.depth > 0, node_scores, PAGE_LOG_ODDS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        arrays = {"name_weights": self.name_weights, **vars(self.trees)}
        row = pa.table({name: [values.tolist()] for name, values in arrays.items()})
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Extractor":
        """Load a model written by `save`."""
        name_weights, *tree_arrays = map(np.array, spark.read.parquet(path).first())
        return cls(name_weights, BoostedTrees(*tree_arrays))


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["html"]):
            htmls = batch["html"][row_slice].fill_null("").to_pylist()
            forest = Forest(list(map(parse_page, htmls)))
            has_main_text = forest.in_subtree(forest.own_chars * forest.label) > 0
            is_eligible = (has_main_text | (forest.depth == 0))[forest.parent] & (
                forest.depth > 0
            )
            nodes = np.flatnonzero(
                is_eligible & (forest.in_subtree(forest.own_chars) > 0)
            )
            examples = build_node_features(forest).T[nodes]
            offsets = np.arange(len(examples) + 1) * examples.shape[1]
            page_keys = [zlib.crc32(html.encode()) for html in htmls]
            yield pa.record_batch(
                {
                    "features": list_array(offsets, examples.ravel()),
                    "names": pa.array(forest.names).take(nodes),
                    "label": has_main_text[nodes],
                    "page_key": np.repeat(page_keys, np.diff(forest.bounds))[nodes],
                }
            )


def fit_extractor(labelled_pages: DataFrame, max_nodes: int = 80_000) -> Extractor:
    """Train an extractor on pages whose `html` marks main text with `dom.LABEL_ATTRIBUTE`.

    Elements without the attribute inherit their parent's label. At most `max_nodes` nodes are
    sampled, by hash. `layouts.generate_synthetic_pages` produces suitable training pages.
    """
    nodes = labelled_pages.select("html").mapInArrow(
        _extract_labelled_nodes, _EXAMPLE_SCHEMA
    )
    sample = nodes.orderBy(xxhash64(*nodes.columns)).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("The labelled pages hold no text to learn from.")
    labels, page_keys = (sample[name].to_numpy() for name in ("label", "page_key"))
    name_weights, name_scores = TokenMatrix(sample["names"].to_pylist()).fit(
        labels, page_keys
    )
    examples = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    feature_matrix = np.vstack([examples.T, name_scores.astype(np.float32)])
    return Extractor(name_weights, fit_boosted_trees(feature_matrix, labels))


def decode_tree(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the keep mask that minimizes the total absolute log-odds of overridden predictions.

    A kept node must have a kept parent, and either its own text or a kept child. Predictions for
    descendants of a dropped node are ignored. Ties are broken in favour of keeping the node.
    """
    # Cost of dropping a node minus the cost of keeping it, given optimal choices in its subtree.
    margin = np.where(forest.in_subtree(forest.own_chars) > 0, log_odds, -np.inf)
    drop_cost = np.maximum(margin, 0)
    best_child_margin = np.where(forest.own_chars, 0, -np.inf)
    for level in reversed(forest.levels):
        margin[level] += np.minimum(best_child_margin[level], 0)
        min_cost = drop_cost[level] - np.maximum(margin[level], 0)
        np.subtract.at(margin, forest.parent[level], min_cost)
        np.maximum.at(best_child_margin, forest.parent[level], margin[level])
    best_children = np.flatnonzero(
        (margin == best_child_margin[forest.parent]) & (forest.depth > 0)
    )
    is_kept = (
        np.where(forest.depth > 0, margin, margin + np.minimum(best_child_margin, 0))
        >= 0
    )
    first_best = best_children[
        np.unique(forest.parent[best_children], return_index=True)[1]
    ]
    is_kept[first_best] |= forest.own_chars[forest.parent[first_best]] == 0
    for level in forest.levels:
        is_kept[level] &= is_kept[forest.parent[level]]
    return is_kept


def render_text(page: Page, is_kept: list[bool]) -> str:
    """Return the text of the kept nodes, with blocks separated by a blank line."""
    kept_runs = (run for run in page.runs if is_kept[run.node])
    blocks = (
        b" ".join("".join([run.text for run in runs]).encode().split())
        for _, runs in groupby(kept_runs, attrgetter("block"))
    )
    return b"\n\n".join(filter(None, blocks)).decode()


def extract_text_batch(htmls: list[str], model: Extractor) -> list[str]:
    """Extract the main text of each page in a small batch."""
    pages = [parse_page(html) for html in htmls]
    forest = Forest(pages)
    keep_masks = np.split(
        decode_tree(forest, model.log_odds(forest)), forest.bounds[1:-1]
    )
    return [render_text(page, mask.tolist()) for page, mask in zip(pages, keep_masks)]


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Add `text` with the main content of `html`, excluding menus, ads, forms, comments, etc.

    Character references are decoded, and blocks are separated by a blank line. Within a block, ASCII
    whitespace collapses to one space; no-break spaces are preserved, as in a browser. Pages that are
    null, empty or have no main text yield an empty string. There is no limit on page length or
    nesting depth. Nodes with even odds of being main text are kept. Duplicate rows yield the same
    text, an existing `text` column is overwritten, and empty input gives empty output.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(extract_text_batch(htmls.to_pylist(), model), pa.string())

    return pages.withColumn("text", make_text_udf(extract, pa.string())("html"))
