"""Node features for main text extraction, vectorized over a batch of pages."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapdrift.llm.batches import lengths_to_offsets, segment_ids
from snapdrift.llm.pages.dom import ROLES, Page
from snapdrift.llm.pages.names import split_name_words

# Patterns matched against each text run: sentence endings, digits, and typical ad or menu symbols.
_TEXT_PATTERNS = {"full_stop": r"[.。]\s*$", "number": "[0-9]", "mark": "[!?©|·»%$€]"}


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class Forest:
    """The trees of a batch of pages as flat arrays, with nodes indexed across all pages."""

    def __init__(self, pages: list[Page]):
        n_nodes = np.array([len(page.nodes) for page in pages])
        self.bounds = lengths_to_offsets(n_nodes)
        self.root = self.bounds[segment_ids(n_nodes)]
        fields = chain.from_iterable(chain.from_iterable(page.nodes for page in pages))
        nodes = np.fromiter(fields, np.int64).reshape(self.bounds[-1], -1)
        parent, self.depth, self.role, self.label = nodes.T
        self.names = [names for page in pages for names in page.names]
        self.parent = parent + self.root
        depth_order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(
            depth_order, lengths_to_offsets(np.bincount(self.depth))[1:-1]
        )[1:]

        runs = [run for page in pages for run in page.runs]
        run_root = self.bounds[segment_ids([len(page.runs) for page in pages])]
        run_node = run_root + np.array([run.node for run in runs], np.int64)
        lengths = np.array([len(run.text.strip()) for run in runs], np.int64)
        is_link = np.array([run.is_link for run in runs], bool)
        self.own_chars = np.bincount(run_node, lengths, len(nodes))
        self.own_link_chars = np.bincount(run_node, lengths * is_link, len(nodes))
        self.own_runs = np.bincount(run_node, minlength=len(nodes))
        texts = pa.array([run.text for run in runs], pa.string())
        self.own_signs = {
            name: np.bincount(
                run_node, pc.match_substring_regex(texts, pattern), len(nodes)
            )
            > 0
            for name, pattern in _TEXT_PATTERNS.items()
        }
        self.own_start = np.full(len(nodes), np.inf)
        np.minimum.at(
            self.own_start, run_node, lengths_to_offsets(lengths)[:-1].astype(float)
        )

    def has_role(self, *roles: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given roles."""
        return np.isin(self.role, [ROLES[role] for role in roles])

    def in_subtree(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate `values` over each node's subtree, including the node itself."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            reducer.at(totals, self.parent[level], totals[level])
        return totals

    def among_children(
        self, values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate `values`, which must be non-negative, over each node's direct children."""
        totals = np.zeros(len(values))
        reducer.at(totals, self.parent, values * (self.depth > 0.0).astype(float))
        return totals

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        ancestors = np.arange(len(mask))
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors

    def before_among_siblings(
        self, values: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Sum `values` over each node's preceding siblings, ordered by the text offset `start`."""
        order = np.lexsort((start, self.parent))
        prefix_sums = np.append(0, np.cumsum((values * (self.depth > 0))[order]))
        first_sibling = np.searchsorted(self.parent[order], self.parent[order])
        return (prefix_sums[:-1] - prefix_sums[first_sibling])[np.argsort(order)]

    def n_alike(self, keys: np.ndarray) -> np.ndarray:
        """For each node, count the nodes with the same parent and key. Keys must fit in 32 bits."""
        _, group_ids, counts = np.unique(self.parent << 32 | keys, False, True, True)
        return counts[group_ids]


def _text_features(
    forest: Forest, chars: np.ndarray, start: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each subtree's text length and density, and how it compares with its siblings."""
    parent, root = forest.parent, forest.root
    link_chars = forest.in_subtree(forest.own_link_chars)
    n_blocks = forest.in_subtree(forest.own_chars > 0)
    is_prose = forest.has_role("paragraph", "quotation", "text")
    own_prose = (chars - link_chars) * is_prose
    child_prose = forest.among_children(own_prose)
    subtree_prose = forest.in_subtree(own_prose)
    max_prose = forest.in_subtree(child_prose, np.maximum)
    prose_before = forest.before_among_siblings(own_prose, start)
    base_features = {
        "chars": chars,
        "page_share": _safe_ratio(chars, chars[root]),
        "link_density": _safe_ratio(link_chars, chars),
        "chars_per_block": _safe_ratio(chars, n_blocks),
        "prose_share": _safe_ratio(child_prose, max_prose[root]),
        "n_prose_children": forest.among_children(is_prose),
        "n_children": forest.among_children(chars > 0),
        **{
            key: _safe_ratio(forest.in_subtree(mask), n_blocks)
            for key, mask in forest.own_signs.items()
        },
    }
    return {
        **base_features,
        **{f"parent_{name}": values[parent] for name, values in base_features.items()},
        "depth": forest.depth,
        "runs_per_block": _safe_ratio(forest.in_subtree(forest.own_runs), n_blocks),
        "block_length_to_parents": _safe_ratio(
            base_features["chars_per_block"], base_features["chars_per_block"][parent]
        ),
        "sibling_share": _safe_ratio(chars, chars[parent]),
        "share_of_largest_sibling": _safe_ratio(
            chars, forest.among_children(chars, np.maximum)[parent]
        ),
        "share_of_parents_prose": _safe_ratio(subtree_prose, subtree_prose[parent]),
        "holds_richest": _safe_ratio(max_prose, max_prose[parent]),
        "place_in_parent": _safe_ratio(start - start[parent], chars[parent]),
        "rest_of_parent": _safe_ratio(
            (start + chars)[parent] - start - chars, chars[parent]
        ),
        "prose_before": prose_before,
        "prose_after": child_prose[parent] - prose_before - own_prose,
    }


def _tag_features(
    forest: Forest, chars: np.ndarray, start: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute features from the tags of each node and its ancestors, siblings and descendants."""
    parent = forest.parent
    features = {f"is_{role}": forest.role == role_id for role, role_id in ROLES.items()}
    for role in ("title", "article", "main", "heading", "control"):
        n_in_subtree = forest.in_subtree(forest.has_role(role))
        features |= {
            f"n_{role}": n_in_subtree,
            f"n_{role}_beside": n_in_subtree[parent] - n_in_subtree,
        }
    for roles in (
        ["article"],
        ["main"],
        ["header"],
        ["list", "table"],
        ["paragraph", "heading"],
    ):
        role_mask = forest.has_role(*roles)
        features[f"in_{roles[0]}"] = role_mask[forest.nearest(role_mask)][parent]
    for role in ("title", "heading"):
        first_start = forest.in_subtree(
            np.where(forest.has_role(role), start, np.inf), np.minimum
        )
        features |= {
            f"opens_with_{role}": first_start == start,
            f"follows_{role}": first_start[parent] < start,
        }
    is_boilerplate = forest.has_role("furniture", "control")
    boilerplate_chars = (
        forest.in_subtree(chars * is_boilerplate) - chars * is_boilerplate
    )
    return {
        **features,
        "furniture_share": np.minimum(_safe_ratio(boilerplate_chars, chars), 1),
        "n_same_role": forest.n_alike(forest.role),
    }


def _name_features(forest: Forest) -> dict[str, np.ndarray]:
    """Compute class and id features, including counts of siblings with the same class and role."""
    names = pa.array(forest.names, pa.string()).dictionary_encode()
    name_ids = names.indices.to_numpy()
    unique_names = names.dictionary
    classes = pc.replace_substring_regex(unique_names, r" ?#\S*", "")
    class_ids = classes.dictionary_encode().indices.to_numpy()[name_ids]
    n_matching_siblings = forest.n_alike(class_ids * len(ROLES) + forest.role)
    is_container = forest.has_role("container", "section", "article", "item")
    return {
        "n_name_words": np.array(
            [len(split_name_words(name)) for name in unique_names.to_pylist()]
        )[name_ids],
        "has_class": np.array(pc.not_equal(classes, ""))[name_ids],
        "has_id": np.array(pc.not_equal(classes, unique_names))[name_ids],
        "n_twins": n_matching_siblings,
        "n_twin_boxes_inside": forest.among_children(
            n_matching_siblings * is_container, np.maximum
        ),
    }


def build_node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix of shape (n_features, n_nodes)."""
    chars = forest.in_subtree(forest.own_chars)
    start = np.nan_to_num(
        forest.in_subtree(forest.own_start, np.minimum), posinf=chars.sum()
    )
    features = _text_features(forest, chars, start) | _tag_features(
        forest, chars, start
    )
    return np.array([*features.values(), *_name_features(forest).values()], np.float32)
