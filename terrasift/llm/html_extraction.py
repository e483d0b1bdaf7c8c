"""Extract the main text of web pages by classifying DOM nodes with a tree-structured CRF.

A node is *frame* if it is an ancestor of the article, *content* if it is the article or part of it, and *boilerplate*
otherwise. Parent-child potentials let a short paragraph inherit the label of its article, and a long reader comment
that of its thread. Pages are processed independently, so only the training sample is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrasift.llm.documents import hash_sample
from terrasift.llm.html_tree import BOILERPLATE_KINDS, FLOW_KINDS, ParsedPages
from terrasift.llm.page_layouts import generate_labelled_pages
from terrasift.llm.scratch import materialise
from terrasift.llm.tree_crf import edge_marginals, fit_weights
from terrasift.llm.workers import kernel_column

FRAME, CONTENT, BOILERPLATE = STATES = range(3)

# Default training set size: the maximum number of labelled pages (each used in full) and the number of synthetic layouts.
SAMPLE_PAGES = 200
N_LAYOUTS = 500


@dataclass(frozen=True)
class ContentModel:
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, str]]) -> ContentModel:
        """Fit on (HTML, main text) pairs, where the blocks of the main text are separated by blank lines."""
        if not examples:
            raise ValueError("there are no labelled pages to learn from")
        pages = ParsedPages(html for html, _ in examples)
        main_blocks = [
            {" ".join(block.split()) for block in text.split("\n\n")} - {""}
            for _, text in examples
        ]
        is_main = np.array(
            [
                text in main_blocks[page]
                for text, page in zip(pages.texts, pages.page.tolist())
            ]
        )
        return cls(
            fit_weights(
                pages.forest,
                pages.features(),
                _label_node_states(pages, is_main),
                len(STATES),
            )
        )

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        pages = ParsedPages(htmls.to_pylist())
        marginals = edge_marginals(pages.forest, pages.features(), self.weights).sum(
            axis=0
        )
        return pa.array(pages.joined(marginals[CONTENT] >= 0.5), pa.string())


def fit_content_model(
    labelled: DataFrame, sample_pages: int = SAMPLE_PAGES, n_layouts: int = N_LAYOUTS
) -> ContentModel:
    """Fit on a sample of the rows with non-null ``html`` and ``main_text``, plus ``n_layouts`` synthetic layouts."""
    sample = sorted(
        map(
            tuple,
            hash_sample(
                labelled.select("html", "main_text").dropna(), sample_pages
            ).collect(),
        )
    )
    return ContentModel.fit(sample + generate_labelled_pages(n_layouts))


def label_by_markup(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Return ``html`` and ``main_text`` for a sample of ``pages``, labelled from their semantic markup.

    ``main_text`` is null unless the page has exactly one ``<article>``, which contains most of its non-link text.
    """
    sample = materialise(hash_sample(pages.select("html"), sample_pages))
    return sample.withColumn(
        "main_text",
        kernel_column(pages.sparkSession, _extract_marked_texts, "html", pa.string()),
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html`` in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block, including ``<br>``, is collapsed to one space.
    Scripts, styles, embedded media and hidden elements are always excluded. An unclosed element ends with its parent,
    except that a script, style, title or textarea extends to the end of the page, as in a browser. Null pages and pages
    without content yield an empty string. Every input row, including duplicates, yields one output row. Other columns
    pass through, and an existing ``text`` column is replaced.
    """
    return pages.withColumn(
        "text", kernel_column(pages.sparkSession, model.main_texts, "html", pa.string())
    )


def _label_node_states(pages: ParsedPages, is_main: np.ndarray) -> np.ndarray:
    """Label each node with its state, taking the innermost container of all main-text leaves as the article."""
    n_main = pages.forest.sum_up(is_main)
    contains_all_main = (
        (n_main > 0)
        & (n_main == pages.page_totals(is_main))
        & ~pages.is_kind(*FLOW_KINDS)
    )
    return np.select(
        [pages.forest.sum_up(contains_all_main) > 1, n_main > 0],
        [FRAME, CONTENT],
        BOILERPLATE,
    )


def _extract_marked_texts(htmls: pa.Array) -> pa.Array:
    pages = ParsedPages(htmls.to_pylist())
    is_article = pages.is_kind("article")
    is_title, is_boilerplate = (
        pages.forest.sum_down(pages.is_kind(*kinds)) > 0
        for kinds in (["title"], BOILERPLATE_KINDS)
    )
    is_main = (pages.forest.sum_down(is_article) > 0) & (is_title | ~is_boilerplate)
    is_mostly_main = 2 * pages.page_totals(
        pages.plain_lengths * is_main
    ) > pages.page_totals(pages.plain_lengths)
    is_marked = (is_mostly_main & (pages.page_totals(is_article) == 1))[
        pages.forest.roots
    ]
    return pa.array(pages.joined(is_main), pa.string(), mask=~is_marked)
