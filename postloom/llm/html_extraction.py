"""Main-text extraction using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel, then thresholded to find the *dense* lines that
locate the main content. The content region is aligned to the element enclosing those lines, so that the
article's short lines are retained and neighbouring content is excluded.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postloom.llm.html_lines import HEADING_TAGS, Element, Line, LineParser
from postloom.llm.texts import make_text_udf

SMOOTHING_LINES = 1.0
# Weights for text outside the article (if the page marks one) and for text in the container following the title.
OUTSIDE_ARTICLE_WEIGHT = 0.02
TITLE_WEIGHT = 4

# Tags that form part of an article but never act as its container.
_CONTENT_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure details header hgroup table thead tbody tr".split()
)
_ARTICLE_HEADER = re.compile(r"(?:article|post|entry|story)[-_]*header", re.IGNORECASE)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?"
    r"|\d+ (?:reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def otsu_threshold(values: np.ndarray) -> float:
    """Return the upper class's minimum for the split that minimises within-class variance (Otsu, 1979)."""
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(sorted_values))
    separation = (np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2) / (
        lower_counts * lower_counts[::-1]
    )
    return sorted_values[separation.argmax() + 1 if separation.any() else 0]


class _LineSums:
    """Prefix sums of per-line values. Index by element to get the total over its lines."""

    def __init__(self, values: np.ndarray):
        self._before = [0, *np.cumsum(values).tolist()]

    def __getitem__(self, element: Element) -> float:
        return self._before[element.end_line] - self._before[element.first_line]


def _element_signature(element: Element) -> tuple[str, str]:
    return element.tag, element.classes


class _Page:
    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines = lines
        self.elements = [element for element in elements if element.lines]
        self.children = defaultdict(list)
        # Map each element to its nearest ancestor (or itself) that could contain a complete article.
        self.container = {elements[0]: elements[0]}
        for element in self.elements[1:]:
            self.children[element.parent.block].append(element)
            is_container = (
                element.is_article
                or element.tag not in _CONTENT_TAGS
                and len(element.lines) > 1
            )
            self.container[element] = (
                element if is_container else self.container[element.parent.block]
            )
        counts = np.array(
            [(len(line.text), line.link_chars, line.tags) for line in lines]
        )
        self.chars, self.link_chars, self.tags = counts.T
        self.is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines])
        self.is_title = np.array([line.block.tag == "h1" for line in lines])
        self.articles = self._articles()
        self.in_article = self._inside(self.articles)
        self.eligible = ~self._furniture() & ~self._headed_comments()

    def _inside(self, elements: Iterable[Element]) -> np.ndarray:
        """Return a mask of the lines inside any of the given elements."""
        mask = np.zeros(len(self.lines), bool)
        for element in elements:
            mask[element.first_line : element.end_line] = True
        return mask

    def _articles(self) -> set[Element]:
        """Return article elements, excluding teasers (several in one container, each starting with a link)."""
        articles = [element for element in self.elements if element.is_article]
        title_counts = _LineSums(self.is_title)
        is_link = 2 * self.link_chars > self.chars
        linked = [
            element
            for element in articles
            if is_link[element.first_line] and not title_counts[element]
        ]
        counts = Counter(self.container[element.parent.block] for element in linked)
        return set(articles) - {
            element
            for element in linked
            if counts[self.container[element.parent.block]] > 1
        }

    def _headed_comments(self) -> np.ndarray:
        """Return a mask of the lines from each comment section heading to the end of its parent element.

        A heading that has no comment count and is followed by plain paragraphs is treated as article content.
        """
        is_comment = np.zeros(len(self.lines), bool)
        for parent, children in self.children.items():
            prose_follows = False
            for child in reversed(children):
                prose_follows |= child.tag in ("p", "pre") and not child.is_furniture
                text = self.lines[child.first_line].text
                if (
                    child.tag in HEADING_TAGS
                    and child.tag != "h1"
                    and _COMMENTS_HEADING.fullmatch(text)
                ):
                    is_comment[
                        child.first_line : parent.end_line
                    ] |= not prose_follows or any(map(str.isdigit, text))
        return is_comment

    def _furniture(self) -> np.ndarray:
        """Return a mask of the lines that the markup identifies as boilerplate."""
        root = self.elements[0]
        chars = _LineSums(self.chars)
        title_counts = _LineSums(self.is_title)
        main_counts = _LineSums(
            self._inside(elem for elem in self.articles if elem.tag == "main")
        )
        article_counts = _LineSums(
            self._inside(elem for elem in self.articles if not elem.is_furniture)
        )

        def is_article_wrapper(element: Element) -> bool:
            has_most_text = (
                2 * chars[element] > chars[root]
                and len(element.lines) > 2
                and element.tag != "header"
            )
            if title_counts[element]:
                return (
                    element.is_article
                    or has_most_text
                    or 0 < main_counts[root] == main_counts[element]
                )
            return (
                has_most_text
                and not title_counts[root]
                and 0 < article_counts[root] == article_counts[element]
            )

        def is_article_header(element: Element) -> bool:
            is_inner_header = (
                element.tag == "header" and self.in_article[element.first_line]
            )
            return is_inner_header or bool(_ARTICLE_HEADER.search(element.classes))

        boilerplate = [
            elem
            for elem in self.elements
            if elem.is_furniture and not is_article_wrapper(elem)
        ]
        is_excluded = self._inside(
            [elem for elem in boilerplate if not is_article_header(elem)]
        )
        return is_excluded | self._inside(boilerplate) & ~self.is_heading

    def _weighed_text(self) -> np.ndarray:
        """Return each line's non-link character count, weighted by its location in the markup."""
        scores = (self.chars - self.link_chars).clip(0) * self.eligible.astype(float)
        if scores[self.in_article].any():
            scores[~self.in_article] *= OUTSIDE_ARTICLE_WEIGHT
        title_idx = (scores * self.is_title).argmax()
        body_indices = title_idx + np.flatnonzero(
            (scores * ~self.is_heading)[title_idx:]
        )
        if self.is_title[title_idx] and scores[title_idx] and len(body_indices):
            body_container = self.container[self.lines[body_indices[0]].block]
            scores[
                [self.container[line.block] is body_container for line in self.lines]
            ] *= TITLE_WEIGHT
        return scores

    def content(self, sigma: float) -> list[str]:
        scores = self._weighed_text()
        ratios = scores / np.maximum(self.tags, 1)
        if not ratios.any():
            return []
        # Take square roots so that a single very long paragraph cannot form the high-density cluster on its own.
        density = np.where(ratios > 0, np.sqrt(gaussian_smooth(ratios, sigma)), 0)
        threshold = otsu_threshold(density)
        is_dense = density >= threshold
        region = self._region(
            scores * is_dense, dense_alone=_LineSums(np.sqrt(ratios) >= threshold)
        )

        # A single link line may be content; treat consecutive link lines as navigation.
        is_link = np.pad(
            (2 * self.link_chars > self.chars)
            & ~self.is_heading
            & self.eligible
            & ~is_dense,
            1,
        )
        is_content = self.eligible & ~(is_link[1:-1] & (is_link[:-2] | is_link[2:]))
        return [self.lines[idx].text for idx in region if is_content[idx]]

    def _region(self, dense_scores: np.ndarray, dense_alone: _LineSums) -> range:
        """Return the line range of the top-scoring container, expanded to its article or sibling sections."""
        containers = np.array([self.container[line.block] for line in self.lines])
        container_scores = Counter()
        title_counts = _LineSums(self.is_title & self.eligible)
        for idx in np.flatnonzero(dense_scores):
            container_scores[containers[idx]] += dense_scores[idx]
        article = best = max(container_scores, key=container_scores.get)
        while article and not (article in self.articles and article.tag != "main"):
            article = article.parent

        sections = (
            [article] if article else self._sections(best, title_counts, containers)
        )
        start = sections[0].first_line
        end = sections[-1].end_line
        if len(sections) == 1:
            best_scores = _LineSums(dense_scores * (containers == best))
            start, end = self._without_margins(sections[0], dense_alone, best_scores)
        return range(
            start if title_counts[sections[0]] else self._opening(sections[0], start),
            end,
        )

    def _sections(
        self, best: Element, title_counts: _LineSums, containers: np.ndarray
    ) -> list[Element]:
        """Return ``best`` and siblings with the same signature; if it has a title, add only following prose."""
        if best.tag != "section" and not best.classes:
            return [best]
        siblings = self.children[best.parent.block]
        if not title_counts[best]:
            return [
                elem
                for elem in siblings
                if _element_signature(elem) == _element_signature(best)
            ]
        sections = [best]
        chars = _LineSums(self.chars * self.eligible)
        for elem in (
            elem
            for elem in siblings
            if elem.first_line >= best.end_line and chars[elem]
        ):
            is_prose = (
                self.lines[elem.first_line].block.tag == "p"
                and containers[elem.first_line] is elem
            )
            if (
                _element_signature(elem) != _element_signature(best)
                or not is_prose
                or 2 * chars[elem] < chars[best]
            ):
                break
            sections.append(elem)
        return sections

    def _opening(self, body: Element, start: int) -> int:
        """Return the index of the title above ``body`` if only lead paragraphs separate them, else ``start``."""
        if start > 0 and self.is_title[start - 1]:
            return start - 1
        parent_container = self.container[body.parent.block] if body.parent else body
        if (
            parent_container.tag in ("", "html", "body")
            or self.is_heading[start : start + 1].any()
        ):
            return start
        for idx in reversed(range(parent_container.first_line, start)):
            block = self.lines[idx].block
            if self.eligible[idx] and self.is_title[idx]:
                return idx
            if self.eligible[idx] and (
                block.tag != "p" or self.container[block] is not parent_container
            ):
                break
        return start

    def _without_margins(
        self, region: Element, dense_alone: _LineSums, best_scores: _LineSums
    ) -> tuple[int, int]:
        """Trim leading and trailing blocks that are comment threads or have no dense line before smoothing."""
        children = self.children[region]
        content_signatures = {
            _element_signature(child) for child in children if best_scores[child]
        }

        def should_trim(child: Element) -> bool:
            lines = slice(child.first_line, child.end_line)
            if not self.eligible[lines].any():
                return True
            if (
                child.tag in _CONTENT_TAGS
                or _element_signature(child) in content_signatures
                or self.is_title[lines].any()
            ):
                return False
            signatures = [
                _element_signature(elem)
                for elem in self.children[child]
                if self.container[elem] is elem
            ]
            is_text = (
                dense_alone[child]
                or not child.classes
                and (region.is_article or child.tag == "section")
            )
            return not is_text or len(set(signatures)) < len(signatures)

        start, end = region.first_line, region.end_line
        for child in children:
            start = (
                child.end_line
                if child.first_line == start and should_trim(child)
                else start
            )
        for child in reversed(children):
            end = (
                child.first_line
                if child.end_line == end and should_trim(child)
                else end
            )
        return start, end


def main_text(html: str | None, smoothing_lines: float = SMOOTHING_LINES) -> str:
    """Return a page's article text, one block per line in document order, with whitespace collapsed."""
    parser = LineParser(html or "")
    return (
        "\n".join(_Page(parser.lines, parser.elements).content(smoothing_lines))
        if parser.lines
        else ""
    )


def extract_main_text(
    pages_df: DataFrame, smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text``, overwriting any existing ``text`` column.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed,
    and character references are decoded. A ``<br>`` ends a line. Null or empty HTML and pages without an article
    yield an empty string. Ties between equally dense regions are broken by document order. Each row is parsed
    independently with no size or depth limit, so duplicate rows and null ids get no special handling.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, smoothing_lines) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", make_text_udf(extract_batch, "string")("html")
    ).drop("html")
