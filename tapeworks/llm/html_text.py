"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup produces lines of text, with blank lines at layout boundaries. Line lengths are summed over a
sliding window to measure text density. Density is high in body text and drops to zero in the surrounding blank
lines, so each run of lines that reaches the density threshold is kept.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.rows import text_or_empty
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by how they affect text extraction.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe xmp noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog button select svg template object canvas audio video".split()
)
_CONTAINER_TAGS = frozenset(
    "body main article section div header nav footer aside form center".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table caption tr td th figure figcaption address "
    "details summary fieldset hgroup".split()
)
_ROOT_TAGS = ("html", "body", "main")
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
_IMPLICITLY_CLOSED_TAGS = frozenset("a p li dt dd tr td th".split())
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination masthead topbar footer contentinfo sidebar aside complementary widget related "
    "cookie cookies consent notice alert popup modal newsletter subscribe signup login share social comment comments "
    "replies disqus".split()
)
# Labels with these keywords describe state rather than the element's purpose, e.g. "has-sidebar" or "tag-social".
_STATE_KEYWORDS = frozenset(
    "has with without no tag category open closed enabled disabled".split()
)
# Labels of layout wrappers that contain both the content and a sidebar.
_LAYOUT = re.compile(r"layout(?![_-]*sidebar\b(?!-))|content-sidebar-wrap", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Comment section headings. Inside an article, a bare "Comments" may be a section of the article itself.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+|no|reader|user) (?:comments?|replies)|comments \(\d+\)|leave a (?:comment|reply)|(?P<bare>comments)",
    re.I,
)
_MIN_UNLINKED_SHARE = 0.2

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.I) for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class _Element(NamedTuple):
    """An element's tag name and flags, including inherited ones. ``content`` marks an article or the main region.

    ``furniture`` marks boilerplate. ``sure`` means it was identified by a tag or attribute, not just a label keyword.
    """

    name: str = ""
    furniture: bool = False
    sure: bool = False
    content: bool = False
    article: bool = False
    link: bool = False
    form: bool = False


class _Line(NamedTuple):
    text: str = ""
    unlinked: int = 0
    within: _Element = _Element()

    @property
    def length(self) -> int:
        """The line's contribution to text density. Outside content regions, links and link-heavy lines count as 0."""
        if self.within.content:
            return len(self.text)
        return (
            self.unlinked
            if self.unlinked >= _MIN_UNLINKED_SHARE * len(self.text)
            else 0
        )


def _extract_label_keywords(labels: str) -> set[str]:
    """Return the keywords from class, id and role labels that describe an element's purpose."""
    words_per_label = [
        {word.lower() for word in _NAME_WORD.findall(label)} for label in labels.split()
    ]
    keywords = {
        word
        for words in words_per_label
        if _STATE_KEYWORDS.isdisjoint(words)
        for word in words
    }
    return keywords - {"sidebar"} if _LAYOUT.search(labels) else keywords


def _create_child_element(parent: _Element, tag: str, raw_attrs: str) -> _Element:
    attrs = {
        key.lower(): "".join(values) for key, *values in _ATTRIBUTE.findall(raw_attrs)
    }
    keywords = (
        _extract_label_keywords(
            " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
        if attrs
        else set()
    )
    roles = tag, attrs.get("role", "").lower()
    definite_boilerplate = (
        parent.sure
        or tag in _BOILERPLATE_TAGS
        or (tag == "form" and parent.content)
        # Per the HTML standard, a nested article is a comment or other related content.
        or (tag == "article" and parent.article)
        or (
            tag not in _ROOT_TAGS
            and (
                "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
            )
        )
    )
    is_header = (
        "header" in (tag, *keywords)
        and not parent.content
        and keywords.isdisjoint(("article", "entry", "post"))
    )
    # Ancestors of the main region are layout wrappers regardless of their labels, so it does not inherit this flag.
    likely_boilerplate = (
        tag not in _ROOT_TAGS
        and "main" not in roles
        and (parent.furniture or is_header or keywords & _BOILERPLATE_KEYWORDS)
    )
    return _Element(
        tag,
        furniture=definite_boilerplate or bool(likely_boilerplate),
        sure=definite_boilerplate,
        content=parent.content or "article" in roles or "main" in roles,
        article=parent.article or tag == "article",
        link=parent.link or (tag == "a" and "href" in attrs),
        form=parent.form or tag == "form",
    )


class _LineExtractor:
    """Splits HTML into text lines. Container boundaries add one blank line; content region boundaries add ``gap``."""

    def __init__(self, gap: int):
        self._gap = gap
        self._lines: list[_Line] = []
        self._parts: list[str] = []
        self._unlinked = 0
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()

    def strip(self, page: str) -> list[_Line]:
        pos = 0
        while match := _MARKUP.search(page, pos):
            self._add_text(page[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
            elif tag:
                self._start(tag, match[3])
        self._add_text(page[pos:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.furniture:
            # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands.
            self._parts.append(html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)))
            if not element.link:
                self._unlinked += len(self._parts[-1].strip())

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            comments_heading = (
                element.name in _SUBHEADING_TAGS and _COMMENTS_HEADING.fullmatch(text)
            )
            if comments_heading and not (comments_heading["bare"] and element.article):
                self._stack[-2] = self._stack[-2]._replace(furniture=True)
            else:
                self._lines.append(_Line(text, min(self._unlinked, len(text)), element))
        self._parts, self._unlinked = [], 0

    def _cross(self, parent: _Element, child: _Element) -> None:
        """Handle an element boundary. No blank lines are inserted inside a content region."""
        if child.name in _BLOCK_TAGS and not (parent.furniture and child.furniture):
            self._end_line()
            if not parent.content:
                self._lines += [_Line()] * (
                    self._gap if child.content else int(child.name in _CONTAINER_TAGS)
                )

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == tag:
            self._close(tag)
        element = _create_child_element(self._stack[-1], tag, raw_attrs)
        self._cross(self._stack[-1], element)
        if tag not in _VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            self._stack.append(element)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            self._cross(*self._stack[-2:])
            self._open[self._stack.pop().name] -= 1


def _select_candidate_lines(lines: list[_Line]) -> list[_Line]:
    """Blank lines outside the first scope with non-link text: articles, then the main region, then non-form lines."""
    for in_scope in (
        lambda element: element.article,
        lambda element: element.content,
        lambda element: not element.form,
    ):
        if any(line.unlinked and in_scope(line.within) for line in lines):
            return [line if in_scope(line.within) else _Line() for line in lines]
    return lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block extraction, where a block is ``window`` consecutive lines.

    The density threshold is ``surge_chars``, lowered to ``surge_share`` of the peak density on sparse pages.
    """

    window: int = 3
    surge_chars: int = 120
    surge_share: float = 0.5

    def stretches(self, lengths: list[int]) -> list[tuple[int, int]]:
        """Return line ranges that reach the threshold, extended to zero density on both sides to keep short headings."""
        densities = [
            sum(lengths[max(end - self.window, 0) : end])
            for end in range(1, len(lengths) + self.window + 1)
        ]
        threshold = max(min(self.surge_chars, self.surge_share * max(densities)), 1)
        ranges, start, reached_threshold = [], 0, False
        for index, density in enumerate(densities):
            reached_threshold |= density >= threshold
            if density == 0:
                if reached_threshold:
                    ranges.append((start, index - self.window + 1))
                start, reached_threshold = index + 1, False
        return ranges

    def extract(self, page: str) -> str:
        lines = _select_candidate_lines(_LineExtractor(self.window).strip(page))
        segments = (
            lines[start:end]
            for start, end in self.stretches([line.length for line in lines])
        )
        return "\n".join(
            line.text for segment in segments for line in segment if line.text
        )


def main_text(html_col: Column, config: LineBlockConfig = LineBlockConfig()) -> Column:
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [config.extract(page.as_py() or "") for page in pages], pa.string()
        )

    return F.arrow_udf(extract_batch, "string")(html_col)


def extract_articles(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Replace ``html`` with the article ``text``: one line per block element, with character references decoded.

    Null, empty and textless pages produce an empty string. Malformed HTML is parsed on a best-effort basis in linear
    time. Rows are processed independently, so duplicates are preserved. Other columns are kept, and an existing
    ``text`` column is overwritten.
    """
    return pages.withColumn("text", main_text(text_or_empty("html"), config)).drop(
        "html"
    )
