"""Parse HTML into a flattened tree of element and text nodes, and compute numeric features for each node."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

from exitcast.llm.element_names import naming_odds

# Families of block elements. Each is a feature.
TAG_FAMILIES = {
    "article": "article main",
    "chrome": "nav menu footer aside dialog",
    "header": "header",
    "form": "form fieldset button label",
    "paragraph": "p blockquote pre figure figcaption address",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "box": "div section center details summary",
}
# Elements whose content is never rendered as text, and void elements that end a text block.
NON_RENDERED_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select".split()
)
SEPARATOR_TAGS = frozenset(("hr",))
# Void elements and page-level wrappers, which never become nodes.
IGNORED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Separators between text nodes, weakest first. When nodes are dropped, their strongest break is preserved.
BREAKS = ("", " ", "\n\n")
NO_BREAK, SPACE_BREAK, BLOCK_BREAK = range(len(BREAKS))
# Absolute log-odds threshold above which an element's names mark it as content or boilerplate.
MARK_ODDS = 1.5
# Open elements that a start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

FLAGS = (*TAG_FAMILIES, "inline", "hidden", "text")
NUMERIC_FEATURES = (
    "depth",
    "n_chars",
    "n_blocks",
    "chars_per_tag",
    "chars_per_block",
    "link_density",
    "stop_density",
    "page_share",
    "parent_share",
    "parent_page_share",
    "parent_link_density",
    "parent_chars_per_block",
    "n_siblings",
    "sibling_place",
    "sibling_mean_chars",
    "text_before",
    "holds_article",
    "holds_heading",
    "page_has_article",
    "holds_title",
    "has_last_title",
    "next_block_prose",
    "naming_odds",
    "own_mark",
    "boilerplate_marks_above",
    "innermost_mark",
    "content_marked_share",
    "page_content_marked_share",
    "boilerplate_marked_share",
)
FEATURES = (*FLAGS, *(f"inside_{name}" for name in FLAGS[:-1]), *NUMERIC_FEATURES)

_FLAG_BITS = {name: 1 << bit for bit, name in enumerate(FLAGS)}
_TAG_BITS = {
    tag: _FLAG_BITS[name] for name, tags in TAG_FAMILIES.items() for tag in tags.split()
}
_BOILERPLATE_MASK = _FLAG_BITS["chrome"] | _FLAG_BITS["form"] | _FLAG_BITS["hidden"]
_TITLE_BIT = 1 << len(FLAGS)

# Every alternative can also terminate at end of input, so malformed markup is parsed in linear time.
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}


def _parse_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's space-separated names (class, id, role and custom tag) and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_RE.findall(attributes))
    }
    names = [values[name] for name in ("class", "id", "role") if name in values] + [
        tag
    ] * ("-" in tag)
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return " ".join(names), is_hidden or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )


class DomForest:
    """The DOM nodes of a batch of pages, in document order. A page's root is its own parent.

    Block elements become nodes, as do other elements that are named or hidden. The text between two
    node tags becomes a single leaf, with character references decoded and whitespace collapsed.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.texts: list[str] = []
        self.namings: list[str] = []
        # Per node: parent, root, depth, flags, ancestor flags, preceding break, link character count
        # and tag count.
        self._rows: list[tuple[int, ...]] = []
        for page in pages:
            self._read(page)
        columns = np.array(self._rows, np.int64).reshape(-1, 8).T
        (
            self.parents,
            self.roots,
            self.depths,
            self.flags,
            self.inherited,
            self.breaks,
            self.linked,
            self.tags,
        ) = columns

    def _add(
        self,
        parent: int,
        flags: int,
        name_string: str,
        text: str = "",
        metadata: tuple = (NO_BREAK, 0, 1),
    ) -> int:
        _, root, depth, parent_flags, inherited_flags, *_ = self._rows[parent]
        self._rows.append(
            (parent, root, depth + 1, flags, parent_flags | inherited_flags, *metadata)
        )
        self.texts.append(text)
        self.namings.append(name_string)
        return len(self._rows) - 1

    def _read(self, page: str) -> None:
        root = len(self._rows)
        self._rows.append((root, root, 0, 0, 0, NO_BREAK, 0, 1))
        self.texts.append("")
        self.namings.append("")
        # Stack of open elements: (tag, node, stack index of the innermost enclosing block).
        stack, indices_by_tag = [("", root, 0)], defaultdict(list)
        fragments, position, link_chars, in_link, pending_break = (
            [],
            0,
            0,
            False,
            BLOCK_BREAK,
        )

        def flush_text(next_break: int = NO_BREAK) -> None:
            nonlocal link_chars, pending_break
            raw = "".join(fragments)
            if text := " ".join(raw.split()):
                metadata = (
                    max(pending_break, raw[0].isspace()),
                    min(link_chars, len(text)),
                    len(fragments) - 1,
                )
                self._add(stack[-1][1], _FLAG_BITS["text"], "", text, metadata)
            pending_break, link_chars = (
                max(
                    NO_BREAK if text else pending_break, raw[-1:].isspace(), next_break
                ),
                0,
            )
            fragments.clear()

        def push_element(tag: str, node: int, block_index: int) -> None:
            indices_by_tag[tag].append(len(stack))
            stack.append((tag, node, block_index))

        def pop_elements_from(stack_index: int) -> None:
            while len(stack) > stack_index:
                indices_by_tag[stack.pop()[0]].pop()

        def handle_block_start(tag: str, attributes: str) -> None:
            tags_to_close = (
                IMPLIED_END_TAGS.get(tag, ())
                if tag in ("button", "label")
                else ("p", *IMPLIED_END_TAGS.get(tag, ()))
            )
            while stack[stack[-1][2]][0] in tags_to_close:
                pop_elements_from(stack[-1][2])
            if tag not in SEPARATOR_TAGS:
                name_string, is_hidden = (
                    _parse_attributes(tag, attributes) if attributes else ("", False)
                )
                flags = (
                    _TAG_BITS[tag]
                    | _FLAG_BITS["hidden"] * is_hidden
                    | _TITLE_BIT * (tag == "h1")
                )
                push_element(
                    tag, self._add(stack[-1][1], flags, name_string), len(stack)
                )

        def handle_inline_start(tag: str, attributes: str) -> None:
            (name_string, is_hidden), (_, parent, block_index) = (
                _parse_attributes(tag, attributes),
                stack[-1],
            )
            if name_string or is_hidden:
                flush_text()
                push_element(
                    tag,
                    self._add(
                        parent,
                        _FLAG_BITS["inline"] | _FLAG_BITS["hidden"] * is_hidden,
                        name_string,
                    ),
                    block_index,
                )
            elif indices_by_tag[tag]:
                # Not a node, but track it so its end tag does not close an outer node with the same tag.
                push_element(tag, parent, block_index)

        while True:
            markup = _MARKUP_RE.search(page, position)
            fragments.append(
                html.unescape(page[position : markup.start() if markup else None])
            )
            link_chars += in_link * len(fragments[-1])
            if not markup:
                return flush_text()
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            if (tag := tag.lower()) == "a":
                in_link = not is_end_tag
            if tag in _TAG_BITS or tag in SEPARATOR_TAGS:
                flush_text(BLOCK_BREAK)
                if not is_end_tag:
                    handle_block_start(tag, attributes)
                elif indices_by_tag[tag]:
                    pop_elements_from(indices_by_tag[tag][-1])
            elif tag == "br":
                fragments.append(" ")
            elif tag in IGNORED_TAGS or attributes.endswith("/"):
                continue
            elif tag in NON_RENDERED_TAGS and not is_end_tag:
                position = _END_TAG_PATTERNS[tag].search(page, position).end()
            elif not is_end_tag:
                handle_inline_start(tag, attributes)
            elif (
                indices_by_tag[tag]
                and (stack_index := indices_by_tag[tag][-1]) > stack[-1][2]
            ):
                if stack[stack_index - 1][1] != stack[-1][1]:
                    flush_text()
                pop_elements_from(stack_index)

    def kept_texts(self, keep_mask: np.ndarray) -> list[str]:
        """Concatenate each page's selected text nodes, preserving the breaks between them."""
        pages = []
        pending_break = NO_BREAK
        columns = (self.depths.tolist(), self.breaks.tolist(), keep_mask.tolist())
        for text, depth, node_break, is_kept in zip(self.texts, *columns, strict=True):
            pending_break = max(pending_break, node_break)
            if depth == 0:
                pages.append([])
            elif text and is_kept:
                pages[-1] += BREAKS[pending_break], text
                pending_break = NO_BREAK
        return ["".join(fragments[1:]) for fragments in pages]

    def _inherit(self, node_marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the innermost mark and the number of boilerplate marks on each node's path from the root."""
        marks = node_marks.tolist()
        counts = (node_marks < 0).tolist()
        for node, parent in enumerate(self.parents.tolist()):
            marks[node], counts[node] = (
                marks[node] or marks[parent],
                counts[node] + counts[parent],
            )
        return np.array(marks), np.array(counts)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum each metric over every node and its descendants. ``values`` has one row per metric."""
        subtree_ends = list(range(1, len(self.texts) + 1))
        for node, parent in zip(
            range(len(subtree_ends) - 1, -1, -1),
            self.parents[::-1].tolist(),
            strict=True,
        ):
            subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[node])
        prefix_sums = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
        return prefix_sums[:, subtree_ends] - prefix_sums[:, :-1]

    def features(self, token_weights: Mapping[int, float]) -> np.ndarray:
        """Build the node-by-``FEATURES`` matrix. Text nodes use the statistics of their whole block."""
        parents = self.parents
        roots = self.roots
        nodes = np.arange(len(self.texts))
        node_chars = np.fromiter(map(len, self.texts), np.int64, len(nodes))
        node_punctuation = [text.count(".") + text.count(",") for text in self.texts]
        is_text, is_inline, *family_masks = (
            self.flags & _FLAG_BITS[name] > 0
            for name in ("text", "inline", "article", "heading")
        )
        starts_block = self.breaks == BLOCK_BREAK
        node_metrics = [
            node_chars,
            node_punctuation,
            self.linked,
            self.tags,
            starts_block,
            *family_masks,
            self.flags & _TITLE_BIT > 0,
        ]
        sums = self.subtree_sums(np.array(node_metrics, np.int64))
        block_ids = np.cumsum(starts_block)[is_text]
        for metric in sums[:5]:
            metric[is_text] = np.bincount(block_ids, metric[is_text])[block_ids]
        chars, punctuation, link_chars, tags, blocks, articles, headings, titles = sums
        clamped_chars = np.maximum(chars, 1)
        prose_chars = chars - link_chars
        link_density = link_chars / clamped_chars
        chars_per_block = chars / np.maximum(blocks, 1)

        log_odds_by_name = {
            name_string: naming_odds(name_string, token_weights)
            for name_string in set(self.namings)
        }
        log_odds = np.array(
            [log_odds_by_name[name_string] for name_string in self.namings]
        )
        # Never let names mark a node as boilerplate if it contains a title and much of the page's prose.
        is_content_wrapper = (
            (titles > 0) & (blocks > 2) & (3 * prose_chars > prose_chars[roots])
        )
        log_odds[is_content_wrapper] = np.maximum(log_odds[is_content_wrapper], 0)
        is_banner = (
            (self.flags & _FLAG_BITS["header"] > 0)
            & (self.inherited & _FLAG_BITS["article"] == 0)
            & (articles[roots] > 0)
        )
        is_boilerplate = (
            (self.flags & _BOILERPLATE_MASK > 0) | is_banner | (log_odds < -MARK_ODDS)
        )
        node_marks = np.where(
            is_boilerplate, -1, family_masks[0] | (log_odds > MARK_ODDS) & ~is_inline
        )
        innermost_marks, boilerplate_counts = self._inherit(node_marks)
        content_chars, boilerplate_chars = self.subtree_sums(
            node_chars * [innermost_marks > 0, innermost_marks < 0]
        )

        cumulative_titles = np.cumsum(node_metrics[-1]) - node_metrics[-1] + titles
        cumulative_chars = np.cumsum(node_chars)
        next_leaves = np.searchsorted(
            cumulative_chars, cumulative_chars + chars * ~is_text, "right"
        ) % len(nodes)
        next_prose_chars = prose_chars[next_leaves] * (
            (roots[next_leaves] == roots) & (next_leaves > nodes)
        )

        child_counts = np.bincount(parents, minlength=len(nodes))
        parent_order = parents.argsort(kind="stable")
        sibling_indices = np.empty(len(nodes))
        sibling_indices[parent_order] = (
            nodes - (np.cumsum(child_counts) - child_counts)[parents[parent_order]]
        )
        n_siblings = child_counts[parents] - 1
        char_offsets = cumulative_chars - node_chars
        numeric_features = (
            self.depths,
            chars,
            blocks,
            chars / np.maximum(tags, 1),
            chars_per_block,
            link_density,
            punctuation / clamped_chars,
            chars / clamped_chars[roots],
            chars / clamped_chars[parents],
            chars[parents] / clamped_chars[roots],
            link_density[parents],
            chars_per_block[parents],
            n_siblings,
            sibling_indices / np.maximum(n_siblings, 1),
            (chars[parents] - chars) / np.maximum(n_siblings, 1),
            (char_offsets - char_offsets[roots]) / clamped_chars[roots],
            articles > 0,
            headings > 0,
            articles[roots] > 0,
            titles > 0,
            ((titles > 0) | (self.inherited & _TITLE_BIT > 0))
            & (cumulative_titles == cumulative_titles[roots]),
            next_prose_chars,
            log_odds,
            node_marks,
            boilerplate_counts,
            innermost_marks,
            content_chars / clamped_chars,
            content_chars[roots] / clamped_chars[roots],
            boilerplate_chars / clamped_chars,
        )
        bits = np.arange(len(FLAGS))[:, None]
        return np.vstack(
            [
                self.flags >> bits & 1,
                self.inherited >> bits[:-1] & 1,
                *numeric_features,
            ],
            dtype=np.float32,
        ).T
