"""Generate labelled training pages for the extractor by embedding an article in a random layout.

The extractor uses structure, lengths and punctuation but not vocabulary, so the text is random.
Markup ranges from semantic elements and descriptive class names to bare ``div``s and table cells.
On plain pages the article has no container element.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each page section to its semantic tag and common class/id keywords.
PAGE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    ),
    "masthead": ("header", "header site-header masthead topbar banner branding logo"),
    "footer": ("footer", "footer copyright legal contentinfo colophon disclaimer"),
    "sidebar": (
        "aside",
        "sidebar side aside rail complementary widget related recommended popular trending share sharing social tags",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert dialog popup modal overlay newsletter paywall",
    ),
    "advert": (
        "aside",
        "ad ad ads ads adv advert advertisement adslot adsbox sponsor sponsored promo promotion",
    ),
    "form": ("form", "search subscribe login signup register"),
    "comments": (
        "section",
        "comment comments comments discussion disqus reply replies respond responses feedback",
    ),
    "article": (
        "article",
        "content post entry article story main blog news prose text body",
    ),
}
# Generic words, used as affixes to a section keyword or as standalone class names.
PREFIXES = "site page main post entry article story global top bottom inline user reader js".split()
SUFFIXES = "wrap wrapper container box bar area list section block inner content body text thread slot left right".split()
NEUTRAL_NAMES = "row col container wrapper inner clearfix grid flex card large small active module item block".split()
# Class names for an article's title, title container, text blocks and inline elements.
TITLE_NAMES = "title headline heading entry-title post-title".split()
TITLE_BOX_NAMES = "entry-header post-header article-header story-header content-header post-head hero".split()
BLOCK_NAMES = "lead intro paragraph summary standfirst note quote caption subhead description dropcap".split()
INLINE_NAMES = "highlight link external term name date number footnote reference code math emphasis bold".split()
INLINE_TAGS = "span span span em strong code sup time mark ins small".split()
# Modifier classes on an article or its wrapper that contain another section's keyword, e.g. "has-sidebar".
MODIFIER_TEMPLATES = (
    "has-{} with-{} no-{} tag-{} category-{} {}-open {}-enabled".split()
)
HIDDEN_ATTRIBUTES = ('style="display:none"', "hidden", 'aria-hidden="true"')
SEMANTIC = "semantic"
NAMED = "named"
BARE = "bare"


class _SyntheticPage:
    """Builds a random page and records its article's text blocks."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style = self.random.choices([SEMANTIC, NAMED, BARE], [5, 3, 2])[0]
        self.stop_rate = self.random.choice([0, 0.05, 0.1, 0.15, 0.2, 0.4])
        self.is_plain = self.chance(0.12)
        self.is_grid = self.style == BARE and not self.is_plain and self.chance(0.35)
        self.clutter = self.random.choices(
            [1, 0.4, 0], [1, 1, 3] if self.is_plain else [17, 2, 1]
        )[0]
        self.blocks: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, median_words: float, sigma: float = 0.6) -> str:
        n_words = 1 + int(median_words * self.random.lognormvariate(0, sigma))
        lengths = (self.random.randint(1, 10) for _ in range(n_words))
        words = (
            "".join(self.random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )
        return " ".join(word + "." * self.chance(self.stop_rate) for word in words)

    def several(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self.random.randint(min_count, max_count))
        )

    def named(self, class_names: list[str], probability: float) -> str:
        """With the given probability, return a class attribute using one of ``class_names`` or a filler name."""
        if not self.chance(probability):
            return ""
        class_name = self.random.choice(
            [
                *self.random.choices(class_names, k=2),
                self.random.choice(NEUTRAL_NAMES),
                self.words(0),
            ]
        )
        return f' class="{class_name}"'

    def word_of(self, section: str) -> str:
        return self.random.choice(PAGE_SECTIONS[section][1].split())

    def name_of(self, section: str) -> str:
        """Return a descriptive class name for the section in a common naming style, sometimes with extra classes."""
        prefix = self.random.choice(PREFIXES)
        suffix = self.random.choice([*SUFFIXES, *[self.words(0)] * 6])
        prefixes = [prefix] * self.chance(0.25 * (section != "masthead"))
        words = [*prefixes, self.word_of(section), *[suffix] * self.chance(0.35)]
        class_names = [self.random.choices(["-", "_", ""], [5, 1, 2])[0].join(words)]
        if section == "article" and self.chance(0.3):
            class_names.append(
                self.random.choice(MODIFIER_TEMPLATES).format(
                    self.word_of(self.random.choice(list(PAGE_SECTIONS)))
                )
            )
        return " ".join(
            class_names + [self.random.choice(NEUTRAL_NAMES)] * self.chance(0.25)
        )

    def link(self, median_words: float = 1) -> str:
        return f'<a href="/"{self.named(["link", "item"], 0.15)}>{self.words(median_words)}</a> '

    def links(self, median_words: float = 1) -> str:
        if self.chance(0.3):
            return self.several(lambda: self.link(median_words), 2, 7)
        return f"<ul>{self.several(lambda: f'<li>{self.link(median_words)}</li>', 1, 7)}</ul>"

    def prose(self, median_words: float) -> str:
        text = self.words(median_words) + (
            f" {self.link()}" if self.chance(0.3) else ""
        )
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def wrap(self, section: str, inner_html: str, is_marked: bool = False) -> str:
        if self.is_grid and section != "form" and not is_marked:
            return f"<tr><td>{inner_html}</td></tr>"
        use_semantic_tag = self.style == SEMANTIC and self.chance(
            0.3 if section in ("notice", "advert") else 0.9
        )
        tag = (
            PAGE_SECTIONS[section][0]
            if use_semantic_tag or section == "form"
            else "div"
        )
        is_named = (
            self.chance(0.4)
            if tag not in ("div", "section")
            else self.style != BARE or is_marked
        )
        if tag == "div" and is_named and self.chance(0.15):
            custom_tag = f"{self.word_of(section)}-{self.random.choice(SUFFIXES)}"
            tag = (
                custom_tag
                if section == "article"
                else self.random.choice([custom_tag, "span", "ins", "ul"])
            )
            is_named = tag != custom_tag or self.chance(0.5)
            inner_html = f"{inner_html}<hr>"
        name = (
            self.name_of(section)
            if is_named
            else self.random.choice([f"c{self.random.randrange(99)}", *NEUTRAL_NAMES])
        )
        return f'<{tag} {self.random.choice(["class", "id"])}="{name}">{inner_html}</{tag}>'

    def enclose(self, inner_html: str, tag: str) -> str:
        """Wrap main content in an additional container element."""
        class_name = (
            self.random.choice(MODIFIER_TEMPLATES).format("sidebar")
            if self.chance(0.3)
            else self.name_of("article")
        )
        return f"<{tag}{self.named([class_name], 0.7)}>{inner_html}</{tag}>"

    def comment(self, is_marked: bool = False) -> str:
        tag = self.random.choice(["div", "div", "li", "article", "p"])
        class_attr = self.random.choice(
            [' class="comment"', ' class="comment-body"', *[""] * (not is_marked)]
        )
        author = self.link() * self.chance(0.5)
        return f"<{tag}{class_attr}>{author}{self.prose(25) if tag != 'p' else self.words(25)}</{tag}>"

    def boilerplate(self, section: str, is_marked: bool = False) -> str:
        heading = f"<h3>{self.words(2)}</h3>" * self.chance(0.5)
        if section == "comments" and self.chance(0.3):
            return f"<section>{heading}{self.several(lambda: self.comment(is_marked=True), 1, 5)}</section>"
        inner_html = {
            "menu": self.links,
            "masthead": lambda: (
                self.random.choice(
                    [heading, f"<h1>{self.words(1)}</h1>", self.link(), self.prose(5)]
                )
                + self.random.choice(["", self.links(), self.boilerplate("menu")])
            ),
            "footer": lambda: self.prose(12) + self.links() * self.chance(0.4),
            "sidebar": lambda: (
                heading
                + (
                    self.links(4)
                    if self.chance(0.6)
                    else self.several(lambda: self.prose(20), 1, 3)
                )
            ),
            "notice": lambda: self.prose(18)
            + f"<button>{self.words(1)}</button>" * self.chance(0.6),
            "advert": lambda: self.prose(12),
            "form": lambda: f"{self.prose(8)}<label>{self.words(1)}</label><input><button>{self.words(1)}</button>",
            "comments": lambda: heading + self.several(self.comment, 1, 5),
            "hidden": lambda: self.prose(20),
        }[section]()
        if section == "hidden":
            return f"<div {self.random.choice(HIDDEN_ATTRIBUTES)}{self.named(BLOCK_NAMES, 0.5)}>{inner_html}</div>"
        return self.wrap(section, inner_html, is_marked or section == "comments")

    def aside(self) -> str:
        """Return an inline boilerplate element that is excluded from the main text."""
        tag = self.random.choice(INLINE_TAGS)
        section = self.random.choice(["advert", "advert", "sidebar", "notice"])
        attributes = (
            self.random.choice(HIDDEN_ATTRIBUTES)
            if self.chance(0.2)
            else f'class="{self.name_of(section)}"'
        )
        return f" <{tag} {attributes}>{self.link(2) if self.chance(0.3) else self.words(5)}</{tag}>"

    def block(self, tag: str, median_words: float, sigma: float = 0.6) -> str:
        texts = [self.words(median_words, sigma)]
        inner_html = self.random.choice(["{}", "{}", "<b>{}</b>"]).format(texts[0])
        if self.chance(0.04):
            inner_html = f"<span{self.named(BLOCK_NAMES, 1)}>{inner_html}</span>"
        while self.chance(0.25):
            texts.append(self.words(2))
            inline_tag = self.random.choice(["a", self.random.choice(INLINE_TAGS)])
            inner_html += f" <{inline_tag}{self.named(INLINE_NAMES, 0.6)}>{texts[-1]}</{inline_tag}>"
            if self.chance(0.5):
                texts.append(self.words(median_words / 2))
                inner_html += f" {texts[-1]}"
        if self.chance(0.04):
            inner_html += self.aside()
        self.blocks.append(" ".join(texts))
        class_attr = self.named(TITLE_NAMES if tag == "h1" else BLOCK_NAMES, 0.15)
        return (
            f"<{tag}{class_attr}>{inner_html}</{tag}>" if tag else f"{inner_html}<hr>"
        )

    def article_piece(self, median_words: float, tag: str) -> str:
        kind = self.random.choices(
            ["text", "heading", "list", "quote", "table", "inset"], [30, 3, 2, 2, 1, 3]
        )[0]
        if kind == "heading":
            return self.block("h2", 4)
        if kind == "list":
            return f"<ul>{self.several(lambda: self.block('li', 8), 2, 4)}</ul>"
        if kind == "quote":
            return f"<blockquote>{self.block(self.random.choice(['p', '']), 20)}</blockquote>"
        if kind == "table":
            rows = self.several(
                lambda: f"<tr>{self.block('td', 2)}{self.block('td', 2)}</tr>", 1, 3
            )
            return f"<table>{rows}</table>"
        if kind == "inset":
            section = self.random.choice(
                ["advert", "sidebar", "form", "notice", "hidden"]
            )
            return self.boilerplate(section, is_marked=True)
        return self.block(tag, median_words, 1.3)

    def article(self) -> str:
        is_stub = (self.style != BARE or not self.clutter) and self.chance(0.25)
        median_words = (
            self.random.choice([0.3, 2, 8])
            if is_stub
            else self.random.choice([25, 40, 80])
        )
        tag = self.random.choices(["p", "div", ""], [8, 1, 1])[0]
        title = (
            self.block("h1", min(median_words, 7))
            if self.chance(0.6 if is_stub else 0.85)
            else ""
        )
        if title and self.style != BARE and not self.is_plain and self.chance(0.3):
            header_tag = "header" if self.chance(0.7) else "div"
            lead = self.block("p", 15) if self.chance(0.3) else ""
            title = f"<{header_tag}{self.named(TITLE_BOX_NAMES, 0.8)}>{title}{lead}</{header_tag}>"
        max_fragments = 2 if is_stub else self.random.choices([10, 100], [19, 1])[0]
        body = self.block(tag, median_words) + self.several(
            lambda: self.article_piece(median_words, tag), 0, max_fragments
        )
        if self.chance(0.25):
            body = self.enclose(body, self.random.choice(["div", "div", "section"]))
        ending = "".join(
            self.boilerplate(section, is_marked=True)
            for section in ("footer", "comments")
            if self.chance(0.12)
        )
        return (
            title + body + ending
            if self.is_plain
            else self.wrap("article", title + body + ending)
        )

    def some(self, **section_probs: float) -> str:
        return "".join(
            self.boilerplate(section)
            for section, prob in section_probs.items()
            if self.chance(prob * self.clutter)
        )

    def render(self) -> str:
        content = self.some(sidebar=0.15, advert=0.4) + (
            self.article() if self.chance(0.97) else ""
        )
        content += self.some(comments=0.3, sidebar=0.35, advert=0.2, form=0.15)
        if not (self.is_grid or self.is_plain) and self.chance(0.65):
            content = self.enclose(
                content,
                self.random.choice(["div", "div", "div", "main", "main", "app-root"]),
            )
        page = self.some(notice=0.25, masthead=0.5, menu=0.85) + content
        page += self.some(footer=0.9, notice=0.15, hidden=0.05)
        if self.is_grid or self.chance(0.33):
            page = (
                f"<table>{page}</table>"
                if self.is_grid
                else f"<div{self.named(['page', 'site'], 0.5)}>{page}</div>"
            )
        return f"<html><body>{page}</body></html>"


def labelled_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text. The output is deterministic for a given seed."""
    page = _SyntheticPage(seed)
    return page.render(), "\n\n".join(page.blocks)


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic pages with ``html`` and ``main_text`` columns."""
    page_udf = F.udf(labelled_page, "html string, main_text string", useArrow=True)
    return (
        spark.range(seed, seed + n_pages, numPartitions=1)
        .select(page_udf("id").alias("page"))
        .select("page.*")
    )
