"""Synthetic labelled HTML pages in common site layouts, for use when no training data is available.

Each page uses semantic tags, class names, or only nested `div`s. Class names and IDs are as noisy
as on real sites: some are random strings or mimic other languages, and an article section may be
named `search` or `comments`. This forces a model to learn structural text features as well. The
model never sees the words themselves, so the text is filler.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from snapdrift.llm.pages.dom import LABEL_ATTRIBUTE

# Words commonly used in class names and IDs, by kind of page element.
NAME_WORDS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "section": "chapter lead intro part section summary",
    "callout": "callout caption code example highlight math note quote table tip warning",
    "navigation": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip",
    "header": "banner header masthead topbar",
    "margin": "aside complementary rail side sidebar",
    "footer": "colophon contentinfo copyright foot footer",
    "advert": "ad ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "appeal": "login newsletter search share sharing signup social subscribe toolbar",
    "teaser": "popular recommended related tags teaser trending widget",
    "comment": "comment comment comments comments discussion disqus replies reply respond",
    "neutral": "area block bottom box col container inner list page row site slot top wrap",
}
_BOILERPLATE_KINDS = (
    "navigation",
    "header",
    "margin",
    "advert",
    "notice",
    "appeal",
    "teaser",
    "comment",
)
_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_OTHER = f' {LABEL_ATTRIBUTE}="0"'


class _FillerGenerator(random.Random):
    """Generates filler text, class names and IDs in a consistent style for one site."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.markup = self.choice(["tags"] * 3 + ["classes"] * 2 + ["none"])
        self.letter = self.choice("xxxxxxx7")
        self.is_punctuated = self.random() < 0.7
        self.strangeness = self.choice([0.05, 0.05, 0.3, 0.9])

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random() < probability else ""

    def amount(self, min_count: int, max_count: int) -> int:
        return round(min_count * (max_count / min_count) ** self.random())

    def several(self, max_count: int, build_item) -> str:
        return "".join(build_item() for _ in range(self.amount(1, max_count)))

    def words(self, min_words: int, max_words: int, endings: str = " ") -> str:
        sizes = self.choices(range(1, 9), k=self.amount(min_words, max_words))
        text = " ".join("x" + self.letter * size for size in sizes)
        return text + self.choice(endings).strip() * self.is_punctuated

    def link(self, max_words: int = 5) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        if self.random() < 0.35:
            separator = self.choice([" | ", " "])
            return separator.join(
                self.link(max_words) for _ in range(self.amount(1, 8))
            )
        return (
            f"<ul>{self.several(12, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def unknown(self) -> str:
        return "".join(self.choices(string.ascii_lowercase, k=self.randint(2, 9)))

    def word(self, *kinds: str) -> str:
        """Return a common word for one of `kinds`, a simulated cognate, or a random string."""
        word = self.choice(NAME_WORDS[self.choice(kinds)].split())
        if self.random() >= self.strangeness:
            return word
        index = self.randrange(len(word))
        cognate = (
            word[:index] + self.unknown()[0] + word[index + 1 :] + self.unknown()[:3]
        )
        return self.choice([cognate, self.unknown()])

    def name(self, kind: str, probability: float = 1.0, modified: float = 0.0) -> str:
        """Return a `class` or `id` attribute for an element of this kind, or an empty string.

        `modified` is the probability of each additional modifier class, such as `has-sidebar`.
        """
        if self.markup == "none" or self.random() >= probability:
            return ""
        words = [self.maybe(0.2, self.word("neutral", "content")), self.word(kind)]
        words += [self.maybe(0.3, self.choice([self.word("neutral"), self.unknown()]))]
        separator = self.choice(["-", "-", "_", ""])
        names = [separator.join(filter(None, words)), self.maybe(0.15, self.unknown())]
        while self.random() < modified:
            prefix = self.choice(
                ["has", "with", "no", "category", "tag", self.unknown()]
            )
            names += [f"{prefix}-{self.word(*_BOILERPLATE_KINDS)}"]
        attribute = "class" if any(names[1:]) else self.choice(["class", "class", "id"])
        return f' {attribute}="{" ".join(names)}"'

    def topic(self, probability: float) -> str:
        """Return an optional `id` that mimics a title slug and may contain boilerplate words."""
        words = [self.unknown() for _ in range(self.choice([0] + [1, 1, 1, 2, 3] * 2))]
        if not words or self.random() < 0.7:
            words.insert(self.randint(0, len(words)), self.word(*_BOILERPLATE_KINDS))
        return self.maybe(probability, f' id="{"-".join(words)}"')


class _PageGenerator(_FillerGenerator):
    """Generates one page from a seed."""

    def box(self, tag: str, kind: str, inner_html: str) -> str:
        """Wrap HTML in an element labelled as boilerplate."""
        tag = tag if self.markup == "tags" or tag in ("form", "span", "p") else "div"
        name_probability = 1.0 if tag in ("div", "span", "p", "section") else 0.3
        return f"<{tag}{self.name(kind, name_probability)}{_OTHER}>{inner_html}</{tag}>"

    def blurb(self, endings: str = "..! ") -> str:
        max_words = 15 if self.markup == "none" else self.choice([20, 20, 120])
        text = self.words(1, max_words, endings) + self.maybe(0.35, f" {self.link()}")
        return self.choice([text, f"<p>{text}</p>"])

    def caption(self, probability: float) -> str:
        tag = self.choice(["h2", "h3", "h4"])
        return self.maybe(
            probability, f"<{tag}>{self.maybe(0.2, '12 ')}{self.words(1, 3)}</{tag}>"
        )

    def form(self) -> str:
        controls = (
            f"<label>{self.words(1, 3)}</label><button>{self.words(1, 2)}</button>"
        )
        intro = self.maybe(0.6, self.blurb())
        return self.box(
            "form", "appeal", intro + self.maybe(0.6 if intro else 1, controls)
        )

    def comments(self) -> str:
        tags = ["div", "div", "li"] + ["p", "p"] * (self.markup != "none")
        tag = self.choice(tags + ["article"] * 2 * (self.markup == "tags"))
        name = self.name("comment", 0.2 if tag == "p" else 0.6)
        byline_templates = ["<b>{}</b>: "] + [
            "<div>{} 12.3.</div>",
            "<p>{} 2 x</p>",
        ] * (tag != "p")
        byline_template = self.choice(byline_templates + [""] * (self.markup != "none"))
        reply_link = self.maybe(0.3, f" {self.link(1)}")
        body_template = (
            "{}" if tag == "p" else self.choice(["{}", "<p>{}</p>", "<p>{}</p>"])
        )
        max_words = self.choice([15, 40] + [100] * (self.markup != "none"))

        def build_comment() -> str:
            byline = byline_template.format(
                self.choice([self.link(2), self.words(1, 2)])
            )
            return f"<{tag}{name}>{byline}{body_template.format(self.words(4, max_words, '...!? '))}{reply_link}</{tag}>"

        thread = self.several(12, build_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        if name and tag != "li" and self.random() < 0.3:
            return thread.replace(f"<{tag}{name}>", f"<{tag}{name}{_OTHER}>")
        inner_html = self.caption(0.6) + thread + self.maybe(0.2, self.form())
        return self.box(self.choice(["div", "section"]), "comment", inner_html)

    def lookalike(self) -> str:
        """Generate a hard negative that differs from article text only in its tag or name."""
        inner_html = self.caption(0.6) + self.several(
            5, lambda: f"<p>{self.words(6, 90, '....!')}</p>"
        )
        if self.markup == "tags" and self.random() < 0.4:
            return self.box(
                "aside", "margin", self.choice([inner_html, self.words(6, 120, ". ")])
            )
        kind = self.choice(["comment", "comment", "comment", "margin", "advert"])
        return self.maybe(self.strangeness < 0.5, self.box("section", kind, inner_html))

    def teasers(self) -> str:
        tag = self.choice(["div", "li"] + ["article"] * (self.markup == "tags"))
        card_template = f"<{tag}><h3>{{}}</h3><p>{{}}</p></{tag}>"
        return self.several(
            6, lambda: card_template.format(self.link(9), self.words(4, 25, ". "))
        )

    def insert(self) -> str:
        """Generate a boilerplate element to place before, after or inside an article."""
        kind = self.choice(
            ["advert"] * 3 + ["notice", "appeal", "teaser", "margin", "form", "nav"]
        )
        if kind == "form":
            return self.form()
        if kind == "nav":
            return self.box("nav", "navigation", self.caption(0.2) + self.links())
        if kind == "notice":
            return self.box(
                "div", kind, self.blurb() + self.maybe(0.5, "<button>xx</button>")
            )
        if kind == "advert":
            paragraph_ad = self.box("p", kind, self.words(1, 20, ".! "))
            has_reliable_names = self.strangeness < 0.1 and self.markup != "none"
            return self.maybe(0.1 * has_reliable_names, paragraph_ad) or self.box(
                "div", kind, self.blurb()
            )
        inner_html = self.choice(
            [self.links(8), self.links(), self.teasers(), self.blurb()]
        )
        tag = "aside" if kind == "margin" else self.choice(["div", "div", "section"])
        return self.box(tag, kind, self.caption(0.5) + inner_html)

    def prose(self) -> str:
        min_words = 12 if self.markup == "none" else self.choice([1, 8, 15])
        kind = self.choice(["section", "callout", "neutral", "appeal", "header"])
        span = f"<span{self.name(kind, modified=0.2)}>{self.words(1, 6)}</span>"
        inline = self.choice(
            [self.link(), self.link(), span, f"<b>{self.words(1, 4)}</b>"]
        )
        prefix = self.maybe(0.25, f"{self.words(1, 40)} {inline} ")
        return prefix + self.words(min_words, 200, "......? ")

    def block(self) -> str:
        """Generate one article block, which may be or contain boilerplate."""
        weights = {
            "p": 24,
            "h2": 3,
            "list": 2,
            "quote": 2,
            "table": 1,
            "callout": 1.5,
            "insert": 3,
        }
        [kind] = self.choices(list(weights), list(weights.values()))
        if kind == "h2":
            title = self.choice([self.words(1, 9)] * 9 + [self.link(6)])
            return f"<h2{self.name('header', 0.2)}{self.topic(0.5)}>{title}</h2>"
        if kind == "list":
            citation = self.maybe(0.2, f" {self.link(3)}")
            items = self.several(6, lambda: f"<li>{self.words(1, 25)}{citation}</li>")
            return f"<ul{self.name('neutral', 0.3)}>{items}</ul>"
        if kind == "table":
            row = self.several(
                4, lambda: f"<td>{self.choice([self.words(1, 6), '12'])}</td>"
            )
            rows = self.several(4, lambda: f"<tr>{row}</tr>")
            return f"<table{self.name('neutral', 0.3)}>{rows}</table>"
        if kind == "quote":
            tags = self.choice(
                ["blockquote", "blockquote p", "pre", "figure figcaption"]
            ).split()
            open_tags = "><".join(tags)
            close_tags = "></".join(reversed(tags))
            return f"<{open_tags}{self.name('callout', 0.3)}>{self.words(1, 50, '. ')}</{close_tags}>"
        if kind == "callout":
            template = self.choice(
                ["<pre>{}</pre>", "<p>{}</p>", "<p>xxxx</p><p>{}</p>"]
            )
            return f"<div{self.name('callout', 0.8)}>{template.format(self.words(6, 60, '.'))}</div>"
        if kind == "insert":
            paragraph_with_ad = (
                f"<p>{self.prose()}{self.box('span', 'advert', self.words(1, 9))}</p>"
            )
            boilerplate = self.maybe(0.15, self.lookalike()) or self.maybe(
                0.92, self.insert()
            )
            return "" if self.markup == "none" else boilerplate or paragraph_with_ad
        return f"<p{self.name('section', 0.05) or self.topic(0.02)}>{self.prose()}</p>"

    def blocks(self, min_blocks: int, max_blocks: int) -> str:
        first_block = self.choice(["<p>{}</p>"] * 12 + ["{}"]).format(self.prose())
        return first_block + "".join(
            self.block() for _ in range(self.amount(min_blocks, max_blocks) - 1)
        )

    def body(self) -> str:
        """Generate the article body, either flat or split into sections."""
        if self.markup == "none":
            return self.blocks(2, 25)
        if self.random() < 0.5:
            body = self.blocks(1, 30)
            div_body = body.replace("<p>", "<div>").replace("</p>", "</div>")
            return self.maybe(0.1 * ("<p " not in body), div_body) or body
        tag = self.choice(["div"] + ["section"] * 4 * (self.markup == "tags"))
        name = self.name("section", 0.3)
        has_ids = self.choice([0, 1, 1, 1])

        def build_section() -> str:
            heading = self.maybe(0.85, f"<h2>{self.words(1, 6)}</h2>")
            return f"<{tag}{name}{self.topic(has_ids)}>{heading}{self.blocks(1, 4)}</{tag}>"

        intro = self.maybe(0.6, self.blocks(1, 5))
        conclusion = self.maybe(0.25, self.blocks(1, 2))
        return (
            intro
            + self.several(6, build_section)
            + self.maybe(bool(name), build_section())
            + conclusion
        )

    def wrapper(self, kind: str) -> str:
        return f"<div{self.name(kind, 0.8, modified=0.3)}>{{}}</div>"

    def article(self) -> str:
        tag = self.choice(["h1"] * 6 + ["h2"])
        title = self.choice([self.words(1, 14, "    .")] * 12 + [self.link(9)])
        title = self.maybe(0.92, f"<{tag}{self.topic(0.1)}{_MAIN}>{title}</{tag}>")
        inner_html = self.choice(["{}", "{}", self.wrapper("content")]).format(
            self.body()
        )
        if self.markup == "none":
            return f"<div{_MAIN}>{title}{inner_html}</div>"
        title += self.maybe(
            0.15, f"<p{self.name('section')}{_MAIN}>{self.words(3, 30)}</p>"
        )
        title_templates = ["{}"] * 6 + ["<header>{}</header>", self.wrapper("header")]
        title = self.choice(title_templates).format(title)
        inner_html += self.maybe(0.12, self.box("footer", "footer", self.blurb()))
        inner_html += self.maybe(0.15, self.insert())
        inner_html += self.maybe(0.25, self.comments()) or self.maybe(
            0.25, self.lookalike()
        )
        inner_html = (
            self.maybe(0.1, self.choice([self.insert, self.lookalike])()) + inner_html
        )
        tag = (
            self.choice(["article"] * 4 + ["main"]) if self.markup == "tags" else "div"
        )
        name = self.name("content", 0.4 if self.markup == "tags" else 1, modified=0.35)
        if self.random() < 0.15:
            return f"{title}<{tag}{name}{_MAIN}>{inner_html}</{tag}>"
        return f"<{tag}{name}{_MAIN}>{title}{inner_html}</{tag}>"

    def beside_article(self) -> str:
        """Generate optional boilerplate next to the article, some of it without a class or ID."""
        unnamed_div = f"<div>{self.choice([self.words(1, 12), self.links()])}</div>"
        return self.maybe(0.4, self.insert()) + self.maybe(0.15, unnamed_div)

    def page(self, article: str) -> str:
        menu = self.box("nav", "navigation", self.links())
        site_name = self.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{}"]
        ).format(self.choice([self.link(), self.words(1, 4)]))
        header = self.box("header", "header", site_name + self.maybe(0.6, menu))
        main_column = self.beside_article() + article + self.beside_article()
        main_column += self.maybe(0.4 * bool(article), self.comments())
        wrappers = ["{}", "{}", self.wrapper("neutral"), self.wrapper("content")]
        if "<article" in article:
            wrappers += ["<main>{}</main>"] * 2
        widgets = [self.links, self.blurb]
        sidebar = self.several(3, lambda: self.caption(0.4) + self.choice(widgets)())
        columns = [self.choice(wrappers).format(main_column)]
        columns += [self.maybe(0.5, self.box("aside", "margin", sidebar))]
        self.shuffle(columns)
        table_template = (
            "<table><tr><td>{}</td><td>{}</td></tr><tr><td>{}</td></tr></table>"
        )
        table_layout = self.maybe(
            0.3 * (self.markup == "none"), table_template.format(*columns, self.links())
        )
        columns = table_layout or self.choice(wrappers[:4]).format("".join(columns))
        footer_html = (
            self.maybe(0.4, self.links())
            + self.maybe(0.5, "&copy; ")
            + self.blurb(". ")
        )
        body = self.maybe(0.55, header) + self.maybe(0.6, menu) + columns
        body += self.maybe(0.8, self.box("footer", "footer", footer_html))
        form_wrappers = ["<form>{}</form>"] if "<h1" in article else []
        outer_wrapper = self.choice(
            ["{}"] * 12 + [self.wrapper("neutral")] * 6 + form_wrappers
        )
        return self.choice(["<body>{}</body>"] * 3 + ["{}"]).format(
            outer_wrapper.format(body)
        )

    def bare_page(self) -> str:
        """Generate a page with its content directly in `<body>` and little or no boilerplate."""
        self.markup = "tags"
        title = self.maybe(0.5, f"<h1>{self.words(1, 14)}</h1>")
        menu = self.maybe(0.3, self.box("nav", "navigation", self.links()))
        footer = self.maybe(0.3, self.box("footer", "footer", self.blurb()))
        text = self.choice(
            [title + self.body()] * 2 + [self.article()] * 3 + [self.prose()]
        )
        return f"<body{_MAIN}>{menu}{text}{footer}</body>"


def composed_page(seed: int) -> str:
    """Generate a page labelled with main content and boilerplate, deterministically from `seed`."""
    generator = _PageGenerator(seed)
    if seed % 7 == 0:
        return generator.bare_page()
    return generator.page(generator.maybe(0.97, generator.article()))


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 3_000) -> DataFrame:
    """Return a DataFrame of `n_pages` synthetic pages in an `html` column."""

    def generate_batch(seeds: pa.Array) -> pa.Array:
        return pa.array(map(composed_page, seeds.to_pylist()), pa.string())

    return spark.range(n_pages).select(
        arrow_udf(generate_batch, "string")("id").alias("html")
    )
