"""Generate synthetic training pages for the starter model from randomised common layouts and placeholder text.

The model relies on page structure rather than wording, so these pages suffice until real labelled data is available.
"""

import random
import string
from collections.abc import Callable

# Maps each page component to the HTML tags and class names commonly used for it.
PARTS = {
    "article": ("article", "post entry-content article-body story content main-text"),
    "body": ("section div", "post-body content text entry-content"),
    "heading": ("header", "entry-header post-title article-head"),
    "main": ("main", "main content container page-content"),
    "wrapper": ("div", "wrapper container layout page row has-sidebar"),
    "header": ("header", "header site-header masthead top-bar"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs pagination tags"),
    "sidebar": ("aside", "sidebar widget rail related-posts recommended more-stories"),
    "notice": ("div dialog aside", "cookie-banner consent notice popup disclaimer"),
    "advert": ("div aside", "ad ads ad-container advert sponsored-content promo"),
    "tools": ("div footer", "share social-links byline post-meta author-bio"),
    "form": ("div section", "newsletter subscribe search login"),
    "comments": ("section div", "comments comment-list discussion responses"),
    "comment": ("article div", "comment reply comment-body"),
    "footer": ("footer", "footer site-footer bottom legal"),
}
# Boilerplate keywords can also appear in real article text.
DISTRACTOR_PREFIXES = ("Copyright ", "Privacy ", "Related ", "Comments ")


def generate_labelled_layouts(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic `(html, main_text)` pairs."""
    return [
        _SyntheticPage(random.Random(f"{seed} {page_idx}")).page()
        for page_idx in range(n_pages)
    ]


class _SyntheticPage:
    """Builder for a single page, with randomised use of semantic tags and descriptive class names."""

    def __init__(self, rng: random.Random):
        self.chance = rng
        self.semantic = rng.choice([0, 0.6, 1])
        self.named = rng.choice([0, 0.7, 1, 1])
        self.paragraph_form = rng.choice(
            ["<p>{}</p>"] * 7 + ["<div>{}</div>", "{}<br><br>"]
        )
        self.usual_words = rng.choice([6, 15, 40, 40, 80])
        self.punctuated = rng.choice([0.2, 0.9, 0.9, 1])
        self.main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        headline = self.words(1, 11) + self.chance.choice(["", "", "."])
        title = self.chance.choice(
            [headline, f"{headline} | {self.words(1, 1)}", self.words(1, 4)]
        )
        if self.sometimes(0.03):
            self.main_text.append(body := self.prose(self.usual_words))
        elif self.sometimes(0.08):
            body = self.article_blocks(headline)
        else:
            article = self.part(
                "article",
                self.article_blocks(headline)
                + self.some(0.12, self.tools, self.comments),
            )
            if self.sometimes(0.04):
                article, self.main_text = "", []
            widgets = self.some(
                0.2, self.tools, self.advert, self.sidebar, self.form
            ) + self.some(0.4, self.comments)
            column = self.perhaps_in(
                "main", self.some(0.2, self.menu, self.advert) + article + widgets
            )
            columns = self.perhaps_in(
                "wrapper",
                self.some(0.2, self.sidebar) + column + self.some(0.4, self.sidebar),
            )
            header = (
                self.some(0.3, self.notice)
                + self.some(0.6, self.header, self.menu)
                + self.some(0.3, self.advert)
            )
            footer = self.some(0.9, self.footer) + self.some(0.15, self.notice)
            body = self.perhaps_in("wrapper", header + columns + footer)
            body = (
                f'<form><input type="hidden">{body}</form>'
                if self.sometimes(0.04)
                else body
            )
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n\n".join(self.main_text),
        )

    def article_blocks(self, headline: str) -> str:
        header = (
            self.kept(self.chance.choice(["h1"] * 5 + ["h2"]), headline)
            if self.sometimes(0.85)
            else ""
        )
        header = self.perhaps_in(
            "heading",
            header + self.some(0.15, self.tools) + self.some(0.3, self.paragraph),
            0.2,
        )
        if self.sometimes(0.2):
            return header + self.several(
                2,
                5,
                lambda: self.part("body", self.passage(5))
                + self.some(0.2, self.advert),
            )
        return header + self.perhaps_in(
            "body", self.passage(self.chance.choice([0, 3, 8, 16])), 0.3
        )

    def passage(self, max_extra: int) -> str:
        weights = {
            self.paragraph: 40,
            lambda: self.kept("h2", self.words(1, 7)): 4,
            lambda: self.kept(
                self.chance.choice(["blockquote", "pre", "figcaption"]), self.prose(20)
            ): 2,
            lambda: f"<ul>{self.several(2, 5, lambda: self.kept('li', self.words(1, 12)))}</ul>": 2,
            lambda: f"<table>{self.several(2, 4, self.table_row)}</table>": 1,
            lambda: self.chance.choice(
                [self.advert, self.advert, self.sidebar, self.form, self.notice]
            )(): 3,
        }
        return self.paragraph() + self.several(
            0, max_extra, lambda: self.chance.choices([*weights], weights.values())[0]()
        )

    def paragraph(self) -> str:
        text = self.chance.choice(DISTRACTOR_PREFIXES) * self.sometimes(
            0.1
        ) + self.prose(self.usual_words)
        self.main_text.append(text)
        words = text.split()
        n_link_words = self.chance.randint(1, 6) if self.sometimes(0.2) else 0
        inner_html = f'<a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}'
        return self.paragraph_form.format(inner_html)

    def table_row(self) -> str:
        return (
            f"<tr>{self.several(2, 3, lambda: self.kept('td', self.words(1, 4)))}</tr>"
        )

    def header(self) -> str:
        site_name = self.chance.choice([self.link(2), self.words(1, 2)])
        logo = self.chance.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            site_name
        )
        return self.part(
            "header",
            logo + self.some(0.4, lambda: self.remark(6), self.menu, self.form),
        )

    def menu(self) -> str:
        if self.sometimes(0.4):
            return self.part(
                "menu",
                self.several(
                    2, 7, lambda: self.link(2) + self.chance.choice([" ", " | "])
                ),
            )
        return self.part("menu", self.link_list(2))

    def sidebar(self) -> str:
        def build_teasers() -> str:
            return self.several(
                2,
                4,
                lambda: f"<div><h3>{self.link(8)}</h3><p>{self.prose(15)}</p></div>",
            )

        build_widget = self.chance.choice(
            [lambda: self.link_list(9), build_teasers, lambda: self.remark(35)]
        )
        return self.part(
            "sidebar",
            self.several(1, 2, lambda: self.caption("Related") + build_widget()),
        )

    def notice(self) -> str:
        button = "<button>OK</button>" * self.sometimes(0.5)
        return self.part("notice", self.remark(15, "We use cookies.") + button, 0.7)

    def advert(self) -> str:
        return self.part(
            "advert",
            self.link(12) if self.sometimes(0.4) else self.remark(10, "Sponsored"),
            0.8,
        )

    def tools(self) -> str:
        return self.part(
            "tools",
            self.caption("Share this")
            + self.words(0, 4)
            + self.several(1, 3, self.link),
        )

    def form(self) -> str:
        prompt = (
            self.remark(8, "Subscribe")
            if self.sometimes(0.7)
            else f"<p>{self.words(1, 4)}<input></p>"
        )
        return self.perhaps_in(
            "form", f"<form>{prompt}<input><button>Go</button></form>"
        )

    def comments(self) -> str:
        median_words = self.chance.choice([10, 25, 60])
        has_author = self.sometimes(0.8)
        has_reply_link = self.sometimes(0.4)
        author_template = self.chance.choice(["{}", "{} says:", '<a href="/">{}</a>'])

        def build_comment() -> str:
            author = (
                f"<div>{author_template.format(self.words(1, 3))}</div>" * has_author
            )
            comment_html = (
                f"{author}<p>{self.prose(median_words)}</p>"
                + '<a href="/">Reply</a>' * has_reply_link
            )
            return self.part("comment", comment_html) if has_author else comment_html

        inner_html = (
            self.caption("Comments")
            + self.several(1, 7, build_comment)
            + self.some(0.3, self.form)
        )
        return self.part("comments", inner_html, 0.4)

    def footer(self) -> str:
        return self.part(
            "footer",
            self.some(0.3, self.menu, lambda: self.remark(30)) + self.remark(10, "©"),
        )

    def part(
        self, component: str, inner_html: str, min_named_probability: float = 0
    ) -> str:
        semantic_tag, semantic_class = (
            self.chance.choice(choices.split()) for choices in PARTS[component]
        )
        css_class = (
            semantic_class
            if self.sometimes(max(self.named, min_named_probability))
            else f"x{self.chance.randrange(100)}"
        )
        if not self.semantic and self.sometimes(0.08):
            return f'<table class="{css_class}"><tr><td>{inner_html}</td></tr></table>'
        tag = semantic_tag if self.sometimes(self.semantic) else "div"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def perhaps_in(
        self, component: str, inner_html: str, probability: float = 0.5
    ) -> str:
        return (
            self.part(component, inner_html)
            if self.sometimes(probability)
            else inner_html
        )

    def kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def caption(self, phrase: str) -> str:
        return self.chance.choice(
            ["", f"<h3>{phrase}</h3>", f"<h3>{self.words(1, 3)}</h3>"]
        )

    def remark(self, median_words: int, phrase: str = "") -> str:
        text = f"{phrase * self.sometimes(0.5)} {self.prose(median_words)} "
        return f"<p>{text}</p>" if self.sometimes(0.6) else text

    def link_list(self, max_words: int) -> str:
        return (
            f"<ul>{self.several(3, 6, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def link(self, max_words: int = 2) -> str:
        return f' <a href="/">{self.words(1, max_words)}</a>'

    def prose(self, median_words: int) -> str:
        n_words = max(round(self.chance.lognormvariate(0, 0.8) * median_words), 1)
        return self.words(n_words, n_words) + "." * self.sometimes(self.punctuated)

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.chance.choices(
            range(2, 10), k=self.chance.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.chance.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.chance.randint(min_count, max_count))
        )

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.sometimes(probability))

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability
