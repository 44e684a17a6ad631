"""Generate synthetic annotated training pages in a variety of layouts.

An unannotated crawl only provides labels for pages that use `<article>`. To train the model on other page structures,
random layouts are filled with placeholder text. They use semantic tags, descriptive class names, or neither.
"""

import random
from collections.abc import Callable

from tillbook.llm.extraction.dom import ANNOTATION_ATTRIBUTE, CUES

# Generic class names that give no cue about an element's content.
_NEUTRAL_NAMES = (
    "block box col container grid inner item page panel row unit wrap wrapper".split()
)


class _RandomPageBuilder:
    """Builds one random page. The words are placeholders, as only text length, links and sentence endings matter."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.tagged, self.named = self.random.choice(
            [(1, 0.3), (1, 1), (0, 1), (0, 1), (0.5, 0.7), (0, 0)]
        )
        self.paragraph_tag = self.random.choice(["p"] * 5 + ["div"])

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, build_fragment: Callable[[], str]) -> str:
        return build_fragment() if self.chance(probability) else ""

    def several(
        self, min_count: int, max_count: int, build_fragment: Callable[[], str]
    ) -> str:
        return "".join(
            build_fragment() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(["word" + "s" * self.random.randint(0, 3)] * count)

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + "." * self.chance(0.85)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.several(2, 8, lambda: self.link(max_words) + "| ")
        return (
            f"<ul>{self.several(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def heading(self, tags: str = "h2 h3 h4") -> str:
        tag = self.random.choice(tags.split())
        return f"<{tag}>{self.words(1, 12)}{'.' * self.chance(0.2)}</{tag}>"

    def region(
        self,
        cue: str,
        inner_html: str,
        main: bool | None = False,
        telling: bool = False,
        tag: str = "",
    ) -> str:
        """Wrap `inner_html` in an element with the role `cue`.

        The page's style determines whether the tag or class name indicates the role. If `telling` is set, at least
        one of them does.
        """
        tags, class_names = (choices.split() for choices in CUES[cue])
        tag = (
            tag or tags[0]
            if tags and self.chance(self.tagged)
            else self.random.choice(["div"] * 4 + ["section"])
        )
        use_cue_class = self.chance(self.named) or (
            tag not in tags and (telling or self.tagged == 1)
        )
        class_name = self.random.choice(
            class_names if use_cue_class else _NEUTRAL_NAMES
        )
        if use_cue_class and cue != "content" and self.chance(0.2):
            class_name = (
                f"{self.random.choice(CUES['content'][1].split())}-{class_name}"
            )
        annotation = (
            ""
            if main is None
            else f' {ANNOTATION_ATTRIBUTE}="{"yes" if main else "no"}"'
        )
        return f'<{tag} class="{class_name}"{annotation}>{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.3):
            inner_html = f"<div>{inner_html}</div>"
        return inner_html

    def blurb(self, min_words: int, max_words: int) -> str:
        text = self.prose(min_words, max_words) + self.maybe(0.4, self.link)
        return (
            self.maybe(0.2, self.heading) + f"<p>{text}</p>"
            if self.chance(0.5)
            else text
        )

    def menu(self) -> str:
        return self.region("menu", self.links())

    def form(self, telling: bool = False) -> str:
        return self.region(
            "form", self.blurb(3, 30) + "<input><button>go</button>", telling=telling
        )

    def teaser(self) -> str:
        tag = "article" if self.chance(self.tagged / 2) else "div"
        return f"<{tag}><h3>{self.link(8)}</h3><p>{self.prose(8, 40)}</p></{tag}>"

    def sidebar(self) -> str:
        builders = [
            lambda: self.links(9),
            lambda: self.blurb(10, 90),
            self.teaser,
            self.form,
        ]
        widgets = self.several(
            1,
            3,
            lambda: self.wrapped(
                self.maybe(0.6, self.heading) + self.random.choice(builders)()
            ),
        )
        return self.region("sidebar", widgets)

    def comments(self, telling: bool = False) -> str:
        def build_comment() -> str:
            text = self.several(1, 2, lambda: f"<p>{self.prose(4, 140)}</p>")
            text = self.region("content", text) if self.chance(0.3) else text
            author = self.maybe(
                0.7,
                lambda: f"<div>{self.link() if self.chance(0.5) else self.words(1, 5)}</div>",
            )
            html = author + text + self.maybe(0.3, self.link)
            return self.random.choice(
                [self.region("comment", html), f"<div>{html}</div>", f"<li>{html}</li>"]
            )

        inner_html = (
            self.maybe(0.7, self.heading)
            + self.wrapped(self.several(1, 5, build_comment))
            + self.maybe(0.3, self.form)
        )
        return self.region("comment", inner_html, telling=telling)

    def intrusion(self) -> str:
        """Generate a boilerplate element to embed in the article."""
        return self.random.choice(
            [
                lambda: self.region("advert", self.blurb(1, 60), telling=True),
                lambda: self.region("notice", self.blurb(5, 50), telling=True),
                lambda: self.region("sidebar", self.blurb(5, 60), telling=True),
                lambda: self.region(
                    "sidebar", self.maybe(0.7, self.heading) + self.links(9)
                ),
                lambda: self.region("extra", self.links()),
                lambda: f'<p class="sponsored" {ANNOTATION_ATTRIBUTE}="no">{self.prose(2, 40)}</p>',
                lambda: self.form(telling=True),
                self.menu,
            ]
        )()

    def paragraph(self) -> str:
        text = self.prose(self.random.choice([1, 20, 20]), 200)
        text += self.maybe(0.2, lambda: " " + self.link(6) + self.prose(2, 40))
        return f"<{self.paragraph_tag}>{text}</{self.paragraph_tag}>"

    def insert(self) -> str:
        """Generate article content other than a plain paragraph, such as a list, quotation or table."""

        def build_list_item() -> str:
            return f"<li>{self.prose(1, 25)}</li>"

        def build_table_row() -> str:
            return (
                f"<tr>{self.several(2, 3, lambda: f'<td>{self.words(1, 5)}</td>')}</tr>"
            )

        return self.random.choice(
            [
                lambda: self.heading() + self.paragraph(),
                lambda: f"<section>{self.heading()}{self.several(1, 4, self.paragraph)}</section>",
                lambda: f"<div>{self.several(1, 4, self.paragraph)}</div>",
                lambda: f"<ul>{self.several(2, 5, build_list_item)}</ul>",
                lambda: f"<blockquote>{self.paragraph() if self.chance(0.5) else self.prose(4, 60)}</blockquote>",
                lambda: f"<pre>{self.words(2, 60)}</pre>",
                lambda: f"<table>{self.several(1, 3, build_table_row)}</table>",
                lambda: f"<figure><img><figcaption>{self.prose(2, 20)}</figcaption></figure>",
                lambda: self.several(1, 4, lambda: self.prose(2, 120) + "<br>"),
                lambda: f"<p>{self.several(2, 3, lambda: self.prose(1, 80) + '<br>')}</p>",
            ]
        )()

    def article(self) -> str:
        rich_content_prob = self.random.choice([0, 0.3, 0.6])
        boilerplate_prob = self.random.choice([0, 0.15, 0.3])

        def build_passage() -> str:
            return (
                self.insert() if self.chance(rich_content_prob) else self.paragraph()
            ) + self.maybe(boilerplate_prob, self.intrusion)

        body = self.paragraph() + self.several(
            0, self.random.choice([1, 4, 10]), build_passage
        )
        body = (
            self.region("content", body, main=None, tag="div")
            if self.chance(0.3)
            else body
        )
        title = self.maybe(0.9, lambda: self.heading("h1 h1 h1 h1 h2"))
        title += self.maybe(
            0.25,
            lambda: self.region("extra", self.words(2, 8) + self.link(), telling=True),
        )
        title = self.region("header", title, main=None) if self.chance(0.25) else title
        footer = self.maybe(
            0.2, lambda: self.region("footer", self.blurb(3, 40), telling=True)
        )
        footer += self.maybe(0.15, lambda: self.comments(telling=True))
        return self.region(
            "content", title + body + footer, main=True, tag="main" * self.chance(0.15)
        )

    def page(self) -> str:
        def build_advert() -> str:
            return self.region("advert", self.blurb(2, 60))

        def build_notice() -> str:
            return self.region(
                "notice",
                self.blurb(8, 70) + self.maybe(0.5, lambda: "<button>ok</button>"),
            )

        def build_noise_text() -> str:
            return self.random.choice(
                ["{}", "<div>{}</div>", "<div><p>{}</p></div>"]
            ).format(self.prose(1, 30))

        header = self.random.choice(
            [
                f"<h1>{self.link()}</h1>",
                f"<h1>{self.words(1, 4)}</h1>",
                self.link(),
                build_noise_text(),
            ]
        )
        header += self.maybe(0.3, build_noise_text) + self.maybe(0.6, self.menu)
        top = self.maybe(0.3, build_notice) + self.maybe(
            0.7, lambda: self.region("header", header)
        )
        top += (
            self.maybe(0.6, self.menu)
            + self.maybe(0.4, build_advert)
            + self.maybe(0.2, build_noise_text)
        )
        main_column = (
            self.maybe(0.2, self.menu)
            + self.wrapped(self.article())
            + self.maybe(0.2, build_advert)
        )
        main_column += self.maybe(0.5, self.comments) + self.maybe(0.2, self.sidebar)
        main_column = (
            self.region("content", main_column, tag="main")
            if self.chance(0.4)
            else main_column
        )
        columns = self.random.sample(
            [self.wrapped(main_column), self.maybe(0.6, self.sidebar)], 2
        )
        template = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self.chance(0.1)
            else "{}{}"
        )
        bottom = self.maybe(
            0.9,
            lambda: self.region(
                "footer", self.maybe(0.5, self.links) + self.blurb(3, 70)
            ),
        )
        bottom = (
            self.maybe(0.2, build_noise_text)
            + self.maybe(0.2, self.form)
            + bottom
            + self.maybe(0.2, build_notice)
        )
        html = self.wrapped(top + self.wrapped(template.format(*columns)) + bottom)
        html = f"<form>{html}</form>" if self.chance(0.03) else html
        return f'<body {ANNOTATION_ATTRIBUTE}="no">{html}</body>'

    def bare_page(self) -> str:
        """Generate a page whose article has no container element, optionally surrounded by recognizable boilerplate."""
        body = self.maybe(0.6, lambda: self.heading("h1")) + self.several(
            1, 4, self.paragraph
        )
        body = (
            body + self.maybe(0.5, self.insert)
            if self.chance(0.8)
            else self.prose(1, 60)
        )
        footer = self.maybe(
            0.5, lambda: self.region("footer", self.blurb(3, 40), telling=True)
        )
        return f'<body {ANNOTATION_ATTRIBUTE}="yes">{self.maybe(0.5, self.menu)}{body}{self.maybe(0.3, self.intrusion)}{footer}'

    def empty_page(self) -> str:
        """Generate a page with only boilerplate and no article."""
        cues = self.random.sample(
            ["header", "advert", "notice", "sidebar", "footer"],
            self.random.randint(0, 3),
        )
        regions = "".join(
            self.region(cue, self.blurb(3, 40), telling=True) for cue in cues
        )
        return f'<body {ANNOTATION_ATTRIBUTE}="no">{self.menu()}{regions}</body>'


def generate_training_pages(count: int, first_seed: int = 0) -> list[str]:
    """Generate `count` annotated pages deterministically, using consecutive seeds from `first_seed`."""
    builders = (
        [_RandomPageBuilder.page] * 16
        + [_RandomPageBuilder.bare_page] * 3
        + [_RandomPageBuilder.empty_page]
    )
    return [
        builders[seed % len(builders)](_RandomPageBuilder(seed))
        for seed in range(first_seed, first_seed + count)
    ]
