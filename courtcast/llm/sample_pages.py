"""Invented web pages whose main text is known, to train and test the extraction of main text.

Pages differ in layout, in how well their tags and class names describe the blocks, and in length.
Words are made of random syllables, so that nothing depends on a language.
"""

from __future__ import annotations

import random
from collections.abc import Callable

MARK = "\ue000"  # a private character that begins every run of main text

_SYLLABLES = "an ber cha de el fou gra hi in ka le mor né o pa qui ré sto tion ung vi we xa yo zu ß ñe дом 文".split()
# What stands for a kind of block: its tags, and names for its class or id.
_BLOCKS = {
    "header": ("header div", "header site-header masthead topbar pageHeader logo-bar"),
    "menu": ("nav nav div ul", "nav navbar main-menu navigation breadcrumb menu-items"),
    "advert": ("div div aside section", "ad ads advert ad-banner promo sponsored adsense advertisement"),
    "aside": ("aside div section", "sidebar related-posts recommended widget teaser-list popular"),
    "footer": ("footer footer div", "footer site-footer copyright colophon legal-links"),
    "comments": ("section div ol", "comments comment-list disqus_thread replies discussion"),
    "notice": ("div section", "cookie-notice consent alert newsletter-box subscribe popup"),
    "form": ("form", "search login contact-form poll"),
    "share": ("div ul", "share social-links follow-us sharing"),
    "main": ("article article main div section", "article content post entry-content story main-text articleBody"),
    "frame": ("div div section main", "container wrapper row col-8 inner page grid content main-column"),
}


class PageWriter:
    """Writes one page; equal seeds give equal pages."""

    def __init__(self, seed: int) -> None:
        self._rng = random.Random(seed)
        self._named = self._rng.choice([0.2, 0.8, 1.0])  # how many blocks have a telling name

    def _chance(self, share: float) -> bool:
        return self._rng.random() < share

    def _words(self, least: int, most: int) -> str:
        rng = self._rng
        words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize()

    def _sentences(self, least: int, most: int) -> str:
        rng = self._rng
        found = []
        for _ in range(rng.randint(least, most)):
            words = self._words(1, 24).split(" ")
            for i in range(len(words) - 1):
                if self._chance(0.08):
                    words[i] += ","
            found.append(" ".join(words) + rng.choice("....!?"))
        return " ".join(found)

    def _link(self, text: str) -> str:
        return f'<a href="/{self._rng.randint(1, 999)}">{text}</a>'

    def _links(self, least: int, most: int, words: int) -> str:
        links = [self._link(self._words(1, words)) for _ in range(self._rng.randint(least, most))]
        if self._chance(0.7):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._rng.choice([" | ", " ", " &middot; "]).join(links)

    def _block(self, kind: str, inside: str) -> str:
        tags, names = _BLOCKS[kind]
        tag = self._rng.choice(tags.split())
        name = self._rng.choice(names.split())
        if not self._chance(self._named):
            name = f"css-{self._rng.randint(10**5, 10**6)}" if self._chance(0.5) else ""
        attribute = f' {self._rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def _header(self) -> str:
        title = self._link(self._words(1, 3)) if self._chance(0.6) else self._words(1, 4)
        tagline = f"<p>{self._words(3, 9)}</p>" if self._chance(0.4) else ""
        return f"{title}{tagline}{self._links(2, 6, 2) if self._chance(0.3) else ''}"

    def _menu(self) -> str:
        return self._links(3, 14, 2)

    def _advert(self) -> str:
        text = self._sentences(1, 3) if self._chance(0.7) else self._words(2, 8)
        text = f"<p>{text}</p>" if self._chance(0.4) else text
        return text + (self._link(self._words(1, 3)) if self._chance(0.3) else "")

    def _aside(self) -> str:
        teasers = "".join(f"<p>{self._sentences(1, 1)} {self._link(self._words(1, 2))}</p>" for _ in range(self._rng.randint(1, 4)))
        return f"<h3>{self._words(1, 3)}</h3>" + (self._links(3, 9, 9) if self._chance(0.6) else teasers)

    def _footer(self) -> str:
        parts = [f"&copy; {self._words(1, 3)}", self._links(2, 8, 2), self._sentences(1, 3)]
        return " &middot; ".join(self._rng.sample(parts, self._rng.randint(1, 3)))

    def _comments(self) -> str:
        def one() -> str:
            author = f"<b>{self._words(1, 2)}</b> <time>{self._rng.randint(1, 28)}.{self._rng.randint(1, 12)}.</time>"
            return self._rng.choice(["<div>{}</div>", "<li>{}</li>", '<div class="comment">{}</div>']).format(
                f"{author}<p>{self._sentences(1, 5)}</p>{self._link(self._words(1, 1)) if self._chance(0.5) else ''}"
            )

        form = self._block("form", self._form()) if self._chance(0.4) else ""
        return f"<h3>{self._words(1, 3)}</h3>" + "".join(one() for _ in range(self._rng.randint(1, 8))) + form

    def _notice(self) -> str:
        return f"<p>{self._sentences(1, 3)}</p><button>{self._words(1, 2)}</button>"

    def _form(self) -> str:
        fields = "".join(f"<label>{self._words(1, 3)}</label><input>" for _ in range(self._rng.randint(1, 4)))
        return f"{fields}<button>{self._words(1, 2)}</button>"

    def _share(self) -> str:
        return self._links(2, 6, 1)

    def _paragraph(self) -> str:
        text = self._sentences(1, self._rng.choice([1, 2, 5, 9]))
        if self._chance(0.2):
            text += f" {self._link(self._words(1, 4))} {self._words(1, 6)}."
        text = f"<b>{text}" if self._chance(0.1) else text  # sometimes never closed
        return f"{MARK}{text}<br>" if self._chance(0.15) else f"{MARK}{text}"

    def _rich(self) -> str:
        """Something other than a paragraph within an article."""
        items = [f"{MARK}{self._words(2, 15)}" for _ in range(self._rng.randint(2, 6))]
        return self._rng.choice(
            [
                f"<h2>{MARK}{self._words(2, 8)}</h2>",
                "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>",
                f"<blockquote><p>{self._paragraph()}</p></blockquote>",
                f"<figure><img src=x><figcaption>{items[0]}</figcaption></figure>",
                "<table>" + "".join(f"<tr><td>{item}</td><td>{MARK}{self._rng.randint(1, 99)}</td></tr>" for item in items) + "</table>",
                f"<pre>{items[0]}\n{items[1][1:]}</pre>",
            ]
        )

    def _main(self) -> str:
        paragraphs = [self._paragraph() for _ in range(self._rng.choice([1, 1, 2, 5, 20]))]
        style = self._rng.choice(["closed", "closed", "closed", "open", "breaks"])
        if style == "breaks":
            parts = ["<br><br>".join(paragraphs)]
        else:
            parts = [f"<p>{text}</p>" if style == "closed" else f"<p>{text}" for text in paragraphs]
        for _ in range(self._rng.choice([0, 0, 1, 4])):
            parts.insert(self._rng.randint(0, len(parts)), self._rich())
        for kind in ("advert", "aside", "share", "notice"):
            if self._chance(0.12):
                parts.insert(self._rng.randint(0, len(parts)), self._part(kind))
        if self._chance(0.1):
            parts.append(self._part("comments"))
        title = f"<h1>{MARK}{self._words(2, 12)}</h1>"
        title = f"<header>{title}</header>" if self._chance(0.15) else title
        return (title if self._chance(0.9) else "") + "".join(parts)

    def _part(self, kind: str) -> str:
        write: Callable[[], str] = getattr(self, f"_{kind}")
        return self._block(kind, write())

    def write(self) -> str:
        """The page's HTML. A few pages have no main text, and some are cut off."""
        some = [(kind, share) for kind, share in (("notice", 0.2), ("header", 0.6), ("menu", 0.8), ("form", 0.15), ("advert", 0.6))]
        above = [self._part(kind) for kind, share in some if self._chance(share)]
        if self._chance(0.2):
            self._rng.shuffle(above)
        main = self._part("main") if self._chance(0.95) else self._block("main", self._links(5, 20, 8))
        if self._chance(0.2):
            main = self._block("main", main)
        middle = [self._part("aside")] if self._chance(0.15) else []
        middle += [main, *(self._part(kind) for kind, share in (("share", 0.2), ("aside", 0.3), ("comments", 0.3)) if self._chance(share))]
        inside = "".join(middle)
        for _ in range(self._rng.choice([0, 0, 1, 3])):
            inside = self._block("frame", inside)
        below = [self._part(kind) for kind, share in (("advert", 0.15), ("footer", 0.8)) if self._chance(share)]
        body = "".join([*above, inside, *below])
        if self._chance(0.4):
            body = self._block("frame", body)
        head = f"<head><title>{self._words(2, 9)}</title><style>p{{}}</style><script>var a = '<p>';</script></head>"
        html = f"<!DOCTYPE html><html>{head}<body>{body}</body></html>"
        return html[: self._rng.randint(len(html) // 2, len(html))] if self._chance(0.1) else html
