"""Example pages with known main text, composed from common layouts, to learn from."""

from __future__ import annotations

import random

#: Stands in each block of main text; it counts as one letter.
MAIN = "⁣"
#: How sites name the parts of a page: elements, and words in their class, id or role.
CONTENT = "article main section div div div", "content article post entry story text body page main single blog news copy prose"
OTHER = {
    "links": ("nav nav div ul div", "nav menu navbar navigation breadcrumbs links categories toc topics pagination pager tabs"),
    "site": ("header header div", "header masthead top logo branding site toolbar topbar hero"),
    "legal": ("footer footer div", "footer bottom copyright legal colophon credits imprint"),
    "side": ("aside aside div", "sidebar side widget rail secondary complementary related recommended more popular trending archive"),
    "notice": ("div div section dialog", "cookie notice consent gdpr popup modal alert newsletter subscribe signup paywall privacy disclaimer message"),
    "advert": ("div div aside section", "ad ads advert advertisement sponsor sponsored promo promotion adsense banner commercial offer"),
    "comments": ("section div ol ul", "comments comment discussion replies reply disqus respond thread feedback reviews"),
    "form": ("form form fieldset", "search login contact form register survey"),
    "share": ("div ul", "share social follow tags meta buttons tools author"),
}
#: Words that say nothing about a part.
ANY = "container wrapper row col inner block box section clearfix left center wide grid item module holder group area panel".split()


class PageMaker:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        size = self.draw.randint(least, most)
        return " ".join("".join(self.draw.choices("aeilnorstuvmdh", k=self.draw.randint(1, 10))) for _ in range(size))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(2, 24).capitalize() + self.draw.choice("..,?") for _ in range(self.draw.randint(1, most)))

    def element(self, names: tuple[str, str], inside: str) -> str:
        tag = self.draw.choice(names[0].split())
        # Names of elements like nav or article often stand alone.
        words = self.draw.sample(names[1].split(), self.draw.choice([0, 1, 1, 2]) if tag not in ("div", "section", "p", "ul", "ol") else self.draw.choice([1, 1, 2]))
        # As in main-menu, post-comments or page-footer.
        words = ([self.draw.choice(CONTENT[1].split())] if words and self.draw.random() < 0.2 else []) + words + self.draw.sample(ANY, self.draw.choice([0, 0, 1, 2]))
        named = f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice("- _").join(words)}"' if words else ""
        return f"<{tag}{named}>{inside}</{tag}>"

    def wrapped(self, inside: str) -> str:
        for _ in range(self.draw.choice([0, 0, 1, 2])):
            inside = f'<div class="{" ".join(self.draw.sample(ANY, 2))}">{inside}</div>'
        return inside

    def links(self) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.draw.randint(1, 15))]
        return self.draw.choice(["", " | "]).join(items) if self.draw.random() < 0.3 else "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"

    def other(self, kind: str) -> str:
        draw = self.draw
        if kind in ("links", "share"):
            inside = self.links()
        elif kind == "comments":
            inside = f"<h3>{self.words(1, 3)}</h3>" * draw.randint(0, 1) + "".join(self.element(("div li article", "comment reply body"), f"<p>{self.sentences(5)}</p>") for _ in range(draw.randint(1, 6)))
        elif kind == "form":
            inside = f"<label>{self.words(1, 4)}</label><input><p>{self.words(1, 12)}</p>"
        elif kind in ("site", "legal", "side"):
            inside = draw.choice([self.links(), f"<p>{self.sentences(2)}</p>", self.words(1, 12), f"<h3>{self.words(1, 3)}</h3>{self.links()}<p>{self.sentences(2)}</p>"])
        else:
            inside = draw.choice([self.sentences(3), f"<p>{self.sentences(3)}</p>", f"<p>{self.words(1, 8)}</p>{self.links()}"])
        return self.element(OTHER[kind], inside)

    def main_block(self) -> str:
        # Main text has short and odd paragraphs too; its place tells, not its style.
        text = MAIN + self.draw.choice([self.sentences(7), self.sentences(3), self.sentences(1), self.words(1, 3).capitalize() + ".", " | ".join(self.words(1, 1) for _ in range(30))])
        return self.draw.choice([f"<p>{text}</p>"] * 12 + [f"<p>{MAIN}{self.words(1, 6)}</p>", f"<h2>{MAIN}{self.words(1, 8)}</h2>", f"<blockquote><p>{text}</p></blockquote>", f"<div>{text}</div>", f"<pre>{text}</pre>",
                                 "<ul>" + "".join(f"<li>{MAIN}{self.words(2, 20)}</li>" for _ in range(4)) + "</ul>", "<table>" + f"<tr><td>{MAIN}{self.words(1, 3)}</td><td>{MAIN}{self.words(1, 3)}</td></tr>" * 3 + "</table>",
                                 f"<figure><img><figcaption>{MAIN}{self.words(3, 12)}</figcaption></figure>", f'<p>{text} <a href="/x">{self.words(1, 5)}</a></p>'])

    def page(self) -> str:
        draw, kinds = self.draw, list(OTHER)
        main = [f"<h1>{MAIN}{self.words(1, 14)}</h1>"] * draw.choice([0, 1, 1]) + [self.main_block() for _ in range(draw.choice([1, 1, 2, 4, 8, 20]))]
        for _ in range(draw.choice([0, 0, 1, 2])):
            main.insert(draw.randint(1, len(main)), self.other(draw.choice(["advert", "share", "side", "comments", "notice", "form"])))
        before = [self.other(k) for k in draw.sample(["links", "site", "notice", "advert", "form", "side"], draw.randint(0, 5))]
        after = [self.other(k) for k in draw.sample(kinds, draw.randint(0, 6))]
        middle = self.element(CONTENT, self.wrapped("".join(main)))
        if draw.random() < 0.3:
            middle = self.element(CONTENT, middle + "".join(after[:2]))
            after = after[2:]
        return f"<html><body>{self.wrapped(''.join([*before, self.wrapped(middle), *after]))}</body></html>"
