"""Labelled web pages to train the main-text model on.

Pages are put together from the parts that sites are made of, under the
element and class names that sites commonly use, nested, ordered and left out
at random.  Words are random syllables, so the model learns from structure and
shape, not from one language's vocabulary.
"""

from __future__ import annotations

import random

#: Marks main text in the pages; it is cut off before the model sees a block.
MARK = "⁠"

NAMES = {
    "main": "content post entry article story body text page main blog news",
    "wrap": "page wrapper container site root layout row inner",
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs tabs toolbar links toc pagination pager",
    "header": "header masthead top branding logo topbar hero",
    "footer": "footer bottom copyright legal colophon credits",
    "aside": "sidebar side widget related recommended popular trending rail more teaser aside",
    "notice": "cookie cookies notice consent alert gdpr popup modal overlay newsletter subscribe paywall warning message toast banner",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion adsense",
    "form": "form search login signup register contact feedback",
    "comments": "comments comment replies reply discussion responses disqus thread remarks reviews",
    "share": "share social sharing follow tags",
}
ELEMENTS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}
SAYINGS = {
    "notice": ("we use cookies", "accept all cookies", "subscribe to our newsletter", "sign up for updates"),
    "footer": ("© {}", "copyright {}", "all rights reserved", "© {} · {}", "privacy policy | terms"),
    "ad": ("advertisement", "sponsored", "{}"),
    "form": ("search", "your email", "log in", "password", "name"),
    "comments": ("reply", "{} comments", "leave a reply"),
    "share": ("share", "tweet", "follow us"),
}


class _Page:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        syllables = "ta re mi so en ka lu vo be dri po ster an il qu un".split()
        count = r.randint(low, high)
        words = ["".join(r.choices(syllables, k=r.choice((1, 1, 2, 2, 3, 4)))) for _ in range(count)]
        for i in range(len(words)):
            if r.random() < 0.12:
                words[i] += r.choice((".", ".", ",", ",", "?", "!"))
        text = " ".join(words).capitalize()
        return text + ("." if high > 6 and r.random() < 0.85 else "")

    def named(self, kind: str, inner: str, plain: float = 0.1) -> str:
        """The part in an element that says what it is by tag, class or id, or now and then not at all."""
        r = self.r
        word = r.choice(NAMES[kind].split())
        name = r.choice((word, f"{r.choice(('site', 'main', 'page', 'block', 'js', 'c'))}-{word}", f"{word}-{r.choice(('list', 'box', 'area', 'wrap', '1'))}", f"{word}_{r.randint(1, 9)}"))
        attribute = r.choice((f' class="{name}"', f' class="{name} clearfix"', f' id="{name}"', f" class={word}"))
        tag = ELEMENTS.get(kind)
        if tag and r.random() < 0.5:
            return f"<{tag}{attribute if r.random() < 0.4 else ''}>{inner}</{tag}>"
        tag = r.choice(("div", "div", "section"))
        return f"<{tag}{'' if r.random() < plain and kind in ('nav', 'share') else attribute}>{inner}</{tag}>"

    def links(self) -> str:
        r = self.r
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(r.randint(2, 8))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if r.random() < 0.7 else " | ".join(items)

    def boilerplate(self, kind: str) -> str:
        r = self.r
        if kind in ("nav", "share") or kind == "aside" and r.random() < 0.6:
            inner = ("" if r.random() < 0.6 else f"<h3>{self.words(1, 3)}</h3>") + self.links()
        elif kind == "comments":
            said = lambda: r.choice(("<div class='comment'>{}</div>", "<li>{}</li>", "{}")).format(f"<b>{self.words(1, 2)}</b><p>{self.words(4, 60)}</p>")
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(said() for _ in range(r.randint(1, 5)))
        else:
            inner = "".join(r.choice(("<p>{}</p>", "{}", "<span>{}</span>", "<div>{}</div>")).format(self.words(2, 25)) for _ in range(r.randint(1, 3)))
            if kind == "header" and r.random() < 0.5:
                inner = f"<h1>{self.words(1, 4)}</h1>" + inner
        if kind in SAYINGS and r.random() < 0.5:
            inner += f"<p>{r.choice(SAYINGS[kind]).replace('{}', self.words(1, 5))}</p>"
        if kind == "form":
            inner = f"<label>{self.words(1, 3)}</label><input name=q>" + inner
        return self.named(kind, inner)

    def article(self) -> str:
        r = self.r
        text = lambda low, high: MARK + self.words(low, high)
        title = "<{0}>{1}</{0}>".format(r.choice(("h1", "h1", "h2")), text(2, 14))
        parts = [f"<header>{title}</header>" if r.random() < 0.2 else title] if r.random() < 0.9 else []
        for _ in range(r.choice((1, 2, 4, 8, 14))):
            kind = r.random()
            if kind < 0.75:
                parts.append(f"<p>{text(*r.choice(((1, 6), (8, 40), (8, 40), (30, 150))))}" + ("</p>" if r.random() < 0.8 else "<br>"))
            elif kind < 0.82:
                parts.append(f"<h3>{text(1, 6)}</h3>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{text(2, 15)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
            elif kind < 0.95:
                parts.append(r.choice(("<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<figcaption>{}</figcaption>", "<div>{}</div>")).format(text(3, 30)))
            else:
                parts.append(f'<p><a href="/x">{text(3, 9)}</a></p>')
            if r.random() < 0.1:
                parts.append(self.boilerplate(r.choice(("ad", "aside", "notice", "form", "share", "nav"))))
        if r.random() < 0.35:
            wrap = r.choice(("<section>{}</section>", "<div>{}</div>", "<section class=part>{}</section>", '<div class="text-body">{}</div>'))
            parts = [wrap.format("".join(parts[i : i + 4])) for i in range(0, len(parts), 4)]
        if r.random() < 0.2:
            parts.append(self.boilerplate("comments"))
        inner = "".join(parts)
        tag = r.choice(("article", "article", "main", ""))
        whole = f"<{tag}>{inner}</{tag}>" if tag else self.named("main", inner, plain=0)
        return f"<main>{whole}</main>" if tag != "main" and r.random() < 0.3 else whole

    def html(self) -> str:
        r = self.r
        some = lambda share, *kinds: "".join(self.boilerplate(k) for k in kinds if r.random() < share)
        body = some(0.6, *r.sample(("notice", "header", "nav", "ad", "form"), 5)) + self.article()
        body += some(0.5, *r.sample(("comments", "aside", "share", "ad", "form", "notice"), 6)) + some(0.7, "footer")
        if r.random() < 0.4:
            body = self.named("wrap", body, plain=0)
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """``count`` pages whose main text blocks start with MARK."""
    return [_Page(seed * 1_000_003 + i).html() for i in range(count)]
