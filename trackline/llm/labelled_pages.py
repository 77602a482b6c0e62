"""Labelled web pages to train main-text extraction on.

Pages are put together from the parts that sites are made of, each written the
ways that sites usually write it, with made-up words. What belongs to the article
is known, because the page was built from it.
"""

import random
from collections.abc import Iterator

# Per part of a page: elements that hold it, and names that their class or id has.
BOILERPLATE = {
    "menu": ("nav div ul", "nav menu navbar navigation topnav breadcrumb breadcrumbs links"),
    "header": ("header div", "header masthead banner topbar site-header branding logo"),
    "footer": ("footer div", "footer site-footer copyright colophon bottom legal"),
    "sidebar": ("aside div", "sidebar aside widget related recommended popular trending rail"),
    "notice": ("div section aside", "cookie cookies consent notice gdpr alert popup modal newsletter subscribe"),
    "advert": ("div aside ins", "ad ads advert advertisement sponsored promo promotion banner-ad"),
    "form": ("form div", "form search login signup contact"),
    "comments": ("section div ol", "comments comment reader-comments discussion responses replies disqus"),
    "share": ("div ul", "share social sharing tags meta byline"),
}
ARTICLE = ("article main div section", "article content post entry story main body text post-content entry-content")
# Names that tell nothing, and some that mislead when they stand around a whole page.
# How often articles, and parts that their links or signs give away, have no telling
# name. Other parts nearly always have one.
UNTOLD = 0.3
NEUTRAL_NAMES = "row wrapper col container inner page wrap box section block grid column layout site outer center clearfix w"
AROUND = f"{NEUTRAL_NAMES} banner header top links tags widget"


def _sentence(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice(["an", "re", "ti", "or", "es", "la", "du", "in"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def _untold(rng: random.Random, names: str) -> tuple[str, str]:
    """A ``div`` whose name, if it has one, does not tell what it holds."""
    name = rng.choice([*names.split(), *[""] * 8])
    return (f'<div class="{name}">' if name else "<div>"), "</div>"


def _open(rng: random.Random, tags: str, names: str, bare: float, untold: float = 0.0) -> tuple[str, str]:
    """An element's tags; with chance ``bare``, nothing but a telling tag name, and with
    chance ``untold`` no telling name at all."""
    tag = rng.choice(tags.split())
    if rng.random() < untold:
        return _untold(rng, NEUTRAL_NAMES)
    if rng.random() < bare:
        tag = tags.split()[0]
        return f"<{tag}>", f"</{tag}>"
    return f'<{tag} {rng.choice(["class", "class", "id"])}="{rng.choice(names.split())}">', f"</{tag}>"


def _boilerplate(rng: random.Random, part: str) -> str:
    start, end = _open(rng, *BOILERPLATE[part], bare=0.0 if part in ("notice", "advert", "comments", "share") else 0.6, untold=UNTOLD if part in ("menu", "share") else 0.0)
    if part in ("menu", "share"):
        items = "".join(f'<li><a href="/x">{_sentence(rng, rng.randint(1, 3))[:-1]}</a></li>' for _ in range(rng.randint(2, 8)))
        return f"{start}<ul>{items}</ul>{end}"
    if part == "form":
        return f"{start}<label>{_sentence(rng, 2)}</label><input><p>{_sentence(rng, rng.randint(2, 12))}</p>{end}"
    if part == "footer":
        sign = rng.choice(["&copy; ", "Copyright ", ""])
        return f"{start}{sign}{_sentence(rng, rng.randint(2, 14))}{end}"
    wrap = rng.choice(["{}", "<p>{}</p>", "<div><p>{}</p></div>"])
    texts = [wrap.format(_sentence(rng, rng.randint(2, 40))) for _ in range(rng.randint(1, 4))]
    return start + "".join(texts) + end


def labelled_pages(n: int, seed: int = 1) -> Iterator[tuple[str, set[str]]]:
    """``n`` pages as (html, blocks of the article). Texts of different blocks differ."""
    rng = random.Random(seed)
    for _ in range(n):
        title = _sentence(rng, rng.randint(3, 12))
        texts = [" ".join(_sentence(rng, rng.randint(1, 25)) for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 14))]
        kinds = rng.choices(["p", "h2", "li", "blockquote", "td"], weights=[12, 1, 1, 1, 1], k=len(texts))
        blocks = [f"<{kind}>{text}</{kind}>" for kind, text in zip(kinds, texts)]
        inner = rng.random() < 0.3  # a part that stands inside the article's element
        if inner:
            blocks.insert(rng.randint(0, len(blocks)), _boilerplate(rng, rng.choice(["advert", "share", "notice", "sidebar"])))
        start, end = _open(rng, *ARTICLE, bare=0.6, untold=UNTOLD)
        before = [_boilerplate(rng, p) for p in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
        after = [_boilerplate(rng, p) for p in ("share", "comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.5]
        for _ in range(rng.choice([0, 0, 1, 2])):
            outer = _untold(rng, AROUND)
            start, end = outer[0] + start, end + outer[1]
        if rng.random() < 0.15:  # a plain page
            before = after = []
        if rng.random() < 0.3:
            outer = _untold(rng, AROUND)
            before, after = [outer[0], *before], [*after, outer[1]]
        head = f"<html><head><title>{title}</title></head><body>"
        heading = rng.random() < 0.8
        body = f"{start}{f'<h1>{title}</h1>' if heading else ''}{''.join(blocks)}{end}"
        yield head + "".join(before) + body + "".join(after) + "</body></html>", {title, *texts} if heading else {*texts}
