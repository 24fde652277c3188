"""Made-up web pages with known main text, to train the page extractor on.

The pages vary in markup (semantic tags, class names or neither), in the parts
around the article and in length.  Elements carry ``data-main`` = 1 or 0, which
the trainer reads and the features ignore.
"""

from __future__ import annotations

import random

_CONTENT = ("content", "post", "entry-content", "article-body", "story", "post-content", "main-text", "blog-post")
_BOILERPLATE = {
    "menu": ("menu", "navbar", "main-nav", "topnav", "breadcrumbs"),
    "footer": ("footer", "site-footer", "copyright", "bottom"),
    "side": ("sidebar", "widget", "related", "recommended", "aside", "tags"),
    "advert": ("ad", "ads", "advert", "banner", "promo", "sponsored"),
    "notice": ("cookie-notice", "notice", "consent", "newsletter", "subscribe", "popup", "alert"),
    "comments": ("comments", "comment-list", "responses", "discussion", "disqus"),
    "header": ("header", "site-header", "masthead", "logo"),
    "share": ("share", "social", "share-buttons"),
}


def _words(draw: random.Random, low: int, high: int) -> str:
    return " ".join("x" * draw.randint(1, 9) + draw.choice(("", "", "", "", ",", ".")) for _ in range(draw.randint(low, high)))


def _links(draw: random.Random, n: int) -> str:
    items = [f'<a href="/{i}">{_words(draw, 1, 3)}</a>' for i in range(n)]
    return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>" if draw.random() < 0.7 else " ".join(items)


def _around(draw: random.Random, part: str) -> str:
    tag = {"menu": "nav", "footer": "footer", "side": "aside", "header": "header", "comments": "section"}.get(part, "div")
    name = f' {draw.choice(("class", "id"))}="{draw.choice(_BOILERPLATE[part])}"'
    if tag != "div" and draw.random() < 0.5:
        name = "" if part != "comments" else name
    elif tag != "div":
        tag = "div"
    if part in ("menu", "share"):
        inside = _links(draw, draw.randint(2, 9))
    elif part == "comments":
        inside = "".join(f'<div class="comment"><b>{_words(draw, 1, 2)}</b><p>{_words(draw, 3, 70)}</p></div>' for _ in range(draw.randint(1, 6)))
    elif part == "side":
        inside = f"<h3>{_words(draw, 1, 4)}</h3>" + (_links(draw, draw.randint(2, 8)) if draw.random() < 0.6 else f"<p>{_words(draw, 4, 40)}</p>")
    elif part == "notice":
        inside = f"<p>{_words(draw, 4, 30)}</p>" + draw.choice(("", "<button>x</button>", "<form><input><button>x</button></form>"))
    else:
        inside = draw.choice((_words(draw, 2, 30), f"<p>{_words(draw, 2, 30)}</p>", f"{_words(draw, 2, 14)} {_links(draw, 2)}"))
    return f'<{tag}{name} data-main="0">{inside}</{tag}>'


def _article(draw: random.Random) -> str:
    parts = [f"<{h}>{_words(draw, 2, 14)}</{h}>" for h in ("h1",) if draw.random() < 0.9]
    for _ in range(draw.choice((0, 1, 1, 2, 3, 5, 8, 15))):
        kind = draw.random()
        text = _words(draw, 2, draw.choice((8, 40, 150)))
        if kind < 0.75:
            parts.append(draw.choice((f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}.<br>", f'<p>{text} <a href="/a">{_words(draw, 1, 3)}</a>.</p>')))
        elif kind < 0.85:
            parts.append("<ul>" + "".join(f"<li>{_words(draw, 1, 20)}</li>" for _ in range(draw.randint(1, 6))) + "</ul>")
        else:
            parts.append(draw.choice((f"<h2>{_words(draw, 1, 8)}</h2>", f"<blockquote>{text}</blockquote>", f"<table><tr><td>{_words(draw, 1, 6)}</td></tr></table>")))
    if draw.random() < 0.2:
        parts.insert(draw.randint(1, len(parts)) if parts else 0, _around(draw, draw.choice(("advert", "share", "side", "notice"))))
    tag, name = draw.choice((("article", ""), ("article", ""), ("main", ""), ("div", f' class="{draw.choice(_CONTENT)}"'), ("div", f' id="{draw.choice(_CONTENT)}"')))
    return f'<{tag}{name} data-main="1">{"".join(parts)}</{tag}>'


def page(seed: int) -> str:
    """One page; the same seed gives the same page."""
    draw = random.Random(seed)
    before = [_around(draw, p) for p in ("header", "menu", "notice", "advert", "side") if draw.random() < 0.5]
    after = [_around(draw, p) for p in ("share", "comments", "side", "advert", "footer") if draw.random() < 0.5]
    body = "".join([*before, _article(draw), *after])
    if draw.random() < 0.4:
        body = f'<div class="{draw.choice(("wrapper", "container", "page", "layout"))}">{body}</div>'
    return f"<html><head><title>x</title></head><body>{body}</body></html>"
