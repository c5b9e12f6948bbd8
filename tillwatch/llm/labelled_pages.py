"""Labelled web pages to train the extraction of main text.

The pages are composed from common layouts with made-up sentences: an article in
one of several wrappers, surrounded by some of the parts that pages repeat. Each
block is known to belong to the article or not.
"""

from __future__ import annotations

import random

#: Openings and ends of what holds an article.
WRAPPERS = [
    ("<article>", "</article>"),
    ("<article class='post'>", "</article>"),
    ("<main><article>", "</article></main>"),
    ("<main>", "</main>"),
    ("<main id='content'><div class='entry'>", "</div></main>"),
    ("<div class='post-content'>", "</div>"),
    ("<div class='article-body'>", "</div>"),
    ("<div id='content'><div class='story'>", "</div></div>"),
    ("<section class='entry-content'>", "</section>"),
    ("<div role='main'>", "</div>"),
    ("<div id='main'><div class='text'>", "</div></div>"),
    ("<div>", "</div>"),
    ("<table><tr><td>", "</td></tr></table>"),
    ("", ""),
]

#: Classes that pages give to any part, telling nothing.
NEUTRAL = "container row col md lg wrapper wrap inner outer box block grid section site page layout group panel item area bd yui left right module region".split()

#: Parts around an article: where they stand, the classes that name them, what their text says, and their markup.
#: {w} is a word, {n} a number, {s} a short sentence, {l} a list of links, {a} a link, {c} a sentence that says what the part is.
PARTS = [
    ("before", "nav navigation menu topbar navbar header masthead top logo breadcrumb breadcrumbs banner", ("Home", "About", "Contact", "Archive"), ("<ul>{l}</ul>", "{a} {a} {a}", "{a} | {a} | {a}", "<a href='/'>{w} {w}</a>", "<p>{s}</p>")),
    ("both", "cookie cookies consent gdpr privacy notice alert warning popup overlay banner", ("This site uses cookies", "We value your privacy and use cookies", "By continuing you accept our policy", "Your browser is outdated"), ("<p>{c}</p><button>{w}</button>", "<p>{c}</p>", "{c} {s}")),
    ("both", "ad ads advert advertisement adslot sponsored sponsor promo promotion outbrain taboola dfp", ("Advertisement", "Sponsored", "Buy now and save today", "Special offer, ten percent off"), ("<p>{c}</p>", "<p>{s} {s}</p>", "{s}", "{c}")),
    ("both", "sidebar aside secondary widget rail complementary related relatedposts recommended trending popular most more read", ("Most read", "Trending", "Related", "You may also like", "Read more", "Popular stories", "About the author", "Opening hours", "Weather"), ("<h3>{c}</h3><ul>{l}</ul>", "<h4>{c}</h4><p>{s}</p>", "<p>{c}: {s}</p>", "<h3>{w}</h3><p>{a}</p>", "<h3>{w}</h3><p>{s} {s}</p>")),
    ("both", "newsletter subscribe subscription signup paywall register login", ("Subscribe to our newsletter", "Sign up to get our letter in your inbox", "Sign in or subscribe to read on", "Join now"), ("<p>{c}</p><button>{w}</button>", "<form><p>{c}</p><input type='email'></form>", "<p>{c}</p>")),
    ("before", "hatnote note disambiguation dablink", ("For other uses, see", "See also"), ("{c} {a}.",)),
    ("after", "comments comment commentlist respond responses response replies reply discussion disqus thread reactions feedback", ("Comments", "Leave a reply", "Responses", "Your email address will not be published", "Thank you for sharing"), ("<h3>{n} {c}</h3><p>{w}: {s}</p><p>{s} {s} {s}</p>", "<h3>{c}</h3><ol><li><p>{s}</p></li><li><p>{s} {s} {s}</p></li></ol>", "<p>{c}</p><p>{s} {s}</p>", "<p>{s} {s} {s}</p><p>{s}</p>", "<div class='comment'><b>{w}</b><p>{s} {s}</p></div>")),
    ("after", "share social sharing sharedaddy tags meta author byline pager pagination", ("Share", "Share this", "Tweet this", "Follow us"), ("<p>{c}</p>{a} {a}", "{a} {a} {a}", "<p>{c}:</p>")),
    ("after", "footer foot ft bottom copyright contentinfo legal colophon credits", ("All rights reserved", "Terms of use", "Contact us", "Privacy policy", "Text is available under a licence"), ("&copy; {n} {w}. {c}", "<p>{c}</p>", "<p>&copy; {w} {n}</p>{a} {a}", "<p>{a} {a} {a}</p>", "<p>{s}</p>")),
]
#: Elements that pages use for such parts besides div.
ELEMENTS = {"nav": ("nav", "header"), "cookie": ("div",), "ad": ("aside", "div"), "sidebar": ("aside",), "newsletter": ("form", "section"), "comments": ("section",), "share": ("ul", "div"), "footer": ("footer",)}

#: Blocks of an article.
INSIDE = [
    "<p>{s} {s} {s} {s}</p>",
    "<p>{s} {s} {s} {s} {s} {s} {s} {s}</p>",
    "<p>{s}</p>",
    "<p>{w}.</p>",
    "<p><b>{s} {s}<br>",
    "<p>{s} {a} {s} {s}</p>",
    "<p>{w} &amp; {w} {s}</p>",
    "<h2>{w} {w}</h2>",
    "<h3>{w} {w}</h3>",
    "<h4>{w} {w}</h4>",
    "<h5>{w} {w}</h5>",
    "<h6>{w} {w}</h6>",
    "<ol><li>{s}</li><li>{s} {s}</li></ol>",
    "<dl><dt>{w}</dt><dd>{s}</dd></dl>",
    "<figure><img src='/{w}.png'><figcaption>{s}</figcaption></figure>",
    "<blockquote><p>{s} {s}</p></blockquote>",
    "<ul><li>{s}</li><li>{s} {s}</li></ul>",
    "<table><tr><td>{w}</td><td>{n}</td></tr></table>",
    "<pre>{w} = {n}</pre>",
    "<p>{w}, {w}, {w} | {w} | {w}</p>",
]

#: Stands before each block of the article in the page, and is removed from the text again.
MARK = "\ue000"


def word(draw: random.Random) -> str:
    return "".join(draw.choice(("ka", "lo", "mer", "ti", "un", "sa", "ve", "por", "in", "del")) for _ in range(draw.randint(1, 4)))


def sentence(draw: random.Random) -> str:
    return " ".join(word(draw) for _ in range(draw.randint(3, 16))).capitalize() + draw.choice("...!?")


def filled(part: str, draw: random.Random) -> str:
    """``part`` with made-up text for its fields."""

    def link() -> str:
        return f"<a href='/{word(draw)}'>{word(draw)}</a>"

    makers = {"{w}": lambda: word(draw), "{n}": lambda: str(draw.randint(1, 2030)), "{s}": lambda: sentence(draw), "{a}": link}
    part = part.replace("{l}", "<li>{a}</li>" * draw.randint(2, 7))
    for field, make in makers.items():
        while field in part:
            part = part.replace(field, make(), 1)
    return part


def wrapped(markup: str, draw: random.Random) -> str:
    """``markup`` inside up to three elements whose classes tell nothing."""
    for _ in range(draw.choice((0, 0, 1, 1, 2, 3))):
        names = " ".join(draw.sample(NEUTRAL, draw.randint(0, 2)))
        markup = f"<{(tag := draw.choice(('div', 'div', 'div', 'section')))} class='{names}'>{markup}</{tag}>"
    return markup


def part(place: str, draw: random.Random) -> str:
    """A part that belongs to no article, told by its element, its classes or its words."""
    _, names, sayings, bodies = draw.choice([p for p in PARTS if p[0] in (place, "both")])
    names = names.split()
    body, told = draw.choice(bodies), draw.random()
    # Where neither element nor class tells, the words do.
    if told > 0.75:
        body = draw.choice([b for b in bodies if "{c}" in b] or bodies)
    saying = draw.choice(sayings)
    body = filled(body.replace("{c}", saying + draw.choice(("", "", " {w}", "."))), draw)
    elements = ELEMENTS.get(names[0], ("div",))
    tag = draw.choice(elements) if told < 0.25 else "div"
    classes = draw.sample(names, draw.randint(1, 2)) if 0.15 < told < 0.75 else []
    attribute = draw.choice(("class", "class", "class", "id", "role"))
    named = f" {attribute}='{'-'.join([*classes, *draw.sample(NEUTRAL, draw.randint(0, 1))])}'"
    return wrapped(f"<{tag}{named}>{body}</{tag}>", draw)


def labelled_pages(count: int, seed: int = 11) -> list[str]:
    """``count`` pages in which the text of each block of the article starts with ``MARK``."""
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        start, end = draw.choice(WRAPPERS)
        heading = draw.choice(("<h1>{w} {w} {w}</h1>", "<h1>{s}</h1>", "<header><h1>{s}</h1></header>", ""))
        inside = [heading, *(draw.choice(INSIDE) for _ in range(draw.randint(1, 9)))]
        if "<article" in start:
            inside += [f"<p>{draw.choice(draw.choice(PARTS)[2])}.</p>" for _ in range(draw.choice((0, 0, 1, 2)))]
        inside = [filled(i, draw) for i in inside]
        for tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "figcaption", "td", "pre"):
            inside = [i.replace(f"<{tag}>", f"<{tag}>{MARK}") for i in inside]
        # Some parts stand in the middle of the article, or at its end.
        for _ in range(draw.choice((0, 0, 1, 2))):
            inside.insert(draw.randint(1, len(inside)), part("both", draw))
        if draw.random() < 0.15:
            inside.append(part("after", draw))
        before = "".join(part("before", draw) for _ in range(draw.randint(0, 4)))
        after = "".join(part("after", draw) for _ in range(draw.randint(0, 4)))
        body = wrapped(before + wrapped(start + "".join(inside) + end, draw) + after, draw)
        pages.append(f"<html><head><title>{word(draw)}</title></head><body>{body}</body></html>")
    return pages
