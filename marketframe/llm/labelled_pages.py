"""Labelled web pages to train the text extractor on.

Pages are put together by rule from the parts below, which follow common site layouts. Their words
are random syllables, so that a model learns from markup and the shape of texts, not from words.
In a part, S is a sentence, W a few words and A a link; C marks a block as main text.
"""

from __future__ import annotations

import random
import re

SYLLABLES = "ba de fi go ku la me ni ro su ta ve wi xo zu an er il on ur".split()

#: Containers of an article; the last two have no telling names.
CONTAINERS = (
    "<article>{}</article>", "<main>{}</main>", '<main><article class="post">{}</article></main>',
    '<div class="content">{}</div>', '<div id="main-content"><div class="entry">{}</div></div>',
    '<div class="article-body">{}</div>', '<div role="main">{}</div>', "<div>{}</div>", "{}",
)
TEXT_PARTS = (
    "<p>CS S S</p>", "<p>CS S S S</p>", "<p>CS</p>", "<p>CS <b>W</b> S <a>W</a> S</p>", "<h2>CW</h2>",
    "<p>CS<br>S S</p>", "<ul><li>CS</li><li>CW</li><li>CW</li></ul>", "<blockquote>CS S</blockquote>",
    "<ol><li>CS</li><li>CS</li></ol>", "<p>CW</p>", "<p><b>CS S</b><p>CS S",
    "<table><tr><th>CW</th><th>CW</th></tr><tr><td>CW</td><td>CW</td></tr></table>",
    "<pre>CW W</pre>", "<figure><figcaption>CS</figcaption></figure>",
)
BEFORE = (
    "<nav><ul><li>A</li><li>A</li><li>A</li></ul></nav>", "<header><h1>W</h1><p>W</p></header>",
    '<div class="menu"><ul><li>A</li><li>A</li><li>A</li></ul></div>', "<nav>A A A A</nav>",
    '<div id="header"><div class="logo">W</div><p>S</p></div>', '<div class="navbar">A A A</div>',
    '<ul class="breadcrumbs"><li>A</li><li>A</li></ul>', '<div class="cookie-notice"><p>S S</p>A</div>',
    '<header><nav><ul><li>A</li><li>A</li></ul></nav></header>', '<div class="banner">S</div>',
    '<div role="navigation">A A A</div>', '<div class="notice">S</div>', '<div role="alert">S S</div>',
    '<form class="search"><label>W</label><input><button>W</button></form>',
)
ANYWHERE = (
    '<div class="ad">S</div>', '<div class="advert"><p>S S</p></div>', '<div class="ads">A W</div>',
    '<aside><h3>W</h3><ul><li>A</li><li>A</li></ul></aside>', "<aside><p>S S</p></aside>",
    '<div class="sidebar"><h3>W</h3><p>S</p>A</div>', '<div class="advertisement">S S</div>',
    '<div class="sponsored"><p>S</p></div>', '<div class="promo">S A</div>',
    '<form><p>S</p><label>W</label><select><option>W</option></select><button>W</button></form>',
    '<div class="newsletter"><p>S</p><form><input><button>W</button></form></div>',
    '<div class="share">A A A</div>', '<div class="related"><h3>W</h3><ul><li>A</li><li>A</li></ul></div>',
    '<div class="popup"><p>S S</p></div>', '<div class="widget"><h3>W</h3><p>S</p></div>',
    '<div class="widget">S S</div>',
)
AFTER = (
    "<footer><p>W</p></footer>", '<div id="footer"><p>W A A</p></div>', "<footer>A A W S</footer>",
    '<section class="comments"><h3>W</h3><div class="comment"><p>S S S</p></div><p>S S</p></section>',
    '<div id="comments"><p>S S S S</p><p>S</p></div>', '<ul class="comment-list"><li><p>S S</p></li></ul>',
    '<div class="copyright">W</div>', '<div class="pagination">A A A</div>',
    '<section id="disqus_thread" class="replies"><p>S S</p><p>S S S</p></section>',
    '<div class="discussion"><h3>W</h3><p>S S S</p><p>S</p></div>', '<div class="responses"><p>S S</p></div>',
)
#: Headings of an article. Where its container is telling, some stand in a header of its own.
TITLE = "<h1>CW</h1>"
TITLES = (TITLE, TITLE, "<header><h1>CW</h1></header>", '<header class="entry-header"><h2>CW</h2></header>')


def labelled_page(source: random.Random) -> tuple[str, str]:
    """A page, and its main text with blocks joined by a space."""
    container = source.choice(CONTAINERS)
    telling = container.startswith(("<article", "<main"))
    article = [source.choice(TITLES) if telling else TITLE] * (source.random() < 0.8)
    article += source.choices(TEXT_PARTS, k=source.choice((1, 3, 6, 12)))
    for part in source.sample(ANYWHERE, source.choice((0, 0, 1, 2))):
        article.insert(source.randrange(len(article) + 1), part)
    around = source.sample(BEFORE, source.randrange(5)), source.sample(AFTER, source.randrange(4))
    page = "".join([*around[0], *source.sample(ANYWHERE, source.choice((0, 1, 2))),
                    container.format("".join(article)),
                    *source.sample(ANYWHERE, source.choice((0, 0, 1))), *around[1]])
    main: list[str] = []
    kept = False

    def words(low: int, high: int) -> str:
        return " ".join("".join(source.choices(SYLLABLES, k=source.randint(1, 4)))
                        for _ in range(source.randint(low, high)))

    def fill(match: re.Match) -> str:
        nonlocal kept
        if match[0].startswith("<"):
            kept = kept and re.match(r"</?(?:a|b|br)\b", match[0]) is not None
            return match[0]
        if match[0] == "C":
            kept = True
            return ""
        text = words(1, 25).capitalize() + "." if match[0] == "S" else words(1, 5)
        if kept:
            main.append(text)
        return f'<a href="/{words(1, 1)}">{text}</a>' if match[0] == "A" else text

    html = re.sub(r"<[^>]*>|[CSWA]", fill, page)
    return f"<html><head><title>{words(1, 5)}</title></head><body>{html}</body></html>", " ".join(main)


def labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """``count`` pages with their main texts; another seed gives other pages."""
    source = random.Random(seed)
    return [labelled_page(source) for _ in range(count)]
