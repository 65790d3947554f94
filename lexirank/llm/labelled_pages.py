"""Labelled page layouts from which the content model learns.

The pages are made up. data-main="0" marks an element as boilerplate with all
that is inside it, data-main="1" as content.
"""

from __future__ import annotations

_LONG = (
    "The committee met on Tuesday to discuss the new bridge, which will connect both parts of the town, and it asked "
    "for further studies of the river bed before any work begins next year."
)
_MID = "Work on the bridge starts next spring."
_LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">Sport</a></li></ul>'
_BARE_LINKS = '<a href="/a">Home</a> <a href="/b">World news</a> <a href="/c">Sport</a>'
_STORY = f"<h1>A new bridge for the town</h1><p>{_LONG}</p><p>{_MID}</p><h2>Costs</h2><p>{_LONG}</p><p>Short.</p>"
_RICH = (
    f"<h1>Travel notes</h1><p>{_LONG}</p><blockquote><p>{_MID}</p></blockquote><ul><li>{_MID}</li><li>Bread</li>"
    f"<li>{_LONG}</li></ul><ol><li>First step</li><li>{_MID}</li></ol><h3>Prices</h3><table><tbody><tr><th>Item</th><td>Two coins</td></tr>"
    f"</tbody></table><pre>x = 1</pre><figure><figcaption>{_MID}</figcaption></figure><dl><dt>Name</dt><dd>{_MID}</dd></dl>"
)


def _page(*parts: str) -> str:
    return "<html><body>" + "".join(parts) + "</body></html>"


def _off(tag: str, names: str = "", inside: str = _LINKS) -> str:
    return f'<{tag} class="{names}" data-main="0">{inside}</{tag}>'


_STEPS = f"<h2>Steps</h2><ul><li>{_LONG}</li><li>{_MID}</li><li>Bread</li></ul>"
_DIVS = f"<h1>Rivers</h1><div>{_LONG}</div><div><p>Short.</p><p>{_MID}</p></div>"


def _inside(story: str, *tags: str) -> str:
    """A story inside elements without any names, one in another."""
    return "".join(f"<{tag}>" for tag in tags) + story + "".join(f"</{tag}>" for tag in reversed(tags))


_TALK = f"<h3>Comments</h3><div class='comment'><p>Anna wrote:</p><p>{_LONG}</p></div><div class='comment reply'><p>{_MID}</p></div>"
_FORM = '<form data-main="0"><p>Your email address</p><label>Name</label><input name="q"><p>Subscribe to our letter</p></form>'

#: Pages that tell the article by its place and text alone, since no element around it has a name.
_PLAIN_PAGES = tuple(
    _page(_off("nav", "", _BARE_LINKS), _inside(story, *tags), _off("div", "comments", _TALK), _off("footer", "", f"<p>{_MID}</p>"))
    for tags in (("div",), ("div", "div"), ("div", "div", "div"), ("section",), ("div", "section"), ("table", "tbody", "tr", "td"))
    for story in (_STORY, _RICH, _STEPS, _DIVS)
) + tuple(_page(f"<div>{part}</div>") for part in (f"<p>{_LONG}</p>", f"<p>{_MID}</p>", f"<h1>Rivers</h1><p>{_MID}</p>", _LONG))

LABELLED_PAGES = _PLAIN_PAGES + (
    _page(_off("nav"), _off("div", "ad", _MID), f"<article>{_STORY}</article>", _off("footer", "", "All rights reserved")),
    _page(_off("header", "site header", f"<h1>The Daily</h1>{_LINKS}"), f"<main><article>{_RICH}</article></main>",
          _off("aside", "sidebar", f"<h3>Most read</h3>{_LINKS}<p>{_LONG}</p>"), _off("footer")),
    _page(_off("div", "menu navigation navbar"), f'<div class="content main"><div class="post body">{_STORY}</div></div>',
          _off("div", "sidebar widget related recommended", f"<h3>Related</h3>{_LINKS}<p>{_MID}</p>"),
          _off("div", "footer copyright", f"<p>{_MID}</p>")),
    _page(_off("div", "cookie consent notice banner", f"<p>{_LONG}</p>"), _off("nav", "breadcrumb breadcrumbs"),
          f'<article class="post entry">{_RICH}</article>', _off("section", "comments", _TALK), _off("footer", "", f"<p>{_LONG}</p>")),
    _page(_off("div", "topbar header masthead", f"<p>{_MID}</p>"), f'<div class="article text story">{_STORY}',
          _off("div", "ad ads advert advertisement sponsored promo", f"<p>{_LONG}</p>"), f"<p>{_LONG}</p></div>",
          _off("div", "comments discussion respond", _TALK), _FORM),
    _page(f"<main>{_STORY}", _off("aside", "promo", f"<p>{_LONG}</p>"), f"<section>{_RICH}</section></main>", _FORM,
          _off("div", "newsletter subscribe signup", f"<p>{_LONG}</p>")),
    _page(f"<article><header><h1>Rivers</h1><p>{_MID}</p></header><section><h2>North</h2><p>{_LONG}</p></section>",
          _off("div", "share social sharing tags", _LINKS), f"<div><p>{_LONG}</p></div></article>",
          _off("div", "comments", _TALK), _off("div", "popup modal overlay alert notice", f"<p>{_LONG}</p>")),
    _page(_off("nav", "menu"), f"<article>{_STORY}{_FORM}", _off("section", "comments", _TALK), "</article>",
          _off("aside", "", f"<p>{_MID}</p>"), _off("footer", "", f"{_LINKS}<p>{_LONG}</p>")),
    _page(f"<h1>Plain page</h1><p>{_LONG}</p><p>{_MID}</p><p>{_LONG}</p>"),
    _page(f"{_LONG}<div>{_MID}</div><div>{_LONG}</div><div><div>{_LONG}</div></div>"),
)
