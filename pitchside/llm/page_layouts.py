"""Annotated page layouts to train the page model with.

The layouts are written for this purpose in the styles that blogs, news sites,
shops, forums and manuals use.  The words are
placeholders: only structure and names count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SENTENCE = "Placeholder words fill this line so that it is as long as a sentence of an article."
LONG = f"{SENTENCE} {SENTENCE} {SENTENCE}"
PARAGRAPHS = "".join(f"<p>{n} {SENTENCE} {SENTENCE}</p>" for n in ("First", "Second", "Third"))
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>About</a></li><li><a href='/c'>Contact</a></li></ul>"
STORY = f"<h1>A heading for the story</h1>{PARAGRAPHS}<h2>A part</h2><ul><li>One item of a list.</li><li>Another item.</li></ul><blockquote>Quoted. {SENTENCE}</blockquote>"
COMMENT = f"<div class='comment'><p>{SENTENCE}</p><p>{LONG}</p></div>"

#: Markup around the main text; {0} is the element that holds it.
LAYOUTS = (
    "<header class='site-header'><div class='logo'>Site name</div>" + f"<nav>{MENU}</nav></header>"
    + "<main>{0}</main><aside class='sidebar'><h3>Popular</h3>" + MENU
    + f"<p>{LONG}</p></aside><footer class='site-footer'><p>Copyright by the site. All rights reserved.</p></footer>",
    f"<div id='top-menu' class='menu navigation'>{MENU}</div><div class='cookie-notice banner'><p>We use cookies to improve this site. {SENTENCE}</p><button>Accept</button></div>"
    + "<div class='wrapper'>{0}<div id='comments' class='comments'><h3>Comments</h3>" + COMMENT * 3
    + f"<form class='comment-form'><label>Your name</label><input><button>Send</button></form></div></div><div id='footer' class='footer'>{MENU}</div>",
    f"<div class='breadcrumbs'><a href='/'>Home</a> / <a href='/x'>Section</a></div>"
    + "<section class='page'>{0}</section>" + f"<section class='related recommended'><h3>Related</h3>{MENU}</section>"
    + f"<div class='newsletter subscribe'><p>Subscribe to our newsletter. {SENTENCE}</p><form><input><button>Subscribe</button></form></div>"
    + f"<div class='ad advert ads sponsored'><p>{LONG}</p></div><footer><p>{LONG}</p></footer>",
    f"<div class='header'><div>Site name and claim</div>{MENU}</div><div class='share social'><a href='#'>Share</a> <a href='#'>Tweet</a></div>"
    + "{0}" + f"<div class='promo promotion advertisement'><p>{SENTENCE}</p></div><div class='author-bio bio'><p>{SENTENCE}</p></div>"
    + f"<section class='comments replies responses'><article class='comment reply'><p>{SENTENCE}</p></article><article class='comment reply'><p>{LONG}</p></article></section>",
    f"<div class='alert notice warning message'><p>{SENTENCE}</p></div><div id='sidebar' class='side widget'><div class='widget'><h4>Archive</h4>{MENU}</div><p>{SENTENCE}</p></div>"
    + "{0}" + f"<div class='popup modal overlay consent gdpr privacy'><p>{SENTENCE}</p></div><div class='disclaimer legal copyright'><p>{LONG}</p></div><div class='pagination pager'><a href='/2'>Next</a></div>",
)
#: Elements that hold the main text.
HOLDERS = ("article", "article class='post entry'", "div class='content main-content'",
           "div class='article-body story text'", "div id='content' role='main'",
           "div class='post-content entry-content body'")


def annotated_pages() -> list[tuple[str, str]]:
    """(html, main text) of every layout with every holder."""
    main = [" ".join(re.sub("<[^>]+>", " ", x).split())
            for x in re.split(r"</?(?:h1|h2|p|ul|li|blockquote)>", STORY)]
    text = "\n".join(x for x in main if x)
    return [(f"<html><head><title>Title</title></head><body>{layout.format(holder)}</body></html>", text)
            for layout in LAYOUTS
            for holder in (f"<{h}>{STORY}</{h.split()[0]}>" for h in HOLDERS)]


def annotated_frame(spark: SparkSession) -> DataFrame:
    """The annotated pages as a DataFrame of html and main."""
    return spark.createDataFrame(annotated_pages(), "html string, main string")
