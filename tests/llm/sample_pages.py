"""Synthetic pages modelled on common publishing systems. The main text of each page is ``ARTICLE_BLOCKS``."""

ARTICLE_BLOCKS = [
    "Harbour bridge reopens after repairs",
    "The old harbour bridge reopened on Monday morning, eight months after engineers found cracks in two of its piers.",
    "Traders on the south bank said that takings had fallen by a third while it was shut. Some have closed for good.",
    "What comes next",
    "The council plans to inspect the other three crossings in spring, and will publish its findings by the summer.",
]
TITLE, FIRST, SECOND, HEADING, LAST = ARTICLE_BLOCKS
ARTICLE_TAIL_HTML = f"<p>{SECOND}</p><h2>{HEADING}</h2><p>{LAST}</p>"
NAV_LINKS = "".join(
    f'<li class="item"><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World", "Sport", "Arts")
)
READER_COMMENT = "I drove over it today and the surface is still uneven. Somebody should ask where all the money went."

PAGES = {
    "blog engine": f"""<body class="single has-sidebar"><div id="page" class="site">
        <a class="skip-link screen-reader-text" href="#content">Skip to content</a>
        <header id="masthead" class="site-header"><p class="site-title"><a href="/">Quay News</a></p>
        <nav id="site-navigation"><ul>{NAV_LINKS}</ul></nav></header><div id="primary" class="content-area">
        <main id="main" class="site-main"><article class="post-7 post type-post hentry category-news tag-ads">
        <header class="entry-header"><h1 class="entry-title">{TITLE}</h1></header><div class="entry-content">
        <p class="has-drop-cap">{FIRST}</p>{ARTICLE_TAIL_HTML}
        <div class="sharedaddy"><h3>Share this:</h3><ul>{NAV_LINKS}</ul></div></div>
        <footer class="entry-footer">Posted in <a href="/news">News</a></footer></article>
        <div id="comments" class="comments-area"><h2 class="comments-title">One thought</h2><p>{READER_COMMENT}</p></div>
        </main></div><aside id="secondary"><section class="widget"><p>{READER_COMMENT}</p></section></aside></div>""",
    "newspaper": f"""<div class="top-bar"><ul>{NAV_LINKS}</ul></div><div id="consentOverlay"><p>We and our partners store
        data on your device.</p><button>Accept all</button></div><div class="story"><h1 class="story__headline">{TITLE}
        </h1><div class="story__body"><p>{FIRST}</p><div class="story__ad"><span>Advertisement</span></div>{ARTICLE_TAIL_HTML}</div>
        <div class="story__related"><h3>Read more</h3><ul>{NAV_LINKS}</ul></div></div>
        <div class="globalFooter">All rights reserved.</div>""",
    "utility classes": f"""<div class="min-h-screen bg-white"><nav class="flex gap-4"><ul>{NAV_LINKS}</ul></nav>
        <main class="mx-auto max-w-2xl"><h1 class="text-3xl font-bold">{TITLE}</h1><div class="mt-6 space-y-4">
        <p class="text-lg">{FIRST.replace("Monday", '<time class="font-medium">Monday</time>')}</p>{ARTICLE_TAIL_HTML}</div></main>
        <footer class="py-8 text-sm">Made by hand.</footer></div>""",
    "roles": f"""<div role="banner"><h1>Quay News</h1></div><div role="navigation"><ul>{NAV_LINKS}</ul></div>
        <div role="main"><h1>{TITLE}</h1><p>{FIRST}</p>{ARTICLE_TAIL_HTML}</div><div role="complementary"><p>{READER_COMMENT}</p></div>
        <div role="dialog"><p>Sign up for our morning briefing.</p></div><div role="contentinfo">Quay Press</div>""",
    "custom elements": f"""<app-shell><site-nav><ul>{NAV_LINKS}</ul></site-nav><news-story><h1>{TITLE}</h1><p>{FIRST}</p>
        <ad-unit><p>Save a fifth on all garden chairs this week.</p></ad-unit>{ARTICLE_TAIL_HTML}</news-story>
        <comment-feed><p>{READER_COMMENT}</p></comment-feed></app-shell>""",
    "wiki": f"""<div id="mw-panel" class="portal-menu"><ul>{NAV_LINKS}</ul></div><div id="content" class="mw-body">
        <h1 id="firstHeading"><span class="page-title-main">{TITLE}</span></h1><div class="parser-output">
        <p>{FIRST.replace("piers", '<a class="mw-redirect" href="/Pier">piers</a>')}</p><p>{SECOND}</p>
        <h2><span class="mw-headline" id="What_comes_next">{HEADING}</span></h2><p>{LAST}</p></div></div>
        <div id="footer"><ul><li>Text is available under a free licence.</li></ul></div>""",
    "layout named after its sidebar": f"""<nav><ul>{NAV_LINKS}</ul></nav><div class="layout sidebar-right">
        <div class="column"><h1>{TITLE}</h1><p>{FIRST}</p>{ARTICLE_TAIL_HTML}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>""",
    "opinion piece": f"""<nav><ul>{NAV_LINKS}</ul></nav><article class="commentary comments-open"><h1>{TITLE}</h1>
        <p>{FIRST} <span style="color:red; display: none">Tracking text</span></p>{ARTICLE_TAIL_HTML}
        <ins class="adsbynetwork">Sponsored links</ins>
        <section class="userComments"><p>{READER_COMMENT}</p></section></article>""",
}
