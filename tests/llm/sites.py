"""Hand-written page layouts for fictional sites, held out from model training.

Main content placeholders: `{T}` is the title, `{H}` a heading, `{P}` a paragraph and `{S}` a short
line. Boilerplate placeholders: `{n}` is a short line, `{c}` a longer one, `{a}` a link and `{m}`
a list of menu items.
"""

import random
import re

SECTION_TEMPLATE = '<section id="%s"><h2>{H}</h2><p>{P}</p><p>{P}</p></section>'
PAGE_TEMPLATE = (
    "<html><body><nav><ul>{m}</ul></nav>%s<footer>&copy; {n}</footer></body></html>"
)
ARTICLE_TEMPLATE = "<h1>{T}</h1><p>{P}</p><p>{P}</p>"

# Pages with a class or id that is misleading, or missing from the lists of common names.
ADVERSARIAL_LAYOUTS = {
    **{
        name: PAGE_TEMPLATE
        % f"<article>{ARTICLE_TEMPLATE}{SECTION_TEMPLATE % 'dosage'}{SECTION_TEMPLATE % name}</article>"
        for name in ("binary-search", "side-effects", "social-impact", "cookie-dough")
    },
    "only section": PAGE_TEMPLATE
    % f"<article>{ARTICLE_TEMPLATE}{SECTION_TEMPLATE % 'binary-search'}<p>{{P}}</p></article>",
    "heading": PAGE_TEMPLATE
    % f'<article>{ARTICLE_TEMPLATE}<h2 id="related-work">{{H}}</h2><p>{{P}}</p></article>',
    "category": PAGE_TEMPLATE
    % (
        f'<article class="post category-social">{ARTICLE_TEMPLATE}</article><div id="comments">'
        + '<div class="comment"><p>{c}</p></div>' * 5
        + "</div>"
    ),
    "with sidebar": PAGE_TEMPLATE
    % '<h1>{T}</h1><div class="content with-sidebar"><p>{P}<p>{P}<p>{P}</div>',
    "compound": PAGE_TEMPLATE
    % f'<article>{ARTICLE_TEMPLATE}<div class="adbox">{{n}}</div><p>{{P}}</p></article>',
    "german": PAGE_TEMPLATE
    % f'<article>{ARTICLE_TEMPLATE}<section class="kommentare"><h3>{{n}}</h3><p>{{c}}<p>{{c}}</section>',
}

VARIED_LAYOUTS = {
    "blog theme": """<div id="page" class="site"><header id="masthead"><p class="site-title">{a}</p>
        <nav><ul>{m}</ul></nav></header><div id="primary" class="content-area"><main>
        <article class="post-7 post hentry tag-ads tag-search"><header class="entry-header">
        <h1 class="entry-title">{T}</h1></header><div class="entry-content"><p>{P}<p>{P}<h2>{H}</h2>
        <p>{P}<div class="sharedaddy"><h3>{n}</h3><ul>{m}</ul></div></div></article>
        <div class="comments-area"><ol><li><article><footer>{a} 3 May</footer><p>{c}</p></article>
        <li><article><footer>{a} 4 May</footer><p>{c}</p></article></ol></div></main></div>
        <aside id="secondary"><section><h2>{n}</h2><ul>{m}</ul></section></aside></div>""",
    "manual": """<div class="related"><ul>{m}</ul></div><div class="document">
        <div class="bodywrapper">
        <div class="body" role="main"><section id="login-dialog"><h1>{T}</h1><p>{P}</p>
        <section id="popup-menu"><h2>{H}</h2><p>{P}</p><div class="highlight-python"><pre>{S}</pre>
        </div></section><section id="header-files"><h2>{H}</h2><p>{P}</p></section></section></div>
        </div><div class="docsidebar"><h3>{n}</h3><ul>{m}</ul></div></div>""",
    "wiki": """<div id="wk-head"><ul>{m}</ul></div><div id="content" class="wk-body">
        <h1 id="firstHeading">{T}</h1><div id="bodyContent"><div class="wk-parser-output"><p>{P}</p>
        <div id="toc" class="toc"><ul>{m}</ul></div><h2><span class="wk-headline" id="Social_life">
        {H}</span></h2><p>{P}</p><p>{P}</p></div><div id="catlinks">{a} {a} {a}</div></div></div>
        <div id="wk-panel"><ul>{m}</ul><ul>{m}</ul></div>""",
    "newspaper": """<div class="kopf"><ul>{m}</ul></div><div class="inhalt"><div class="beitrag">
        <h1>{T}</h1><p class="vorspann">{P}</p><p>{P}</p><div class="werbung">{n}</div><p>{P}</p>
        </div><div class="randspalte"><h3>{n}</h3><ul>{m}</ul></div></div>
        <div class="fusszeile">{a} | {a} | &copy; {n}</div>""",
    "journal": """<div id="bandeau">{a} {a} {a}</div><article><h1>{T}</h1><p>{P}<p>{P}
        <div class="publicite">{n} {a}</div><p>{P}</p><div class="commentaires"><div><b>{n}
        </b> 12/03
        <p>{c}</p></div><div><b>{n}</b> 13/03<p>{c}</p></div></div></article>""",
    "generated names": """<div class="css-1x9k"><div class="css-8qz">{a}{a}{a}{a}</div>
        <div class="css-77ab"><h1 class="css-k2">{T}</h1><div class="css-p0q"><p class="css-e1">{P}
        <p class="css-e1">{P}<p class="css-e1">{P}</div></div><div class="css-zz3">{a} {a}</div>""",
    "utility classes": """<header class="flex items-center">{a}<nav>{a}{a}</nav></header>
        <main class="mx-auto max-w-3xl"><h1 class="text-3xl font-bold">{T}</h1>
        <div class="mt-8 space-y-4"><p>{P}<p>{P}<ul class="list-disc"><li>{S}<li>{S}</ul></div>
        </main>
        <footer class="border-t">{n}</footer>""",
    "paper": PAGE_TEMPLATE
    % (
        "<article><h1>{T}</h1>"
        + "".join(
            SECTION_TEMPLATE % name
            for name in ("abstract", "methods", "discussion", "conclusion")
        )
        + "</article>"
    ),
    "recipe": PAGE_TEMPLATE
    % """<main><article class="recipe cookies"><h1>{T}</h1><p>{P}</p><h2>{H}</h2>
        <ul class="ingredients"><li>{S}<li>{S}<li>{S}</ul><ol class="steps"><li>{P}<li>{P}</ol>
        </article><div class="more-recipes"><div><h3>{a}</h3><p>{n}</div><div><h3>{a}</h3><p>{n}
        </div>
        </div></main>""",
    "old table": """<table><tr><td colspan=2>{a} | {a} | {a}<tr><td width=120><ul>{m}</ul>
        <td><h2>{T}</h2><p>{P}<p>{P}<p>{P}</table><center>&copy; {n}</center>""",
    "line feeds": '<div id="links">{a} {a} {a}</div><div id="txt"><h1>{T}</h1>{P}<br><br>{P}</div>',
    "paragraphs as divs": PAGE_TEMPLATE
    % "<article><h1>{T}</h1><div>{P}</div><div>{P}</div><div>{P}</div>",
    "chunks": PAGE_TEMPLATE
    % """<article><h1>{T}</h1><div class="chunk"><p>{P}<p>{P}</div><div class="dfp-slot">{n}</div>
        <div class="chunk"><p>{P}</div><div class="dfp-slot">{n}</div><div class="chunk"><p>{P}
        <p>{P}
        </div></article>""",
    "figures": PAGE_TEMPLATE
    % """<article><h1>{T}</h1><figure><img><figcaption>{S}</figcaption></figure><p>{P}
        <blockquote><p>{S}</p></blockquote><p>{P}<table><tr><th>{H}<th>{H}<tr><td>{S}<td>{S}</table>
        </article>""",
    "long thread": PAGE_TEMPLATE
    % (
        f'<div class="entry">{ARTICLE_TEMPLATE}</div><div class="thread"><h3>12 {{n}}</h3>'
        + '<div class="msg"><div>{a} 2 days</div><p>{c}</p>{a}</div>' * 12
        + "</div>"
    ),
    "consent wall": f"""<div class="cmp-layer"><p>{{c}}</p><button>{{n}}</button></div>
        {PAGE_TEMPLATE % f"<main>{ARTICLE_TEMPLATE}<p>{{P}}</p></main>"}""",
    "cards after": PAGE_TEMPLATE
    % (
        f"<main><article>{ARTICLE_TEMPLATE}</article><section>"
        + "<article><h3>{a}</h3><p>{n}</article>" * 4
    ),
    "hero": """<nav>{a}{a}{a}</nav><div class="hero"><h1>{T}</h1></div>
        <div class="container no-sidebar"><div class="row"><div class="col-8"><p>{P}<p>{P}<p>{P}
        </div>
        <div class="col-4"><h4>{n}</h4><ul>{m}</ul></div></div></div><footer>{n}</footer>""",
    "questions": PAGE_TEMPLATE
    % """<main><h1>{T}</h1><details id="how-to-login"><summary>{H}</summary><p>{P}</p></details>
        <details id="how-to-subscribe"><summary>{H}</summary><p>{P}</p></details></main>""",
    "glossary": PAGE_TEMPLATE
    % "<article><h1>{T}</h1><p>{P}<dl><dt>{H}<dd>{P}<dt>{H}<dd>{P}</dl></article>",
    "policy": PAGE_TEMPLATE
    % (
        '<div class="page cookie-policy"><h1>{T}</h1>'
        + "<h2>{H}</h2><p>{P}</p>" * 4
        + "</div>"
    ),
    "app shell": f"""<div id="root"><div class="layout nav-open has-banner"><div class="drawer">
        <ul>{{m}}</ul></div><div class="view">{ARTICLE_TEMPLATE}<p>{{P}}</p></div></div></div>""",
    "signup inside": PAGE_TEMPLATE
    % f"""<article>{ARTICLE_TEMPLATE}<div class="mailing"><h4>{{n}}</h4><form><label>{{n}}</label><input>
        <button>{{n}}</button></form></div><p>{{P}}</p><div class="chips">{{a}} {{a}} {{a}}
        </div>""",
    "admonition": PAGE_TEMPLATE
    % f"""<article class="md-typeset">{ARTICLE_TEMPLATE}<div class="admonition note"><p>{{H}}</p><p>{{P}}</p>
        </div><p>{{P}} <span class="search-term">{{H}}</span> {{S}}</p></article>""",
}

_PLACEHOLDER_LENGTH_RANGES = {
    "T": (4, 9),
    "H": (1, 4),
    "P": (25, 80),
    "S": (4, 12),
    "n": (2, 7),
    "c": (8, 40),
}


def filled(layout: str, seed: int = 0) -> tuple[str, list[str]]:
    """Render a layout and return its HTML and main content words.

    The main content words are the only generated words without the letter z.
    """
    rng, main_words = random.Random(seed), []

    def render_placeholder(kind: str) -> str:
        if kind == "m":
            return "".join(f"<li>{render_placeholder('a')}</li>" for _ in range(5))
        if kind == "a":
            return f'<a href="/">{"z" * rng.randint(4, 12)}</a>'
        letter = "m" if kind.isupper() else "z"
        words = [
            letter * rng.randint(2, 9)
            for _ in range(rng.randint(*_PLACEHOLDER_LENGTH_RANGES[kind]))
        ]
        words[-1] += "." * (kind in "Pc")
        main_words.extend(words * kind.isupper())
        return " ".join(words)

    return (
        re.sub(r"\{(\w)\}", lambda match: render_placeholder(match[1]), layout),
        main_words,
    )
