"""All pages, notices and reader comments in these tests are synthetic."""

import html
import random
import re

import pytest

from postloom.llm import queries
from postloom.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_records, rows

TITLE = "A short title"
PARAGRAPHS = [
    generate_text(1, 70),
    "Yes.",
    generate_text(2, 15),
    generate_text(3, 120),
    "The end.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
BODY_HALVES = BODY.replace("Yes.</p>", "Yes.</p>|").split("|")
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(6))
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(9, 60)
COMMENT_DIVS = "".join(
    f"<div><span>Reader</span><p>{generate_text(seed, 50)}</p></div>"
    for seed in range(10, 16)
)
COMMENT_LIST_ITEMS = "".join(
    f"<li><b>Reader</b><p>{generate_text(seed, 40)}</p></li>" for seed in range(20, 24)
)
TEASERS = "".join(
    f"<article><h3><a href=x>More</a></h3><p>{generate_text(seed, 20)}</p></article>"
    for seed in range(30, 34)
)
BOILERPLATE_ATTRIBUTES = {
    "labelled advert": 'aria-label="Advertisement"',
    "advert slot": 'data-ad-slot="12"',
    "hidden from readers": 'aria-hidden="true"',
    "microdata comment": 'itemprop="comment"',
    "name in one word": 'class="cookienotice"',
    "name with a shape": 'class="adbox"',
}

LAYOUTS = {
    **{
        name: f"<article><h1>{TITLE}</h1>{BODY_HALVES[0]}<div {attrs}><p>{BOILERPLATE_TEXT}</p></div>{BODY_HALVES[1]}</article>"
        for name, attrs in BOILERPLATE_ATTRIBUTES.items()
    },
    "comment list": f"<div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}<h3>Comments</h3><ol>{COMMENT_LIST_ITEMS}</ol></div>",
    "one comment": f"<div><h1>{TITLE}</h1>{BODY}<div class=k><h3>1 Kommentar</h3><p>{BOILERPLATE_TEXT}</p></div></div>",
    "split": f"""<div><div class=a><h1>{TITLE}</h1>{BODY_HALVES[0]}</div><div class=ad>{BOILERPLATE_TEXT}</div>
        <div class=a>{BODY_HALVES[1]}</div><div class=a><h3>About us</h3><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "lead": f"""<nav>{MENU}</nav><main><h1>{TITLE}</h1><div class=share>{MENU}</div>
        {BODY_HALVES[0].replace(" ", "<i></i> ")}<div>{BODY_HALVES[1]}</div></main><footer>{BOILERPLATE_TEXT}</footer>""",
    "teasers": f"<div><h1>{TITLE}</h1>{BODY}</div><div>{TEASERS}</div>",
    "wrapper": f"""<div class="content-sidebar-wrap"><main><article><h2>{TITLE}</h2>{BODY}</article></main>
        <aside>{BOILERPLATE_TEXT}</aside></div>""",
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>{TITLE}</h1><p>By Ann</p>
        </header>{BODY}<footer>Tags</footer></article><section>{COMMENT_DIVS}</section></main><aside>{BOILERPLATE_TEXT}</aside>""",
    "named": f"""<body class="has-sidebar"><div class="cookieBar">{BOILERPLATE_TEXT}</div><div class="page with-comments">
        <h1>{TITLE}</h1>{BODY_HALVES[0]}<div class="inline-ad">{BOILERPLATE_TEXT}</div>{BODY_HALVES[1]}
        <div id="comments">{COMMENT_DIVS}</div>""",
    "unnamed": f"""<div>{MENU}</div><div><p>{generate_text(8, 20)}</p></div><div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>Said</h3>{COMMENT_DIVS}</div></div><div><p>{BOILERPLATE_TEXT}</p>{MENU}</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h2>{TITLE}</h2>{"<br><br>".join(PARAGRAPHS)}<td>{generate_text(8, 12)}
        <tr><td colspan=3>{generate_text(7, 10)}</table>""",
    "divs": f"<div>{MENU}</div><div><h1>{TITLE}</h1>{BODY.replace('p>', 'div>')}</div><div>{generate_text(8, 10)}</div>",
    "sections": f"<div>{MENU}</div><div><h1>{TITLE}</h1><section>{'</section><section>'.join(BODY_HALVES)}</section></div>",
    "in a form": f"<form><div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}{MENU}<button>Send</button></div></form>",
    "flat": f"<div>{generate_text(7, 9)}</div><div>{MENU}</div><h1>{TITLE}</h1>{BODY}<div>{COMMENT_DIVS}</div><div>{generate_text(8, 9)}",
    "boxed": f"""<article class="comments-open"><div class="a"><h1>{TITLE}</h1></div><div class="b">{BODY}</div>
        <div class="c">Liked it?</div><div class="d">{COMMENT_DIVS}</div></article><div>{COMMENT_DIVS * 3}</div>""",
    "title apart": f"""<div class="post-header"><h1>{TITLE}</h1></div><div class="x">{BODY}</div><div>{BOILERPLATE_TEXT}""",
    "unclosed": f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>{BODY.replace('</p>', '<b>')}</article><p>{BOILERPLATE_TEXT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> caf&eacute; &#38;amp;\n\t&lt;b&gt; in<b>li</b>ne <a href=x>link</a> </p>",
            "café &amp; <b> inline link",
        ),
        (
            '<script>a = "</p>"</script><style>p {}</style><!-- c --><p hidden>x</p><p>shown',
            "shown",
        ),
        (
            f"<nav>{MENU}</nav><article></article><footer>{BOILERPLATE_TEXT}</footer>",
            "",
        ),
        (
            f"<div>{BOILERPLATE_TEXT}</div><article><h1>Hi</h1><p>Tiny text.</p></article>",
            "Hi\nTiny text.",
        ),
        ("plain text", "plain text"),
        ("<![odd]>a &#" + "9" * 5000 + ";", "a \N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=[
        "references",
        "unshown",
        "no article",
        "tiny article",
        "no markup",
        "unparsable",
        "deep",
    ],
)
def test_extracts_text_from_edge_case_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("heading", ["Comments", "Related work", "Social media"])
def test_keeps_article_headings_that_resemble_boilerplate(heading):
    page = f'<article><h1>{TITLE}</h1>{BODY_HALVES[0]}<h2 id="{heading.replace(" ", "-")}">{heading}</h2>{BODY_HALVES[1]}'
    assert main_text(page).split("\n") == [
        TITLE,
        *PARAGRAPHS[:2],
        heading,
        *PARAGRAPHS[2:],
    ]


def test_fuzzed_markup_does_not_raise():
    rng = random.Random(1)
    fragments = re.findall(r"<[^>]*>|[^<]{1,20}", "".join(LAYOUTS.values()))
    for _ in range(500):
        assert isinstance(
            main_text("".join(rng.choices(fragments, k=rng.randint(1, 80)))), str
        )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(5000)]
    input_rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (None, "u", "<p>a"),
        (3, "u", "<p>".join(paragraphs)),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, input_rows), "text")
    ).select("page_id", "text", "row")
    expected = [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, "\n".join(paragraphs))]
    assert_same_rows(extracted_df, [(*row, "theirs") for row in expected])
    assert rows(extract_main_text(pages(spark, []))) == []


def test_main_texts_job_extracts_each_article(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)
