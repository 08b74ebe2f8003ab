import html
import random
import re
import time
from functools import reduce

import pyarrow as pa
import pytest

from lapwise.llm import jobs, main_text, wrappers
from lapwise.llm.page_tokens import Tokenizer
from tests.llm import plain_wrappers
from tests.llm.corpus import assert_columns_preserved, make_prose, with_clashing_columns
from tests.support.compare import to_records, values

# Synthetic site layouts. Only the first uses semantic markup to identify its sections.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><div class="cookie-notice">{aside}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{aside}</div></article>
        <section id="comments">{comments}</section></main><aside><p>{aside}</aside>
        <form><label>Mail</label><button>Send</button></form><footer>{aside}</footer>""",
    "classes": """<div class=a1>{links}</div><div class=b>We use cookies to count our visitors.</div>
        <div class=c><div class=d><h1>{title}</h1><div class=e>{body}
        <div class=f>Tell a friend about us</div></div></div>
        <div class=g>{comments}</div></div><div class=h>{aside}</div>""",
    "nameless": """<div><ul>{links}</ul></div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div>Copyright and imprint</div>""",
    "grid": """<div class=row><div class=a>{aside}</div></div>
        <div class=row><div class=b><h2>{title}</h2><div class=c>{body}</div></div><div class=d>{links}</div></div>
        <div class=row><div class=e>{comments}</div></div><div class=row><div class=f>{aside}</div></div>""",
    "table": """<form><table><tr><td>Welcome to our site<tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<td>{aside}
        </table></form>""",
}


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    rng = random.Random(seed)
    blocks = [
        (
            "h2" if index and rng.random() < 0.2 else "p",
            make_prose(rng.randint(20, 60), rng.random()),
        )
        for index in range(rng.randint(2, 9))
    ]
    blocks = [("p", "Short.")] if seed == 0 else blocks
    parts = {
        "title": make_prose(5, seed),
        "body": "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        "links": "".join(
            f"<li><a href='/{n}'>{make_prose(2, rng.random())}</a>"
            for n in range(rng.randint(3, 7))
        ),
        "comments": "".join(
            f"<div><h4>reader {n}</h4><p>{make_prose(30, rng.random())}</div>"
            for n in range(rng.randint(0, 15))
        ),
        "aside": make_prose(20, rng.random()),
    }
    return LAYOUTS[layout].format(**parts), "\n".join(
        [parts["title"], *(text for _, text in blocks)]
    )


def make_pages_df(spark, rows: list[tuple]):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def expression(*pages: str) -> wrappers.Term:
    return reduce(
        wrappers.generalise,
        (wrappers.build_page_expression(Tokenizer().tokens(page))[0] for page in pages),
    )


def extract_site_texts(*pages: str) -> list[str]:
    """Infer a wrapper from one host's pages, round-trip it through serialization, and extract each page's text."""
    wrapper = wrappers.load(
        wrappers.serialize_wrapper(
            wrappers.induce_template(map(expression, pages), main_text.MIN_SHARE)
        )
    )
    return [main_text.extract_page_text(page, wrapper, Tokenizer()) for page in pages]


def make_class_name(number: int) -> str:
    """Return a unique class name made of letters, since digits in class names are ignored."""
    return "".join(chr(ord("a") + int(digit)) for digit in f"9{number}")


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<ul><li>a</ul>", "<ul><li>a<li>b</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><pre>d</pre><p>e"],
            "<h1>#text</h1> (<pre>#text</pre>)? <p>#text</p>",
        ),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl>" + "<dt>c<dd>d" * 3],
            "<dl>(<dt>#text</dt> <dd>#text</dd>)+</dl>",
        ),
        (["<h1>a</h1><p>b<p>c", "<h1>a</h1>"], "<h1>#text</h1> (<p>#text</p>)*"),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(pages, expected):
    assert str(expression(*pages)) == str(expression(*pages[::-1])) == expected
    assert (
        main_text.format_wrapper(wrappers.serialize_wrapper(expression(*pages)))
        == expected
    )


def test_wrapper_matches_all_training_pages():
    rng = random.Random(1)
    blocks = [f"<{tag}>x</{tag}>" for tag in ("p", "h2", "pre")]
    for _ in range(300):
        pages = ["".join(rng.choices(blocks, k=rng.randint(0, 9))) for _ in range(3)]
        pattern = str(expression(*pages)).replace(" ", "").replace("#text", "x")
        assert all(re.fullmatch(pattern, page) for page in pages), (pattern, pages)


def test_wrappers_extract_held_out_pages_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("lapwise.operators.relational.BROADCAST_BYTES", -1)
    cases = [
        (n, f"https://{layout}.example/{n}", *make_site_page(layout, n))
        for layout in LAYOUTS
        for n in range(60)
    ]
    pages_df = make_pages_df(spark, [case[:3] for case in cases])
    wrappers_df = main_text.infer_wrappers(pages_df.filter("page_id >= 30"))
    assert values(wrappers_df) == values(
        main_text.infer_wrappers(pages_df.filter("page_id >= 30").repartition(3))
    )
    text_by_url = dict(
        values(main_text.extract_main_text(pages_df, wrappers_df), "url", "text")
    )
    assert [url for _, url, _, text in cases if text_by_url[url] != text] == []


def test_handles_edge_case_pages(spark):
    long_text = make_prose(100_000, 1)
    cases = [
        ("http://a.example", None, ""),
        ("http://a.example", "", ""),
        ("http://a.example", "<nav>Home</nav><footer>Imprint</footer>", ""),
        (None, "just\n text &amp; <i>more</i>", "just text & more"),
        (
            "no address",
            "<P>a&nbsp; b<BR>c<script>'<p>no'</script><!-- <p>no --><p title='>'>1 < 2",
            "a b\nc\n1 < 2",
        ),
        (
            None,
            "<div id=header><h1>Site</h1></div><div class='content has-sidebar'><h2>a</h2><p>b</div>",
            "a\nb",
        ),
        (
            None,
            "<div class=post-header><h1>a</h1></div><div class=x><p>bb<ul><li>c</ul><table><td>d",
            "a\nbb\nc\nd",
        ),
        (
            None,
            "<div class=with-ads><article><p>a</article><div class=ad>a longer advert</div></div>",
            "a",
        ),
        (None, "<div class=a><p>one</div><div class=b><p>two</div>", "one\ntwo"),
        (
            "http://deep.example",
            "<div>" * 5000 + "<nav>Home</nav><article>a</article><footer>b</footer>",
            "a",
        ),
        ("http://b.example", f"<article><p hidden>no<p>{long_text}", long_text),
        *[
            (
                "http://copies.example",
                "<div class=x><h1>Same</h1><p>The same text.</div>",
                "Same\nThe same text.",
            )
        ]
        * 3,
    ]
    pages_df = with_clashing_columns(
        make_pages_df(spark, [(None, *case[:2]) for case in cases]), "text", "n_chars"
    )
    actual = to_records(main_text.extract_main_text(pages_df))
    assert sorted(
        repr((row["url"], row["text"], row["n_chars"])) for row in actual
    ) == sorted(repr((url, text, len(text))) for url, _, text in cases)
    assert_columns_preserved(actual)
    assert main_text.extract_main_text(pages_df.limit(0)).collect() == []


def test_expressions_match_brute_force_alignment():
    rng = random.Random(2)

    def make_random_markup(depth: int) -> str:
        tags = rng.choices(
            ["p", "h2", "pre", "div", "div class=x"][: 5 if depth else 3],
            k=rng.randint(1, 7),
        )
        parts = [
            f"<{tag}>{make_random_markup(depth - 1) if 'div' in tag else 'text'}</{tag.split()[0]}>"
            for tag in tags
        ]
        return "".join(parts + parts[rng.randrange(len(parts)) :] * rng.randrange(3))

    for _ in range(150):
        pages = [make_random_markup(2) for _ in range(3)]
        assert str(expression(*pages)) == plain_wrappers.infer(pages)


def test_handles_long_repeats_gaps_and_class_names():
    divs = [f"<div class={'long' * 20}{make_class_name(n)}>x</div>" for n in range(40)]
    repeat_unit = "".join(divs)
    assert str(expression(repeat_unit * 3)) == f"({expression(repeat_unit)})+"
    aligned = expression(
        "<h1>a</h1><pre>b</pre><p>c", f"<h1>a</h1>{repeat_unit}<p>c"
    ).body
    assert [term.label[0] for term in aligned if not term.optional] == [
        "h1",
        "p",
    ] and len(aligned) == 43


STORY = make_prose(40, "story")


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            f"<article class=category-social><h2>T</h2><p>{STORY}</article><div>Imprint</div>",
            ["T", STORY],
        ),
        (
            f"<div class='page has-sidebar'><h2>T</h2><p>{STORY}<div class=sidebar><p>no</div></div>",
            ["T", STORY],
        ),
        (f"<div class=sidebar-layout><h2>T</h2><p>{STORY}</div>", ["T", STORY]),
        (
            f"<form><div><a href=/>Home</a></div><div><h2>T</h2><p>{STORY}</div></form>",
            ["T", STORY],
        ),
        (
            f"""<article><p>{STORY}<h2 id=social-impact>A</h2><p>a<section id=related-work><h2>B</h2><p>b</section>
            <div class=related-posts><p>no</div><div class=ad-leaderboard>no</div><div><a href=/>no</a></div>""",
            [STORY, "A", "a", "B", "b"],
        ),
        (
            f"<article><p>{STORY}<ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></article>",
            [STORY, "A", "B"],
        ),
        (
            f"<ul><li><a href=/>no</a></ul><p>{STORY}<ol><li><a href=/a>A</a></ol><p>end",
            [STORY, "A", "end"],
        ),
        (
            f"<main><div class=lead>L</div><div class=body><p>{STORY}</div></main><div>Imprint</div>",
            ["L", STORY],
        ),
        (
            f"""<div class=x><h1>T</h1><div class=lead>L</div><div class=body><p>{STORY}</div>
            <section id=more><h2>M</h2><p>m</section>
            <div class=y>{"<div><h4>reader</h4><p>no</div>" * 2}</div></div>""",
            ["T", "L", STORY, "M", "m"],
        ),
        (f"<div class=cookie-notice><p>{STORY}</div>", []),
    ],
)
def test_class_names_are_only_hints_and_articles_can_span_containers(page, lines):
    assert (
        extract_site_texts(page)
        == [main_text.extract_page_text(page, None, Tokenizer())]
        == ["\n".join(lines)]
    )


def render_records(template: str, count: int = 3) -> str:
    return "".join(template.format(index) for index in range(count))


@pytest.mark.parametrize(
    ("beside", "lines"),
    [
        (
            f"<div class=steps>{render_records('<div class=step><h3>S{0}</h3><p>s{0}</div>', 2)}</div>",
            "S0 s0 S1 s1",
        ),
        (
            f"<div class=more>{render_records('<div class=card><h3><a href=/>no {0}</a></h3><p>no</div>')}</div>",
            "",
        ),
        (
            f"<section><h2>3 Comments</h2>{render_records('<article><h4>reader {0}</h4><p>no</article>')}</section>",
            "",
        ),
        (
            f"<div class=discussion>{render_records('<div class=c><b>reader {0}</b><p>no</div>')}</div>",
            "",
        ),
        (
            "<section><h2>Comments</h2><p>a<p>b</section><div id=discussion><p>c</div>",
            "Comments a b c",
        ),
    ],
)
def test_keeps_article_steps_and_removes_teaser_and_comment_lists(beside, lines):
    page = f"<main><h1>T</h1><div class=intro><p>{STORY}</div>{beside}</main>"
    assert extract_site_texts(page) == ["\n".join(["T", STORY, *lines.split()])]


def test_keeps_lead_paragraph_under_headline_outside_article_element():
    page = f"<div class=hero><h1>T</h1><p class=standfirst>L</div><div>no</div><div><article><p>{STORY}</article></div>"
    assert extract_site_texts(page) == [f"T\nL\n{STORY}"]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("a <span hidden>no <span>no</span> no</span>b", "a b"),
        ("a <i style='display: none'>never closed<p>b", "a\nb"),
        (
            "a</p><ins class=adsbygoogle><div>no</div></ins><amp-ad>no</amp-ad><p>b",
            "a\nb",
        ),
        ("a <video>no</video><img hidden><input type=hidden><x-ad/></span>b", "a b"),
        ("<code>a <span class=comment># b</span></code>", "a # b"),
    ],
)
def test_removes_hidden_spans_ads_and_fallbacks_but_keeps_surrounding_text(
    markup, text
):
    assert extract_site_texts(f"<html hidden><article><p>{markup}</article>") == [text]


@pytest.mark.parametrize(
    "titles", [("Soup", "Soup"), ("Soup", "Stew")], ids=["revisions", "recipes"]
)
def test_keeps_quotes_code_and_table_headers_shared_across_pages(titles):
    shared = "<blockquote>quote</blockquote><div class=code><pre>code</pre></div><table><tr><th>What<th>How much"
    pages = [
        f"<div><h1>{title}</h1><p>{make_prose(30, n)}{shared}<tr><td>salt<td>{n}"
        for n, title in enumerate(titles)
    ]
    expected = [
        f"{title}\n{make_prose(30, n)}\nquote\ncode\nWhat\nHow much\nsalt\n{n}"
        for n, title in enumerate(titles)
    ]
    assert extract_site_texts(*pages) == expected


@pytest.mark.parametrize("layout", ["semantic", "classes"])
def test_extraction_is_unaffected_by_very_deep_or_wide_markup(layout):
    pages, texts = zip(*(make_site_page(layout, seed) for seed in range(1, 5)))
    menu = "".join(
        f"<div class={make_class_name(n)}><a href=/{n}>{n}</a></div>"
        for n in range(5000)
    )
    assert extract_site_texts(*("<div>" * 5000 + page for page in pages)) == list(texts)
    assert extract_site_texts(
        *(f"<div class=m>{menu}</div>{page}" for page in pages)
    ) == list(texts)


def test_infers_template_used_by_few_pages_of_a_host():
    pages, texts = zip(
        *(
            make_site_page("nameless" if seed % 150 else "classes", seed)
            for seed in range(1, 460)
        )
    )
    assert extract_site_texts(*pages) == list(texts)


def test_deep_and_irregular_pages_take_linear_time_and_bounded_space():
    start_time = time.process_time()
    assert extract_site_texts("<div>x" * 20_000) == ["\n".join("x" * 20_000)]
    unrelated_pages = [
        "".join(
            f"<div class={make_class_name(n)}>x</div>"
            for n in range(start, start + 5000)
        )
        for start in (0, 5000)
    ]
    assert len(expression(*unrelated_pages).body) == 10_000
    assert time.process_time() - start_time < 10

    pages = [
        expression(f"<h1>{n}</h1><div class={make_class_name(n)}>x</div>")
        for n in range(3000)
    ]
    max_terms = len(pages[0].walk()) / main_text.MIN_SHARE
    template = wrappers.induce_template(pages, main_text.MIN_SHARE)
    assert len(template.walk()) <= max_terms and [
        str(term) for term in template.body if not term.optional
    ] == ["<h1>#text</h1>"]


def test_job_extracts_article_text(spark, medium_dir):
    expected = []
    for page_id, url, page in values(spark.read.parquet(f"{medium_dir}/pages.parquet")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert values(jobs.page_texts(spark, medium_dir)) == expected
