import html as entities
import random
import time

from tidemark.llm.html_text import align, blocks, expression, extract_text, infer_wrappers, main_text, template_parts, wrapper_of

PAGE = """<html><head><title>T</title></head><body><header>Site</header>
<ul class="menu"><li><a href=x>Home</a><li><a href=y>News</a></ul><div class="cookie-notice">We use cookies</div>
<div id=content><h2>Hi &amp; bye</h2><p>One<br>two &nbsp; x<p>Three <b>bold</b> 3 < 4</p></div>
<form>Send</form><div class="comments"><p>First!</p></div><!-- <p>no</p> --><script>var a="</p>"</script><footer>f"""


def test_main_text():
    assert main_text(PAGE) == "Hi & bye\nOne two x\nThree bold 3 < 4"
    assert main_text("<nav>x</nav><main><header><h1>A</h1></header><aside>b</aside><p>c</main><p>d") == "A\nc"
    odd = {None: "", "": "", "plain &lt; text": "plain < text", "<!-- x": "", "<script>a": "", "</p></p>a<p>": "a", "3 < 4": "3 < 4"}
    assert {page: main_text(page) for page in odd} == odd


def page(title, texts, note="Subscribe today", menu=3, extra=""):
    links = "".join(f"<li><a href=/{i}>link {title} {i}</a></li>" for i in range(menu))
    return f"<body><ul>{links}</ul>{extra}<div><h1>{title}</h1>{''.join(f'<p>{t}</p>' for t in texts)}</div><span>{note}</span></body>"


def test_a_wrapper_has_slots_repetitions_and_options():
    pages = [page("A", ["x"]), page("B", ["y", "z"], menu=5, extra="<section>new</section>"), page("C", ["v"])]
    wrapper = []
    for p in pages:
        wrapper = align(wrapper, wrapper_of(blocks(p)))
    fixed = expression(wrapper)
    assert fixed.startswith("(/body/ul/li/a #text)+ (/body/section ")
    assert ")? (/body/div/h1 #text) (/body/div/p #text)+ (/body " in fixed
    # without any tag that names the article, the wrapper tells menus and fixed texts apart
    assert main_text(pages[1], template_parts(wrapper)) == "new\nB\ny\nz"


def test_pages_of_a_host_share_a_wrapper(spark):
    draw = random.Random(2)
    rows, expected = [], {}
    for i in range(60):
        texts = [f"text {draw.random()} & more" for _ in range(draw.randint(1, 6))]
        rows.append((i, f"https://Host{i % 2}.example.com/{i}?q=1", page(f"T{i}", [entities.escape(t) for t in texts], menu=draw.randint(2, 6)), "x"))
        expected[i] = "\n".join([f"T{i}", *texts])
    rows += [(60, None, None, "x"), (61, "nonsense", "", "x"), (None, None, "<p>" + "long " * 200_000, "x")]
    expected |= {60: "", 61: "", None: ("long " * 200_000).strip()}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(5)
    assert {row["page_id"]: row["text"] for row in extract_text(pages).collect()} == expected
    assert infer_wrappers(pages).count() == 3
    assert extract_text(pages.limit(0)).count() == 0


def test_what_only_copies_of_a_page_share_stays(spark):
    """Made-up pages: three copies of one article among few or many other pages of the host."""
    rows, expected = [], {}
    for name, others in (("few", 2), ("many", 12)):
        copied = "<section>quoted</section>"
        for i in range(others + 3):
            copy = i < 3
            title = "copied" if copy else f"T{i}"
            rows.append((len(rows), f"https://{name}.example.com/{i}", page(title, [f"text of {title}"], extra=copied if copy else "")))
            expected[len(rows) - 1] = "\n".join(["quoted"] * copy + [title, f"text of {title}"])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in extract_text(pages).collect()} == expected


def test_names_that_only_contain_a_telling_word():
    for element in ('<main class="has-sidebar">', '<div class="content with-sidebar">', '<article class="post social-history">', '<form id=f><article>'):
        assert main_text(f"<nav>menu</nav>{element}<p>text</p><p class='share-price'>12</p>") == "text\n12", element
    for name in ("sidebar", "left-sidebar", "site_footer", "x share-buttons", "cookie-notice", "comment-list"):
        assert main_text(f"<article><p>text</p><div class='{name}'>gone</div></article>") == "text", name
    assert main_text("<article>a<article class=comment>b</article></article><aside><article>teaser</article></aside>") == "a"


def test_open_tags_take_linear_time():
    for piece in ("<script ", "<a ", "<a '", '<p class="', "</script", "<!", "<script></script", "<"):
        begun = time.process_time()
        blocks(piece * (1_000_000 // len(piece)))
        assert time.process_time() - begun < 5, piece


def test_a_notice_inside_the_article_is_told_by_the_wrapper_alone(spark):
    """Made-up pages whose articles all end with the same words, in an element without any name."""
    def article(i):
        return f"<article><h1>T{i}</h1><p>text {i}</p><ul><li><a href=x>source {i}</a><li><a href=y>other {i}</a></ul><section>Read us daily</section></article>"

    pages = spark.createDataFrame([(i, "https://a.example.com", article(i)) for i in range(8)], "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in extract_text(pages).collect()} == {i: f"T{i}\ntext {i}\nsource {i}\nother {i}" for i in range(8)}
    assert main_text(article(1)).endswith("Read us daily")
