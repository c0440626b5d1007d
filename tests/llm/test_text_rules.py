"""Fertility, URL, page and secret rules against plain versions. Pages, URLs and
secrets here are made up for the tests."""

import base64
import bz2
import gzip
import lzma
import os
import random
from urllib.parse import quote

from churnlens.llm import fertility, page_text, secret_scan, url_filter


def test_repeated_words_match_a_plain_count():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert fertility.repeated_words(words) == len(twice)


def test_fertility_rejects_what_leaves_the_bands(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    rng = random.Random(3)
    words = "the quiet river runs past an old stone mill where people once ground their corn each autumn".split()
    rows = [(i, " ".join(rng.choices(words, k=200)), "en") for i in range(40)]
    rows += [(50, "#$%&*" * 300, "en"), (51, None, None), (52, "", "xx"), (53, " \n ", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in fertility.fertility_rules(docs, ranks).collect()}
    assert len(found) == 44 and all(found[i].in_band for i in range(40))
    assert not found[50].in_band and not found[51].in_band and found[51].n_words == 0


def test_url_rules_and_terms(spark):
    urls = ["https://A.Example.org/es/1", "http://example.org/en/12?x", "http://b.com/de/", "http://b.com", None,
            "no scheme casino", "http://sussex.net/sextant", "http://cheap-pills.net/", "http://x.net/%63asino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    found = sorted((r.page_id, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect())
    assert found == [(0, "example.org/es/", "block"), (1, "org/", "allow"), (2, "com/de/", "block"), (3, None, "allow"),
                     (4, None, "allow"), (5, None, "block"), (6, None, "allow"), (7, None, "block"), (8, None, "block")]


def test_article_is_taken_without_its_surroundings(spark):
    html = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><li>Menu</nav><div class='ad'>Buy"
            "</div><article><h1>A &amp;  B</h1><p><b>One<br>two<p>Three</p><div id='comments'>Nice</div></article>"
            "<footer>(c)</footer>")
    pages = spark.createDataFrame([(1, "http://a/x", html), (2, None, None), (3, "http://a/x", html)],
                                  "page_id int, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found == {1: "A & B\nOne two\nThree", 2: "", 3: "A & B\nOne two\nThree"}


def test_lines_shared_with_the_nearest_page_are_deleted(spark):
    def page(text):
        return f"<div>Site name</div><div>{text}</div><div>All rights</div>"

    rows = [(1, "http://a/news/1", page("first")), (2, "http://a/news/2", page("second")), (3, "http://b/z", page("third"))]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    texts = [r[2] for r in rows]
    lines = [page_text.page_lines(t)[0] for t in texts]
    assert page_text.without(lines[0], page_text.common_lines(lines[0], lines[1])[0]) == ["first"]
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found[3] == "Site name\nthird\nAll rights"


def test_articles_are_compared_too_and_keep_shared_lines(spark):
    rows = [(i, f"http://h{i % 2}.org/a/{i // 2}", f"<article><p>By our staff</p><p>text {i}</p><p>part {i % 2}</p></article>")
            for i in range(20)] + [(20, "http://alone.org/a", "<article>By our staff</article>")]
    for parts in (1, 7, 40):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found = {r.page_id: (r.text, r.n_shared_lines) for r in page_text.extract_text(
            spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert found == {i: (f"By our staff\ntext {i}\npart {i % 2}", 2) for i in range(20)} | {20: ("By our staff", 0)}
    spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_longest_common_lines():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        left, right = page_text.common_lines(a, b)
        assert len(left) == table[-1][-1] and [a[i] for i in sorted(left)] == [b[j] for j in sorted(right)]


def test_secrets_in_nested_layers():
    secret = "token: zzzzyyyy9999"
    hidden = [quote(secret, safe=""), quote(quote(secret, safe=""), safe=""), base64.b64encode(secret.encode()).decode(),
              base64.b64encode(gzip.compress(quote(secret, safe="").encode())).decode(), "\\u0074oken=abcdefgh99"]
    for code in hidden:
        text = f"é before {code} after"
        plain, found = secret_scan.find_spans(text)
        assert [text[a:b] for _, a, b in found] == [code] and not plain, code
        assert secret_scan.mask(text) == "é before [secret] after"


def test_secrets_in_wrapped_base64():
    rng = random.Random(11)
    words = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))
    secret = "password=zzzzyyyy9999"
    for data in (b"x" * 40 + secret.encode() + b" and more" * 9, gzip.compress(f"{words} {secret}".encode(), mtime=0)):
        code = base64.b64encode(data).decode()
        for width, end in ((64, "\n"), (76, "\r\n"), (70, "\n  ")):
            block = end.join(code[i:i + width] for i in range(0, len(code), width))
            for before, after in (("", ""), ("see: ", " after"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END CERTIFICATE-----")):
                assert secret_scan.mask(before + block + after) == before + "[secret]" + after


def test_neighbouring_base64_lines_keep_their_own_secrets():
    lines = [base64.b64encode(gzip.compress(t, mtime=0)).decode() for t in (b"nothing to see in here", b"token=abcdefgh12345678")]
    assert secret_scan.mask("\n".join(lines)).endswith("[secret]")
    assert secret_scan.mask("AnOrdinaryButLongIdentifier\nand\nmore words") == "AnOrdinaryButLongIdentifier\nand\nmore words"


def test_a_failed_match_still_uses_up_its_text(spark):
    assert secret_scan.scan("secret: token: abcdefgh1") == []
    assert secret_scan.scan("API_key = 'abcdefgh' AKIAABCDEFGHIJKL " + "0a" * 16) == [
        ("assign", 0, 19), ("access", 21, 37), ("hex", 38, 70)]
    docs = spark.createDataFrame([(1, None, 3), (2, "passwd=abcdefgh!", 16), (2, "passwd=abcdefgh!", 16)],
                                 "doc_id int, text string, n_chars bigint")
    assert sorted(map(str, secret_scan.mask_secrets(docs).collect())) == sorted(
        ["Row(doc_id=1, text=None, n_chars=3)"] + ["Row(doc_id=2, text='[secret]!', n_chars=9)"] * 2)


def test_secrets_deep_in_large_and_joined_compressed_data():
    """Made-up secrets after more than 64 MB of unpacked text, and in a second member."""
    secret = b" password=zzzzyyyy9999 end"
    for filler in (b"some plain words and more of them " * 2_100_000, b"x" * 70_000_000):
        run = base64.b64encode(gzip.compress(filler + secret, 9, mtime=0)).decode()
        assert secret_scan.mask(f"a {run} b") == "a [secret] b"
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        run = base64.b64encode(pack(b"first part ") + pack(b"second part" + secret)).decode()
        assert secret_scan.mask(f"a {run} b") == "a [secret] b"
        run = base64.b64encode(gzip.compress(pack(b"first part ") + pack(b"second part" + secret))).decode()
        assert secret_scan.mask(f"a {run} b") == "a [secret] b"


def test_names_of_wrappers_do_not_hide_articles():
    for name in ("site has-sidebar", "no-sidebar", "nav-open", "share-enabled", "sidebar", "notice"):
        html = f"<div class='{name}'><article>All <p class='notice-period'>of it</p></article></div><div class='{name}'></div>"
        assert page_text.page_lines(html) == (["All", "of it"], True)
    html = "<article>Text</article><div class='comments'><article>First!</article></div>"
    assert page_text.page_lines(html) == (["Text"], True)
    html = "<div class='cookie-bar'>Accept</div><div>Text</div>"
    assert page_text.page_lines(html) == (["Text"], False)


def test_long_lists_are_aligned_whole(monkeypatch):
    rng = random.Random(9)
    for bits in (0, 40, 1 << 26):
        monkeypatch.setattr(page_text, "TABLE_BITS", bits)
        for _ in range(60):
            left, right = ([rng.choice("abcd") for _ in range(rng.randrange(30))] for _ in range(2))
            pairs = page_text.aligned(left, right)
            best = [0] * (len(right) + 1)
            for a in left:
                best = [0] + [0] * len(right) if not right else [0, *_next_row(best, a, right)]
            assert len(pairs) == best[-1] and all(left[i] == right[j] for i, j in pairs)
            assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def _next_row(row, line, right):
    """The next row of the plain table of common subsequence lengths, without its first cell."""
    new = [0]
    for j, other in enumerate(right):
        new.append(row[j] + 1 if line == other else max(row[j + 1], new[-1]))
    return new[1:]


def test_partitions_do_not_change_differenced_texts(spark):
    rows = [(i, f"http://h{i % 3}.org/a/{i // 3}", f"<p>menu</p><p>text {i}</p><p>foot {i % 3}</p>") for i in range(30)]
    for parts in (1, 7, 40):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found = {r.page_id: r.text for r in page_text.extract_text(
            spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert found == {i: f"text {i}" for i in range(30)}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
