"""Operations on single texts, against plain regular expressions and public tokenizers.

All addresses, numbers and keys in these tests are made up.
"""

import os
import random
import re
import time
import zlib

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from creditlake.llm import main_text, personal_data, secret_scan, token_counts
from creditlake.llm.spans import in_code_points



def odd_documents(spark):
    """Null, empty, repeated and long texts, with extra columns named like results."""
    rows = [(1, None), (2, ""), (3, "Ärger: token = abcdefgh12 ok"), (3, "Ärger: token = abcdefgh12 ok"), (None, "x"), (5, "a b " * 30000)]
    return spark.createDataFrame([(i, t, "s", 1, 0.5) for i, t in rows], "doc_id int, text string, spans string, label int, score double")


def test_secrets_match_plain_patterns():
    automaton, draw = secret_scan.keyword_automaton(), random.Random(1)
    parts = ["password", "TOKEN", "api_key", "apikey", "=", ": ", "'", "abcd1234", "AKIA", "ABCDEFGH12345678", "0f" * 16, "é", " ", "x"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = in_code_points(text.encode(), secret_scan.find_secrets(text.encode(), automaton))
        assert sorted(tuple(s.values()) for s in found) == sorted(expected)


def test_token_checksum_is_verified():
    body = b"A" * 30
    value, digits = zlib.crc32(body), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secret_scan.BASE62[digit : digit + 1] + digits
    automaton = secret_scan.keyword_automaton()
    assert [s.kind for s in secret_scan.find_secrets(b"ghp_" + body + digits, automaton)] == ["checked"]
    assert secret_scan.find_secrets(b"ghp_" + body + b"zzzzzz", automaton) == []


def test_personal_data_rules_match_plain_patterns():
    draw = random.Random(3)
    for _ in range(8000):
        text = "".join(draw.choice("0123456789012 .-+()@ab..@ ") for _ in range(draw.randrange(60)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and personal_data.luhn(digits):
                expected.append(("card", *m.span()))
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [tuple(s) for s in personal_data.rule_spans(text.encode())] == expected


def test_model_adds_numbers_in_other_forms_and_keeps_the_rest(spark):
    rows = [(k, f"call +1 (482) 555-{1000 + k} or write a{k}@example.com from 10.0.0.{k % 250}") for k in range(200)]
    rows += [(-1, "call (482) 555-6762 now"), (-2, "on 2024-01-05"), (-3, None), (-4, "")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[-1].spans] == [("phone", 5, 19)]
    assert [found[k].spans for k in (-2, -3, -4)] == [[], [], []]
    assert all(set(map(tuple, r.base)) <= set(map(tuple, r.spans)) for r in found.values())


def test_model_finds_data_written_with_blanks_around_signs(spark):
    rows = [(k, f"please ring +1 (482) 555-{1000 + k} at noon") for k in range(150)]
    rows += [(k, f"you may write to ann.lee{k}@example.com about it") for k in range(150, 300)]
    rows += [(k, "the bill was paid with 4111 1111 1111 1111 last " + "abcdefghij"[k % 10] * (k % 17)) for k in range(300, 450)]
    odd = ["482 - 555 - 6762", "jane.doe @ example.com", "4111 - 1111 - 1111 - 1111"]
    rows += [(-k, f"so it is {text} as they said") for k, text in enumerate(odd, 1)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for k, (kind, text) in enumerate(zip(("phone", "email", "card"), odd), 1):
        assert [tuple(s) for s in found[-k].spans] == [(kind, 9, 9 + len(text))]


def test_model_learns_from_every_kind_despite_copies_and_plain_numbers(spark):
    rows = [(k, "a copied page of 2019") for k in range(3000)] + [(k, f"plain number {k} here") for k in range(3000)]
    rows += [(k, f"paid with 4111 1111 1111 1111 by {'abc'[k]}") for k in range(3)]
    scanned = personal_data.scan_rules(spark.createDataFrame(rows, "doc_id int, text string"))
    windows = personal_data.training_windows(scanned)
    assert len({w[:2] for w in windows}) == len(windows) == personal_data.WINDOWS_PER_KIND + 3
    assert sum(spans == [("card", 10, 29)] for _, _, spans in windows) == 3


def test_token_counts_equal_the_tokenizer():
    vocabulary = token_counts.unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    draw, counter = random.Random(2), token_counts.PieceCounter(vocabulary)
    texts = ["".join(draw.choice("ab th e  \n\té漢𝄞▁<0x41>zqé ") for _ in range(draw.randrange(40))) for _ in range(1500)]
    texts += ["", " ", "▁", "<unk>", "a" * 3000]
    assert [counter.text(t) for t in texts] == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("markup, text", [
    ("", ""),
    ("<p>a &amp;\n b<br>c</p>", "a & b c"),
    ("<nav>menu</nav><article><h1>T</h1><p>one<p>two<div class='ad'>buy</div></article><footer>f</footer>", "T\n\none\n\ntwo"),
    ("<main><p>text of it</p><section id=comments><p>me too</p></section></main><script>'</p>'</script>", "text of it"),
    ("<p>unclosed <b>tag", "unclosed tag"),
])
def test_main_text_of_one_page(markup, text):
    assert main_text.extract(markup, None) == text


@pytest.mark.parametrize("element", ["article", "main"])
def test_main_text_keeps_heading_and_lead_outside_the_body_container(spark, element):
    body = "body text " * 40
    markup = (
        f"<body><div class=page><{element}><header class=entry-header><h1>Heading</h1></header><div class=lead><p>Lead</p></div>"
        f"<div class=content><p>{body}</p></div><div class=ad>buy</div></{element}></div></body>"
    )
    expected = f"Heading\n\nLead\n\n{body.strip()}"
    assert main_text.extract(markup, None) == expected
    pages = spark.createDataFrame([(k, "http://a.example/x", markup) for k in range(3)], "page_id int, url string, html string")
    assert [r.text for r in main_text.extract_main_text(pages).collect()] == [expected] * 3


LONG = "long text " * 30


@pytest.mark.parametrize("markup, text", [
    (f"<div class=content-sidebar-wrap><main><p>{LONG}</p></main><div class=sidebar>side</div></div>", LONG),
    (f"<div class=has-sidebar><article><p>{LONG}</p></article></div><article class=teaser>more</article>", LONG),
    (f"<form id=page><nav>menu</nav><div><p>{LONG}</p></div><footer>f</footer></form>", LONG),
    (f"<article><h1>T</h1><form><p>{LONG}</p></form></article>", "T" + LONG),
    (f"<div class='post comments-open'><p>{LONG}</p></div>", LONG),
    (f"<article><p>short</p></article><div id=comments><article class=comment-body>{LONG}</article></div>", "short"),
    (f"<div class=post><p>short</p></div><div id=comments><p>{LONG}</p></div>", "short"),
    (f"<div class=cookie-notice>{LONG}</div><article><p>short</p></article><footer>{LONG}</footer>", "short"),
])
def test_wrappers_of_the_article_are_not_aside(markup, text):
    assert "".join(main_text.extract(f"<body>{markup}</body>", None).split()) == "".join(text.split())


@pytest.mark.parametrize(
    "tag, kept",
    [
        ("<div>", 16_000),  # the innermost container with four fifths of the text
        ("<div></section>", 16_000),
        ("<div class=ad>", 8_000),  # the same, once the inner half has gone as an advert
        ("<div class=comments><article>", 10_000),  # the outer half, as comments aren't longer than their article
    ],
)
def test_unclosed_tags_take_time_in_proportion(tag, kept):
    began = time.monotonic()
    assert main_text.extract(f"{tag}some words " * 20_000, None).count("some words") == kept
    assert time.monotonic() - began < 20


def test_pages_of_a_host_agree(spark):
    usual = "<body><div class='post-{0}'><p>" + "long text " * 20 + "</p></div><div class=x><p>{1}</p></div></body>"
    rows = [(k, "http://a.example/x", usual.format(k, "short")) for k in range(5)]
    rows += [(9, "http://a.example/y", usual.format(9, "side text that is longer " * 40)), (10, None, None), (11, "no host", "<p>t</p>")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[9] == found[0] == ("long text " * 20).strip()
    assert found[10] == "" and found[11] == "t"


def test_odd_rows(spark):
    documents = odd_documents(spark)
    for operation in (secret_scan.scan_secrets, personal_data.find_personal_data):
        found = operation(documents).collect()
        assert len(found) == 6
        assert operation(documents.limit(0)).count() == 0
    spans = [r.spans for r in secret_scan.scan_secrets(documents).collect() if r.doc_id == 3]
    assert [[tuple(s) for s in row] for row in spans] == [[("assign", 7, 25)]] * 2
