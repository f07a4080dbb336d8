"""Main text extraction: block splitting, the network's gradients, and accuracy on made-up layouts."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stemline.llm import main_text as module
from stemline.llm.block_labeller import gradients, new_params
from stemline.llm.main_text import blocks_of, extract_main_text, fit_main_text, items_of


def test_blocks_of_broken_markup():
    html = ("<!DOCTYPE html><title>T &amp; t</title><script>var a = '</p><p>x';</script><!-- <p>no</p> -->"
            "<p><b>one<br>two<p class='x y'>three&nbsp; <i>fo</i>ur</p></div><ul><li>a<li><a href='/>'>b</a></ul>5 < 6 &lt;")
    blocks = blocks_of(html)
    assert [b.text for b in blocks] == ["T & t", "one two", "three four", "a", "b", "5 < 6 <"]
    assert blocks[2].path == ("<p>", "x", "y") and blocks[4].linked == 1
    assert blocks_of(None) == blocks_of("") == blocks_of("<p> </p>") == []


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    pages = [blocks_of("<p>one two</p><nav>a b</nav><p>three</p>"), blocks_of("<div>x</div>")]
    items, labels = items_of(pages), np.array([1, 0, 1, 0])
    p = new_params(rng, (1024, 512), (3, 2), 2, 4)
    _, grads = gradients(p, items, labels)
    for name, g in grads.items():
        for at in list(zip(*np.nonzero(g)))[:40]:
            p[name][at] += 1e-5
            up = gradients(p, items, labels)[0]
            p[name][at] -= 2e-5
            down = gradients(p, items, labels)[0]
            p[name][at] += 1e-5
            assert g[at] == pytest.approx((up - down) / 2e-5, abs=1e-6), name


def page(rng, k):
    def words(n):
        return " ".join(rng.choice(["ba", "ke", "soti", "melu", "ra", "do"]) for _ in range(n))

    paragraphs = [words(rng.randrange(1, 60)) for _ in range(rng.randrange(1, 8))]
    before = rng.choice(['<div class="ad">{}</div>', '<aside>{}</aside>', '<form><p>{}</p></form>', '<header><p>{}</p></header>'])
    after = rng.choice(['<footer>{}</footer>', '<section class="comments"><p>{}</p></section>', '<div id="cookie">{}</div>'])
    body = "".join(f"<p>{p}" for p in paragraphs)
    menu = "".join(f'<li><a href="/">{words(1)}</a>' for _ in range(5))
    return (k, f"<html><body><nav><ul>{menu}</ul></nav>{before.format(words(9))}<article>{body}</article>{after.format(words(12))}",
            "\n".join(paragraphs))


def test_trains_on_whole_pages(spark, monkeypatch):
    monkeypatch.setattr(module, "train", lambda params, batches, epochs: batches)
    html = "<article>" + "<p>text" * 1500 + "</article><footer>" + "<p>end" * 50 + "</footer>"
    batches = fit_main_text(spark.createDataFrame([(html + str(k),) for k in range(8)], "html string"))
    sizes = [items.sizes for items, _ in batches]
    assert sum(map(len, sizes)) == 24 and min(map(min, sizes)) >= 1550
    assert max(len(s) * max(s) for s in sizes) <= module.PADDED


def test_held_out_pages_and_odd_rows(spark):
    rng = random.Random(11)
    pages = spark.createDataFrame([page(rng, k) for k in range(240)], "page_id long, html string, expected string")
    model = fit_main_text(pages.where("page_id < 120"), max_pages=100)
    texts = pages.where("page_id >= 120").select("expected", extract_main_text(F.col("html"), model).alias("text"))
    assert texts.where("text = expected").count() >= 118
    odd = spark.createDataFrame([(None,), ("",), ("<p>",), ("<nav>x",)], "html string")
    assert [r[0] for r in odd.select(extract_main_text(F.col("html"), model)).collect()] == ["", "", "", ""]
    assert fit_main_text(pages.limit(0)) and pages.limit(0).select(extract_main_text(F.col("html"), model)).count() == 0


@pytest.mark.parametrize("piece", ["a<b ", "<!a ", "<p '", '<p "', "<script "])
def test_long_pages_of_unclosed_tags_are_linear(piece):
    start = time.process_time()
    assert len(blocks_of("<p>start</p>" + piece * 250_000)) == 2
    assert time.process_time() - start < 5


def test_text_behind_the_last_tag():
    assert [b.text for b in blocks_of("<p>one</p>two < three <!-- four")] == ["one", "two < three"]
    assert [b.text for b in blocks_of("<p>one</p><script>x = '<b>' + 1")] == ["one"]
    assert [b.text for b in blocks_of("<p>one</p><!-- <b>two</b> three")] == ["one"]
