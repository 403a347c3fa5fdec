"""Vector and page operators against brute force on small, odd tables made up for the test."""

import numpy as np
import pytest

from clinscore.llm import html_text, vector_codes, vectors, whitening

VECTORS = "vec_id long, label int, whitened string, embedding array<float>"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 16)) @ rng.normal(size=(16, 16)) * 0.2 + 5
    rows = [(7 * k, [None, 1, 2][k % 3], "x", v.tolist()) for k, v in enumerate(mixed)]
    rows += [(5000 + k, 1, "x", rows[4][3]) for k in range(40)]
    odd = [None, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return spark.createDataFrame(rows + [(9000 + k, None, None, v) for k, v in enumerate(odd)], VECTORS).repartition(5)


def usable(table):
    rows = [r for r in table.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    return sorted(rows, key=lambda r: r.vec_id)


def test_whitening_equals_an_eigendecomposition(table):
    rows = usable(table)
    points = np.floor(np.array([r.embedding for r in rows]) * whitening.GRID).astype(int)
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    model = whitening.fit(table, components=5)
    assert model.n == n and model.sums.tolist() == sums.tolist()
    assert np.allclose(model.eigenvalues, values, rtol=1e-10) and model.identity_error < 1e-10
    found = {r.vec_id: r for r in whitening.whiten(table, model, keep=["vec_id"]).collect()}
    assert sorted(found) == [r.vec_id for r in rows]
    want = (points - sums / n) @ axes / np.sqrt(values)
    got = np.array([found[r.vec_id].whitened for r in rows])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert [found[r.vec_id].deviation for r in rows] == ((n * points - sums) ** 2).sum(1).tolist()


def test_whitening_of_dependent_few_and_no_vectors(spark):
    line = [[float(k), 2.0 * k, 0.0] for k in range(4)]
    one_way = whitening.fit(spark.createDataFrame([(v,) for v in line], "embedding array<float>"))
    assert len(one_way.eigenvalues) == 1 and one_way.identity_error < 1e-12
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<float>")
    model = whitening.fit(same)
    assert model.n == 1 and len(model.eigenvalues) == 0
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 3
    assert whitening.fit(same.where("false")) is None


def test_vectors_that_do_not_fit_are_refused(spark):
    for rows in ([([1.0, 2.0],), ([1.0],)], [([1e30, 2.0],)]):
        bad = spark.createDataFrame(rows, "embedding array<float>").coalesce(1)
        with pytest.raises(Exception, match="differ in length|not supported"):
            vectors.on_grid(bad, "embedding", 64).collect()


def brute_codes(rows, parts, entries, rounds):
    points = np.floor(np.array([r.embedding for r in rows]) * vector_codes.GRID).astype(int).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        code = np.stack([((points[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(parts)], axis=1)
        for p, e in np.ndindex(parts, books.shape[1]) if step < rounds else ():
            if (code[:, p] == e).any():
                books[p, e] = points[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    error = ((points - books[np.arange(parts), code]) ** 2).sum((1, 2))
    return {r.vec_id: (bytes(c.tolist()), e) for r, c, e in zip(rows, code, error.tolist(), strict=True)}, books


@pytest.mark.parametrize(("entries", "rounds"), [(16, 6), (3, 2), (40, 4)])
def test_vector_codes_equal_plain_rounds(table, entries, rounds):
    want, books = brute_codes(usable(table), 4, entries, rounds)
    found, found_books = vector_codes.compress(table, keep=["label", "whitened"], parts=4, entries=entries, rounds=rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == want
    assert (found_books == books).all()


def test_vector_codes_with_ties_and_few_vectors(spark):
    rows = [(k, None, None, [float(k % 3), 0.0]) for k in range(9)]
    table = spark.createDataFrame(rows, VECTORS)
    want, _ = brute_codes(table.collect(), 2, 16, 3)
    found, _ = vector_codes.compress(table, parts=2, rounds=3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == want
    assert vector_codes.compress(table.where("false"), parts=2, rounds=1)[0].count() == 0


# Web pages below are made up for the test.
MARKED = """<!DOCTYPE html><head><title>t</title><script>var x = "</p><article>";</script></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Fish &amp; chips {0}</h1></header><p><b>Intro {0}<br>more<br><p>Same line</p><div class='ad box'>Buy</div>
<!-- <p>no</p> --><p>a  b\n c<span class=share-buttons>Tweet</span>&#33;<form><input value=">">Mail</form></article>
<div id="reader-comments"><article>First!</article></div><footer>&copy; me"""
PLAIN = "<html><body><div>Welcome to our site</div><div><p>Story {0}</p><p>goes on {0}</div><div>Imprint</div></body></html>"


def test_main_text_with_and_without_marks(spark):
    rows = [(k, f"https://a.example/{k}", MARKED.format(k), "x") for k in range(4)]
    rows += [(10 + k, f"https://B.example/{k}", PLAIN.format(k), "x") for k in range(5)]
    rows += [(20 + k, f"https://copies.example/{k}", PLAIN.format(0), "x") for k in range(5)]
    rows += [(30, None, PLAIN.format(7), "x"), (31, "no url", None, None), (32, "https://a.example", "", "x"), (33, "https://c.example", "just text", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    found = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    for k in range(4):
        assert found[k] == f"Fish & chips {k}\nIntro {k} more\nSame line\na b c!"
    for k in range(5):
        assert found[10 + k] == f"Story {k}\ngoes on {k}"
        assert found[20 + k] == "Welcome to our site\nStory 0\ngoes on 0\nImprint"
    assert found[30] == "Welcome to our site\nStory 7\ngoes on 7\nImprint"
    assert (found[31], found[32], found[33]) == ("", "", "just text")
    assert html_text.main_text(pages.where("false")).count() == 0


def test_very_long_and_broken_pages():
    from clinscore.llm.html_blocks import read_page

    deep = "<div>" * 20_000 + "x" + "<a title='" * 2_000
    assert read_page(deep)[1][0].text.startswith("x")
    _, blocks = read_page("<article>" + "<p>word " * 100_000)
    assert len(blocks) == 100_000
