"""Page texts, whitened embeddings and collocations against plain versions, on rows made up for the tests."""

import random

import duckdb
import numpy as np
import pytest

from requestlens.llm import collocations, whitening
from requestlens.llm.collocations_sql import COLLOCATIONS_SQL
from requestlens.llm.eigenpairs import count_above, largest_eigenpairs, tridiagonal
from requestlens.llm.page_blocks import ARTICLE, FRAME, OTHER, page_blocks

PAGES = "page_id long, url string, html string, text string"


def test_blocks_of_broken_and_nested_markup():
    page = (
        "<HTML><head><title>T &amp; t</title><body class='has-sidebar'><nav><ul><li>Home<li>News</ul></nav>"
        "<script>var t='</p><article>no</article>';</script><!-- <p>hidden -->"
        '<ARTICLE title="a > b"><h1>A&nbsp;&lt;b&gt;</h1><p>one<b>two</b>\n three<br>four<p>five'
        "<div class='share-bar'>tell</div><article class=x>a reader says</article><aside>see</aside><p>six</article>"
        "<div id=comments>bad</div><p>loose</p></div></p><section>end &copy &unknown; <p"
    )
    assert page_blocks(page) == [
        (FRAME, "Home"), (FRAME, "News"), (ARTICLE, "A <b>"), (ARTICLE, "onetwo three four"), (ARTICLE, "five"), (FRAME, "tell"),
        (FRAME, "a reader says"), (FRAME, "see"), (ARTICLE, "six"), (FRAME, "bad"), (OTHER, "loose"), (OTHER, "end © &unknown;"),
    ]
    assert page_blocks("") == page_blocks("<script>x") == page_blocks("<!-- x") == [] and page_blocks("1 < 2") == [(OTHER, "1 < 2")]


@pytest.mark.parametrize("spectrum", [[5.0] * 10 + [3.0] * 30 + [1.0] * 10, 10.0 ** -np.arange(20), np.linspace(1, 2, 64), [7.0], [2.0, 0.0, 0.0], [0.0] * 3])
def test_eigenpairs_of_known_spectra(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0]
    matrix = turn * np.array(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, axes = largest_eigenpairs(matrix, 32)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:32], atol=1e-13 * max(spectrum))
    assert np.allclose(matrix @ axes, axes * values, atol=1e-13 * max(spectrum)) and np.allclose(axes.T @ axes, np.eye(len(values)))
    shifts = np.array([-1.0, 0.5, 1.4999, 4.0])
    assert (count_above(*tridiagonal(matrix), shifts) == [(np.array(spectrum) > s).sum() for s in shifts]).all()


def test_whitened_embeddings_by_plain_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((150, 40)) @ rng.standard_normal((40, 40)) / 4
    vectors[7] = vectors[6]
    odd = [None, [0.5, None], [float("nan")] * 40, [float("inf")] * 40]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(200 + i, v, 2) for i, v in enumerate(odd)] + [(300, [0.25], 1), (301, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")
    x = np.vstack([vectors.astype(np.float32).astype(float), np.zeros((2, 40))])
    x[150, 0] = 0.25
    x = np.floor(64 * x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :32]
    found = whitening.whiten_embeddings(df).toPandas().sort_values(["vec_id", "component"])
    assert found.vec_id.unique().tolist() == [*range(150), 300, 301] and len(found) == 152 * 32
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, 32)), np.abs(expected), atol=1e-8)
    assert np.allclose(found.explained[:32], (values / values.sum())[::-1][:32]) and found.identity_error.max() < 1e-10
    whole = x.astype(int) * 152 - x.astype(int).sum(axis=0)
    assert found.deviation[::32].tolist() == (whole**2).sum(axis=1).tolist()
    for none in (df.limit(0), df.where("vec_id between 200 and 203"), df.where("vec_id in (6, 7)")):
        assert whitening.whiten_embeddings(none).count() == 0


@pytest.mark.parametrize("filter_bits", [16, 20])
def test_collocations_match_sql(spark, scratch, filter_bits):
    rng = random.Random(4)
    words = ["New", "york", "city", "hall", "of", "the", "é", "\xa0x"]
    texts = [" ".join(rng.choices(words, [9, 5, 3, 2, 2, 9, 1, 1], k=rng.randint(0, 60))).replace("hall", rng.choice(["hall.", "hall\n", "hall"])) for _ in range(300)]
    texts += ["the old mill stands"] * 40 + [None, "", " \t ", "?!", "a\tb  c", "x" * 30_000, "new york " * 400]
    rows = [(i, t, rng.choice(["en", "en", "de", None]), 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long")
    docs.write.parquet(f"{scratch}/documents")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{scratch}/documents/*.parquet')")
    expected = db.execute(COLLOCATIONS_SQL).fetchall()
    found = collocations.mine_collocations(docs, filter_bits=filter_bits).collect()
    assert len(expected) > 50 and sorted(map(tuple, found)) == sorted(expected)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0
