"""Vector links against brute force, and the pipeline on rows made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from postlake.llm import jobs, vector_links
from postlake.llm.components import connected_components
from postlake.llm.vector_links import link_vectors


@pytest.mark.parametrize("shard", [vector_links.SHARD, 60])
def test_vector_links_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_links, "SHARD", shard)  # the smaller one gives five shards per label
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * 0.12).tolist() for i in range(600)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(700, vectors[0], 0), (701, vectors[0], None), (702, None, 0), (703, [0.0] * 16, 0),
                                                             (704, [float("nan")] + [1.0] * 15, 0), (705, [None] + [1.0] * 15, 0), (706, [], 0)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([*vectors, vectors[0]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([*(i % 2 for i in range(600)), 0])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    got = np.array([found[i].n_links for i in [*range(600), 700]])
    assert got.sum() >= 0.99 * linked.sum() > 0 and (got <= linked.sum(axis=1)).all()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(701, 707))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}}


@pytest.mark.parametrize("name", ["bpe_round_trip", "token_file_round_trip", "near_copies", "domain_rates", "document_languages",
                                  "document_licences", "document_quality", "document_scores", "text_copies", "page_text", "vector_copies", "vector_clusters"])
def test_jobs_accept_an_empty_table(spark, scratch, name):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(scratch + "/pages.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(scratch + "/embeddings.parquet")
    assert getattr(jobs, name)(spark, scratch).count() == 0


def test_pipeline_keeps_clean_texts_once(spark, scratch):
    words = [f"{a}{b}" for a in ("ri", "to", "ma", "se", "lu") for b in ("ver", "wn", "rket", "a", "nch")]
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(words, 80)) for _ in range(30)]
    rows = [(i, t, "en", None, 1) for i, t in enumerate(texts)] + [(100, texts[0], "en", "copy", 1), (101, texts[1] + " end", None, "near", 1), (102, None, None, None, None),
                                                                   (103, "#### $$$$ " * 40, "en", "s", 1), (None, texts[2], "en", "s", 1), (5, texts[5], "en", None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == list(range(30))
    assert all(len(r.ids) == r.n_tokens > 0 for r in found)
