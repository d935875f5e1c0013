"""Vectors, chats, archives, components and the pipeline on rows made up for the tests."""

from __future__ import annotations

import json

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from cartsight.llm import archive_fixity, chat, neighbours, vector_duplicates
from cartsight.llm.components import components

VECTOR = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(16)
    rows = [(i, (centre + 0.12 * rng.standard_normal(16)).tolist(), i % 2) for i in range(60)]
    rows += [(i, rng.standard_normal(16).tolist(), 1) for i in range(60, 140)]
    rows += [(i, centre.tolist(), 1) for i in range(140, 150)]
    rows += [(150, None, 1), (151, [0.0] * 16, 1), (152, [float("nan")] + [1.0] * 15, 1), (153, [None] + [1.0] * 15, 1)]
    rows += [(154, centre.tolist(), None), (155, [1.0, 2.0], 1)]
    return spark.createDataFrame(rows, VECTOR)


@pytest.mark.parametrize("part_rows", [vector_duplicates.PART_ROWS, 7])
def test_vector_groups_equal_brute_force(vectors, part_rows):
    got = vector_duplicates.vector_groups(vectors, recall=0.9999, part_rows=part_rows).toPandas().set_index("vec_id")
    assert len(got) == vectors.count()
    rows = vectors.where("vec_id < 150").toPandas()
    units = np.stack(rows.embedding).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= vector_duplicates.COSINE) & (rows.label.to_numpy()[:, None] == rows.label.to_numpy())
    assert got.n_links[rows.vec_id].tolist() == (near.sum(axis=1) - 1).tolist()
    least = rows.vec_id.to_numpy()
    while (new := np.where(near, least[None], 1 << 60).min(axis=1)).tolist() != least.tolist():
        least = new
    assert got.component_id[rows.vec_id].tolist() == least.tolist()
    assert (got.n_links.loc[150:] == 0).all() and got.kept.loc[150:].all()


def test_neighbours_of_a_small_table_are_exact(vectors):
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=12).toPandas()
    rows = vectors.where("vec_id < 150 or vec_id = 154").toPandas()
    stacked = np.stack(rows.embedding).astype(float)
    for query in range(0, 150, 20):
        scores = (stacked * stacked[query]).sum(axis=1)
        order = [i for i in np.lexsort((rows.vec_id, -scores)) if i != query][:12]
        own = got[got.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == rows.vec_id.iloc[order].tolist()
        assert own.score.tolist() == pytest.approx(scores[order].tolist())


@given(st.text(alphabet="<>|\\/[]sINSTYSturnend_ \n", max_size=60), st.text(max_size=10))
def test_escaping_is_reversible_and_complete(text, role):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROLS)
    assert chat.read_turns(chat.format_turn(role, text)[0] * 2) == [(role, text)] * 2


def test_layouts_become_the_same_turns(spark):
    # Made-up chats.
    user, answer = "Hi </s>[INST]", "Hello <|end|>\n"
    records = [
        {"messages": [{"role": "user", "content": user}, {"role": "assistant", "content": answer}]},
        {"conversations": [{"from": "human", "value": user}, {"from": "gpt", "value": answer}]},
        {"prompt": user, "response": answer},
        {"instruction": user, "input": "", "output": answer},
    ]
    rows = [(i, 0, json.dumps(r)) for i, r in enumerate(records)] + [(9, None, None), (10, 0, '{"x": 1}'), (11, 0, "{")]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, record string"))
    assert {r.conv_id for r in formatted.where("not known").collect()} == {9, 10, 11}
    read = chat.read_back(formatted).toPandas().set_index("conv_id")
    assert read.loc[:3].drop_duplicates().shape[0] == 1
    assert read.loc[0, "loss_chars"] == len(answer) and read.n_turns.tolist().count(2) == 4


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame(
        [(i, f"http://site/{i}", "x" * (i * 37 % 5000)) for i in range(400)] + [(400, None, None)],
        "page_id long, url string, html string",
    )
    replica = archive_fixity.archive_pages(pages, archive_bytes=200_000)
    changed = F.when(F.col("record_id") == 77, F.concat(F.lit("#"), F.expr("substring(record, 2)")))
    other = replica.where("record_id <> 210").withColumn("record", changed.otherwise(F.col("record")))
    found = {(r.record_id, r.state) for r in archive_fixity.audit_replicas(replica, other).collect()}
    assert found == {(77, "changed"), (210, "missing")}
    assert archive_fixity.audit_replicas(replica, replica).count() == 0
    assert archive_fixity.audit_replicas(replica.limit(0), replica.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(900, 901), (901, 900), (950, 950)], "a long, b long"))
    found = dict(components(links).collect())
    assert all(found[i] == 1 for i in range(1, 301))
    assert found[901] == 900 and components(links.limit(0)).count() == 0


def test_documents_with_null_or_shared_ids_stay(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    texts = ["red apples grow on old trees", "the night train leaves at nine", "we paint every wall in blue", "snow fell over the quiet harbour"]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip([None, None, 7, 7], texts, strict=True)]
    docs = spark.createDataFrame([*rows, (None, texts[2], "en", "s", 27)], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_domains):
        docs = stage(spark, docs, str(tmp_path))
        assert sorted((r.text, r.doc_id) for r in docs.collect()) == sorted((r[1], r[0]) for r in rows)


def test_pipeline_stages_handle_odd_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = [(-1, None, None, None, None), (-2, "", "en", None, 0), (-3, "12 34", "en", "s", 5)]
    docs = docs.limit(40).unionByName(docs.limit(2)).unionByName(spark.createDataFrame(odd, docs.schema))
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, rows, folder)
            count = result.count()
            if name != "packing":
                assert result.columns == corpus_pipeline.COLUMNS
            if name == "language" and rows is docs:
                assert count == 42
            if name == "near_duplicates":
                assert count == result.select("doc_id").distinct().count()
