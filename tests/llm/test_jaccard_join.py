import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import jaccard_join
from rollbook.llm.chosen_path import Similarity
from rollbook.llm.corpus import store
from rollbook.llm.jaccard_join import keep_one_per_cluster, cluster_similar_documents
from rollbook.llm.jobs import near_duplicate_classes, read_table
from tests.llm.support import documents, prose, with_clashing_columns, words
from tests.support import collect_multiset, create_df, collect_rows


def reference_jaccard_join(texts: dict[int, str]) -> list[tuple]:
    """Compare all pairs and return (ID, lowest ID in cluster, link count, cluster size) per document."""
    tokens = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for doc_id, w in tokens.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    link_counts = dict.fromkeys(texts, 0)
    for a, b in combinations([doc_id for doc_id in texts if tokens[doc_id]], 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id], len(clusters[doc_id]))
        for doc_id in texts
    )


def found(clusters_df) -> list[tuple]:
    return sorted(
        collect_rows(
            clusters_df.select("document.id", "first.id", "n_links", "class_size")
        )
    )


def draw_variant(
    rng: random.Random, original: list[str], n_substitutions: int
) -> list[str]:
    variant = list(original)
    for _ in range(n_substitutions):
        variant[rng.randrange(len(variant))] = f"w{rng.random()}"
    return variant


@pytest.mark.parametrize("sizes", [{}, {"bucket_nodes": 6, "block_nodes": 5}])
def test_clusters_and_link_counts_match_brute_force(spark, sizes):
    rng = random.Random(1)
    dense_cluster = [
        draw_variant(rng, words(1, 120), rng.choice([0, 1, 1, 1, 2, 3]))
        for _ in range(70)
    ]
    chain = [words(2, 100)]
    for _ in range(25):
        chain.append(draw_variant(rng, chain[-1], 1))
    shared_prefix_docs = [words(3, 70) + words(seed, 20) for seed in range(10, 50)]
    texts = [" ".join(tokens) for tokens in dense_cluster + chain + shared_prefix_docs]
    clusters_df = cluster_similar_documents(
        documents(spark, texts).repartition(3), **sizes
    )
    assert found(clusters_df) == reference_jaccard_join(dict(enumerate(texts)))


def test_chain_attached_to_dense_cluster_prunes_blocks_without_losing_links(
    spark, monkeypatch
):
    rng = random.Random(1)
    source_words = words(1, 1400)
    chain = [source_words[start : start + 200] for start in range(0, 1200, 12)]
    dense_cluster = [draw_variant(rng, chain[0], 1) for _ in range(200)]
    texts = [" ".join(tokens) for tokens in chain + dense_cluster]
    original_partner_blocks = jaccard_join._partner_blocks
    recorded_results = []

    def record_partner_blocks(*dfs):
        recorded_results.append(
            collect_rows(materialized_df := store(original_partner_blocks(*dfs)))
        )
        return materialized_df

    monkeypatch.setattr(jaccard_join, "_partner_blocks", record_partner_blocks)
    clusters_df = cluster_similar_documents(documents(spark, texts), block_nodes=1)
    assert found(clusters_df) == reference_jaccard_join(dict(enumerate(texts)))
    unpruned_count = len(chain) * len(texts) + len(dense_cluster) * len(chain)
    assert len(recorded_results[0]) < unpruned_count / 4


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    texts = dict(
        collect_rows(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    )
    assert sorted(
        collect_rows(near_duplicate_classes(spark, small_dir))
    ) == reference_jaccard_join(texts)


def test_meets_recall_target_at_threshold_with_no_false_positives(spark):
    at_threshold = [prose(seed, count) for seed in range(500) for count in (104, 84)]
    below_threshold = [
        prose(seed, count) for seed in range(500, 600) for count in (104, 83)
    ]
    link_counts = [
        row[2]
        for row in found(
            cluster_similar_documents(documents(spark, at_threshold + below_threshold))
        )
    ]
    assert np.mean(link_counts[: len(at_threshold)]) >= 0.99
    assert not any(link_counts[len(at_threshold) :])


def test_path_collision_rate_matches_predicted_survival_probability():
    similarity = Similarity()
    texts = pa.array(
        [prose(seed, count) for seed in range(1500) for count in (104, 84)]
    )
    tokens = pa.array([sketch[2] for sketch in similarity.sketch(texts)])
    paths = pa.array([[i // 2] for i in range(len(texts))])
    for rounds in (1, 2):
        paths = similarity.extend_paths(tokens, paths)
        doc_paths = paths.to_pylist()
        collisions = [
            bool(set(a) & set(b)) for a, b in zip(doc_paths[::2], doc_paths[1::2])
        ]
        assert np.mean(collisions) == pytest.approx(
            similarity.survival(rounds), abs=0.04
        )


def test_handles_null_blank_duplicate_and_long_documents(spark):
    long_text = prose(1, 100_000)
    rows = [
        (None, "two words"),
        (1, "Two\nwords"),
        (1, "Two\nwords"),
        (1, "other"),
        (2, "two"),
    ]
    rows += [(3, None), (4, ""), (5, " "), (6, long_text), (7, f"{long_text} more")]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated_df = keep_one_per_cluster(docs_df, cluster_similar_documents(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert (
        list(collect_multiset(deduplicated_df.select("doc_id", "text")).elements())
        == rows[1:-1]
    )
