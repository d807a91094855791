import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cartwake.llm import queries
from cartwake.llm.corpus import table
from cartwake.llm.dedup import filters, linking
from cartwake.llm.dedup.groups import drop_near_duplicates, group_near_duplicates
from cartwake.llm.dedup.minhash import MinHash
from tests.llm.rows import (
    make_documents,
    random_words,
    with_clashing_columns,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and right_id not in groups[left_id]
        ):
            if 9 * len(left & right) >= 4 * (min_size + max_size):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    )


def mutate_words(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index : index + 1] = random_words(rng, rng.randint(0, 2))
    return words


def assign_random_ids(rng, texts):
    return list(
        zip(
            rng.sample(range(len(texts)), len(texts)), map(" ".join, texts), strict=True
        )
    )


def test_signature_agreement_estimates_jaccard_similarity():
    hashes = np.random.default_rng(9).integers(0, 2**63, (200, 100)).astype(np.uint64)
    minhash = MinHash()
    agreement = [
        minhash.signature(row[:90]) == minhash.signature(row[10:]) for row in hashes
    ]
    band_matches = np.reshape(agreement, (-1, minhash.band_rows)).all(axis=1)
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.01)
    assert band_matches.mean() == pytest.approx(0.8**minhash.band_rows, abs=0.015)


def test_corpus_clusters_match_brute_force(spark, sample_capture):
    rows = table(spark, sample_capture, "documents").select("doc_id", "text").collect()
    assert sorted(
        queries.near_duplicates(spark, sample_capture).collect()
    ) == brute_force_clusters(rows, 2)


@pytest.mark.parametrize("width", [2, 5])
def test_variants_edit_chains_and_shared_prefixes_match_brute_force(
    spark, monkeypatch, width
):
    monkeypatch.setattr(filters, "BLOCK_NODES", 16)
    rng = random.Random(width)
    base, prefix, chain = (random_words(rng, 30 * width) for _ in range(3))
    texts = [mutate_words(rng, base, rng.randint(1, 6)) for _ in range(150)]
    texts += [mutate_words(rng, text, 2) for text in texts[:80]]
    suffixes = (
        random_words(rng, rng.randint(2 * width, 20 * width)) for _ in range(150)
    )
    texts += [prefix + suffix for suffix in suffixes]
    texts += [chain := mutate_words(rng, chain, 3) for _ in range(60)]
    rows = assign_random_ids(rng, texts + texts[:20])
    result = group_near_duplicates(
        make_documents(spark, rows), MinHash(shingle_words=width)
    )
    assert sorted(result.collect()) == brute_force_clusters(rows, width)


def test_finds_edges_between_non_hub_bucket_members(spark):
    shingle_sets = [
        range(100, 110),
        range(9),
        range(1, 10),
        range(2, 11),
        range(5, 14),
        range(50, 59),
    ]
    nodes = spark.createDataFrame(
        enumerate(map(list, shingle_sets)), "node long, shingles array<long>"
    )
    members = spark.range(len(shingle_sets)).selectExpr(
        "0 AS band", "id AS node", "-id AS centrality"
    )
    labels = dict(linking.assign_components(members, nodes, Fraction(4, 5)).collect())
    assert labels[1] == labels[2] == labels[3]
    assert len(set(labels.values())) == 4


def test_large_clusters_need_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(10)
    base, prefix, duplicate = (random_words(rng, 100) for _ in range(3))
    texts = [
        base,
        *(mutate_words(rng, base, 4) for _ in range(999)),
        *[duplicate] * 1000,
    ]
    texts += [prefix + random_words(rng, 30) for _ in range(1000)]
    # Variants of a text absent from the corpus; every pair is just below the similarity threshold.
    for edit_positions in (rng.sample(range(1, 399, 2), 16) for _ in range(1000)):
        texts.append(
            [f"{rng.random()}" if n in edit_positions else f"w{n}" for n in range(400)]
        )
    pair_counts = []
    original_verify = linking._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "_verified", verify_spy)
    result = group_near_duplicates(
        make_documents(spark, assign_random_ids(rng, texts)), MinHash(2)
    ).collect()
    assert Counter(Counter(row.component_id for row in result).values()) == {
        1000: 2,
        1: 2000,
    }
    assert sum(pair_counts) < 10 * len(texts)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e",
        "A\tB\nC\vD\fE  F ",
        "a b c d x",
        "É",
        "é",
        "one",
        "ONE",
        "",
        " ",
        None,
    ]
    rows = list(enumerate(texts))
    result = sorted(
        group_near_duplicates(make_documents(spark, rows), MinHash(2)).collect()
    )
    assert result == brute_force_clusters(rows, 2)
    assert [row.component_id for row in result] == [0, 0, 2, 3, 4, 5, 5, 7, 8, 9]


def test_long_texts_are_compared_without_truncation(spark):
    first, second, third = (
        [f"{prefix}{n}" for n in range(150_000)] for prefix in "abc"
    )
    texts = [first + second, first + third, third[:999] + first + second]
    result = group_near_duplicates(
        make_documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert [row.component_id for row in sorted(result.collect())] == [0, 1, 0]


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    duplicates = [(2, "x"), (2, "x"), (2, "x", "en"), (None, "x")]
    rows = [*duplicates, (None, "y"), (2, "z"), (3, None), (4, "")]
    docs = with_clashing_columns(make_documents(spark, rows))
    row_counts = Counter(group_near_duplicates(docs).drop("n_shingles").collect())
    unique_rows = dict.fromkeys(
        [(None, 2, False), (None, None, True), (3, 3, True), (4, 4, True)], 1
    )
    assert row_counts == {(2, 2, True): 4, **unique_rows}
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[0], *rows[4:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
