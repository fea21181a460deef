import random
from itertools import product

import numpy as np
import pytest
import xxhash

from returnrisk.llm import golay, simhash
from returnrisk.session import create_local_df
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance: int = 4) -> list[set[int]]:
    groups = []
    for fp in set(fingerprints):
        matching = [
            g
            for g in groups
            if any((fp ^ other).bit_count() <= max_distance for other in g)
        ]
        groups = [g for g in groups if g not in matching] + [{fp}.union(*matching)]
    return groups


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


@pytest.mark.parametrize(
    "errors", [e for e in product(range(5), repeat=3) if sum(e) <= 4]
)
def test_fingerprints_within_hamming_distance_four_share_a_key(errors):
    rng = random.Random(str(errors))
    for _ in range(40):
        fp = rng.getrandbits(64)
        bits = [
            offset + bit
            for (offset, width), count in zip(golay.SEGMENTS, errors)
            for bit in rng.sample(range(width), count)
        ]
        keys = [
            golay.generate_fuzzy_keys(np.array([to_signed_int64(value)]))[0]
            for value in (fp, flip_bits(fp, bits))
        ]
        assert np.intersect1d(*keys).size


def test_random_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    keys, _ = golay.generate_fuzzy_keys(fingerprints)
    assert len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize(("distance", "part_rows"), [(4, 1024), (4, 8), (2, 32)])
def test_clusters_match_brute_force(spark, distance, part_rows):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    fingerprints += [
        flip_bits(fingerprints[0], rng.sample(range(0, 64, 5), rng.randint(1, 6)))
        for _ in range(150)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_bits(
                fingerprints[-1], rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5]))
            )
        )
    df = create_local_df(
        spark,
        [(to_signed_int64(fp),) for fp in fingerprints],
        {"fingerprint": "bigint"},
    )
    clusters = {}
    for fp, cluster_id in collect_rows(
        simhash.cluster_fingerprints(df, distance, part_rows)
    ):
        clusters.setdefault(cluster_id, set()).add(fp % 2**64)
    assert sorted(map(sorted, clusters.values())) == sorted(
        map(sorted, brute_force_groups(fingerprints, distance))
    )


def test_near_duplicates_are_grouped_by_min_id_and_deduplicated(spark):
    base = random_text(1, 900)
    texts = [
        base,
        base.upper(),
        base + " tail",
        "É é a b",
        "é é A B",
        random_text(2, 70_000),
        random_text(3),
    ]
    rows = [*with_edge_case_rows(texts), (None, random_text(4))]
    fingerprints = [reference_simhash(text) for _, text in rows]
    min_doc_ids = {}
    groups = brute_force_groups(fingerprints)
    for group in groups:
        ids = [
            doc_id
            for (doc_id, _), fp in zip(rows, fingerprints)
            if fp in group and doc_id
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    docs_df = documents(spark, rows)
    assert min_doc_ids[fingerprints[2]] == 1
    assert_same_rows(
        simhash.find_near_duplicate_groups(docs_df),
        [
            (doc_id, to_signed_int64(fp), min_doc_ids[fp])
            for (doc_id, _), fp in zip(rows, fingerprints)
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(min_doc_ids[min(group)],) for group in groups],
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_groups(documents(spark, []), max_distance=5)
